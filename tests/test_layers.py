"""Bronze, silver, gold, marts and the full refresh against their SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from lakeshelf.plans.layers import bronze, gold, refresh, silver
from lakeshelf.sources import feeds
from lakeshelf.sources.files import csv_sink
from lakeshelf.sources.lake import Lake

PKG = "lakeshelf.plans.layers"

JOBS = {
    "silver_sales": silver.silver_sales_job,
    "silver_inventory": silver.silver_inventory_job,
    "silver_customer_events": silver.silver_customer_events_job,
    "silver_external_signals": silver.silver_external_signals_job,
    "quarantine_rejected_sales": silver.quarantine_rejected_sales_job,
    "sales_kpis": gold.sales_kpis_job,
    "inventory_kpis": gold.inventory_kpis_job,
    "customer_kpis": gold.customer_kpis_job,
    "sales_mart": gold.sales_mart_job,
    "inventory_mart": gold.inventory_mart_job,
    "customer_mart": gold.customer_mart_job,
    "full_refresh": refresh.full_refresh_job,
}


@pytest.mark.parametrize("job,feed", [
    (bronze.bronze_sales_job, feeds.POS_TRANSACTIONS),
    (bronze.bronze_inventory_job, feeds.INVENTORY_SNAPSHOTS),
    (bronze.bronze_customer_events_job, feeds.CUSTOMER_EVENTS),
    (bronze.bronze_external_signals_job, feeds.EXTERNAL_SIGNALS),
])
def test_bronze_keeps_every_row(spark, odd_dir, job, feed):
    raw = feeds.read_table(spark, odd_dir, feed)
    landed = job(spark, odd_dir)
    assert landed.columns == raw.columns + ["ingestion_timestamp", "source_system"]
    assert dict(landed.dtypes)["ingestion_timestamp"] == "timestamp"
    stamps = landed.agg(F.countDistinct("ingestion_timestamp"),
                        F.countDistinct("source_system"),
                        F.first("source_system")).first()
    assert stamps[0] == 1 and stamps[1] == 1
    assert stamps[2] == feeds.SOURCE_TAGS[feed]
    assert landed.drop("ingestion_timestamp", "source_system").exceptAll(raw).count() == 0
    assert raw.exceptAll(landed.drop("ingestion_timestamp", "source_system")).count() == 0


def test_quarantine_and_silver_partition_the_input(spark, odd_dir):
    total = feeds.sales(spark, odd_dir).count()
    kept = silver.silver_sales(spark, odd_dir).count()
    dropped = silver.rejected_sales(feeds.sales(spark, odd_dir)).count()
    assert kept + dropped == total


def test_cleaning_twice_changes_nothing(spark, odd_dir):
    once = silver.silver_sales(spark, odd_dir)
    twice = silver.clean_sales(once.drop("validated_revenue"))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_edge_cases_by_hand(spark):
    # Made-up sales lines, one per cleaning rule, with hand-worked results.
    rows = [
        ("T101", "North", "Snacks", 2, 100.0, 0.25),
        ("T101", "North", "Snacks", 2, 100.0, 0.25),
        ("T102", "North", "Snacks", 1, 50.0, 0.0),
        ("T103", "North", "Snacks", 0, 50.0, 0.0),
        ("T104", "North", "Snacks", 1, 0.0, 0.0),
        ("T105", "North", "Snacks", None, 50.0, 0.0),
        ("T106", "South", "Dairy", 3, 20.0, None),
        ("T107", "East", "Dairy", 1, 40.0, 1.5),
        ("T108", "West", "Household", -1, 30.0, 0.0),
        ("T108", "West", "Household", 4, 30.0, 0.0),
        (None, "Central", "Beverages", 1, 20.0, 0.0),
        (None, "Central", "Beverages", 2, 20.0, 0.0),
        ("T109", None, "Snacks", 1, 80.0, 0.5),
    ]
    df = spark.createDataFrame(
        rows, "transaction_id string, region string, category string, quantity int, "
              "price double, discount double")
    df = df.select(
        "transaction_id", F.lit(1).cast("bigint").alias("store_id"),
        F.lit(1).cast("bigint").alias("customer_id"), F.lit(1).cast("bigint").alias("product_id"),
        "category", "quantity", "price", "discount", F.lit(0.0).alias("revenue"),
        F.lit("CARD").alias("payment_type"), "region",
        F.lit("2025-01-01 00:00:00").cast("timestamp_ntz").alias("timestamp"),
        F.lit("2025-01-01 00:00:00").cast("timestamp_ntz").alias("received_at"))
    kpis = {(r.region, r.category): (r.total_revenue, r.transaction_count)
            for r in gold.sales_kpis(silver.clean_sales(df)).collect()}
    assert kpis == {("North", "Snacks"): (200.0, 2), ("South", "Dairy"): (None, 1),
                    ("East", "Dairy"): (-20.0, 1), ("Central", "Beverages"): (20.0, 0),
                    (None, "Snacks"): (40.0, 1)}
    reasons = {r.reason for r in silver.rejected_sales(df).collect()}
    assert reasons == {"duplicate", "bad_quantity", "bad_price"}


def test_refresh_from_csv_then_gold_from_the_lake(spark, tiny_dir, tmp_path):
    landing = tmp_path / "landing"
    for name in feeds.LAYER_TABLES:
        csv_sink(feeds.read_table(spark, tiny_dir, name), f"{landing}/{name}.csv")
    lake = Lake.fresh(spark, "csv-refresh")
    mart = refresh.full_refresh(spark, str(landing), lake, csv=True)
    landing.rename(tmp_path / "gone")
    again = gold.sales_kpis_job(spark, lake)
    want = gold.sales_kpis(silver.silver_sales(spark, tiny_dir)).count()
    assert mart.count() == again.count() == want
    assert lake.path("gold", "sales_kpis") in again.inputFiles()[0]


def test_csv_feeds_keep_odd_values(spark, tiny_dir, tmp_path):
    rows = feeds.read_table(spark, tiny_dir, feeds.POS_TRANSACTIONS).limit(40)
    # Odd spellings made up for the test.
    odd = F.element_at(F.array(*map(F.lit, [
        "", " padded ", 'say "hi", twice', "two\nlines", "back\\slash", "Cr\u00e8me", '"', "a\r\nb", None])),
        (F.pmod(F.hash("transaction_id", "received_at"), F.lit(9)) + 1).cast("int"))
    price = F.when(F.col("store_id") % 3 == 0, F.lit(float("nan"))).otherwise(F.col("price"))
    rows = spark.createDataFrame(
        rows.withColumns({"category": odd, "price": price}).collect(), rows.schema)
    csv_sink(rows, f"{tmp_path}/{feeds.POS_TRANSACTIONS}.csv")
    back = feeds.read_csv_table(spark, str(tmp_path), feeds.POS_TRANSACTIONS)
    assert rows.exceptAll(back).count() == 0 and back.exceptAll(rows).count() == 0
