"""Seeded generators: partition-independent, within their domains."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeshelf.plans.layers import lookalike, steps
from lakeshelf.sources import feeds, synthetic

AS_OF = dt.datetime(2025, 6, 30, 12, 0, 0)


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("make", [
    lambda s, p: synthetic.generate_sales(s, 5000, 50, 1000, 500, 7, AS_OF, partitions=p),
    lambda s, p: synthetic.generate_inventory(s, 500, 7, AS_OF.date(), partitions=p),
    lambda s, p: synthetic.generate_customer_events(s, 5000, 1000, 500, 7, AS_OF, partitions=p),
    lambda s, p: synthetic.generate_external_signals(s, 180, 7, AS_OF.date(), partitions=p),
])
def test_same_rows_on_any_partition_count(spark, make):
    assert same_rows(make(spark, 1), make(spark, 7))


def test_sales_domains_and_revenue(spark):
    sales = synthetic.generate_sales(spark, 20000, 50, 1000, 500, 3, AS_OF)
    assert sales.columns == feeds.SALES_COLUMNS
    stats = sales.agg(F.min("quantity"), F.max("quantity"), F.min("price"), F.max("price"),
                      F.min("discount"), F.max("discount"), F.min("store_id"),
                      F.max("store_id"), F.min("timestamp"), F.max("timestamp"),
                      F.countDistinct("transaction_id")).first()
    assert (stats[0], stats[1]) == (1, 10)
    assert 20 <= stats[2] and stats[3] <= 500 and 0 <= stats[4] and stats[5] <= 0.25
    assert (stats[6], stats[7]) == (1, 50)
    assert AS_OF - dt.timedelta(days=180) < stats[8] and stats[9] <= AS_OF
    assert stats[10] == 20000
    mismatched = sales.where(F.col("revenue") != steps.rounded_revenue()).count()
    assert mismatched == 0
    assert set(r[0] for r in sales.select("category").distinct().collect()) \
        == set(feeds.KNOWN_CATEGORIES)


def test_inventory_one_row_per_product(spark):
    inv = synthetic.generate_inventory(spark, 300, 5, AS_OF.date())
    assert inv.count() == 300 and inv.select("product_id").distinct().count() == 300
    assert inv.where(F.col("last_restock_date") > F.col("snapshot_date")).count() == 0


def test_signals_are_gap_free(spark):
    sig = synthetic.generate_external_signals(spark, 180, 5, AS_OF.date())
    first, last, days = sig.agg(F.min("date"), F.max("date"), F.countDistinct("date")).first()
    assert last == AS_OF.date() and (last - first).days == 179 and days == 180


def test_lookalike_matches_landed_sizes(spark, odd_dir):
    assert lookalike.generate_sales_job(spark, odd_dir).count() == \
        feeds.sales(spark, odd_dir).count()
    assert lookalike.generate_customer_events_job(spark, odd_dir).count() == \
        feeds.events(spark, odd_dir).count()
    assert lookalike.generate_inventory_job(spark, odd_dir).count() == \
        feeds.inventory(spark, odd_dir).select("product_id").distinct().count()
    assert lookalike.generate_external_signals_job(spark, odd_dir).count() > 300
