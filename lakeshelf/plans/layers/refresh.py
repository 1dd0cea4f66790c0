"""Full refresh: rebuild bronze, silver, gold and marts from the raw feeds."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.plans.layers import bronze, gold, silver
from lakeshelf.sources import feeds
from lakeshelf.sources.lake import Lake

# (raw feed, bronze and silver table name) in load order.
FEED_TABLES = list(feeds.LAYER_TABLES.items())

CLEANERS = {
    "sales": silver.clean_sales,
    "inventory": silver.clean_inventory,
    "customer_events": silver.clean_events,
    "external_signals": silver.clean_signals,
}


def _side_by_side(tasks: list) -> list:
    """Run independent table writes as concurrent Spark jobs; Spark's
    scheduler shares the cluster between them."""
    with ThreadPoolExecutor(max_workers=max(len(tasks), 1)) as pool:
        return [future.result() for future in [pool.submit(task) for task in tasks]]


def full_refresh(spark: SparkSession, data_dir: str, lake: Lake,
                 as_of: dt.datetime | None = None, csv: bool = False) -> DataFrame:
    """Rebuild all fourteen tables of ``lake`` and return the sales mart.

    The feeds are Parquet tables or, with ``csv``, headed CSV files or folders
    read under their declared schemas.

    Each layer reads the tables the previous layer wrote, never the ones it
    is writing, and every write replaces a whole table, so a failed run is
    recovered by running again from raw.  The tables of one layer do not
    depend on each other and are written side by side.  Pinning ``as_of``
    makes two refreshes of the same feeds write equal tables.
    """
    read = feeds.read_csv_table if csv else feeds.read_table
    _side_by_side([
        (lambda f=feed, t=table: bronze.land(lake, read(spark, data_dir, f), f, t, as_of))
        for feed, table in FEED_TABLES])
    _side_by_side([
        (lambda t=table: lake.write(CLEANERS[t](lake.read("bronze", t)), "silver", t))
        for _, table in FEED_TABLES])
    return rebuild_gold(lake)[0]


def rebuild_gold(lake: Lake) -> list[DataFrame]:
    """Replace the gold tables and marts of ``lake`` from its stored silver
    tables alone; return the sales, inventory and customer marts."""
    kpis = [("sales", gold.sales_kpis, "sales_kpis"),
            ("inventory", gold.inventory_kpis, "inventory_kpis"),
            ("customer_events", gold.customer_kpis, "customer_kpis")]
    _side_by_side([
        (lambda s=source, k=kpi, t=table: lake.write(k(lake.read("silver", s)), "gold", t))
        for source, kpi, table in kpis])
    return _side_by_side([
        (lambda t=table: gold.publish(lake, t, t.replace("_kpis", "_mart")))
        for _, _, table in kpis])


def full_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh of the lake that belongs to the landing folder."""
    return full_refresh(spark, data_dir, Lake.of(spark, data_dir))


def rebuild_gold_from_silver_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the silver tables, rebuild gold and marts from them, and return
    the rows of all three marts."""
    _side_by_side([lambda job=job: job(spark, data_dir) for job in (
        silver.silver_sales_job, silver.silver_inventory_job, silver.silver_customer_events_job)])
    sales, inventory, customers = rebuild_gold(Lake.of(spark, data_dir))
    rows = [sales.withColumnRenamed("transaction_count", "row_count"),
            inventory.withColumnRenamed("count", "row_count"),
            customers.withColumnRenamed("count", "row_count")]
    names = ["sales_mart", "inventory_mart", "customer_mart"]
    tagged = [df.withColumn("mart", F.lit(name)) for df, name in zip(rows, names)]
    return (tagged[0].unionByName(tagged[1], allowMissingColumns=True)
            .unionByName(tagged[2], allowMissingColumns=True)
            .select("mart", "region", "category", "inventory_status", "event_type",
                    "total_revenue", "row_count"))
