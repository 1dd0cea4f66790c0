"""Single steps of the layer jobs, each runnable on its own over the landed feeds.

The layer jobs compose these; running one alone shows (and tests) exactly
what that step does to a feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.functions.measures import inventory_status, validated_revenue
from lakeshelf.plans.layers import silver
from lakeshelf.plans.layers.bronze import with_lineage
from lakeshelf.sources import feeds
from lakeshelf.sources.files import csv_scan, csv_sink, parquet_overwrite, parquet_scan
from lakeshelf.session import run_folder


def rounded_revenue() -> F.Column:
    """quantity * price * (1 - discount) in exact decimals, rounded half away
    from zero to cents: the amount a till reports.  Null when a factor is
    null or the price is NaN."""
    price = F.when(~F.isnan("price"), F.col("price").cast("decimal(18,6)"))
    amount = (F.col("quantity").cast("decimal(10,0)") * price
              * (F.lit(1) - F.col("discount").cast("decimal(18,6)")))
    return F.round(amount, 2).cast("double")


def parquet_scan_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales feed table whole."""
    return parquet_scan(spark, f"{data_dir.rstrip('/')}/{feeds.POS_TRANSACTIONS}.parquet")


def parquet_overwrite_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales feed twice to a folder made for this run; the second
    write replaces the first.  Returns the table as stored."""
    path = run_folder(spark, "parquet-overwrite")
    rows = feeds.sales(spark, data_dir)
    parquet_overwrite(rows, path)
    parquet_overwrite(rows, path, replace=True)
    return parquet_scan(spark, path)


def csv_sink_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales feed as a headed CSV folder and read it back under
    the declared schema (a full round trip of types and values)."""
    path = run_folder(spark, "csv-sink")
    csv_sink(feeds.sales(spark, data_dir), path)
    return csv_scan(spark, path, feeds.ddl(feeds.SALES_FIELDS))


def stamp_ingestion_time_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows with their load time (one value for the whole load)."""
    return with_lineage(feeds.sales(spark, data_dir), "POS_SYSTEM").drop("source_system")


def tag_source_system_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows tagged with the feed's source system."""
    return feeds.sales(spark, data_dir).withColumn(
        "source_system", F.lit(feeds.SOURCE_TAGS[feeds.POS_TRANSACTIONS]))


def validated_revenue_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sales row with its validated revenue (no cleaning applied)."""
    return feeds.sales(spark, data_dir).withColumn("validated_revenue", validated_revenue())


def rounded_revenue_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sales row with the cent-rounded net amount."""
    return feeds.sales(spark, data_dir).withColumn("rounded_revenue", rounded_revenue())


def inventory_status_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every snapshot row classified against its reorder point."""
    return feeds.inventory(spark, data_dir).withColumn("inventory_status", inventory_status())


def fill_signal_defaults_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily signals with missing holiday flags and promotion levels defaulted."""
    return silver.clean_signals(feeds.signals(spark, data_dir))


def filter_positive_quantity_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows whose quantity is above 0 (null and non-positive dropped)."""
    return feeds.sales(spark, data_dir).where(F.col("quantity") > 0)


def filter_positive_price_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows whose price is above 0 (null dropped, NaN kept)."""
    return feeds.sales(spark, data_dir).where(F.col("price") > 0)


def filter_nonnegative_stock_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows whose stock level is 0 or more."""
    return feeds.inventory(spark, data_dir).where(F.col("stock_level") >= 0)


def dedup_transactions_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sales row per transaction id, before any validation."""
    return silver.sales_survivors(feeds.sales(spark, data_dir))


def dedup_events_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One event row per event id."""
    return silver.clean_events(feeds.events(spark, data_dir))
