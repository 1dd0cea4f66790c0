"""Bronze: land a feed unchanged, adding load time and source tag."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.sources import feeds
from lakeshelf.sources.files import csv_scan, parquet_scan
from lakeshelf.sources.lake import Lake


def with_lineage(df: DataFrame, source_system: str,
                 as_of: dt.datetime | None = None) -> DataFrame:
    """Append ``ingestion_timestamp`` and ``source_system``.

    ``current_timestamp()`` is fixed once per query, so all rows of one load
    share the load time; pass ``as_of`` to pin it (repeatable refreshes).
    """
    stamp = F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")
    return df.withColumns({"ingestion_timestamp": stamp,
                           "source_system": F.lit(source_system)})


def ingest_csv_to_bronze(spark: SparkSession, source_path: str, lake: Lake, table: str,
                         source_system: str, schema: str | None = None) -> DataFrame:
    """Land any headed CSV feed as a bronze Parquet table, dropping no rows.

    Without ``schema`` the column names come from the header and the types
    are inferred from the values.  With one, a malformed value fails the load.
    """
    return lake.write(with_lineage(csv_scan(spark, source_path, schema, strict=True),
                                   source_system),
                      "bronze", table)


def ingest_parquet_to_bronze(spark: SparkSession, source_path: str, lake: Lake, table: str,
                             source_system: str) -> DataFrame:
    """Land any Parquet table as a bronze table, dropping no rows."""
    return lake.write(with_lineage(parquet_scan(spark, source_path), source_system), "bronze", table)


def land(lake: Lake, raw: DataFrame, feed: str, table: str,
         as_of: dt.datetime | None = None) -> DataFrame:
    """Write one raw feed as a bronze table and return it read back."""
    return lake.write(with_lineage(raw, feeds.SOURCE_TAGS[feed], as_of), "bronze", table)


def bronze_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales feed as bronze ``sales``: every row, tagged POS_SYSTEM."""
    return land(Lake.of(spark, data_dir), feeds.sales(spark, data_dir),
                feeds.POS_TRANSACTIONS, "sales")


def bronze_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock snapshots as bronze ``inventory``: every row, tagged ERP_SYSTEM."""
    return land(Lake.of(spark, data_dir), feeds.inventory(spark, data_dir),
                feeds.INVENTORY_SNAPSHOTS, "inventory")


def bronze_customer_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer events as bronze ``customer_events``, tagged DIGITAL_EVENTS."""
    return land(Lake.of(spark, data_dir), feeds.events(spark, data_dir),
                feeds.CUSTOMER_EVENTS, "customer_events")


def bronze_external_signals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily signals as bronze ``external_signals``, tagged EXTERNAL_SIGNALS."""
    return land(Lake.of(spark, data_dir), feeds.signals(spark, data_dir),
                feeds.EXTERNAL_SIGNALS, "external_signals")
