"""Synthetic feeds the size and shape of the landed ones.

Sizes, id ranges and dates are measured on the landed tables with one
aggregation each; the rows themselves come from the seeded generators in
:mod:`lakeshelf.sources.synthetic`, so a rehearsal or load test runs at the
same scale as production without touching its data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.sources import feeds, synthetic

SEED = 42


def generate_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic till lines: as many rows, stores, customers and products as
    the landed sales feed, ending at its last arrival."""
    stats = feeds.sales(spark, data_dir).agg(
        F.count(F.lit(1)), F.countDistinct("store_id"), F.countDistinct("customer_id"),
        F.countDistinct("product_id"), F.max("received_at")).first()
    as_of = stats[4] or dt.datetime(2000, 1, 1)
    return synthetic.generate_sales(spark, stats[0], max(stats[1], 1), max(stats[2], 1),
                                    max(stats[3], 1), SEED, as_of)


def generate_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One synthetic stock row per product of the landed snapshots."""
    stats = feeds.inventory(spark, data_dir).agg(
        F.countDistinct("product_id"), F.max("snapshot_date")).first()
    return synthetic.generate_inventory(spark, stats[0], SEED, stats[1] or dt.date(2000, 1, 1))


def generate_customer_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic events: as many rows, customers and products as the landed
    event feed, ending at its last arrival."""
    stats = feeds.events(spark, data_dir).agg(
        F.count(F.lit(1)), F.countDistinct("customer_id"), F.countDistinct("product_id"),
        F.max("received_at")).first()
    return synthetic.generate_customer_events(spark, stats[0], max(stats[1], 1),
                                              max(stats[2], 1), SEED,
                                              stats[3] or dt.datetime(2000, 1, 1))


def generate_external_signals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic signals for every day the landed signal feed spans."""
    first, last = feeds.signals(spark, data_dir).agg(F.min("date"), F.max("date")).first()
    days = (last - first).days + 1 if first else 0
    return synthetic.generate_external_signals(spark, days, SEED, last or dt.date(2000, 1, 1))
