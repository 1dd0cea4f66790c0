"""Single layer steps against their SQL, and CSV round trips."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from lakeshelf.plans.layers import steps
from lakeshelf.sources import feeds

NAMES = ["parquet_scan", "parquet_overwrite", "csv_sink", "tag_source_system",
         "validated_revenue", "rounded_revenue", "inventory_status", "fill_signal_defaults",
         "filter_positive_quantity", "filter_positive_price", "filter_nonnegative_stock",
         "dedup_transactions", "dedup_events"]


def test_ingestion_time_is_one_value(spark, odd_dir):
    stamped = steps.stamp_ingestion_time_step(spark, odd_dir)
    assert stamped.select(F.countDistinct("ingestion_timestamp")).first()[0] == 1
    assert stamped.count() == feeds.sales(spark, odd_dir).count()


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    # Made-up rows with separators, quotes and non-ASCII text inside fields.
    from lakeshelf.sources.files import csv_scan, csv_sink
    rows = [("a,b", 'say "hi"', 1.5), ("Crème", None, float("nan")), ("", "x", None)]
    df = spark.createDataFrame(rows, "s string, t string, d double")
    csv_sink(df, str(tmp_path / "out"))
    back = csv_scan(spark, str(tmp_path / "out"), "s string, t string, d double").collect()
    got = sorted((r.s or "", r.t or "", str(r.d)) for r in back)
    assert got == sorted([("a,b", 'say "hi"', "1.5"), ("Crème", "", "nan"), ("", "x", "None")])
