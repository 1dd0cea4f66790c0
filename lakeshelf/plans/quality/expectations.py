"""Data-quality reports: one row per expectation with its failing rows.

Row-level rules are counted with ``count_if`` in a single aggregation pass.
Uniqueness rules count rows whose key occurs more than once; they come from
a grouped count (map-side combined) and never join back to the rows.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.plans.layers import bronze
from lakeshelf.sources import feeds
from lakeshelf.sources.lake import Lake

REPORT_SCHEMA = "rule string, total_rows bigint, failed_rows bigint, passed boolean"


def _repeated_rows(df: DataFrame, keys: list[str]) -> Column:
    """Literal: the number of rows whose key occurs more than once (rows
    with a null key are ignored when the key is a single column)."""
    rows = df.where(F.col(keys[0]).isNotNull()) if len(keys) == 1 else df
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    repeated = counts.agg(F.sum(F.when(F.col("_n") > 1, F.col("_n")))).first()[0] or 0
    return F.lit(repeated).cast("bigint")


def _report(totals: DataFrame, rules: list[str]) -> DataFrame:
    """Unpivot one wide row of failure counts into the report shape."""
    pairs = ", ".join(f"'{r}', `{r}`" for r in rules)
    long = totals.selectExpr("_total", f"stack({len(rules)}, {pairs}) AS (rule, failed_rows)")
    return long.select("rule", F.col("_total").cast("bigint").alias("total_rows"),
                       F.col("failed_rows").cast("bigint").alias("failed_rows"),
                       (F.col("failed_rows") == 0).alias("passed"))


def _fails(condition: Column) -> Column:
    """count of rows where ``condition`` is not true (null counts as failing)."""
    return F.count_if(~F.coalesce(condition, F.lit(False)))


def sales_quality_report(sales: DataFrame) -> DataFrame:
    """Expectations on the raw sales feed, repeats included."""
    dairy = unicodedata.normalize("NFC", "Crème & Dairy")
    categories = [c for c in feeds.KNOWN_CATEGORIES if c != "Crème & Dairy"] + [dairy]
    price = F.col("price")
    row_rules = sales.agg(
        F.count(F.lit(1)).alias("_total"),
        F.count_if(F.col("transaction_id").isNull()).alias("transaction_id_not_null"),
        _fails(F.col("quantity") > 0).alias("quantity_positive"),
        _fails((price > 0) & ~F.isnan(price)).alias("price_positive"),
        _fails((F.col("discount") >= 0) & (F.col("discount") <= 1)).alias("discount_in_range"),
        F.count_if(F.col("timestamp").isNull()).alias("timestamp_not_null"),
        _fails(F.col("region").isin(*feeds.KNOWN_REGIONS)).alias("region_known"),
        _fails(F.col("category").isin(*categories)).alias("category_known"))
    row_rules = row_rules.withColumn("transaction_id_unique",
                                     _repeated_rows(sales, ["transaction_id"]))
    rules = ["transaction_id_not_null", "transaction_id_unique", "quantity_positive",
             "price_positive", "discount_in_range", "timestamp_not_null", "region_known",
             "category_known"]
    return _report(row_rules, rules)


def inventory_quality_report(inventory: DataFrame) -> DataFrame:
    """Expectations on the raw inventory snapshots, repeats included."""
    row_rules = inventory.agg(
        F.count(F.lit(1)).alias("_total"),
        _fails(F.col("stock_level") >= 0).alias("stock_level_nonnegative"),
        F.count_if(F.col("reorder_point").isNull()).alias("reorder_point_not_null"),
        F.count_if(F.col("warehouse_id").isNull()).alias("warehouse_id_not_null"),
        F.count_if(F.col("supplier_id").isNull()).alias("supplier_id_not_null"),
        _fails(F.col("last_restock_date") <= F.col("snapshot_date"))
        .alias("restock_not_after_snapshot"))
    row_rules = row_rules.withColumn("row_unique",
                                     _repeated_rows(inventory, feeds.INVENTORY_COLUMNS))
    rules = ["stock_level_nonnegative", "reorder_point_not_null", "warehouse_id_not_null",
             "supplier_id_not_null", "restock_not_after_snapshot", "row_unique"]
    return _report(row_rules, rules)


def event_quality_report(events: DataFrame) -> DataFrame:
    """Expectations on the raw customer events, repeats included."""
    row_rules = events.agg(
        F.count(F.lit(1)).alias("_total"),
        _fails(F.col("event_type").isin(*feeds.KNOWN_EVENT_TYPES)).alias("event_type_known"),
        F.count_if(F.col("customer_id").isNull()).alias("customer_id_not_null"),
        F.count_if(F.col("event_timestamp").isNull()).alias("event_timestamp_not_null"),
        F.count_if(F.col("received_at") < F.col("event_timestamp"))
        .alias("received_not_before_event"))
    row_rules = row_rules.withColumn("event_id_unique", _repeated_rows(events, ["event_id"]))
    rules = ["event_id_unique", "event_type_known", "customer_id_not_null",
             "event_timestamp_not_null", "received_not_before_event"]
    return _report(row_rules, rules)


def signal_quality_report(signals: DataFrame) -> DataFrame:
    """Missing, repeated and empty days and values in the signal feed."""
    promo = F.col("promotion_intensity")
    row_rules = signals.agg(
        F.count(F.lit(1)).alias("_total"),
        F.count_if(F.col("date").isNull()).alias("date_not_null"),
        F.count_if(F.col("holiday_flag").isNull()).alias("holiday_flag_not_null"),
        F.count_if(F.col("temperature").isNull()).alias("temperature_not_null"),
        _fails((promo >= 0) & (promo <= 1) & ~F.isnan(promo)).alias("promotion_intensity_valid"),
        (F.coalesce(F.datediff(F.max("date"), F.min("date")) + 1, F.lit(0))
         - F.countDistinct("date")).alias("no_missing_days"))
    row_rules = row_rules.withColumn("date_unique", _repeated_rows(signals, ["date"]))
    rules = ["date_not_null", "date_unique", "holiday_flag_not_null", "temperature_not_null",
             "promotion_intensity_valid", "no_missing_days"]
    return _report(row_rules, rules)


def sales_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the sales feed, check it, and store the report with the landed
    version that it describes."""
    lake = Lake.of(spark, data_dir)
    landed = bronze.land(lake, feeds.sales(spark, data_dir), feeds.POS_TRANSACTIONS, "sales")
    report = sales_quality_report(landed.select(*feeds.SALES_COLUMNS))
    version = lake.path("bronze", "sales").rsplit("/", 1)[-1]
    return lake.write(report.withColumn("load_id", F.lit(version)), "reports",
                      "sales_quality").drop("load_id")


def inventory_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory_quality_report(feeds.inventory(spark, data_dir))


def event_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_quality_report(feeds.events(spark, data_dir))


def signal_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return signal_quality_report(feeds.signals(spark, data_dir))
