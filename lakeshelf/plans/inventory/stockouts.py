"""Days without stock, from the log of stock changes, next to what sold on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshelf.functions.measures import date_of, finite_sum
from lakeshelf.plans.layers import silver
from lakeshelf.session import materialize
from lakeshelf.sources import feeds

PAIR = ["product_id", "warehouse_id"]


def closing_stock(stock_changes: DataFrame) -> DataFrame:
    """Stock of each pair at the end of each day with a change.

    The latest change counts, and of several at that moment the lowest stock.
    """
    latest = F.max(F.struct("changed_at", (-F.col("stock_after")).alias("minus")))
    return (stock_changes.where("warehouse_id is not null and changed_at is not null "
                                "and stock_after >= 0")
            .groupBy(*PAIR, date_of("changed_at").alias("day")).agg(latest.alias("latest"))
            .select(*PAIR, "day", (-F.col("latest.minus")).alias("stock")))


def stockout_days(stock_changes: DataFrame, clean_sales: DataFrame) -> DataFrame:
    """Observed days, days at zero stock, and the product's sales on those, per pair."""
    closing = materialize(closing_stock(stock_changes))
    end = closing.agg(F.date_add(F.max("day"), 1).alias("after_end"))  # one row
    # A pair has at most one row per day, so its window stays small.
    following = F.lead("day").over(Window.partitionBy(*PAIR).orderBy("day"))
    spans = (closing.withColumn("next_day", following).join(F.broadcast(end))
             .withColumn("until", F.coalesce("next_day", "after_end"))
             .withColumn("days", F.date_diff("until", "day")))
    spans = materialize(spans.select(*PAIR, "day", "until", "days", "stock"))
    counted = spans.groupBy(*PAIR).agg(
        F.sum("days").alias("observed_days"),
        F.sum(F.when(F.col("stock") == 0, F.col("days")).otherwise(0)).alias("stockout_days"))
    empty = spans.where("stock = 0").select(
        *PAIR, F.explode(F.sequence("day", F.date_sub("until", 1))).alias("day"))
    daily = (clean_sales.groupBy("product_id", date_of("timestamp").alias("day"))
             .agg(F.sum("quantity").alias("units"),
                  finite_sum("validated_revenue").alias("revenue")))
    sold = (empty.join(daily, ["product_id", "day"]).groupBy(*PAIR)
            .agg(F.sum("units").alias("units_sold"), F.sum("revenue").alias("revenue")))
    return counted.join(sold, PAIR, "left").select(
        *PAIR, "observed_days", "stockout_days",
        F.coalesce("units_sold", F.lit(0)).cast("long").alias("units_sold"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"))


def stockout_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stockout_days(feeds.read_table(spark, data_dir, feeds.STOCK_CHANGES),
                         silver.silver_sales(spark, data_dir))
