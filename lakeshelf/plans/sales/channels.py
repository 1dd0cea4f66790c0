"""Till and self-checkout sales in one table.

Self-checkouts send no labels, and tills spell theirs in several ways.  Both
channels get a product's and a store's usual label from the till sales, so a product has
one category and a store one region throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.functions.text import with_normalized
from lakeshelf.operators.dedup import keep_first
from lakeshelf.plans.baskets.receipts import sold_lines
from lakeshelf.plans.layers import silver
from lakeshelf.sources import feeds
from lakeshelf.sources.lake import Lake

SHARED = ["store_id", "customer_id", "product_id", "quantity", "revenue", "timestamp"]
COLUMNS = ["channel", "line_id", "store_id", "customer_id", "product_id", "category", "region",
           "quantity", "revenue", "timestamp"]


def usual_label(clean_sales: DataFrame, key: str, label: str) -> DataFrame:
    """The most frequent normalized ``label`` of each ``key``; of equals the smallest."""
    spelled = clean_sales.where(F.col(label).isNotNull()).groupBy(key, label).agg(F.count(F.lit(1)).alias("n"))
    counted = with_normalized(spelled, label).groupBy(key, label).agg(F.sum("n").alias("n"))
    return keep_first(counted, [key], [F.col("n").desc(), F.col(label)]).select(key, label)


def all_channel_sales(clean_sales: DataFrame, receipt_lines: DataFrame) -> DataFrame:
    """One row per sold line of either channel.

    Exact repeats of a receipt line count once.  Labels are null for products and
    stores that no till sale describes.
    """
    tills = clean_sales.withColumn("revenue", F.col("validated_revenue")).select(
        F.lit("TILL").alias("channel"), F.col("transaction_id").alias("line_id"), *SHARED)
    receipts = (sold_lines(receipt_lines).distinct()
                .withColumn("revenue", F.col("quantity") * F.col("price"))
                .select(F.lit("SELF_CHECKOUT").alias("channel"),
                        F.concat("receipt_id", F.lit("-"), "line_no").alias("line_id"), *SHARED))
    return (tills.unionByName(receipts)
            .join(usual_label(clean_sales, "product_id", "category"), "product_id", "left")
            .join(usual_label(clean_sales, "store_id", "region"), "store_id", "left").select(*COLUMNS))


def all_channel_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the combined table of the landed sales and receipts, and return it."""
    lake = Lake.of(spark, data_dir)
    sales = all_channel_sales(silver.silver_sales(spark, data_dir),
                              feeds.read_table(spark, data_dir, feeds.RECEIPT_LINES))
    return lake.write(sales, "silver", "all_channel_sales")
