"""What customers put into one basket: sizes per store, products sold together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.functions.measures import finite_sum
from lakeshelf.operators.pairs import pairs_within
from lakeshelf.plans.layers import silver
from lakeshelf.session import materialize
from lakeshelf.sources import feeds

MIN_BASKETS = 5


def sold_lines(receipt_lines: DataFrame) -> DataFrame:
    """Lines with a quantity and price above 0; null fails, NaN price passes."""
    return receipt_lines.where(silver.valid_sale())


def basket_size_monthly(receipt_lines: DataFrame) -> DataFrame:
    """Products, units and value per receipt, by store and month.

    Exact repeats of a line count once.  Receipts without any time are left out.
    """
    # Grouped by product first, so distinct products are a plain count.
    products = (sold_lines(receipt_lines).distinct()
                .groupBy("store_id", "receipt_id", "product_id")
                .agg(F.min("timestamp").alias("at"), F.sum("quantity").alias("units"),
                     finite_sum(F.col("quantity") * F.col("price")).alias("value")))
    receipts = (products.groupBy("store_id", "receipt_id")
                .agg(F.min("at").alias("at"), F.count("product_id").alias("products"),
                     F.sum("units").alias("units"), F.sum("value").alias("value"))
                .where(F.col("at").isNotNull()))
    month = F.trunc(F.to_date("at"), "month")
    return (receipts.groupBy("store_id", month.alias("month"))
            .agg(F.count(F.lit(1)).alias("receipts"), F.avg("products").alias("avg_products"),
                 F.avg("units").alias("avg_units"), F.avg("value").alias("avg_value"),
                 F.median("value").alias("median_value")))


def products_sold_together(receipt_lines: DataFrame,
                           min_baskets: int = MIN_BASKETS) -> DataFrame:
    """Each two products (``a`` < ``b``) found in at least ``min_baskets`` common
    baskets, with the baskets that hold both, each one, and all baskets.

    Only products in at least ``min_baskets`` baskets are paired; no other can
    be part of a listed pair.
    """
    baskets = materialize(sold_lines(receipt_lines).select("receipt_id", "product_id").distinct())
    total = baskets.agg(F.countDistinct("receipt_id").alias("all_baskets"))
    holding = materialize(baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("holding"))
                          .where(F.col("holding") >= min_baskets))
    frequent = baskets.join(holding, "product_id", "left_semi")
    pairs = (pairs_within(frequent, ["receipt_id"], "product_id", "a", "b")
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("baskets"))
             .where(F.col("baskets") >= min_baskets))
    return (pairs.join(holding.toDF("a", "holding_a"), "a")
            .join(holding.toDF("b", "holding_b"), "b")
            .join(F.broadcast(total)))  # one row


def market_basket_rules(receipt_lines: DataFrame, min_baskets: int = MIN_BASKETS) -> DataFrame:
    """Support, confidence and lift of each ordered pair of products bought together."""
    def direction(product: str, partner: str) -> Column:
        return F.struct(F.col(product).alias("product_id"), F.col(partner).alias("with_product_id"),
                        F.col(f"holding_{product}").alias("holding"),
                        F.col(f"holding_{partner}").alias("with_holding"))

    confidence = F.col("baskets") / F.col("holding")
    return (products_sold_together(receipt_lines, min_baskets)
            .select(F.explode(F.array(direction("a", "b"), direction("b", "a"))).alias("pair"),
                    "baskets", "all_baskets")
            .select("pair.*", "baskets", "all_baskets")
            .select("product_id", "with_product_id", "baskets",
                    (F.col("baskets") / F.col("all_baskets")).alias("support"),
                    confidence.alias("confidence"),
                    (confidence / (F.col("with_holding") / F.col("all_baskets"))).alias("lift")))


def basket_size_monthly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket_size_monthly(feeds.read_table(spark, data_dir, feeds.RECEIPT_LINES))


def market_basket_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_basket_rules(feeds.read_table(spark, data_dir, feeds.RECEIPT_LINES))
