"""Products in A, B and C classes by their share of revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.functions.measures import finite_sum
from lakeshelf.operators.ranking import running_total
from lakeshelf.plans.layers import silver

A_SHARE, B_SHARE = 0.8, 0.95


def product_abc_classes(clean_sales: DataFrame) -> DataFrame:
    """Class of each product by the revenue share of those that earn more.

    Without any revenue in total, every product is C and has no share.
    """
    products = (clean_sales.groupBy("product_id")
                .agg(F.round(finite_sum("validated_revenue"), 4).alias("revenue"))
                .withColumn("_money", F.col("revenue").cast("decimal(28,4)")))
    ranked = running_total(products, [F.col("revenue").desc(), F.col("product_id")],
                           "_money", "_up_to")
    total = F.broadcast(ranked.agg(F.sum("_money").cast("double").alias("_total")))  # one row
    before = (F.col("_up_to") - F.col("_money")).cast("double")
    earned = F.col("_total") > 0
    return ranked.join(total).select(
        "product_id", "revenue",
        F.when(earned, F.col("_up_to").cast("double") / F.col("_total")).alias("cumulative_share"),
        F.when(earned & (before < A_SHARE * F.col("_total")), "A")
        .when(earned & (before < B_SHARE * F.col("_total")), "B").otherwise("C")
        .alias("abc_class"))


def product_abc_classes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_abc_classes(silver.silver_sales(spark, data_dir))
