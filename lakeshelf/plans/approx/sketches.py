"""One-pass approximate reports.

Distinct counts use Spark's Apache DataSketches HLL functions
(``hll_sketch_agg``): small groups stay in the sketch's coupon-list mode and
are practically exact, large ones switch to registers with about 0.8%
relative error at the chosen size, and sketches of different groups can be
merged later for roll-ups.  Quantiles use Spark's Greenwald-Khanna summary
(``percentile_approx``).  Both keep a bounded buffer per group that merges
map-side, so a hot group costs the same as any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.functions.text import with_normalized
from lakeshelf.plans.layers import silver
from lakeshelf.session import materialize

# log2 of the HLL sketch size: 2^14 slots, about 0.8% relative error.
HLL_LG_K = 14
# Rank accuracy of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.005


def distinct_estimate(column: str):
    """Estimated number of distinct non-null values of ``column``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, HLL_LG_K))


def approx_distinct_customers_by_region_day(clean: DataFrame) -> DataFrame:
    """Estimated distinct buying customers per normalized region and day."""
    rows = clean.where(F.col("customer_id").isNotNull() & F.col("timestamp").isNotNull())
    rows = (with_normalized(rows, "region")
            .withColumn("sale_date", F.to_date("timestamp")))
    return (rows.groupBy("region", "sale_date")
            .agg(distinct_estimate("customer_id").alias("customers"),
                 F.count(F.lit(1)).alias("transactions")))


def approx_distinct_visitors_daily(clean_events: DataFrame) -> DataFrame:
    """Estimated distinct customers seen in digital events per day."""
    rows = clean_events.where(F.col("customer_id").isNotNull()
                              & F.col("event_timestamp").isNotNull())
    return (rows.groupBy(F.to_date("event_timestamp").alias("event_date"))
            .agg(distinct_estimate("customer_id").alias("visitors"),
                 F.count(F.lit(1)).alias("events")))


def approx_price_quantiles(clean: DataFrame) -> DataFrame:
    """Approximate median and 90th-percentile unit price per category; each
    estimate is one of the category's prices."""
    rows = with_normalized(clean.where(~F.isnan("price")), "category")
    quantiles = F.percentile_approx("price", [0.5, 0.9], QUANTILE_ACCURACY)
    return (rows.groupBy("category")
            .agg(F.count(F.lit(1)).alias("rows"), quantiles.alias("_q"))
            .select("category", "rows", F.col("_q")[0].alias("median_price"),
                    F.col("_q")[1].alias("p90_price")))


def heavy_hitter_products(clean: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Products selling more than ``share`` of all units.

    Units per product come from a single scan with map-side combining (each
    task keeps one running total per product it sees); the grand total is
    summed from those per-product totals (materialized once) rather than
    from the rows.  The estimate is therefore exact, which satisfies any
    error bound.
    """
    per_product = materialize(
        clean.groupBy("product_id").agg(F.sum("quantity").alias("units_estimate")))
    total = per_product.agg(F.sum("units_estimate")).first()[0] or 0
    return (per_product.where(F.col("units_estimate") > F.lit(total * share))
            .select("product_id", F.col("units_estimate").cast("bigint").alias("units_estimate")))


def approx_distinct_customers_by_region_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct buyers per region and day from the landed sales."""
    return approx_distinct_customers_by_region_day(silver.silver_sales(spark, data_dir))


def approx_distinct_visitors_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct daily visitors from the landed events."""
    return approx_distinct_visitors_daily(silver.silver_events(spark, data_dir))


def approx_price_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price quantiles per category from the landed sales."""
    return approx_price_quantiles(silver.silver_sales(spark, data_dir))


def heavy_hitter_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-selling products by unit share from the landed sales."""
    return heavy_hitter_products(silver.silver_sales(spark, data_dir))
