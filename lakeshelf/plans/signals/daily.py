"""External daily signals and how sales move with them.

The signal feed has one row per calendar day, so it grows with the span of
time covered, never with sales volume: joining it to daily sales is a
broadcast of a table bounded by the number of days.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.functions.measures import finite_sum
from lakeshelf.functions.text import with_normalized
from lakeshelf.plans.layers import silver

REGRESSION_TERMS = ["holiday_flag", "temperature", "promotion_intensity"]
BAND_DEGREES = 5


def signals_calendar_fill(clean_signals: DataFrame) -> DataFrame:
    """One row per day from the first to the last dated signal; days the
    provider never sent are flagged and carry null signals."""
    dated = clean_signals.where(F.col("date").isNotNull())
    per_day = (dated.groupBy("date")
               .agg(F.max("holiday_flag").alias("holiday_flag"),
                    F.avg("temperature").alias("temperature"),
                    F.avg("promotion_intensity").alias("promotion_intensity"),
                    F.count(F.lit(1)).alias("source_rows")))
    calendar = (dated.agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
                .select(F.explode(F.sequence("_first", "_last")).alias("date")))
    filled = calendar.join(per_day, "date", "left")
    return filled.select("date", "holiday_flag", "temperature", "promotion_intensity",
                         F.coalesce("source_rows", F.lit(0)).cast("bigint").alias("source_rows"),
                         F.col("source_rows").isNull().alias("is_missing"))


def daily_sales(clean_sales: DataFrame) -> DataFrame:
    rows = clean_sales.where(F.col("timestamp").isNotNull())
    return (rows.groupBy(F.to_date("timestamp").alias("sale_date"))
            .agg(F.count(F.lit(1)).alias("transactions"), F.sum("quantity").alias("units"),
                 finite_sum("validated_revenue").alias("revenue")))


def daily_sales_with_signals(clean_sales: DataFrame, clean_signals: DataFrame) -> DataFrame:
    """Daily sales totals with that day's signals (null when not sent)."""
    calendar = signals_calendar_fill(clean_signals).withColumnRenamed("date", "sale_date")
    joined = daily_sales(clean_sales).join(F.broadcast(calendar), "sale_date", "left")
    missing = F.coalesce(F.col("is_missing"), F.lit(True))
    return joined.select("sale_date", "transactions", "units", "revenue",
                         "holiday_flag", "temperature", "promotion_intensity",
                         missing.alias("signal_missing"))


def holiday_uplift(daily: DataFrame) -> DataFrame:
    """Mean daily revenue on holidays against other days."""
    rows = daily.where(F.col("holiday_flag").isNotNull())
    flag = F.col("holiday_flag")
    out = rows.agg(F.count_if(flag == 1).alias("holiday_days"),
                   F.count_if(flag == 0).alias("normal_days"),
                   F.avg(F.when(flag == 1, F.col("revenue"))).alias("avg_holiday_revenue"),
                   F.avg(F.when(flag == 0, F.col("revenue"))).alias("avg_normal_revenue"))
    uplift = F.when(F.col("avg_normal_revenue") != 0,
                    F.col("avg_holiday_revenue") / F.col("avg_normal_revenue") - 1)
    return out.withColumn("uplift", uplift)


def _guarded_corr(x: str) -> Column:
    valid = F.col(x).isNotNull()
    xs, ys = F.when(valid, F.col(x)), F.when(valid, F.col("revenue"))
    ok = (F.count(xs) >= 2) & (F.stddev_pop(xs) > 0) & (F.stddev_pop(ys) > 0)
    return F.when(ok, F.corr(xs, ys))


def promotion_revenue_correlation(daily: DataFrame) -> DataFrame:
    """Pearson correlation of daily revenue with promotion and temperature."""
    return daily.agg(F.count("promotion_intensity").alias("promo_days"),
                     _guarded_corr("promotion_intensity").alias("promo_correlation"),
                     F.count("temperature").alias("temperature_days"),
                     _guarded_corr("temperature").alias("temperature_correlation"))


def temperature_band_sales(clean_sales: DataFrame, clean_signals: DataFrame) -> DataFrame:
    """Average daily units per normalized category in 5-degree bands."""
    temps = (signals_calendar_fill(clean_signals).where(F.col("temperature").isNotNull())
             .select(F.col("date").alias("sale_date"),
                     (F.floor(F.col("temperature") / BAND_DEGREES) * BAND_DEGREES)
                     .cast("double").alias("band_low")))
    rows = (clean_sales.where(F.col("timestamp").isNotNull())
            .withColumn("sale_date", F.to_date("timestamp"))
            .join(F.broadcast(temps), "sale_date"))
    rows = with_normalized(rows, "category")
    per_band = rows.groupBy("band_low", "category").agg(F.sum("quantity").alias("units"))
    band_days = rows.groupBy("band_low").agg(F.countDistinct("sale_date").alias("days"))
    out = per_band.join(band_days, "band_low")
    return out.select("band_low", "category", "days", "units",
                      (F.col("units") / F.col("days")).alias("units_per_day"))


HIGH_PROMOTION = 0.5


def promotion_lift_by_category(clean_sales: DataFrame, clean_signals: DataFrame,
                               threshold: float = HIGH_PROMOTION) -> DataFrame:
    """Revenue per day of each normalized category on high-promotion days
    (promotion intensity at or above ``threshold``) against other days.

    Days are sale dates whose promotion intensity is known in the signal
    calendar; a category's average divides its revenue by the number of such
    days over all categories, so days without that category's sales count
    as zero.
    """
    promo = (signals_calendar_fill(clean_signals).where(F.col("promotion_intensity").isNotNull())
             .select(F.col("date").alias("sale_date"),
                     (F.col("promotion_intensity") >= threshold).alias("high")))
    rows = (clean_sales.where(F.col("timestamp").isNotNull())
            .withColumn("sale_date", F.to_date("timestamp"))
            .join(F.broadcast(promo), "sale_date"))
    days = rows.groupBy("high").agg(F.countDistinct("sale_date").alias("_days"))
    counts = {r["high"]: r["_days"] for r in days.collect()}
    high_days, low_days = counts.get(True, 0), counts.get(False, 0)
    rows = with_normalized(rows, "category")
    revenue = F.when(~F.isnan("validated_revenue"), F.col("validated_revenue"))
    out = (rows.groupBy("category")
           .agg(F.coalesce(F.sum(F.when(F.col("high"), revenue)), F.lit(0.0)).alias("_high"),
                F.coalesce(F.sum(F.when(~F.col("high"), revenue)), F.lit(0.0)).alias("_low")))
    avg_high = F.col("_high") / F.lit(high_days) if high_days else F.lit(None).cast("double")
    avg_low = F.col("_low") / F.lit(low_days) if low_days else F.lit(None).cast("double")
    out = out.select("category", F.lit(high_days).cast("bigint").alias("high_days"),
                     F.lit(low_days).cast("bigint").alias("low_days"),
                     avg_high.alias("avg_high_revenue"), avg_low.alias("avg_low_revenue"))
    lift = F.when(F.col("avg_low_revenue") != 0,
                  F.col("avg_high_revenue") / F.col("avg_low_revenue") - 1)
    return out.withColumn("lift", lift)


def revenue_regression_on_signals(daily: DataFrame, spark: SparkSession) -> DataFrame:
    """Least-squares fit of daily revenue on the three signals.

    The sufficient statistics (X'X and X'y, 4 x 4 and 4 x 1) come from one
    distributed aggregation; only those 20 numbers reach the driver, where
    the normal equations are solved.  Collinear signals raise an error.
    """
    rows = daily.where(F.col("holiday_flag").isNotNull() & F.col("temperature").isNotNull()
                       & F.col("promotion_intensity").isNotNull())
    xs = [F.lit(1.0)] + [F.col(t).cast("double") for t in REGRESSION_TERMS]
    y = F.col("revenue")
    sums = [F.sum(a * b) for i, a in enumerate(xs) for b in xs[i:]] + [F.sum(a * y) for a in xs]
    stats = rows.agg(F.count(F.lit(1)).alias("n"), *sums).first()
    n = int(stats[0])
    k = len(xs)
    gram = np.zeros((k, k))
    pos = 1
    for i in range(k):
        for j in range(i, k):
            gram[i, j] = gram[j, i] = stats[pos] or 0.0
            pos += 1
    moment = np.array([stats[pos + i] or 0.0 for i in range(k)])
    if n < k or np.linalg.matrix_rank(gram) < k:
        raise ValueError("signals are collinear over the fitted days; no unique fit exists")
    coefficients = np.linalg.solve(gram, moment)
    terms = ["intercept"] + REGRESSION_TERMS
    return spark.createDataFrame(
        [(t, float(c), n) for t, c in zip(terms, coefficients)],
        "term string, coefficient double, days bigint")


def signals_calendar_fill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free signal calendar from the landed signal feed."""
    return signals_calendar_fill(silver.silver_signals(spark, data_dir))


def daily_sales_with_signals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales with signals from the landed feeds."""
    return daily_sales_with_signals(silver.silver_sales(spark, data_dir),
                                    silver.silver_signals(spark, data_dir))


def holiday_uplift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holiday revenue uplift from the landed feeds."""
    return holiday_uplift(daily_sales_with_signals_job(spark, data_dir))


def promotion_revenue_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue correlations with promotion and temperature."""
    return promotion_revenue_correlation(daily_sales_with_signals_job(spark, data_dir))


def temperature_band_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per day by temperature band and category."""
    return temperature_band_sales(silver.silver_sales(spark, data_dir),
                                  silver.silver_signals(spark, data_dir))


def revenue_regression_on_signals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue regressed on holiday, temperature and promotion."""
    return revenue_regression_on_signals(daily_sales_with_signals_job(spark, data_dir), spark)


def promotion_lift_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category revenue on high- against low-promotion days."""
    return promotion_lift_by_category(silver.silver_sales(spark, data_dir),
                                      silver.silver_signals(spark, data_dir))
