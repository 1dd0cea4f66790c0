"""Sales reports over the clean sales table.

Every report takes the clean sales DataFrame (``silver.clean_sales``) and is a
grouped aggregate, so Spark combines rows map-side before the one shuffle on
the report's keys.  Windows only run over already-aggregated rows (a store's
days, a category's products), which keeps each window partition bounded by
the calendar or the catalogue rather than by the number of sales.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshelf.functions.clock import lag_micros
from lakeshelf.functions.measures import finite_sum, non_nan, ratio
from lakeshelf.functions.text import with_normalized
from lakeshelf.plans.layers import silver
from lakeshelf.sources import feeds

REVENUE = "validated_revenue"


def dated(clean: DataFrame) -> DataFrame:
    """Clean sales with a timestamp, plus their ``sale_date``."""
    return (clean.where(F.col("timestamp").isNotNull())
            .withColumn("sale_date", F.to_date("timestamp")))


def first_of_month(column: str = "timestamp") -> Column:
    return F.trunc(F.to_date(F.col(column)), "month")


def daily_store_sales(clean: DataFrame) -> DataFrame:
    """Per store and sale date: transactions, units, revenue, customers."""
    return (dated(clean).groupBy("store_id", "sale_date")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.sum("quantity").alias("units"),
                 finite_sum(REVENUE).alias("revenue"),
                 F.countDistinct("customer_id").alias("customers")))


def daily_region_revenue(clean: DataFrame) -> DataFrame:
    """Per normalized region and sale date: transactions and revenue."""
    rows = with_normalized(dated(clean), "region")
    return (rows.groupBy("region", "sale_date")
            .agg(F.count(F.lit(1)).alias("transactions"), finite_sum(REVENUE).alias("revenue")))


def monthly_category_revenue(clean: DataFrame) -> DataFrame:
    """Per normalized category and month, with the category's revenue share."""
    rows = (with_normalized(dated(clean), "category")
            .withColumn("month", first_of_month()))
    monthly = (rows.groupBy("category", "month")
               .agg(F.count(F.lit(1)).alias("transactions"), F.sum("quantity").alias("units"),
                    finite_sum(REVENUE).alias("revenue")))
    month_total = F.sum("revenue").over(Window.partitionBy("month"))
    return monthly.withColumn("revenue_share", ratio(F.col("revenue"), month_total))


def sales_rollup_region_category(clean: DataFrame) -> DataFrame:
    """Detail, region subtotal and grand total rows in one ROLLUP."""
    rows = with_normalized(clean, "region", "category")
    rolled = (rows.rollup("region", "category")
              .agg(F.grouping_id().alias("_level"), F.count(F.lit(1)).alias("transactions"),
                   finite_sum(REVENUE).alias("revenue")))
    level = (F.when(F.col("_level") == 0, "detail").when(F.col("_level") == 1, "region")
             .otherwise("total"))
    return rolled.select(level.alias("level"), "region", "category", "transactions", "revenue")


def top_products_per_category(clean: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` products by revenue in each normalized category."""
    rows = with_normalized(clean.where(F.col("category").isNotNull()), "category")
    per_product = (rows.groupBy("category", "product_id")
                   .agg(finite_sum(REVENUE).alias("revenue"), F.sum("quantity").alias("units")))
    order = Window.partitionBy("category").orderBy(F.col("revenue").desc(), "product_id")
    return (per_product.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= top)
            .select("category", "rank", "product_id", "revenue", "units"))


def store_revenue_rank(clean: DataFrame) -> DataFrame:
    """Store revenue and its rank among the stores of its usual region."""
    totals = (clean.groupBy("store_id")
              .agg(finite_sum(REVENUE).alias("revenue"), F.count(F.lit(1)).alias("transactions")))
    regions = with_normalized(clean.where(F.col("region").isNotNull()), "region")
    usual = (regions.groupBy("store_id", "region").agg(F.count(F.lit(1)).alias("_rows"))
             .withColumn("_pick", F.row_number().over(
                 Window.partitionBy("store_id").orderBy(F.col("_rows").desc(), "region")))
             .where(F.col("_pick") == 1).select("store_id", "region"))
    ranked = totals.join(usual, "store_id", "left")
    by_region = Window.partitionBy("region").orderBy(F.col("revenue").desc())
    return ranked.select("store_id", "region", "revenue", "transactions",
                         F.rank().over(by_region).alias("region_rank"))


def payment_mix_by_region(clean: DataFrame) -> DataFrame:
    """Transactions, revenue and transaction share per region and payment type."""
    rows = with_normalized(clean, "region", "payment_type")
    mix = (rows.groupBy("region", "payment_type")
           .agg(F.count(F.lit(1)).alias("transactions"), finite_sum(REVENUE).alias("revenue")))
    region_total = F.sum("transactions").over(Window.partitionBy("region"))
    return mix.withColumn("transaction_share", ratio(F.col("transactions"), region_total))


def discount_band() -> Column:
    d = F.col("discount")
    return (F.when(d.isNull(), "unknown").when(d < 0, "negative").when(d == 0, "none")
            .when(d <= 0.1, "up_to_10").when(d <= 0.25, "up_to_25").when(d <= 0.5, "up_to_50")
            .otherwise("over_50"))


def discount_band_analysis(clean: DataFrame) -> DataFrame:
    """Volume and revenue by depth of discount."""
    return (clean.withColumn("band", discount_band()).groupBy("band")
            .agg(F.count(F.lit(1)).alias("transactions"), F.sum("quantity").alias("units"),
                 finite_sum(REVENUE).alias("revenue"),
                 F.avg(non_nan("price")).alias("avg_price")))


def hourly_weekday_profile(clean: DataFrame) -> DataFrame:
    """Transactions and revenue by weekday (1 = Monday) and hour."""
    rows = dated(clean).withColumns({"weekday": (F.weekday("timestamp") + 1).cast("int"),
                                     "hour": F.hour("timestamp").cast("int")})
    return (rows.groupBy("weekday", "hour")
            .agg(F.count(F.lit(1)).alias("transactions"), finite_sum(REVENUE).alias("revenue"),
                 F.countDistinct("sale_date").alias("active_days")))


def store_daily_revenue(clean: DataFrame) -> DataFrame:
    return dated(clean).groupBy("store_id", "sale_date").agg(finite_sum(REVENUE).alias("revenue"))


def store_running_revenue(clean: DataFrame) -> DataFrame:
    """Each store's daily revenue and running total (one row per sale day)."""
    running = (Window.partitionBy("store_id").orderBy("sale_date")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (store_daily_revenue(clean)
            .withColumn("cumulative_revenue", F.sum("revenue").over(running)))


def store_moving_average_7d(clean: DataFrame) -> DataFrame:
    """Daily revenue on every day of the store's range and its trailing
    seven-day mean (days without sales count as 0)."""
    daily = store_daily_revenue(clean)
    calendar = (daily.groupBy("store_id")
                .agg(F.min("sale_date").alias("_first"), F.max("sale_date").alias("_last"))
                .select("store_id", F.explode(F.sequence("_first", "_last")).alias("sale_date")))
    filled = (calendar.join(daily, ["store_id", "sale_date"], "left")
              .withColumn("revenue", F.coalesce("revenue", F.lit(0.0))))
    trailing = Window.partitionBy("store_id").orderBy("sale_date").rowsBetween(-6, 0)
    return filled.withColumn("avg_7d", F.avg("revenue").over(trailing))


def category_week_over_week(clean: DataFrame) -> DataFrame:
    """Weekly revenue per normalized category and growth on the week before."""
    rows = with_normalized(dated(clean), "category").withColumn(
        "week_start", F.date_sub(F.to_date("timestamp"), F.weekday("timestamp")))
    weekly = rows.groupBy("category", "week_start").agg(finite_sum(REVENUE).alias("revenue"))
    previous = weekly.select(F.col("category").alias("_category"),
                             F.date_add("week_start", 7).alias("_week"),
                             F.col("revenue").alias("_prev"))
    first_week = F.min("week_start").over(Window.partitionBy("category"))
    same_slot = (F.col("category").eqNullSafe(F.col("_category"))
                 & (F.col("week_start") == F.col("_week")))
    joined = weekly.join(previous, same_slot, "left")
    prev = F.when(F.col("week_start") == first_week, F.lit(None).cast("double")).otherwise(
        F.coalesce("_prev", F.lit(0.0)))
    out = joined.withColumn("prev_revenue", prev)
    growth = F.when(F.col("prev_revenue") != 0,
                    (F.col("revenue") - F.col("prev_revenue")) / F.col("prev_revenue"))
    return out.select("category", "week_start", "revenue", "prev_revenue",
                      growth.alias("growth"))


def product_price_history(clean: DataFrame) -> DataFrame:
    """Every price of each product with first and last time seen."""
    rows = clean.where(F.col("timestamp").isNotNull() & ~F.isnan("price"))
    prices = (rows.groupBy("product_id", "price")
              .agg(F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
                   F.count(F.lit(1)).alias("transactions")))
    order = Window.partitionBy("product_id").orderBy("first_seen", "price")
    return prices.withColumn("price_order", F.row_number().over(order))


def product_price_percentiles(clean: DataFrame) -> DataFrame:
    """Exact min, median, 90th percentile and max price per product.

    ``percentile`` keeps a count per distinct value, so its buffer grows
    with a product's distinct prices, not with its rows, and merges
    map-side.
    """
    rows = clean.where(~F.isnan("price"))
    return (rows.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("price").alias("min_price"),
                 F.percentile("price", F.lit(0.5)).alias("median_price"),
                 F.percentile("price", F.lit(0.9)).alias("p90_price"),
                 F.max("price").alias("max_price")))


def daily_revenue_anomalies(clean: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Store days more than ``threshold`` population standard deviations
    away from the store's mean daily revenue."""
    daily = store_daily_revenue(clean)
    store = Window.partitionBy("store_id")
    scored = daily.withColumns({"mean_revenue": F.avg("revenue").over(store),
                                "std_revenue": F.stddev_pop("revenue").over(store)})
    scored = scored.where(F.col("std_revenue") > 0).withColumn(
        "z_score", (F.col("revenue") - F.col("mean_revenue")) / F.col("std_revenue"))
    return scored.where(F.abs("z_score") > threshold)


def distinct_customers_by_store_month(clean: DataFrame) -> DataFrame:
    """Exact distinct known customers per store and month."""
    rows = dated(clean).withColumn("month", first_of_month())
    return (rows.groupBy("store_id", "month")
            .agg(F.countDistinct("customer_id").alias("customers"),
                 F.count(F.lit(1)).alias("transactions"),
                 F.count_if(F.col("customer_id").isNull()).alias("anonymous_transactions")))


def normalized_sales_kpis(clean: DataFrame) -> DataFrame:
    """Sales KPIs with region and category spelling variants merged."""
    spelled = (clean.groupBy("region", "category")
               .agg(F.sum(REVENUE).alias("total_revenue"),
                    F.count("transaction_id").alias("transaction_count")))
    # Few groups are left to normalize.
    return (with_normalized(spelled, "region", "category").groupBy("region", "category")
            .agg(F.sum("total_revenue").alias("total_revenue"),
                 F.sum("transaction_count").alias("transaction_count")))


def revenue_consistency_check(clean: DataFrame) -> DataFrame:
    """Clean sales whose reported revenue is not quantity x price net of
    discount, computed in decimals and rounded half away from zero to cents."""
    price = F.when(~F.isnan("price"), F.col("price").cast("decimal(18,6)"))
    discount = F.col("discount").cast("decimal(18,6)")
    expected = F.round(F.col("quantity").cast("decimal(10,0)") * price * (F.lit(1) - discount),
                       2).cast("double")
    rows = clean.select("transaction_id", "revenue", expected.alias("expected_revenue"))
    rows = rows.withColumn("difference", F.col("revenue") - F.col("expected_revenue"))
    return rows.where(F.col("difference").isNull() | (F.abs("difference") > 0.005))


def sales_duplicate_report(sales: DataFrame) -> DataFrame:
    """Each transaction id delivered more than once, over the raw feed.

    Exact repeats are first collapsed into one row with a count (map-side
    combined), so a heavily repeated id costs one row per distinct version.
    """
    versions = (sales.where(F.col("transaction_id").isNotNull())
                .groupBy(*feeds.SALES_COLUMNS).agg(F.count(F.lit(1)).alias("_copies")))
    report = (versions.groupBy("transaction_id")
              .agg(F.sum("_copies").alias("row_count"),
                   F.count(F.lit(1)).alias("distinct_versions"),
                   F.min("received_at").alias("first_received_at"),
                   F.max("received_at").alias("last_received_at")))
    return report.where(F.col("row_count") > 1)


def late_arrival_report(sales: DataFrame, events: DataFrame) -> DataFrame:
    """Arrival lag per feed and event day over every raw row."""
    day_us, week_us = 86_400_000_000, 7 * 86_400_000_000

    def lags(df: DataFrame, feed: str, event_time: str) -> DataFrame:
        return (df.where(F.col(event_time).isNotNull())
                .select(F.lit(feed).alias("feed"), F.to_date(event_time).alias("event_date"),
                        lag_micros("received_at", event_time).alias("_lag")))

    rows = lags(sales, feeds.POS_TRANSACTIONS, "timestamp").unionByName(
        lags(events, feeds.CUSTOMER_EVENTS, "event_timestamp"))
    return (rows.groupBy("feed", "event_date")
            .agg(F.count(F.lit(1)).alias("total_rows"),
                 F.count_if(F.col("_lag") > day_us).alias("late_rows"),
                 F.count_if(F.col("_lag") > week_us).alias("very_late_rows"),
                 F.floor(F.max("_lag") / F.lit(1_000_000)).cast("bigint").alias("max_lag_seconds")))


def _over_clean(report):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return report(silver.silver_sales(spark, data_dir))
    job.__name__ = f"{report.__name__}_job"
    job.__doc__ = f"{report.__doc__.splitlines()[0]} (over the landed sales feed)"
    return job


daily_store_sales_job = _over_clean(daily_store_sales)
daily_region_revenue_job = _over_clean(daily_region_revenue)
monthly_category_revenue_job = _over_clean(monthly_category_revenue)
sales_rollup_region_category_job = _over_clean(sales_rollup_region_category)
top_products_per_category_job = _over_clean(top_products_per_category)
store_revenue_rank_job = _over_clean(store_revenue_rank)
payment_mix_by_region_job = _over_clean(payment_mix_by_region)
discount_band_analysis_job = _over_clean(discount_band_analysis)
hourly_weekday_profile_job = _over_clean(hourly_weekday_profile)
store_running_revenue_job = _over_clean(store_running_revenue)
store_moving_average_7d_job = _over_clean(store_moving_average_7d)
category_week_over_week_job = _over_clean(category_week_over_week)
product_price_history_job = _over_clean(product_price_history)
product_price_percentiles_job = _over_clean(product_price_percentiles)
daily_revenue_anomalies_job = _over_clean(daily_revenue_anomalies)
distinct_customers_by_store_month_job = _over_clean(distinct_customers_by_store_month)
normalized_sales_kpis_job = _over_clean(normalized_sales_kpis)
revenue_consistency_check_job = _over_clean(revenue_consistency_check)


def sales_duplicate_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated transaction ids of the landed sales feed."""
    return sales_duplicate_report(feeds.sales(spark, data_dir))


def late_arrival_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival lag of the landed sales and event feeds."""
    return late_arrival_report(feeds.sales(spark, data_dir), feeds.events(spark, data_dir))
