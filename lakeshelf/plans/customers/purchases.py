"""Customer reports over the clean store sales: lifetime, RFM, cohorts."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshelf.functions.measures import finite_sum
from lakeshelf.functions.text import with_normalized
from lakeshelf.operators.ranking import ntile_scores
from lakeshelf.plans.layers import silver
from lakeshelf.session import materialize

REVENUE = "validated_revenue"


def known(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("customer_id").isNotNull())


def known_dated(clean: DataFrame) -> DataFrame:
    return (known(clean).where(F.col("timestamp").isNotNull())
            .withColumn("sale_date", F.to_date("timestamp")))


def customer_lifetime_summary(clean: DataFrame) -> DataFrame:
    """First and last purchase, counts, spend, stores and favourite category."""
    rows = known(clean)
    summary = (rows.groupBy("customer_id")
               .agg(F.min("timestamp").alias("first_purchase"),
                    F.max("timestamp").alias("last_purchase"),
                    F.count(F.lit(1)).alias("transactions"), F.sum("quantity").alias("units"),
                    finite_sum(REVENUE).alias("revenue"),
                    F.countDistinct("store_id").alias("stores")))
    categories = with_normalized(rows.where(F.col("category").isNotNull()), "category")
    spend = categories.groupBy("customer_id", "category").agg(finite_sum(REVENUE).alias("_spend"))
    best = Window.partitionBy("customer_id").orderBy(F.col("_spend").desc(), "category")
    favourite = (spend.withColumn("_pick", F.row_number().over(best))
                 .where(F.col("_pick") == 1)
                 .select("customer_id", F.col("category").alias("favourite_category")))
    return summary.join(favourite, "customer_id", "left")


def customer_rfm(clean: DataFrame, buckets: int = 5) -> DataFrame:
    """Recency, frequency and monetary value with 1-5 quintile scores.

    Scores are exact ``ntile`` buckets computed from global positions (see
    :mod:`lakeshelf.operators.ranking`), so no step gathers all customers in
    one task.
    """
    rows = known_dated(clean)
    per_customer = materialize(
        rows.groupBy("customer_id")
        .agg(F.max("sale_date").alias("_last"), F.count(F.lit(1)).alias("frequency"),
             finite_sum(REVENUE).alias("monetary")))
    as_of = per_customer.agg(F.max("_last")).first()[0]
    rfm = (per_customer.withColumn("recency_days", F.datediff(F.lit(as_of), "_last").cast("int"))
           .drop("_last"))
    total = rfm.count()
    scores = {
        "r_score": [F.col("recency_days").desc(), F.col("customer_id").asc()],
        "f_score": [F.col("frequency").asc(), F.col("customer_id").asc()],
        "m_score": [F.col("monetary").asc(), F.col("customer_id").asc()],
    }
    for name, order in scores.items():
        scored = ntile_scores(rfm.select("customer_id", "recency_days", "frequency", "monetary"),
                              order, name, buckets, total)
        rfm = rfm.join(scored.select("customer_id", name), "customer_id")
    return rfm.select("customer_id", "recency_days", "frequency", "monetary",
                      "r_score", "f_score", "m_score")


def customer_monthly_cohort_retention(clean: DataFrame) -> DataFrame:
    """Share of each first-purchase month's customers buying again in each
    later month (month 0 included), up to the last month with sales."""
    rows = known_dated(clean).withColumn("month", F.trunc("sale_date", "month"))
    active = materialize(rows.select("customer_id", "month").distinct())
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    last_month = active.agg(F.max("month")).first()[0]
    activity = (active.join(cohorts, "customer_id")
                .withColumn("months_since", F.months_between("month", "cohort_month")
                            .cast("int"))
                .groupBy("cohort_month", "months_since")
                .agg(F.count(F.lit(1)).alias("active_customers")))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = sizes.withColumn("months_since", F.explode(F.sequence(
        F.lit(0), F.months_between(F.lit(last_month), "cohort_month").cast("int"))))
    out = (grid.join(activity, ["cohort_month", "months_since"], "left")
           .withColumn("active_customers", F.coalesce("active_customers", F.lit(0)).cast("bigint")))
    return out.select("cohort_month", "months_since", "cohort_size", "active_customers",
                      (F.col("active_customers") / F.col("cohort_size")).alias("retention"))


def new_vs_returning_customers_monthly(clean: DataFrame) -> DataFrame:
    """Per month: new and returning buying customers, anonymous sales, all sales."""
    rows = (clean.where(F.col("timestamp").isNotNull())
            .withColumn("month", F.trunc(F.to_date("timestamp"), "month")))
    totals = (rows.groupBy("month")
              .agg(F.count(F.lit(1)).alias("transactions"),
                   F.count_if(F.col("customer_id").isNull()).alias("anonymous_transactions")))
    buying = rows.where(F.col("customer_id").isNotNull()).select("customer_id", "month").distinct()
    first = buying.groupBy("customer_id").agg(F.min("month").alias("_first"))
    kinds = (buying.join(first, "customer_id").groupBy("month")
             .agg(F.count_if(F.col("month") == F.col("_first")).alias("new_customers"),
                  F.count_if(F.col("month") > F.col("_first")).alias("returning_customers")))
    out = totals.join(kinds, "month", "left").fillna(0, ["new_customers", "returning_customers"])
    return out.select("month", "new_customers", "returning_customers", "anonymous_transactions",
                      "transactions")


def repeat_purchase_interval(clean: DataFrame) -> DataFrame:
    """Days between consecutive purchase days of each repeat customer.

    Per known customer with purchases on at least two distinct days: the
    number of purchase days and the median and mean gap in days between
    consecutive ones.  The window runs over one customer's distinct purchase
    days, bounded by the calendar.
    """
    days = known_dated(clean).select("customer_id", "sale_date").distinct()
    order = Window.partitionBy("customer_id").orderBy("sale_date")
    gaps = (days.withColumn("_gap", F.datediff("sale_date", F.lag("sale_date").over(order)))
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("purchase_days"),
                 F.percentile("_gap", F.lit(0.5)).alias("median_gap_days"),
                 F.avg("_gap").alias("mean_gap_days")))
    return gaps.where(F.col("purchase_days") >= 2)


def _over_clean(report):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return report(silver.silver_sales(spark, data_dir))
    job.__name__ = f"{report.__name__}_job"
    job.__doc__ = f"{report.__doc__.splitlines()[0]} (over the landed sales feed)"
    return job


customer_lifetime_summary_job = _over_clean(customer_lifetime_summary)
customer_rfm_job = _over_clean(customer_rfm)
customer_monthly_cohort_retention_job = _over_clean(customer_monthly_cohort_retention)
new_vs_returning_customers_monthly_job = _over_clean(new_vs_returning_customers_monthly)
repeat_purchase_interval_job = _over_clean(repeat_purchase_interval)
