"""How likely each active customer is to stop buying.

A logistic regression learns from a dated snapshot: what was known of each
customer on a day, and who bought nothing in the 60 days after it.  Customers are
then scored on a later day.  Each model is trained on the snapshot 60 days before
the day it scores, so nothing it uses is dated after that day.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.functions.measures import date_of
from lakeshelf.plans.layers import silver
from lakeshelf.session import materialize
from lakeshelf.sources.lake import Lake

ACTIVE_DAYS = 180
CHURN_DAYS = 60
PENALTY = 0.002
MODEL_NAME = "logistic_regression_on_dated_snapshots"
FEATURES = ["log_purchase_days", "log_recent_days", "log_days_since", "late_share", "log_events"]


def activity(clean_sales: DataFrame, clean_events: DataFrame) -> DataFrame:
    """(customer_id, day, bought, events) per customer and day; stored, as each snapshot reads it."""
    sales = clean_sales.where("customer_id is not null and timestamp is not null") \
        .select("customer_id", date_of("timestamp").alias("day"), F.lit(1).alias("bought"), F.lit(0).alias("event"))
    events = clean_events.where("customer_id is not null and event_timestamp is not null") \
        .select("customer_id", date_of("event_timestamp").alias("day"), F.lit(0), F.lit(1))
    return materialize(sales.union(events).groupBy("customer_id", "day")
                       .agg(F.max("bought").alias("bought"), F.sum("event").alias("events")))


def snapshot(days: DataFrame, scored_on: dt.date, end: dt.date) -> DataFrame:
    """What was known on ``scored_on`` of customers active then, and whether they churned.

    ``churned`` is null while the days after ``scored_on`` aren't over.
    """
    age = F.date_diff(F.lit(scored_on), "day")
    known = (age >= 0) & (age < ACTIVE_DAYS)
    bought = F.col("bought") == 1
    later = bought & (age < 0) & (age >= -CHURN_DAYS)
    per_customer = days.groupBy("customer_id").agg(
        F.count_if(known & bought).alias("purchase_days"),
        F.count_if(known & bought & (age < CHURN_DAYS)).alias("recent_days"),
        F.min(F.when(known & bought, age)).alias("days_since"),
        F.coalesce(F.sum(F.when(known & (age < CHURN_DAYS), F.col("events"))), F.lit(0)).alias("n_events"),
        F.count_if(later).alias("bought_later")).where("purchase_days > 0")
    over = scored_on + dt.timedelta(days=CHURN_DAYS) <= end
    return per_customer.select(
        F.lit(scored_on).alias("scored_on"), "customer_id",
        F.log1p("purchase_days").alias("log_purchase_days"), F.log1p("recent_days").alias("log_recent_days"),
        F.log1p("days_since").alias("log_days_since"),
        (F.col("recent_days") / F.col("purchase_days")).alias("late_share"),
        F.log1p("n_events").alias("log_events"),
        (F.col("bought_later") == 0 if over else F.lit(None).cast("boolean")).alias("churned"))


def scored(train: DataFrame, target: DataFrame) -> DataFrame:
    """``target`` with ``churn_probability``, learned from the outcomes in ``train``."""
    train = materialize(train)
    n, churned = train.agg(F.count(F.lit(1)), F.count_if("churned")).first()
    if churned in (0, n):  # too little history to learn from: a cautious share for everyone
        return target.withColumn("churn_probability", F.lit((churned + 1) / (n + 2)))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(labelCol="label", regParam=PENALTY).fit(
        vectors.transform(train.withColumn("label", F.col("churned").cast("double"))))
    return model.transform(vectors.transform(target)).withColumn(
        "churn_probability", vector_to_array("probability")[1])


def customer_churn_scores(clean_sales: DataFrame, clean_events: DataFrame) -> DataFrame:
    """Scores on the last sale date and 60 days before it, where outcomes are known."""
    days = activity(clean_sales, clean_events)
    end = days.where("bought = 1").agg(F.max("day")).first()[0] or dt.date(1970, 1, 1)
    step = dt.timedelta(days=CHURN_DAYS)
    scores = [scored(snapshot(days, day - step, end), snapshot(days, day, end)) for day in (end - step, end)]
    columns = ["scored_on", "customer_id", "churn_probability", "churned"]
    return scores[0].select(columns).union(scores[1].select(columns))


def customer_churn_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores from the landed feeds; the model and its hold-out error are recorded with the run."""
    scores = materialize(customer_churn_scores(silver.silver_sales(spark, data_dir),
                                               silver.silver_events(spark, data_dir)))
    outcome = F.col("churned").cast("double")
    parameters = {"active_days": ACTIVE_DAYS, "churn_days": CHURN_DAYS, "penalty": PENALTY, "features": FEATURES}
    Lake.of(spark, data_dir).write(scores.where("churned is not null").agg(
        F.lit(MODEL_NAME).alias("model"), F.lit(json.dumps(parameters)).alias("parameters"),
        F.avg(F.pow(F.col("churn_probability") - outcome, F.lit(2))).alias("holdout_squared_error"),
        F.var_pop(outcome).alias("base_share_squared_error")), "reports", "churn_model_runs")
    return scores
