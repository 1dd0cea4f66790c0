"""Distinct online visitors over any range of dates, from one stored sketch per date.

Sketches of several dates can be merged without counting a visitor twice, so
the events are read once, when a date is summarized.  Summaries are partitioned
by date; adding a date leaves the others as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.functions.measures import date_of
from lakeshelf.plans.layers import silver
from lakeshelf.session import materialize
from lakeshelf.sources.lake import Lake

# 2^16 registers: a standard error of about 0.4%.
REGISTER_BITS = 16
PERIODS = (7, 28, 91, 364)


class DailyVisitors:
    """Visitor summaries stored below a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def summarize(self, clean_events: DataFrame) -> None:
        """Store a summary of each date in ``clean_events``, which must hold all events of its dates."""
        known = clean_events.where("customer_id is not null and event_timestamp is not null")
        (known.groupBy(date_of("event_timestamp").alias("day"))
         .agg(F.hll_sketch_agg("customer_id", REGISTER_BITS).alias("sketch"), F.count(F.lit(1)).alias("events"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day")
         .parquet(self.folder))

    def summaries(self) -> DataFrame:
        """(day, sketch, events) per stored date."""
        return self.spark.read.schema("sketch binary, events bigint, day date").parquet(self.folder)

    def between(self, first: dt.date, last: dt.date) -> tuple[int, int]:
        """Estimated visitors and exact number of events from ``first`` to ``last``."""
        row = self.summaries().where(F.col("day").between(F.lit(first), F.lit(last))).agg(
            F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.sum("events")).first()
        return row[0] or 0, row[1] or 0


def merged(summaries: DataFrame, every: int, times: int) -> DataFrame:
    """Per date: the summaries of that date and of ``times - 1`` earlier ones, ``every`` days apart."""
    last_days = F.sequence(F.lit(0), F.lit(every * (times - 1)), F.lit(every))
    return (summaries.select(F.explode(last_days).alias("later"), "day", "sketch", "events")
            .groupBy(F.date_add("day", F.col("later")).alias("day"))
            .agg(F.hll_union_agg("sketch").alias("sketch"), F.sum("events").alias("events")))


def visitors_any_period(summaries: DataFrame) -> DataFrame:
    """Visitors and events of the week, four weeks, quarter and year up to each date.

    Longer periods are merged from shorter ones, so each date takes part in a
    few merges only.
    """
    week = materialize(merged(summaries, 1, 7))
    quarter = materialize(merged(week, 7, 13))
    periods = dict(zip(PERIODS, (week, merged(week, 7, 4), quarter, merged(quarter, 91, 4))))
    dates = F.broadcast(summaries.select("day"))  # one row per date
    rows = [merged_days.join(dates, "day", "left_semi").select(
        F.col("day").alias("last_day"), F.lit(days).alias("days"),
        F.hll_sketch_estimate("sketch").alias("visitors"), "events") for days, merged_days in periods.items()]
    return rows[0].union(rows[1]).union(rows[2]).union(rows[3])


def visitors_any_period_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the landed events by date and answer the usual periods."""
    daily = DailyVisitors(spark, Lake.fresh(spark, "visitors").table_dir("state", "daily_visitors"))
    daily.summarize(silver.silver_events(spark, data_dir))
    return visitors_any_period(daily.summaries())
