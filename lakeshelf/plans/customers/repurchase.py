"""How long customers take to buy from a category again.

Customers who haven't come back yet count too: their wait is still open, and it
tells how many waited at least that long.  Leaving them out would make waits look
shorter than they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshelf.functions.measures import date_of
from lakeshelf.functions.text import with_normalized
from lakeshelf.plans.layers import silver
from lakeshelf.session import materialize


def repurchase_survival(clean_sales: DataFrame) -> DataFrame:
    """Per category and length of wait: who was still waiting, and who bought then."""
    known = clean_sales.where("customer_id is not null and timestamp is not null and category is not null")
    days = materialize(with_normalized(known, "category")
                       .select("customer_id", "category", date_of("timestamp").alias("day")).distinct())
    end = days.agg(F.max("day").alias("end"))  # one row
    # A customer has at most one row per category and day, so windows stay small.
    following = F.lead("day").over(Window.partitionBy("customer_id", "category").orderBy("day"))
    waits = (days.withColumn("next", following).join(F.broadcast(end))
             .groupBy("category", F.date_diff(F.coalesce("next", "end"), "day").alias("days"))
             .agg(F.count(F.lit(1)).alias("waits"), F.count("next").alias("repurchased")))
    # From here on there is at most one row per category and day of the calendar.
    longest_first = Window.partitionBy("category").orderBy(F.desc("days"))
    so_far = Window.partitionBy("category").orderBy("days")
    return (waits.withColumn("at_risk", F.sum("waits").over(longest_first))
            .where(F.col("repurchased") > 0)
            .select("category", "days", "at_risk", "repurchased",
                    F.product(1 - F.col("repurchased") / F.col("at_risk")).over(so_far).alias("waiting_share")))


def repurchase_survival_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Waits between purchases from the landed sales."""
    return repurchase_survival(silver.silver_sales(spark, data_dir))
