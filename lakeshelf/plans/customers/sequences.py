"""Products that many customers buy one after another, on different dates.

Sequences grow by one product at a time.  For every customer who follows a
sequence only the earliest date on which they complete it is kept: whoever can go on
from a later date can also go on from that one.  A longer sequence is only
tried if it is listed without its first product and without its last.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.functions.measures import date_of
from lakeshelf.plans.layers import silver
from lakeshelf.session import materialize

LEAST_CUSTOMERS = 50
LEAST_PERCENT = 3


def purchase_sequences(clean_sales: DataFrame, least_customers: int = LEAST_CUSTOMERS,
                       least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Every sequence of two or more products with enough customers following it.

    A frequent product needs ``least_percent`` of all customers, so their number is
    bounded by what a customer buys on average, and a customer has at most one row per
    frequent product, which lists its dates.
    """
    sales = clean_sales.where("customer_id is not null and timestamp is not null")
    bought = materialize(sales.groupBy("customer_id", "product_id")
                         .agg(F.collect_set(date_of("timestamp")).alias("days")))
    everyone = bought.select("customer_id").distinct().count()
    enough = (F.col("customers") >= least_customers) & (100 * F.col("customers") >= least_percent * everyone)

    def frequent(matches: DataFrame, key: str) -> DataFrame:
        return matches.groupBy(key).agg(F.count(F.lit(1)).alias("customers")).where(enough)

    bought = bought.where("product_id is not null")
    bought = materialize(bought.join(frequent(bought, "product_id"), "product_id", "left_semi"))
    matches = bought.select("customer_id", F.array("product_id").alias("sequence"),
                            F.array_min("days").alias("done"))
    found, length, tried = [], 1, bought.withColumnRenamed("product_id", "next")
    while True:
        if length == 1:
            longer = matches.join(tried, "customer_id")
        else:
            rest = F.slice("sequence", 2, length - 1)
            going_on = found[-1].select(F.slice("sequence", 1, length - 1).alias("rest"),
                                        F.element_at("sequence", -1).alias("next"))
            longer = matches.withColumn("rest", rest).join(going_on, "rest").join(tried, ["customer_id", "next"])
        then = F.array_min(F.filter("days", lambda day: day > F.col("done")))
        longer = materialize(longer.select("customer_id", F.concat("sequence", F.array("next")).alias("sequence"),
                                           then.alias("done")).where("done is not null"))
        found.append(materialize(frequent(longer, "sequence")))
        if found[-1].isEmpty():
            break
        matches = longer.join(found[-1], "sequence", "left_semi")
        length += 1
    return reduce(DataFrame.unionByName, found).withColumn("support", F.col("customers") / F.lit(max(everyone, 1)))


def purchase_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase sequences from the landed sales."""
    return purchase_sequences(silver.silver_sales(spark, data_dir))
