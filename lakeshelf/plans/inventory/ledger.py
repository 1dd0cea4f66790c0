"""Reported month-end stock against the stock that the recorded changes lead to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshelf.plans.inventory.stock import PAIR, pair_snapshots
from lakeshelf.plans.inventory.stockouts import closing_stock
from lakeshelf.plans.layers import silver
from lakeshelf.sources import feeds


def stock_ledger_reconciliation(inventory: DataFrame, stock_changes: DataFrame) -> DataFrame:
    """Per pair and snapshot date: both figures and their difference.

    A pair stays in the result when only one side knows it, and when both agree.
    Before a pair's first usable change its ledger stock is null.
    """
    dates = inventory.agg(F.collect_set("snapshot_date").alias("dates"))  # one row, one date a month
    closing = closing_stock(stock_changes)
    asked = (closing.select(*PAIR).distinct().join(F.broadcast(dates))
             .select(*PAIR, F.explode("dates").alias("day"), F.lit(True).alias("asked")))
    # A pair has at most two rows per day here, so its window is bounded by the calendar.
    so_far = Window.partitionBy(*PAIR).orderBy("day").rangeBetween(Window.unboundedPreceding, 0)
    ledger = (closing.unionByName(asked, allowMissingColumns=True)
              .withColumn("ledger_stock", F.last("stock", ignorenulls=True).over(so_far))
              .where("asked and ledger_stock is not null")
              .select(*PAIR, F.col("day").alias("snapshot_date"), "ledger_stock"))
    reported = (pair_snapshots(silver.clean_inventory(inventory)).where("snapshot_date is not null")
                .select(*PAIR, "snapshot_date", F.col("stock_level").alias("reported_stock")))
    return (reported.unionByName(ledger, allowMissingColumns=True).groupBy(*PAIR, "snapshot_date")
            .agg(F.max("reported_stock").alias("reported_stock"), F.max("ledger_stock").alias("ledger_stock"))
            .withColumn("difference", F.col("reported_stock").cast("bigint") - F.col("ledger_stock")))


def stock_ledger_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the landed snapshots with the landed stock changes."""
    return stock_ledger_reconciliation(feeds.inventory(spark, data_dir),
                                       feeds.read_table(spark, data_dir, feeds.STOCK_CHANGES))
