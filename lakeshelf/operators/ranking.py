"""Exact global positions and equal-size buckets without a single-task window.

``Window.orderBy(...)`` with no partition moves every row into one task.
Here the rows are range-partitioned on the sort key, sorted inside each
partition and numbered locally; a table with one row per partition (its
size is the partition count, a proven bound) supplies each partition's
offset.  The sort key must be unique, so ties are broken explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshelf.session import materialize


def global_position(df: DataFrame, order: list[Column], name: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """Add the 0-based position of each row in ``order`` (a total order)."""
    parts = partitions or max(df.sparkSession.sparkContext.defaultParallelism, 1)
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    numbered = ranged.withColumns({"_part": F.spark_partition_id(),
                                   "_mono": F.monotonically_increasing_id()})
    numbered = numbered.withColumn("_local", F.col("_mono") - F.shiftleft(
        F.col("_part").cast("long"), 33))
    # Written once: a second range partitioning could cut the rows elsewhere.
    numbered = materialize(numbered)
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    placed = numbered.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
    return (placed.withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_part", "_mono", "_local", "_offset"))


def running_total(df: DataFrame, order: list[Column], value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over all rows up to this one in ``order`` (a
    total order).  Decimals give the same sums however the rows are cut."""
    parts = max(df.sparkSession.sparkContext.defaultParallelism, 1)
    ranged = materialize(df.repartitionByRange(parts, *order)
                         .withColumn("_part", F.spark_partition_id()))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_part").agg(F.sum(value).alias("_sum")).select(
        "_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    local = F.sum(value).over(Window.partitionBy("_part").orderBy(*order)
                              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (ranged.withColumn("_local", local).join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_part", "_local", "_offset"))


def ntile_of(position: Column, total: Column, buckets: int) -> Column:
    """Bucket 1..``buckets`` of a 0-based position among ``total`` rows;
    sizes differ by at most one, larger buckets first (SQL ``ntile``)."""
    base = F.floor(total / buckets)
    extra = total - base * buckets
    cut = extra * (base + 1)
    return (F.when(position < cut, F.floor(position / (base + 1)) + 1)
            .otherwise(extra + F.floor((position - cut) / F.greatest(base, F.lit(1))) + 1)
            .cast("int"))


def ntile_scores(df: DataFrame, order: list[Column], name: str, buckets: int = 5,
                 total: int | None = None) -> DataFrame:
    """Add an ``ntile(buckets)`` score over ``order`` computed at scale;
    ``total`` is the row count of ``df`` when already known."""
    total = df.count() if total is None else total
    positioned = global_position(df, order, "_position")
    return (positioned.withColumn(name, ntile_of(F.col("_position"), F.lit(total), buckets))
            .drop("_position"))
