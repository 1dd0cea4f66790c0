"""Pairs of items that share a group, such as products of one basket."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Items per slice when the pairs of a large group are shared out among tasks.
PAIR_SLICE = 64


def pairs_within(items: DataFrame, group: list[str], item: str, low: str, high: str,
                 slice_size: int = PAIR_SLICE) -> DataFrame:
    """Each two different items of a group once, as ``low`` < ``high``.

    ``items`` holds each item of a group once.  A group's items are numbered in
    order and cut into slices; each slice meets itself and the later ones, so a
    pair is formed in one order only and the pairs of one large group are
    produced by many tasks.
    """
    place = F.row_number().over(Window.partitionBy(*group).orderBy(item))
    sliced = items.select(*group, item, F.floor((place - 1) / slice_size).alias("_slice"))
    left = sliced.select(*group, F.col(item).alias(low), "_slice")
    right = sliced.select(*group, F.col(item).alias(high),
                          F.explode(F.sequence(F.lit(0).cast("long"), "_slice")).alias("_slice"))
    return left.join(right, [*group, "_slice"]).where(F.col(low) < F.col(high)).drop("_slice")
