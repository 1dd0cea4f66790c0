"""Keep one row per key with a repeatable survivor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ascending_nulls_last(columns: list[str]) -> list[Column]:
    """Sort keys: each column ascending, nulls after values.

    Spark orders NaN above every other double, so NaN sorts after numbers and
    before nulls.
    """
    return [F.col(c).asc_nulls_last() for c in columns]


def keep_first(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per ``keys`` value: the row sorting first by ``order``.

    Null keys form one group.  The filter on ``row_number() = 1`` is planned
    as a partial ``WindowGroupLimit`` before the shuffle, so every map task
    forwards at most one row per key: repeated and hot keys collapse before
    they reach the exchange instead of piling up in one reducer.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_survivor_rank", F.row_number().over(window))
            .where(F.col("_survivor_rank") == 1)
            .drop("_survivor_rank"))


def keep_first_by_other_columns(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key``; the survivor sorts first by every other column in
    table order, ascending with nulls last."""
    others = [c for c in df.columns if c != key]
    return keep_first(df, [key], ascending_nulls_last(others))
