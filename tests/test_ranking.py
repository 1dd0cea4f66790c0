"""Distributed positions and ntile buckets agree with a sorted list."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeshelf.operators.ranking import global_position, ntile_scores


def python_ntile(n_rows, buckets):
    base, extra = divmod(n_rows, buckets)
    out = []
    for bucket in range(1, buckets + 1):
        out += [bucket] * (base + (1 if bucket <= extra else 0))
    return out


@pytest.mark.parametrize("rows,partitions", [(1, 3), (7, 4), (1003, 5), (5000, 16)])
def test_ntile_matches_sql_semantics(spark, rows, partitions):
    # Made-up values with many ties; the id breaks them.
    data = [(i, (i * 37) % 11) for i in range(rows)]
    df = spark.createDataFrame(data, "id bigint, v bigint")
    order = [F.col("v").desc(), F.col("id").asc()]
    got = {r.id: r.score for r in ntile_scores(df, order, "score", 5).collect()}
    ranked = [i for i, _ in sorted(data, key=lambda r: (-r[1], r[0]))]
    want = dict(zip(ranked, python_ntile(rows, 5)))
    assert got == want
    positions = {r.id: r.p for r in global_position(df, order, "p", partitions).collect()}
    assert positions == {i: k for k, i in enumerate(ranked)}


def test_positions_stay_distinct_beside_other_columns(spark):
    df = spark.range(400_000, numPartitions=7).select(
        "id", (F.col("id") * 7919 % 400_009).alias("v"), F.lit("kept").alias("extra"))
    placed = global_position(df, [F.col("v"), F.col("id")], "p", 16).select("id", "p")
    assert placed.select("p").distinct().count() == 400_000
