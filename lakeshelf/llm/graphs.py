"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshelf.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """(vertex, component) for each vertex of the (a, b) edges.

    ``component`` is the smallest vertex of the component.  Each step links
    every vertex to the smallest vertex it sees (first from its larger
    neighbours' side, then among its smaller neighbours), which turns the graph
    into stars within a few steps.  A vertex with very many neighbours is
    aggregated before the shuffle, never collected.
    """
    edges = stored(edges.select("a", "b").where(F.col("a") != F.col("b")), "edges")
    while True:
        both = edges.union(edges.select("b", "a"))
        # Large star: neighbours above a vertex move to the smallest vertex it sees.
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.where(F.col("b") > F.col("a")).join(low, "a") \
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # Small star: a vertex and its smaller neighbours move to the smallest of them.
        large = stored(large, "large-star")
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")) \
            .where(F.col("a") != F.col("b")) \
            .union(least.select("a", F.col("low").alias("b"))).distinct()
        small = stored(small, "small-star")
        if small.exceptAll(edges).isEmpty() and edges.exceptAll(small).isEmpty():
            break
        edges = small
    roots = small.select(F.col("b").alias("vertex")).distinct()
    return small.select(F.col("a").alias("vertex"), F.col("b").alias("component")) \
        .union(roots.select("vertex", F.col("vertex").alias("component")))
