"""Cut a corpus into shards of equal bytes with a k-d tree over its metadata.

A node of the tree covers some documents and owes a number of shards.  It is
split along its widest metadata dimension at the distributed weighted median
(for an odd number of shards, at the quantile that fits), until each leaf is
one shard of the target size.  Documents of one shard are therefore alike in
length, language and source.

Many documents share one value, such as a source with a third of all rows.  So
each dimension is refined by a hash of the document, and a cut can fall inside
a value.  Cuts are found by three rounds of histograms, whose sizes are fixed;
the tree itself is one column expression.

Defined results for unusual rows: a null text has no bytes; nulls in lang,
source or doc_id count as one more value; repeated rows are separate documents
that share a shard; an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshelf.llm.tables import as_bytes, documents, stored, with_running_sum

SHARDS = 24
ROW_OVERHEAD = 8  # bytes that each document takes besides its text
_ROUND_BITS = 16
_PLACE_BITS = 3 * _ROUND_BITS
DIMENSIONS = ("by_length", "by_lang", "by_source")


@dataclass
class Node:
    """A leaf (one shard), or a cut with the nodes below and above it."""

    shards: int
    first: int
    dimension: str | None = None
    cut: int = 0
    low: "Node | None" = None
    high: "Node | None" = None

    def choose(self) -> Column:
        """First shard of the leaf that a row belongs to."""
        if self.dimension is None:
            return F.lit(self.first)
        return F.when(F.col(self.dimension) < self.cut, self.low.choose()) \
            .otherwise(self.high.choose())

    def leaves(self) -> "list[Node]":
        return [self] if self.dimension is None else self.low.leaves() + self.high.leaves()


def with_places(docs: DataFrame) -> DataFrame:
    """Size, checksum and place in each dimension: 24 bits of the value, 24 of a hash."""
    data = as_bytes(F.col("text"))
    half = _PLACE_BITS // 2
    spread = F.shiftrightunsigned(F.col("key"), 64 - half)

    def place(share: Column) -> Column:
        return F.shiftleft((share * (2**half - 1)).cast("long"), half) + spread

    def named(column: str) -> Column:
        return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) / 2**32

    sized = docs.select(
        "doc_id", "lang", "source", (F.octet_length(data) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"), F.xxhash64("doc_id", "text").alias("key"))
    return sized.select("doc_id", "size", "text_crc32", "key",
                        place(F.least(F.log2("size") / 40, F.lit(1.0))).alias("by_length"),
                        place(named("lang")).alias("by_lang"),
                        place(named("source")).alias("by_source"))


def _split_level(rows: DataFrame, root: Node) -> None:
    """Split every leaf that owes more than one shard."""
    open_leaves = {leaf.first: leaf for leaf in root.leaves() if leaf.shards > 1}
    in_leaf = rows.withColumn("leaf", root.choose()).where(F.col("leaf").isin(*open_leaves))
    widths = in_leaf.groupBy("leaf").agg(
        F.sum("size").alias("size"),
        *[(F.max(d) - F.min(d)).alias(d) for d in DIMENSIONS]).collect()
    # One row for each node of the tree's level; there are fewer nodes than shards.
    want, prefix = {}, {}
    for row in widths:
        leaf = open_leaves[row["leaf"]]
        leaf.dimension = max(DIMENSIONS, key=lambda d: row[d])
        want[row["leaf"]] = row["size"] * (leaf.shards // 2) / leaf.shards
        prefix[row["leaf"]] = 0

    def per_leaf(values: dict) -> Column:
        return F.create_map(*[F.lit(x) for kv in values.items() for x in kv])[F.col("leaf")]

    dimension = F.coalesce(*[F.when(F.col("leaf") == first, F.col(open_leaves[first].dimension))
                             for first in want])
    placed = in_leaf.select("leaf", "size", dimension.alias("place"))
    for done in range(_ROUND_BITS, _PLACE_BITS + 1, _ROUND_BITS):
        left = _PLACE_BITS - done
        bins = (placed.where(F.shiftright("place", left + _ROUND_BITS) == per_leaf(prefix))
                .groupBy("leaf", F.shiftright("place", left).alias("bin"))
                .agg(F.sum("size").alias("size")))
        order = Window.partitionBy("leaf").orderBy("bin")
        upto = bins.withColumn("upto", F.sum("size").over(order)) \
            .withColumn("last", F.max("bin").over(Window.partitionBy("leaf")))
        cuts = (upto.where((F.col("upto") >= per_leaf(want)) | (F.col("bin") == F.col("last")))
                .groupBy("leaf").agg(F.min(F.struct("bin", "upto", "size")).alias("x"))
                .select("leaf", "x.*").collect())
        for row in cuts:
            prefix[row["leaf"]] = row["bin"]
            want[row["leaf"]] -= row["upto"] - row["size"]
            last_size = row["size"]
            if left == 0 and want[row["leaf"]] > last_size / 2:
                prefix[row["leaf"]] += 1  # the document at the cut goes where it fits better
    for first in want:
        leaf = open_leaves[first]
        leaf.cut = prefix[first]
        leaf.low = Node(leaf.shards // 2, first)
        leaf.high = Node(leaf.shards - leaf.shards // 2, first + leaf.shards // 2)


def build_tree(rows: DataFrame, shards: int = SHARDS) -> Node:
    """The k-d tree whose leaves are ``shards`` shards of near equal size."""
    root = Node(shards, 0)
    if rows.isEmpty():
        return root
    while any(leaf.shards > 1 for leaf in root.leaves()):
        _split_level(rows, root)
    return root


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) per document; slots count up from 0."""
    rows = stored(with_places(docs), "shard-places")
    tree = build_tree(rows, shards)
    placed = rows.select("doc_id", "size", "text_crc32", "key", F.lit(1).alias("one"),
                         tree.choose().cast("int").alias("shard"))
    return with_running_sum(placed, ["shard"], ["key", "doc_id"], "one", "slot").select(
        "doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot"))


def sharding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document; shards have near equal bytes."""
    return shard_documents(documents(spark, data_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
