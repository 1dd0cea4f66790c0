"""Near-duplicate documents by min-max hashing.

A document is its set of distinct word shingles.  Each permutation of the
shingle hashes gives two signature values, its minimum and its maximum, so half
as many permutations are evaluated as in plain MinHash.  Bands of signature
values are hashed to buckets; documents that share a bucket are candidates.
Every link is confirmed on the full shingle sets.

Large groups stay cheap.  Documents with equal sets are one vertex from the
start.  Within a bucket, every member is first compared with one lead only.
After the components of these links are known, only pairs in different
components are left.  Two texts can only be similar without being like their
lead if they differ from it in the same way (:func:`open_pairs`), and such pairs
are compared as well.  So a bucket of copies costs about as many comparisons as it
has members, and no similar pair that shares a bucket is missed.

With the default bands, a pair at the threshold of 0.85 is missed with a
probability of about 3 in a million, and more similar pairs less often.  A lower
threshold needs more bands: at 0.8, 80 bands miss less than 1 pair in a million.

Defined results for unusual rows: texts without words (null, empty) are linked
with nothing; repeated rows are one vertex; a null doc_id ranks after all
others; an empty table gives an empty result; further columns are ignored or,
in :func:`one_per_group`, kept as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshelf.llm.graphs import components
from lakeshelf.llm.tables import as_bytes, documents, stored
from lakeshelf.llm.words import WordHashes, mixed, shingles
from lakeshelf.operators.dedup import keep_first

SHINGLE_WORDS = 3
MIN_PERCENT = 85
BANDS = 40
ROWS_PER_BAND = 8
_COLUMNS_AT_ONCE = 4096


class MinMaxHasher:
    """Signature bands of shingle sets; the permutations are x -> a * x + b."""

    def __init__(self, bands: int = BANDS, rows: int = ROWS_PER_BAND):
        self.bands, self.rows = bands, rows
        numbers = np.random.default_rng(11)
        permutations = bands * rows // 2
        self.factors = numbers.integers(0, 2**31, (permutations, 1)).astype(np.uint32) * 2 + 1
        self.shifts = numbers.integers(0, 2**32, (permutations, 1)).astype(np.uint32)
        self.weights = numbers.integers(0, 2**63, rows).astype(np.uint64) * 2 + 1

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Minimum and maximum under each permutation, side by side."""
        low = np.full(len(self.factors), 2**32 - 1, np.uint32)
        high = np.zeros(len(self.factors), np.uint32)
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        for start in range(0, len(short), _COLUMNS_AT_ONCE):
            values = self.factors * short[start: start + _COLUMNS_AT_ONCE] + self.shifts
            np.minimum(low, values.min(axis=1), out=low)
            np.maximum(high, values.max(axis=1), out=high)
        return np.stack([low, high], axis=1).ravel()

    def buckets(self, hashes: np.ndarray) -> np.ndarray:
        values = self.signature(hashes).astype(np.uint64).reshape(self.bands, self.rows)
        band = np.arange(self.bands, dtype=np.uint64)
        return mixed((mixed(values) * self.weights).sum(axis=1, dtype=np.uint64) + band)


def row_key() -> Column:
    """Tells rows apart by doc_id and text: two hashes, 128 bits together."""
    return F.struct(F.xxhash64("doc_id", "text").alias("high"), F.xxhash64("text", "doc_id").alias("low"))


def sketches(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, bands: int = BANDS,
             rows_per_band: int = ROWS_PER_BAND) -> DataFrame:
    """(doc_id, row_key, n_shingles, shape, buckets) per row.

    ``shape`` identifies the shingle set.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, hasher = WordHashes(), MinMaxHasher(bands, rows_per_band)
        for batch in batches:
            sizes, shapes, buckets = [], [], []
            for text in batch.column(2):
                found = shingles(words.of(text.as_py().lower().split()), shingle_words)
                sizes.append(len(found))
                shapes.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                if len(found):
                    buckets.append(hasher.buckets(found).view(np.int64))
            counts = np.where(np.array(sizes, np.int64) > 0, bands, 0)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(shapes, pa.binary()),
                pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()),
                    pa.array(np.concatenate(buckets or [np.empty(0, np.int64)]), pa.int64()))],
                names=["doc_id", "row_key", "n_shingles", "shape", "buckets"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", row_key(), as_bytes(F.col("text"))).mapInArrow(
        sketch, f"doc_id {kind}, row_key struct<high: bigint, low: bigint>, n_shingles bigint, shape binary, buckets array<bigint>")


def shingle_sets(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(shape, shingles) of each row that has words."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for batch in batches:
            found = [shingles(words.of(x.as_py().lower().split()), shingle_words)
                     for x in batch.column(0)]
            found = [x for x in found if len(x)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([xxhash.xxh3_128_digest(x.tobytes()) for x in found], pa.binary()),
                 pa.array([x.view(np.int64) for x in found], pa.list_(pa.int64()))],
                names=["shape", "shingles"])

    return docs.select(as_bytes(F.col("text")).alias("text")).mapInArrow(
        sets, "shape binary, shingles array<bigint>")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (a, b) pairs of shapes whose shingle sets are similar enough."""
    left = sets.select(F.col("shape").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("shape").alias("b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    either = F.size("of_a") + F.size("of_b") - both
    return pairs.join(left, "a").join(right, "b").where(100 * both >= percent * either) \
        .select("a", "b")


def links(docs: DataFrame, shapes: DataFrame, shingle_words: int = SHINGLE_WORDS,
          percent: int = MIN_PERCENT) -> DataFrame:
    """(a, b) links that connect all shapes which similar pairs connect.

    ``shapes`` has one row (shape, doc_id, n_shingles, buckets) per distinct set.
    """
    members = shapes.select("shape", "n_shingles", F.explode("buckets").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).where(F.col("n") > 1)
    shared = stored(members.join(sizes, "bucket"), "shared-buckets")
    # The member that meets most others leads: the text that others were copied from.
    meets = shared.groupBy("shape").agg(F.sum("n").alias("meets"))
    leads = shared.join(meets, "shape").groupBy("bucket").agg(
        F.max(F.struct("meets", "shape"))["shape"].alias("lead"))
    shared = stored(shared.drop("n").join(leads, "bucket"), "led-buckets")
    to_lead = shared.where(F.col("shape") != F.col("lead")) \
        .select(F.col("shape").alias("a"), F.col("lead").alias("b")).distinct()

    wanted = shared.select("shape").distinct().join(shapes, "shape") \
        .select(F.col("doc_id").alias("wanted_id")).distinct()
    sets = stored(shingle_sets(docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted_id")),
                                         "left_semi"), shingle_words)
                  .dropDuplicates(["shape"]), "shingle-sets")
    met = stored(against_leads(to_lead, sets, percent), "against-leads")
    first = met.where("linked").select("a", F.col("lead").alias("b"))
    return first.unionByName(confirmed(open_pairs(met, components(first), percent), sets, percent))


def against_leads(to_lead: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare each member ``a`` with its lead ``b``.

    ``differences`` are the shingles that only one of the two has.
    """
    member = sets.select(F.col("shape").alias("a"), F.col("shingles").alias("of_a"))
    lead = sets.select(F.col("shape").alias("b"), F.col("shingles").alias("of_b"))
    differences = F.concat(F.array_except("of_a", "of_b"), F.array_except("of_b", "of_a"))
    both = F.size("of_a") + F.size("of_b")
    return (to_lead.join(member, "a").join(lead, "b")
            .withColumn("differences", differences)
            .select("a", F.col("b").alias("lead"), F.size("of_a").alias("size"), "differences",
                    ((100 + percent) * F.size("differences") <= (100 - percent) * both)
                    .alias("linked")))


def open_pairs(met: DataFrame, component: DataFrame, percent: int) -> DataFrame:
    """(a, b) pairs under one lead that may be similar and are not connected yet.

    Two sets are similar if they differ in few shingles for their sizes.  At
    least one of the two is outside the lead's component, so it differs from the
    lead in more than that.  Then the other one must share many of these
    differences: so many that the two have one in common among the rarest of
    each.  Differences that no other member has are counted, not looked up.  So
    copies with edits of their own never meet, nor do those that merely share a
    passage which the lead lacks.
    """
    of_lead = component.select(F.col("vertex").alias("lead"), F.col("component").alias("lead_in"))
    members = (met.join(component.withColumnRenamed("vertex", "a"), "a", "left")
               .join(of_lead, "lead", "left")
               .withColumn("component", F.coalesce("component", "a"))
               .withColumn("outside", F.col("component") != F.coalesce("lead_in", "lead"))
               .withColumn("n_differences", F.size("differences")).drop("linked", "lead_in"))
    members = stored(members, "members")
    still_open = members.where("outside").select("lead").distinct()
    each = (members.join(still_open, "lead", "left_semi")
            .withColumn("key", F.explode("differences")).drop("differences"))
    shared = each.groupBy("lead", "key").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    # Rarest first; those of one holder come before all that are shared.
    of_member = Window.partitionBy("lead", "a")
    ranked = (each.join(shared, ["lead", "key"])
              .withColumn("rank", F.row_number().over(of_member.orderBy("holders", "key"))
                          + F.col("n_differences") - F.count(F.lit(1)).over(of_member))
              # A similar text can differ from this one in so many shingles.
              .withColumn("most", F.floor((100 - percent) * F.col("size") / percent)))
    ranked = stored(ranked.where(F.col("rank") <= F.col("most") + 1), "ranked-differences")
    # Of two similar sets, the one with fewer differences shares all but half of "most".
    fewer = ranked.where(F.col("rank") <= F.floor(F.col("most") / 2) + 1)
    more = ranked.select("lead", "key", *(F.col(c).alias(f"{c}_b") for c in (
        "a", "size", "component", "outside", "n_differences", "rank")))
    left_to_share = F.least(F.col("n_differences") - F.col("rank"),
                            F.col("n_differences_b") - F.col("rank_b")) + 1
    differing = F.col("n_differences") + F.col("n_differences_b") - 2 * left_to_share
    return (fewer.join(more, ["lead", "key"])
            .where((F.col("component") != F.col("component_b"))
                   & (F.col("outside") | F.col("outside_b"))
                   & (F.struct("n_differences", "a") < F.struct("n_differences_b", "a_b"))
                   & ((100 + percent) * differing
                      <= (100 - percent) * (F.col("size") + F.col("size_b"))))
            .select("a", F.col("a_b").alias("b")).distinct())


def duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                     percent: int = MIN_PERCENT, bands: int = BANDS) -> DataFrame:
    """(doc_id, row_key, n_shingles, group, component_id) per row of ``docs``.

    ``component_id`` is the smallest doc_id that links reach.  ``group`` is the
    same for all rows of a component and null for texts without words.
    """
    sketched = stored(sketches(docs, shingle_words, bands), "sketches")
    shapes = stored(keep_first(sketched.where(F.col("shape").isNotNull()), ["shape"],
                               [F.col("doc_id").asc_nulls_last()]), "shapes")
    component = components(links(docs, shapes, shingle_words, percent))
    grouped = shapes.select("shape", "doc_id").join(
        component.withColumnRenamed("vertex", "shape"), "shape", "left") \
        .withColumn("group", F.coalesce("component", "shape"))
    smallest = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    of_shape = grouped.join(smallest, "group").select("shape", "group", "component_id")
    return sketched.join(of_shape, "shape", "left").select(
        "doc_id", "row_key", "n_shingles", "group",
        F.when(F.col("shape").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
        .alias("component_id"))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document; the one with the smallest doc_id is kept."""
    return duplicate_groups(documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id", "n_shingles", "component_id",
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                  percent: int = MIN_PERCENT, bands: int = BANDS) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, that with the smallest doc_id.

    Texts without words are in no group and stay; rows with equal doc_id and
    text are one document.
    """
    groups = duplicate_groups(docs, shingle_words, percent, bands)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"]
    kept = groups.where(F.col("group").isNotNull()).groupBy("group").agg(first.alias("kept_key")) \
        .select("kept_key").union(groups.where(F.col("group").isNull()).select("row_key"))
    rows = docs.select(F.struct("*").alias("row"), row_key().alias("row_key")) \
        .join(kept, F.col("row_key") == F.col("kept_key"), "left_semi")
    return keep_first(rows, ["row_key"], [F.col("row_key.high")]).select("row.*")
