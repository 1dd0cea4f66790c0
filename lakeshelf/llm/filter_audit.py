"""How filters interact: what each removes in every order they could run in.

Five filters judge every document on its own merits, which gives a mask of
failed filters.  What then happens in each of the 120 orders depends on the mask
alone: the first failed filter in an order removes the document.  So each of the
32 masks stands for one big integer with a 64-bit field per (order, step), 600
fields in all, holding 1 where that step removes the document.  Adding these
integers counts all orders at once; a field can't overflow into the next one
below 2^64 documents.  Tasks add up what they see, and the few sums per part are
added again and unpacked.

A repeated text fails its filter everywhere but in its first document.  Instead
of joining documents with their first copies, all are counted as copies, and
then the first document of each text is counted again: once less as a copy and
once more as an original.

Defined results for unusual rows: a null text is an empty one, and all empty
texts are copies of each other; of repeated rows one is the original; a null
doc_id ranks after all others and has no labels; a null ``lang`` is the part of
the empty string; a document labelled more than once is good or toxic if any
label says so; an empty table gives an empty result; very long texts are read
whole; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.llm.tables import as_bytes, documents, stored

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
SEVERAL_COPIES = 1 << FILTERS.index("E")
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 3

_FIELD_BYTES = 8
_N_FIELDS = len(ORDERS) * len(FILTERS)
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_CONTINUATIONS = bytes(range(0x80, 0xC0))
_SYMBOLS = b"#$%&*|"
# Per part and mask, sums are kept of all documents, the good ones and the toxic ones.
_GROUPS = ("removed", "good_lost", "toxic_lost")
# Sums of one part first meet in this many groups, so that no task adds up all of them.
_GROUPS_PER_PART = 32


def text_mask(text: bytes) -> int:
    """Filters that a text fails by itself, as bits in the order of ``FILTERS``."""
    words = text.split()
    chars = len(text.translate(None, _CONTINUATIONS))
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    failed = (len(words) < MIN_WORDS,
              100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
              100 * capitals > MAX_CAPITAL_PERCENT * chars,
              len(text.translate(None, _SYMBOLS)) < len(text))
    return sum(bit << i for i, bit in enumerate(failed))


def removal_counter(mask: int) -> int:
    """The big integer of a mask: 1 in the field of each (order, step) that removes it."""
    total = 0
    for i, order in enumerate(ORDERS):
        for step, name in enumerate(order):
            if mask >> FILTERS.index(name) & 1:
                total += 1 << 8 * _FIELD_BYTES * (i * len(FILTERS) + step)
                break
    return total


def judged(docs: DataFrame) -> DataFrame:
    """(doc_id, part, mask, text_key) per row; ``text_key`` is a 128-bit hash."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [x.as_py() for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(map(text_mask, texts), pa.int32()),
                 pa.array(map(xxhash.xxh3_128_digest, texts), pa.binary())],
                names=["doc_id", "part", "mask", "text_key"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("lang", F.lit("")), as_bytes(F.col("text"))).mapInArrow(
        judge, f"doc_id {kind}, part string, mask int, text_key binary")


class PartSums:
    """What a task knows of one part: three big integers and plain counts."""

    def __init__(self):
        self.removals = [0] * len(_GROUPS)
        self.docs = 0
        self.failing = np.zeros(len(FILTERS), np.int64)
        self.failing_alone = np.zeros(len(FILTERS), np.int64)

    def add(self, other: PartSums) -> None:
        self.removals = [a + b for a, b in zip(self.removals, other.removals)]
        self.docs += other.docs
        self.failing += other.failing
        self.failing_alone += other.failing_alone

    def add_document(self, mask: int, removal: int, good: bool, toxic: bool, times: int) -> None:
        for group, counted in enumerate((True, good, toxic)):
            if counted:
                self.removals[group] += times * removal
        self.docs += times
        bits = mask >> np.arange(len(FILTERS)) & 1
        self.failing += times * bits
        if mask.bit_count() == 1:
            self.failing_alone += times * bits

    def row(self) -> list:
        # A task may have seen more originals than copies, so integers may be negative.
        size = _FIELD_BYTES * (_N_FIELDS + 1)
        return [*(x.to_bytes(size, "little", signed=True) for x in self.removals), self.docs,
                self.failing.tolist(), self.failing_alone.tolist()]

    @classmethod
    def of_row(cls, removals: list[bytes], docs: int, failing: list, alone: list) -> PartSums:
        sums = cls()
        sums.removals = [int.from_bytes(x, "little", signed=True) for x in removals]
        sums.docs, sums.failing, sums.failing_alone = docs, np.array(failing), np.array(alone)
        return sums


_SUMS_SCHEMA = ("part string, removed binary, good_lost binary, toxic_lost binary, docs long, "
                "failing array<long>, failing_alone array<long>")


def _as_batch(sums: dict[str, PartSums]) -> pa.RecordBatch:
    rows = [[part, *x.row()] for part, x in sums.items()]
    kinds = [pa.string(), pa.binary(), pa.binary(), pa.binary(), pa.int64(),
             pa.list_(pa.int64()), pa.list_(pa.int64())]
    return pa.RecordBatch.from_arrays(
        [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
        names=["part", *_GROUPS, "docs", "failing", "failing_alone"])


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums per part of (part, mask, good, toxic, times) rows."""
    removal = [removal_counter(mask) for mask in range(1 << len(FILTERS))]
    sums: dict[str, PartSums] = {}
    for batch in batches:
        for part, mask, good, toxic, times in zip(*(c.to_pylist() for c in batch.columns)):
            if part not in sums:
                sums[part] = PartSums()
            sums[part].add_document(mask, removal[mask], good, toxic, times)
    yield _as_batch(sums)


def _add_sums(table: pa.Table) -> pa.Table:
    """One row of sums from all rows of a group."""
    total = PartSums()
    for _, *removals, docs, failing, alone in zip(*(
            table.column(c).to_pylist()
            for c in ("part", *_GROUPS, "docs", "failing", "failing_alone"))):
        total.add(PartSums.of_row(removals, docs, failing, alone))
    return pa.Table.from_batches([_as_batch({table.column("part")[0].as_py(): total})])


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """600 result rows from the sums of each part."""
    filters = np.array([[FILTERS.index(name) for name in order] for order in ORDERS])
    for batch in batches:
        for part, *removals, docs, failing, alone in zip(*(c.to_pylist() for c in batch.columns)):
            removed, good, toxic = (
                np.frombuffer(x, "<i8")[:_N_FIELDS].reshape(filters.shape) for x in removals)
            shapley = np.bincount(filters.ravel(), removed.ravel(), len(FILTERS)).astype(np.int64)
            columns = {
                "kept": docs - removed.cumsum(axis=1), "removed": removed,
                "redundant": np.array(failing)[filters] - removed,
                "unique_fails": np.array(alone)[filters],
                "good_lost": good, "toxic_lost": toxic, "shapley": shapley[filters]}
            yield pa.RecordBatch.from_arrays(
                [pa.array([part] * _N_FIELDS), pa.array(np.repeat(ORDERS, len(FILTERS))),
                 pa.array(np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(ORDERS))),
                 *(pa.array(x.ravel()) for x in columns.values())],
                names=["part", "filter_order", "step", *columns])


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step in it."""
    marks = labels.where(F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").alias("labelled_id")) \
        .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = stored(
        judged(docs).join(marks, F.col("doc_id") == F.col("labelled_id"), "left").select(
            "doc_id", "part", "mask", "text_key", F.coalesce("good", F.lit(False)).alias("good"),
            F.coalesce("toxic", F.lit(False)).alias("toxic")), "judged-documents")
    first = rows.groupBy("text_key").agg(F.min(F.struct(
        F.col("doc_id").isNull(), "doc_id", "part", "mask", "good", "toxic")).alias("first")) \
        .select("first.part", "first.mask", "first.good", "first.toxic")
    as_copy = F.col("mask").bitwiseOR(F.lit(SEVERAL_COPIES)).alias("mask")
    counted = (rows.select("part", as_copy, "good", "toxic", F.lit(1).alias("times"))
               .union(first.select("part", as_copy, "good", "toxic", F.lit(-1)))
               .union(first.select("part", "mask", "good", "toxic", F.lit(1))))
    sums = counted.mapInArrow(_count_documents, _SUMS_SCHEMA) \
        .withColumn("task", F.spark_partition_id() % _GROUPS_PER_PART)
    return (sums.groupBy("part", "task").applyInArrow(_add_sums, _SUMS_SCHEMA)
            .groupBy("part").applyInArrow(_add_sums, _SUMS_SCHEMA)
            .mapInArrow(_unpack, "part string, filter_order string, step int, kept long, "
                        "removed long, redundant long, unique_fails long, good_lost long, "
                        "toxic_lost long, shapley long"))


def filter_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interactions over all documents, part by language."""
    return filter_interactions(documents(spark, data_dir),
                               spark.read.parquet(f"{data_dir}/labels.parquet"))
