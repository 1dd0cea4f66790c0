"""Drop lines that many documents repeat, keeping one copy.

The history of all lines lives in sorted runs, arranged in levels.  A run
holds, per line key, how many documents have the line and the largest doc_id
among them.  Documents arrive in batches.  A batch is merged against the runs
with an anti-join, which removes the keys that a run has already settled, and
what is left becomes a new run.  When a level is full, its runs are compacted
into one run of the next level.

Runs are bucketed and sorted by line key, so neither the anti-join nor a later
batch shuffles the history again; only the new batch moves.

Defined results for unusual rows:

* a null or empty text is one empty line;
* each row counts as one document, also when rows repeat; rows that share the
  largest doc_id all keep the line;
* a null doc_id ranks below every other, and when all holders of a line have
  none, all keep it;
* an empty table gives an empty result, and further columns are ignored or,
  in :func:`without_repeated_lines`, kept as they are.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from lakeshelf.llm.tables import as_bytes, documents, new_folder, stored
from lakeshelf.llm.words import WHITE_SPACE

_STRIPPED = WHITE_SPACE.encode()
MIN_CHARS = 20
MIN_DOCUMENTS = 3
MIN_LEFT_PERCENT = 50
BATCHES = 4
RUNS_PER_LEVEL = 2


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """128-bit hash of the stripped, lower-cased line; None if it is too short."""
    line = line.strip(_STRIPPED).lower()
    if len(line) < min_chars or (len(line) < 4 * min_chars
                                 and len(line.decode("utf-8", "replace")) < min_chars):
        return None
    return xxhash.xxh3_128_digest(line)


def keyed_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """One row (doc_id, line_key) per document and distinct line."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for row, text in enumerate(batch.column(1)):
                distinct = {line_key(x, min_chars) for x in text.as_py().split(b"\n")}
                distinct.discard(None)
                ids += [row] * len(distinct)
                found += sorted(distinct)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(ids, pa.int64())), pa.array(found, pa.binary())],
                names=["doc_id", "line_key"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", as_bytes(F.col("text")).alias("text"))
            .mapInArrow(keys, f"doc_id {kind}, line_key binary"))


class LineRuns:
    """Levelled sorted runs of (line_key, n_docs, last_doc).

    Batches may arrive in any order.  Descending doc_id order is the cheapest:
    then a settled line is never written again.
    """

    def __init__(self, spark: SparkSession, min_documents: int = MIN_DOCUMENTS,
                 runs_per_level: int = RUNS_PER_LEVEL):
        self.spark = spark
        self.min_documents = min_documents
        self.runs_per_level = runs_per_level
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[DataFrame]] = []

    def add(self, lines: DataFrame) -> None:
        """Add one batch of (doc_id, line_key) rows."""
        new = lines.groupBy("line_key").agg(F.count(F.lit(1)).alias("n_docs"),
                                            F.max("doc_id").alias("last_doc"))
        for run in (run for level in self.levels for run in level):
            settled = run.where(F.col("n_docs") >= self.min_documents).select(
                F.col("line_key").alias("settled_key"), F.col("last_doc").alias("settled_doc"))
            # A run that has enough documents and a larger doc_id already
            # decides the line; adding to it would change nothing.
            new = new.join(settled, (F.col("line_key") == F.col("settled_key"))
                           & (F.col("last_doc") <= F.col("settled_doc")), "left_anti")
        self._place(self._sorted_run(new), 0)

    def merged(self) -> DataFrame:
        """All runs as one."""
        runs = [run for level in self.levels for run in level]
        return runs[0] if len(runs) == 1 else self._merge(runs)

    def _place(self, run: DataFrame, level: int) -> None:
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) >= self.runs_per_level:
            runs, self.levels[level] = self.levels[level], []
            self._place(self._sorted_run(self._merge(runs)), level + 1)

    @staticmethod
    def _merge(runs: list[DataFrame]) -> DataFrame:
        """One run from several, by merge joins of equally bucketed runs."""

        def merge_two(left: DataFrame, right: DataFrame) -> DataFrame:
            right = right.select("line_key", F.col("n_docs").alias("more_docs"),
                                 F.col("last_doc").alias("other_doc"))
            n_docs = F.coalesce("n_docs", F.lit(0)) + F.coalesce("more_docs", F.lit(0))
            return left.join(right, "line_key", "full").select(
                "line_key", n_docs.alias("n_docs"),
                F.greatest("last_doc", "other_doc").alias("last_doc"))

        return reduce(merge_two, runs)

    def _sorted_run(self, rows: DataFrame) -> DataFrame:
        name = f"line_run_{uuid.uuid4().hex}"
        (rows.repartition(self.buckets, "line_key").write
         .bucketBy(self.buckets, "line_key").sortBy("line_key")
         .option("path", new_folder(self.spark, "line-run")).saveAsTable(name))
        run = self.spark.table(name)
        self.spark.sql(f"DROP TABLE {name}")  # the catalog entry; an external table's files stay
        return run


def build_runs(lines: DataFrame, min_documents: int = MIN_DOCUMENTS,
               batches: int = BATCHES) -> LineRuns:
    """Feed (doc_id, line_key) rows to new runs in ``batches`` parts, largest doc_ids first."""
    runs = LineRuns(lines.sparkSession, min_documents)
    doc_id = F.col("doc_id")
    cuts = lines.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01)
    upper = None
    for cut in [*sorted(set(cuts), reverse=True), None]:
        part = lines if upper is None else lines.where((doc_id < upper) | doc_id.isNull()) \
            if cut is None else lines.where(doc_id < upper)
        runs.add(part if cut is None else part.where(doc_id >= cut))
        upper = cut
    return runs


def _without(min_chars: int):
    @pandas_udf("text binary, n_dropped long")
    def kept(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
        out = []
        for text, keys in zip(texts, dropped):
            lines = text.split(b"\n")
            gone = set() if keys is None else {bytes(k) for k in keys}
            stay = [x for x in lines if line_key(x, min_chars) not in gone] if gone else lines
            out.append((b"\n".join(stay), len(lines) - len(stay)))
        return pd.DataFrame(out, columns=["text", "n_dropped"])

    return kept


def without_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS,
                           min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(row, kept_text, n_dropped): each whole input row as a struct, its text
    without the lines that at least ``min_documents`` documents hold, and how
    many lines that took away.

    The document with the largest doc_id keeps such a line.
    """
    lines = stored(keyed_lines(docs, min_chars), "lines")
    repeated = build_runs(lines, min_documents).merged() \
        .where(F.col("n_docs") >= min_documents) \
        .select(F.col("line_key").alias("repeated_key"), "last_doc")
    dropped = (lines.join(repeated, F.col("line_key") == F.col("repeated_key"))
               .where(~F.col("doc_id").eqNullSafe(F.col("last_doc")))
               .groupBy(F.col("doc_id").alias("dropping_id"))
               .agg(F.collect_set("line_key").alias("dropped")))
    rows = docs.select(F.struct("*").alias("row"))
    cleaned = rows.join(
        dropped, F.col("row.doc_id").eqNullSafe(F.col("dropping_id")), "left").select(
        "row", _without(min_chars)(as_bytes(F.col("row.text")), F.col("dropped")).alias("kept"))
    return cleaned.select("row", F.col("kept.text").cast("string").alias("kept_text"),
                          F.col("kept.n_dropped").alias("n_dropped"))


def deduplicated_documents(docs: DataFrame, min_left_percent: int = MIN_LEFT_PERCENT) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``; ``n_chars`` follows, where present.

    A document that loses more than half its characters is an edited copy of
    texts that stay elsewhere.  What is left of it are fragments without their
    context, so it is dropped as a whole.  Texts that were empty before stay.
    """
    left = F.length(F.btrim("kept_text", F.lit(WHITE_SPACE)))
    cleaned = without_repeated_lines(docs).where(
        (F.col("n_dropped") == 0)
        | ((left > 0) & (100 * left >= min_left_percent * F.length("row.text"))))
    text = F.when(F.col("n_dropped") > 0, F.col("kept_text")).otherwise(F.col("row.text"))
    changed = {"text": text, "n_chars": F.length(text)}
    return cleaned.select(*[
        changed.get(c, F.col("row")[c]).cast(docs.schema[c].dataType).alias(c)
        for c in docs.columns])


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: lines before, lines dropped, and the SHA-256 of what stays."""
    text = F.coalesce(F.col("row.text"), F.lit(""))
    line_feeds = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))
    docs = documents(spark, data_dir).select("doc_id", "text")
    return without_repeated_lines(docs).select(
        F.col("row.doc_id").alias("doc_id"), (line_feeds + 1).cast("long").alias("n_lines"),
        "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
