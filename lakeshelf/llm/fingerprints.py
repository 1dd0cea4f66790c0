"""I-Match fingerprints from terms of medium rarity.

Terms that are neither common nor very rare identify a text; the lexicon holds
those whose share of documents lies within a band.  A fingerprint has one part
per randomised subset of the lexicon: the hash of the text's sorted distinct
terms in that subset.  An edit changes the parts whose subsets it touches, so
the share of equal parts tells how much two texts have in common.  Subsets come
in several densities, to serve both short and long texts.

The lexicon is bounded: a document has D distinct terms on average, so at most
D / MIN_SHARE terms can reach the lower end of the band.

Defined results for unusual rows: texts without words (null, empty) share one
empty fingerprint; a text without lexicon terms is fingerprinted by all its
terms; documents without doc_id come last in order, repeated ids are ordered by
text; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.llm.tables import as_bytes, documents
from lakeshelf.llm.words import WordHashes, mixed

MIN_SHARE = 0.0005
MAX_SHARE = 0.1
# Each density deals the lexicon out to so many random subsets and uses the first 32.
DENSITIES = (32, 128, 512)
SUBSETS_PER_DENSITY = 32
_LAST_ID = 2**63 - 1


def _terms(text: bytes, words: WordHashes) -> np.ndarray:
    return np.unique(words.of(text.lower().split()))


def lexicon(docs: DataFrame, min_share: float = MIN_SHARE,
            max_share: float = MAX_SHARE) -> np.ndarray:
    """Sorted hashes of the terms within the band of document shares."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for batch in batches:
            found = [_terms(x.as_py(), words) for x in batch.column(0)]
            terms, n = np.unique(np.concatenate(found), return_counts=True)
            # Term 0 stands for the documents themselves.
            yield pa.RecordBatch.from_arrays(
                [pa.array([0, *terms.view(np.int64)], pa.int64()),
                 pa.array([len(batch), *n], pa.int64())], names=["term", "n"])

    counts = docs.select(as_bytes(F.col("text"))).mapInArrow(count, "term bigint, n bigint") \
        .groupBy("term").agg(F.sum("n").alias("n"))
    total = docs.count()
    band = counts.where((F.col("term") != 0) & (F.col("n") >= max(2, min_share * total))
                        & (F.col("n") <= max(2, max_share * total)))
    return np.sort(band.select("term").toPandas()["term"].to_numpy(np.int64).view(np.uint64))


class Fingerprinter:
    """Fingerprints as arrays of 16-bit parts; 0 marks a subset without terms."""

    def __init__(self, lexicon_terms: np.ndarray):
        self.lexicon = lexicon_terms
        self.words = WordHashes()
        self.salts = np.random.default_rng(17).integers(0, 2**63, len(DENSITIES)).astype(np.uint64)

    def of(self, text: bytes) -> np.ndarray:
        terms = _terms(text, self.words)
        if len(self.lexicon) and len(terms):
            at = np.minimum(np.searchsorted(self.lexicon, terms), len(self.lexicon) - 1)
            known = terms[self.lexicon[at] == terms]
            terms = known if len(known) else terms
        parts = [np.array([xxhash.xxh3_64_intdigest(terms.tobytes()) % 65535 + 1], np.uint16)
                 if len(terms) else np.zeros(1, np.uint16)]
        for subsets, salt in zip(DENSITIES, self.salts):
            hashes = mixed(terms ^ salt)
            subset = (hashes % np.uint64(subsets)).astype(np.int64)
            used = subset < SUBSETS_PER_DENSITY
            # Distinct terms in any order have the same sum of hashes.
            sums = np.zeros(SUBSETS_PER_DENSITY, np.uint64)
            np.add.at(sums, subset[used], mixed(hashes[used]))
            filled = np.bincount(subset[used], minlength=SUBSETS_PER_DENSITY) > 0
            parts.append(np.where(filled, sums % np.uint64(65535) + np.uint64(1), np.uint64(0))
                         .astype(np.uint16))
        return np.concatenate(parts)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal parts among those that either fingerprint has.

    Of the densities it takes the lowest that has terms in half of its subsets:
    there, one part stands for one or two terms.  Texts too short for that are
    compared by all parts.
    """
    if np.array_equal(a, b):
        return 1.0
    either, equal = (a != 0) | (b != 0), (a == b) & (a != 0)
    for end in range(len(a), 1, -SUBSETS_PER_DENSITY):
        level = slice(end - SUBSETS_PER_DENSITY, end)
        if 2 * np.count_nonzero(either[level]) >= SUBSETS_PER_DENSITY:
            return np.count_nonzero(equal[level]) / np.count_nonzero(either[level])
    return np.count_nonzero(equal) / np.count_nonzero(either)


def with_next(docs: DataFrame) -> DataFrame:
    """Rows (stretch, copied, doc_id, text), each followed by its next document.

    The table is cut into stretches of doc_ids.  Each stretch is sorted in one
    partition and ends with a copy of the first document after it, so that no
    document has to look into another partition.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stretches = 8 * partitions  # several for each partition even out their sizes
    bounds = np.array(sorted(set(docs.approxQuantile(
        "doc_id", [i / stretches for i in range(1, stretches)], 0.2 / stretches))), np.int64)

    @F.pandas_udf("int")
    def stretch_of(ids):
        import pandas as pd

        return pd.Series(np.searchsorted(bounds, ids.to_numpy(np.int64), side="right"))

    stretch = stretch_of(F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST_ID)))
    rows = docs.select(stretch.alias("stretch"), F.lit(False).alias("copied"), "doc_id",
                       as_bytes(F.col("text")).alias("text"))
    firsts = sorted((r["stretch"], r["first"]) for r in
                    docs.select(stretch.alias("stretch"), "doc_id").groupBy("stretch")
                    .agg(F.min("doc_id").alias("first")).collect())
    follows = [(at, firsts[(i + 1) % len(firsts)][1]) for i, (at, _) in enumerate(firsts)]
    ends = spark.createDataFrame(follows, "after int, first_id long")
    copies = docs.join(F.broadcast(ends), F.col("doc_id").eqNullSafe(F.col("first_id"))).select(
        F.col("after").alias("stretch"), F.lit(True).alias("copied"), "doc_id",
        as_bytes(F.col("text")).alias("text"))
    return rows.union(copies).repartition(partitions, "stretch").sortWithinPartitions(
        "stretch", "copied", F.col("doc_id").asc_nulls_last(), "text")


def fingerprints(docs: DataFrame) -> DataFrame:
    """Per document: its fingerprint, that of its edited text, and both likenesses.

    The edited text has its last quarter replaced by the start of the next document.
    """
    terms = lexicon(docs)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maker, last = Fingerprinter(terms), None
        for batch in batches:
            ids, rows = [], []
            for stretch, copied, doc_id, data in zip(*(batch.column(i) for i in range(4))):
                stretch, copied, data = stretch.as_py(), copied.as_py(), data.as_py()
                own = maker.of(data)
                text = data.decode("utf-8", "replace")
                if last is not None and last[0] == stretch and not last[1]:
                    _, _, last_id, last_text, last_parts = last
                    moved = len(last_text) // 4
                    edited = (last_text[:len(last_text) - moved] + text[:moved]).encode()
                    parts = maker.of(edited)
                    ids.append(last_id)
                    rows.append((len(last_text), hashlib.sha256(edited).hexdigest(),
                                 last_parts.tobytes().hex(), parts.tobytes().hex(),
                                 likeness(last_parts, parts), likeness(last_parts, own)))
                last = (stretch, copied, doc_id.as_py(), text, own)
            kinds = (pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())
            columns = zip(*rows) if rows else repeat([], len(kinds))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, batch.schema.field(2).type),
                 *(pa.array(x, kind) for x, kind in zip(columns, kinds))],
                names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                       "near_edited", "near_next"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return with_next(docs).mapInArrow(compare, f"""doc_id {kind}, n_chars bigint,
        edited_sha256 string, fingerprint string, edited_fingerprint string,
        near_edited double, near_next double""")


def fingerprint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text."""
    return fingerprints(documents(spark, data_dir).select("doc_id", "text"))
