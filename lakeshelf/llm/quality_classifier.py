"""Quality scores from a logistic regression on hashed word n-grams.

A text is read as two sequences: its words, with their case, and the marks
written between and around them.  A word that only repeats the one before it is
read as a sign of repetition.  Single items and neighbouring pairs of both
sequences are hashed to places of one weight table.  Follow-the-regularised-leader
learning works through the labelled texts in small batches; its L1 term leaves
most weights at zero, so the model that every task receives is small.  A batch
of texts is scored at once as one sparse matrix times the weights.

The model is fitted on a bounded sample of labelled documents
(``MAX_TRAINING_ROWS``); every text is scored whole, however long it is.

Defined results for unusual rows: a text without words or marks (null, empty)
gets the score of the intercept; repeated rows are scored alike; documents
without doc_id are scored, never learned from; a document labelled more than
once counts as good only if all its labels say so; without labels every score is
one half; an empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.llm.tables import as_bytes, documents
from lakeshelf.llm.words import WordHashes, mixed

TABLE_BITS = 20
MAX_TRAINING_ROWS = 10_000
PASSES = 6
TEXTS_PER_STEP = 16
THRESHOLD = 0.3

_MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum())
_ONLY_WORDS = bytes(32 if c in _MARKS else c for c in range(256))
_ONLY_MARKS = bytes(c if c in _MARKS else 32 for c in range(256))
_REPETITION = np.uint64(1)


def is_held_out(doc_id: Column, parts: int = 5) -> Column:
    """Whether a document's label is kept out of training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == 0, F.lit(False))


def places(text: bytes, hashes: WordHashes) -> np.ndarray:
    """Distinct places in the weight table of a text's n-grams."""
    words, marks = (hashes.of(text.translate(x).split()) for x in (_ONLY_WORDS, _ONLY_MARKS))
    words[1:][words[1:] == words[:-1]] = _REPETITION
    found = [words, marks, *(mixed(x[:-1] * np.uint64(7) + x[1:]) for x in (words, marks))]
    return np.unique(np.concatenate(found) >> np.uint64(64 - TABLE_BITS)).astype(np.int32)


@dataclass
class SparseRows:
    """Binary feature rows side by side: ``places`` of row i end at ``ends[i]``."""

    places: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, rows: list[np.ndarray]) -> SparseRows:
        return cls(np.concatenate(rows or [np.empty(0, np.int32)]),
                   np.cumsum([len(x) for x in rows], dtype=np.int64))

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Each row's product with ``weights``."""
        total = np.concatenate([[0.0], np.cumsum(weights[self.places])])
        return total[self.ends] - total[np.concatenate([[0], self.ends[:-1]]).astype(np.int64)]

    def spread(self, values: np.ndarray) -> np.ndarray:
        """``values``, one per row, repeated for each place of the row."""
        return np.repeat(values, np.diff(self.ends, prepend=0))


def chance(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -35, 35)))


class RegularisedLeader:
    """Weights that follow the regularised leader, one rate per place."""

    def __init__(self, rate: float = 0.3, l1: float = 3.0, l2: float = 1.0):
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.pull = np.zeros(1 << TABLE_BITS)
        self.squares = np.zeros(1 << TABLE_BITS)
        self.intercept = 0.0

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        pull = self.pull[at]
        beyond = np.sign(pull) * np.maximum(np.abs(pull) - self.l1, 0)
        return -beyond / ((1 + np.sqrt(self.squares[at])) / self.rate + self.l2)

    def step(self, rows: SparseRows, labels: np.ndarray) -> None:
        """Learn from a few rows at once."""
        at, back = np.unique(rows.places, return_inverse=True)
        current = self.weights(at)
        errors = chance(SparseRows(back, rows.ends).dot(current) + self.intercept) - labels
        gradient = np.bincount(back, rows.spread(errors), len(at))
        grown = self.squares[at] + gradient ** 2
        self.pull[at] += gradient - (np.sqrt(grown) - np.sqrt(self.squares[at])) / self.rate * current
        self.squares[at] = grown
        self.intercept -= 0.02 * errors.sum()

    def fit(self, examples: list[np.ndarray], labels: np.ndarray, passes: int = PASSES) -> None:
        """Several passes over the examples, each in another order."""
        order = np.random.default_rng(5)
        for _ in range(passes):
            shuffled = order.permutation(len(examples))
            for start in range(0, len(shuffled), TEXTS_PER_STEP):
                chosen = shuffled[start: start + TEXTS_PER_STEP]
                self.step(SparseRows.of([examples[i] for i in chosen]), labels[chosen])


def fitted(docs: DataFrame, labels: DataFrame,
           max_rows: int = MAX_TRAINING_ROWS) -> tuple[np.ndarray, np.ndarray, float]:
    """Places and values of the weights that aren't zero, and the intercept.

    Learns from at most ``max_rows`` labelled documents, chosen by a hash of
    their doc_id; one task holds their n-grams.
    """
    sample = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull()
                           & ~is_held_out(F.col("doc_id")))
              .groupBy(F.col("doc_id").alias("labelled_id")).agg(F.min("quality").alias("good"))
              .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(max_rows))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, examples, marks = WordHashes(), [], []
        for batch in batches:
            examples += [places(x.as_py(), hashes) for x in batch.column(0)]
            marks += batch.column(1).to_pylist()
        leader = RegularisedLeader()
        leader.fit(examples, np.array(marks, float))
        weights = leader.weights()
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays(
            [pa.array([*used, -1], pa.int64()), pa.array([*weights[used], leader.intercept])],
            names=["place", "weight"])

    model = (docs.select("doc_id", "text")
             .join(F.broadcast(sample), F.col("doc_id") == F.col("labelled_id"))
             .select(as_bytes(F.col("text")).alias("text"), F.col("good").cast("int"), "doc_id")
             .repartition(1).sortWithinPartitions("doc_id", "text")
             .mapInArrow(fit, "place bigint, weight double").toPandas())
    own = model[model["place"] >= 0]
    return (own["place"].to_numpy(), own["weight"].to_numpy(),
            float(model.loc[model["place"] < 0, "weight"].sum()))


def quality_scores(docs: DataFrame, labels: DataFrame,
                   max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """(doc_id, score) of every document; 1 is certainly good."""
    used, values, intercept = fitted(docs, labels, max_rows)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, weights = WordHashes(), np.zeros(1 << TABLE_BITS)
        weights[used] = values
        for batch in batches:
            # Places without a weight add nothing, so only the others are kept.
            rows = [x[weights[x] != 0] for x in
                    (places(text.as_py(), hashes) for text in batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(chance(SparseRows.of(rows).dot(weights) + intercept))],
                names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", as_bytes(F.col("text"))).mapInArrow(
        score, f"doc_id {kind}, score double")


def quality_score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, with the verdict at the working threshold."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return quality_scores(documents(spark, data_dir), labels).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
