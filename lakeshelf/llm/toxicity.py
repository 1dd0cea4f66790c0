"""Toxicity scores from a sparse logistic regression.

Features are hashed words, their stems, word pairs and skip-grams (pairs with one word left
out between them).  FTRL-proximal learning gives every feature its own rate,
and its L1 term keeps features at zero until the labels clearly need them.  So
the weights are few and go to every task.

Only words are features.  The model is fitted on a bounded sample of labelled
documents; every text is scored whole.

Defined results for unusual rows: a text without words (null, empty) gets the
score of the intercept; documents without doc_id are scored, never learned
from; a document labelled twice counts as toxic if any label says so; without
labels every score is low; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.llm.tables import as_bytes, documents
from lakeshelf.llm.words import WordHashes, mixed

FEATURE_BITS = 20
MAX_TRAINING_ROWS = 10_000
EPOCHS = 4
THRESHOLD = 0.3
# Truncated words stand in for stems, so unseen inflections share a feature.
_STEM_BYTES = 4
_PUNCTUATION = b".,;:!?\"'()[]"


def is_held_out(doc_id: Column, parts: int = 4) -> Column:
    """Whether a document's label is kept out of training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == 2, F.lit(False))


def features(text: bytes, words: WordHashes) -> np.ndarray:
    """Distinct hashed words, word stems, word pairs and skip-grams of a text."""
    bare = [w.strip(_PUNCTUATION) for w in text.lower().split()]
    one = words.of(bare)
    stems = mixed(words.of([w[:_STEM_BYTES] for w in bare]))
    pairs = mixed(one[:-1] * np.uint64(3) + one[1:])
    skips = mixed(one[:-2] * np.uint64(5) + one[2:])
    found = np.concatenate([one, stems, pairs, skips]) >> np.uint64(64 - FEATURE_BITS)
    return np.unique(found).astype(np.int64)


@dataclass
class Follower:
    """FTRL-proximal learner of a logistic regression on binary features."""

    rate: float = 0.2
    smoothing: float = 1.0
    l1: float = 8.0
    l2: float = 1.0

    def fit(self, examples: list[np.ndarray], labels: np.ndarray,
            epochs: int = EPOCHS) -> tuple[np.ndarray, float]:
        """Weights and intercept after ``epochs`` passes in shuffled order."""
        gradients = np.zeros(1 << FEATURE_BITS)  # minus what the weights explain
        squares = np.zeros(1 << FEATURE_BITS)
        intercept = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 19))
        order = np.random.default_rng(3)
        for _ in range(epochs):
            for i in order.permutation(len(examples)):
                at = examples[i]
                weights = self._weights(gradients[at], squares[at])
                error = _probability(weights.sum() + intercept) - labels[i]
                root = np.sqrt(squares[at])
                squares[at] += error * error
                gradients[at] += error - (np.sqrt(squares[at]) - root) / self.rate * weights
                intercept -= 0.01 * error
        return self._weights(gradients, squares), intercept

    def _weights(self, gradients: np.ndarray, squares: np.ndarray) -> np.ndarray:
        beyond = np.sign(gradients) * np.maximum(np.abs(gradients) - self.l1, 0)
        return -beyond / ((self.smoothing + np.sqrt(squares)) / self.rate + self.l2)


def _probability(logit: float) -> float:
    return 1 / (1 + math.exp(-max(-35.0, min(35.0, logit))))


def fitted(docs: DataFrame, labels: DataFrame,
           max_rows: int = MAX_TRAINING_ROWS) -> tuple[np.ndarray, np.ndarray, float]:
    """Places and values of the weights that aren't zero, and the intercept.

    Learns from at most ``max_rows`` labelled documents, chosen by a hash of
    their doc_id; one task holds their features.
    """
    sample = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()
                           & ~is_held_out(F.col("doc_id")))
              .groupBy(F.col("doc_id").alias("labelled_id")).agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(max_rows))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, examples, marks = WordHashes(), [], []
        for batch in batches:
            examples += [features(x.as_py(), words).astype(np.int32) for x in batch.column(0)]
            marks += batch.column(1).to_pylist()
        weights, intercept = Follower().fit(examples, np.array(marks, float))
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays(
            [pa.array([*used, -1]), pa.array([*weights[used], intercept])],
            names=["feature", "weight"])

    model = (docs.select("doc_id", "text").join(F.broadcast(sample),
                                                F.col("doc_id") == F.col("labelled_id"))
             .select(as_bytes(F.col("text")).alias("text"), F.col("toxic").cast("int"), "doc_id")
             .repartition(1).sortWithinPartitions("doc_id", "text")
             .mapInArrow(fit, "feature bigint, weight double").toPandas())
    own = model[model["feature"] >= 0]
    return (own["feature"].to_numpy(), own["weight"].to_numpy(),
            float(model.loc[model["feature"] < 0, "weight"].sum()))


def toxicity_scores(docs: DataFrame, labels: DataFrame,
                    max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """(doc_id, score) of every document; 1 is certainly toxic."""
    places, values, intercept = fitted(docs, labels, max_rows)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, weights = WordHashes(), np.zeros(1 << FEATURE_BITS)
        weights[places] = values
        for batch in batches:
            scores = [_probability(weights[features(x.as_py(), words)].sum() + intercept)
                      for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", as_bytes(F.col("text"))).mapInArrow(
        score, f"doc_id {kind}, score double")


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with the verdict at the working threshold."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return toxicity_scores(documents(spark, data_dir), labels).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
