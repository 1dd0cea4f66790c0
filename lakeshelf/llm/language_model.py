"""Score texts with a hidden Markov language model learned from the corpus.

Frequent words are symbols of the model; every other word is the symbol RARE,
followed by the word's own share among rare words.  Baum-Welch training runs in
steps.  In each step the tasks compute expected state and symbol counts for
their documents, Spark adds them up, and the sums update the model.  The steps
go through disjoint slices of the training documents, several times over, so
all of them are used.  The scaled forward recursion then gives the exact
probability of each whole text.

Word counts cover the whole vocabulary.  At most ``2 ** 20`` words can have a
count of at least a 2 ** 20th of all tokens, so those are sent to every task;
the counts of all others are joined to the documents that use them.

Defined results for unusual rows: a null or empty text is the end token alone; a
document without doc_id is a training document; repeated rows count each time;
without any training document every word is unknown; an empty table gives an
empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.llm.tables import as_bytes, documents, stored
from lakeshelf.llm.words import WordHashes

FREQUENT_SHARE = 2.0 ** -20
SYMBOL_SHARE = 2.0 ** -15
RARE = 0
STATES = 8
SLICES = 4
EPOCHS = 3
_STRETCH = 256
_TEXTS_AT_ONCE = 2000
END = b""  # no word is empty


def is_held_out(doc_id: Column, parts: int = 7) -> Column:
    """Whether a document is kept out of training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == 2, F.lit(False))


def _tokens(texts: pa.Array, words: WordHashes) -> list[np.ndarray]:
    return [words.of([*x.as_py().lower().split(), END]) for x in texts]


def token_counts(docs: DataFrame) -> DataFrame:
    """(token, n): how often each word and the end token occur in ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for batch in batches:
            tokens, n = np.unique(np.concatenate(_tokens(batch.column(0), words)),
                                  return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(tokens.view(np.int64)), pa.array(n.astype(np.int64))],
                names=["token", "n"])

    return docs.select(as_bytes(F.col("text"))).mapInArrow(count, "token bigint, n bigint") \
        .groupBy("token").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Counts of the frequent tokens, sorted by token, and totals over all tokens."""

    tokens: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray  # symbol of each frequent token, RARE if it has none
    total: int
    distinct: int
    rare_total: int
    rare_distinct: int

    @classmethod
    def of(cls, counts: DataFrame) -> "Vocabulary":
        total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        found = counts.where(F.col("n") >= total * FREQUENT_SHARE).toPandas()
        tokens = found["token"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(tokens)
        tokens, n = tokens[order], found["n"].to_numpy(np.int64)[order]
        own = n >= total * SYMBOL_SHARE
        return cls(tokens, n, np.where(own, np.cumsum(own), RARE).astype(np.uint16), total,
                   distinct, total - int(n[own].sum()), distinct - int(own.sum()))

    def find(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each token among the frequent ones, and whether it is one."""
        if not len(self.tokens):
            return np.zeros(len(tokens), np.int64), np.zeros(len(tokens), bool)
        at = np.minimum(np.searchsorted(self.tokens, tokens), len(self.tokens) - 1)
        return at, self.tokens[at] == tokens

    @property
    def log_base(self) -> float:
        return math.log10(self.total + self.distinct + 1)

    @property
    def log_rare(self) -> float:
        return math.log10(self.rare_total + self.rare_distinct + 1)


def encoded(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Each document as model symbols, with the sums over its frequent tokens.

    ``others`` lists the tokens whose counts must be joined.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        log_counts = np.log10(vocabulary.counts + 1.0)
        for batch in batches:
            for start in range(0, len(batch), _TEXTS_AT_ONCE):
                part = batch.slice(start, _TEXTS_AT_ONCE)
                rows = []
                for tokens in _tokens(part.column(2), words):
                    at, frequent = vocabulary.find(tokens)
                    symbols = np.where(frequent, vocabulary.symbols[at], RARE).astype(np.uint16) \
                        if len(vocabulary.tokens) else np.zeros(len(tokens), np.uint16)
                    logs = log_counts[at[frequent]]
                    rare = symbols[frequent] == RARE
                    rows.append((symbols.tobytes(), len(tokens), int(frequent.sum()),
                                 float(logs.sum()), float(logs[rare].sum()),
                                 int((symbols == RARE).sum()), tokens[~frequent].view(np.int64)))
                kinds = (pa.binary(), pa.int64(), pa.int64(), pa.float64(), pa.float64(),
                         pa.int64(), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1),
                     *(pa.array(x, k) for x, k in zip(zip(*rows), kinds))],
                    names=["doc_id", "held_out", "symbols", "n_tokens", "n_known", "log_counts",
                           "log_rare_counts", "n_rare", "others"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", is_held_out(F.col("doc_id")), as_bytes(F.col("text"))) \
        .mapInArrow(encode, f"""doc_id {kind}, held_out boolean, symbols binary, n_tokens bigint,
                    n_known bigint, log_counts double, log_rare_counts double, n_rare bigint,
                    others array<bigint>""")


@dataclass
class HiddenMarkovModel:
    """Start, transition (state x state) and emission (symbol x state) probabilities."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def initial(cls, shares: np.ndarray, states: int) -> "HiddenMarkovModel":
        """Symbols by their shares, tilted at random so that states can part."""
        tilt = np.random.default_rng(5).gamma(1.0, size=(len(shares), states)) + 0.05
        emission = shares[:, None] * tilt
        stay = np.full((states, states), 0.3 / states) + 0.7 * np.eye(states)
        return cls(np.full(states, 1 / states), stay, emission / emission.sum(axis=0))

    def _steps(self, sequences: list[np.ndarray]):
        """Sequences longest first, and for each position the symbols of those that reach it."""
        order = sorted(range(len(sequences)), key=lambda i: -len(sequences[i]))
        lengths = np.array([len(sequences[i]) for i in order])
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        flat = np.concatenate([sequences[i] for i in order])
        active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
        return order, (flat[starts[:n] + t] for t, n in enumerate(active))

    def log_probability(self, sequences: list[np.ndarray]) -> np.ndarray:
        """Natural logarithm of each sequence's probability (scaled forward recursion)."""
        order, steps = self._steps(sequences)
        logs = np.zeros(len(sequences))
        state = None
        for symbols in steps:
            n = len(symbols)
            state = (self.start if state is None else state[:n] @ self.transition) \
                * self.emission[symbols]
            scale = state.sum(axis=1)
            state /= scale[:, None]
            logs[:n] += np.log(scale)
        out = np.empty(len(sequences))
        out[order] = logs
        return out

    def expected_counts(self, sequences: list[np.ndarray],
                        continued: list[bool]) -> tuple[np.ndarray, ...]:
        """Expected starts, transitions and emissions (forward-backward recursion).

        A ``continued`` sequence begins with the last symbol of the one before it:
        that symbol only leads over to the next and is not counted again.
        """
        order, steps = self._steps(sequences)
        steps = list(steps)
        forward, scales = [], []
        for t, symbols in enumerate(steps):
            n = len(symbols)
            state = (forward[-1][:n] @ self.transition if t else self.start) \
                * self.emission[symbols]
            scales.append(state.sum(axis=1, keepdims=True))
            forward.append(state / scales[-1])
        transitions = np.zeros_like(self.transition)
        posteriors = [None] * len(steps)
        backward = np.ones_like(forward[-1])
        for t in range(len(steps) - 1, -1, -1):
            n = len(steps[t])
            if t + 1 < len(steps):
                later = backward * self.emission[steps[t + 1]] / scales[t + 1]
                transitions += forward[t][: len(later)].T @ later
                backward = np.ones((n, len(self.start)))
                backward[: len(later)] = later @ self.transition.T
            posteriors[t] = forward[t] * backward
        posteriors[0][np.array(continued)[order]] = 0
        symbols, weights = np.concatenate(steps), np.concatenate(posteriors)
        emissions = np.stack([np.bincount(symbols, weights[:, k], len(self.emission))
                              for k in range(len(self.start))], axis=1)
        return posteriors[0].sum(axis=0), transitions * self.transition, emissions


def train(docs: DataFrame, vocabulary: Vocabulary, states: int = STATES) -> HiddenMarkovModel:
    """Baum-Welch over the ``symbols`` of encoded training documents, slice by slice."""
    size = int(vocabulary.symbols.max(initial=0)) + 1
    shares = np.zeros(size)
    np.add.at(shares, vocabulary.symbols, vocabulary.counts)
    shares[RARE] = vocabulary.rare_total + 1
    shares /= shares.sum()
    model = HiddenMarkovModel.initial(shares, states)
    memory = None
    for step in range(EPOCHS * SLICES):
        part = docs.where(F.pmod(F.xxhash64("doc_id", "symbols"), F.lit(SLICES)) == step % SLICES)
        sums = _summed_counts(part, model)
        if sums is None:
            continue
        # Recent steps weigh more, as they come from a better model.
        rate = (step + 1) ** -0.6
        memory = sums if memory is None else \
            [(1 - rate) * old + rate * new for old, new in zip(memory, sums)]
        starts, transitions, emissions = memory
        emissions = emissions + shares[:, None]  # every symbol stays possible in every state
        model = HiddenMarkovModel(
            (starts + 1) / (starts + 1).sum(),
            (transitions + 1) / (transitions + 1).sum(axis=1, keepdims=True),
            emissions / emissions.sum(axis=0))
    return model


def _summed_counts(docs: DataFrame, model: HiddenMarkovModel) -> list[np.ndarray] | None:
    """Expected counts of all ``docs``, added up across tasks.

    Long texts are counted in stretches.  Each symbol and each transition counts
    once, and only a text's first symbol is a start; the states at a stretch's
    ends are judged without the text beyond them.

    One row per symbol and state row reaches the driver: a bounded number.
    """
    states, size = len(model.start), len(model.emission)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((1 + states + size, states))
        for batch in batches:
            stretches, continued = [], []
            for text in batch.column(0):
                symbols = np.frombuffer(text.as_py(), np.uint16)
                for i in range(0, len(symbols), _STRETCH):
                    stretches.append(symbols[max(i - 1, 0): i + _STRETCH])
                    continued.append(i > 0)
            for i in range(0, len(stretches), _TEXTS_AT_ONCE):
                table += np.concatenate([
                    x.reshape(-1, states)
                    for x in model.expected_counts(stretches[i: i + _TEXTS_AT_ONCE],
                                                   continued[i: i + _TEXTS_AT_ONCE])])
        used = np.flatnonzero(table.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), *(pa.array(table[used, k]) for k in range(states))],
            names=["row", *(f"s{k}" for k in range(states))])

    columns = [f"s{k}" for k in range(states)]
    rows = docs.select("symbols").mapInArrow(
        count, "row bigint, " + ", ".join(f"{c} double" for c in columns)) \
        .groupBy("row").agg(*[F.sum(c).alias(c) for c in columns]).toPandas()
    if rows.empty:
        return None
    table = np.zeros((1 + states + size, states))
    table[rows["row"]] = rows[columns]
    return [table[0], table[1: 1 + states], table[1 + states:]]


def scored(docs: DataFrame) -> DataFrame:
    """Scores of every document under the unigram base and the hidden Markov model."""
    learning = docs.where(~is_held_out(F.col("doc_id")))
    counts = stored(token_counts(learning), "token-counts")
    vocabulary = Vocabulary.of(counts)
    texts = stored(encoded(docs, vocabulary)
                   .withColumn("row_id", F.monotonically_increasing_id()), "encoded-documents")
    model = train(texts.where(~F.col("held_out")), vocabulary)

    @F.pandas_udf("double")
    def forward(symbols):
        import pandas as pd

        logs = [model.log_probability([np.frombuffer(x, np.uint16)
                                       for x in symbols[i: i + _TEXTS_AT_ONCE]])
                for i in range(0, len(symbols), _TEXTS_AT_ONCE)]
        return pd.Series(np.concatenate(logs) / math.log(10))

    joined = (texts.select("row_id", F.explode("others").alias("other"))
              .groupBy("row_id", "other").agg(F.count("*").alias("times"))
              .join(counts, F.col("other") == F.col("token"))
              .groupBy(F.col("row_id").alias("of_row"))
              .agg(F.sum("times").alias("more_known"),
                   F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_logs")))
    more = F.coalesce("more_logs", F.lit(0.0))
    return (texts.drop("others").join(joined, F.col("row_id") == F.col("of_row"), "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("log_counts") + more - F.col("n_tokens") * vocabulary.log_base)
        .alias("base_score"),
        (forward("symbols") + F.col("log_rare_counts") + more
         - F.col("n_rare") * vocabulary.log_rare).alias("score")))


def language_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigram and model score of every document's whole text."""
    return scored(documents(spark, data_dir))
