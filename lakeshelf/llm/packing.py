"""Pack tokenized documents into fixed-length training sequences.

Harmonic packing puts a piece of length n into class k = capacity // n, and a
sequence of class k takes exactly k pieces.  No sequence ever depends on how
another one is filled, so workers number and fill them independently.

The classes fit powers of two without waste.  So a document is first cut into
full sequences, and what remains gives up power-of-two pieces until fewer than
``UNCUT`` tokens are left; this last piece stays whole.  A class's last
sequence may lack pieces.  Those leftovers number fewer than the classes'
sizes together, whatever the corpus holds, and one small task packs them
first-fit.

Defined results for unusual rows: a null or empty text is the end token alone;
repeated rows are separate documents; very long texts are packed whole, whatever
they hold; an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshelf.llm.tables import as_bytes, documents, stored, with_running_sum

CAPACITY = 2048
UNCUT = 128
END_ID = 1
RANKS_FILE = "byte_bpe_50k.tiktoken"
VOCABULARY_FILE = "byte_bpe_50k.json"
_SPECIAL_MARK = "<|endoftext|>"
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_TEXTS_AT_ONCE = 500
_LONG_TEXT = 100_000
_LONG_SPACE = re.compile(r"\s{%d}" % _LONG_TEXT)


class Encoder:
    """Token ids of a text as little-endian unsigned 32-bit bytes.

    ``files`` holds the contents of the two files that describe the vocabulary.
    tiktoken is the faster encoder, but its pattern search runs out of stack in
    white space of about a million characters.  Texts long enough to hold that
    go to tokenizers, which gives the same ids.
    """

    def __init__(self, files: dict[str, bytes]):
        import tiktoken

        ranks = {base64.b64decode(a): int(b)
                 for a, b in map(bytes.split, files[RANKS_FILE].splitlines())}
        self.encoding = tiktoken.Encoding("corpus", pat_str=_PATTERN, mergeable_ranks=ranks,
                                          special_tokens={_SPECIAL_MARK: 50256})
        self.vocabulary = files[VOCABULARY_FILE]

    @cached_property
    def tokenizer(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_buffer(self.vocabulary)

    def encode(self, text: str) -> bytes:
        if len(text) > _LONG_TEXT and _LONG_SPACE.search(text):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        elif _SPECIAL_MARK in text:
            ids = self.encoding.encode(text, allowed_special="all")
        else:
            ids = self.encoding.encode_ordinary(text)
        return np.array(ids, "<u4").tobytes()


def vocabulary_files(tokenizer_dir: str) -> dict[str, bytes]:
    """Contents of the vocabulary's files, to be sent to the tasks."""
    return {name: Path(tokenizer_dir, name).read_bytes() for name in (RANKS_FILE, VOCABULARY_FILE)}


def piece_lengths(tokens: int, capacity: int = CAPACITY, uncut: int = UNCUT) -> list[int]:
    """How a document of ``tokens`` ids is cut."""
    lengths = [capacity] * (tokens // capacity)
    rest = tokens % capacity
    while rest >= uncut:
        lengths.append(1 << (rest.bit_length() - 1))
        rest -= lengths[-1]
    return lengths + [rest] if rest else lengths


def tokenized_pieces(docs: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY) -> DataFrame:
    """(doc_id, start, length, doc_tokens, ids) per piece; ``ids`` holds 32-bit token ids."""
    files = docs.sparkSession.sparkContext.broadcast(vocabulary_files(tokenizer_dir))
    end = np.array([END_ID], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(files.value)
        for batch in batches:
            for start in range(0, len(batch), _TEXTS_AT_ONCE):
                part = batch.slice(start, _TEXTS_AT_ONCE)
                rows, starts, lengths, totals, pieces = [], [], [], [], []
                for row, text in enumerate(part.column(1)):
                    ids = encoder.encode(text.as_py().decode("utf-8", "replace")) + end
                    at = 0
                    for length in piece_lengths(len(ids) // 4, capacity):
                        rows.append(row)
                        starts.append(at)
                        lengths.append(length)
                        totals.append(len(ids) // 4)
                        pieces.append(ids[4 * at: 4 * (at + length)])
                        at += length
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows, pa.int64())),
                     *(pa.array(x, pa.int64()) for x in (starts, lengths, totals)),
                     pa.array(pieces, pa.binary())],
                    names=["doc_id", "start", "length", "doc_tokens", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", as_bytes(F.col("text")).alias("text")).mapInArrow(
        cut, f"doc_id {kind}, start long, length long, doc_tokens long, ids binary")


def _first_fit(capacity: int):
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Longest pieces first, each into the first sequence with room."""
        batches = list(batches)
        if not batches:
            return
        rows = pd.concat(batches).sort_values(["length", "key"], ascending=[False, True], ignore_index=True)
        free: list[int] = []
        placed = []
        for length in rows["length"]:
            at = next((i for i, room in enumerate(free) if room >= length), len(free))
            if at == len(free):
                free.append(capacity)
            placed.append((at, capacity - free[at]))
            free[at] -= length
        yield rows.assign(sequence_id=[x[0] for x in placed], offset=[x[1] for x in placed])

    return pack


def packed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of a known ``length``.

    ``key`` must hold a well-spread long for each piece.  Pieces with equal keys
    are told apart by ``piece``, or by ``doc_id`` and ``start``.  Sequence ids
    start at 0 and leave no gap.
    """
    classed = pieces.withColumns({
        "class": (F.lit(capacity) / F.col("length")).cast("long"), "one": F.lit(1)})
    order = ["key", *(c for c in ("piece", "doc_id", "start") if c in pieces.columns)]
    numbered = with_running_sum(classed, ["class"], order, "one", "nth")
    counts = classed.groupBy("class").agg(F.count(F.lit(1)).alias("n")).collect()
    # One row per class; there are fewer than 2 * sqrt(capacity) of them.
    rows, first = [], 0
    for k, n in sorted((r["class"], r["n"]) for r in counts):
        rows.append((k, first, n // k))
        first += n // k
    plan = pieces.sparkSession.createDataFrame(rows, "of_class long, first long, n_full long")
    placed = numbered.join(F.broadcast(plan), F.col("class") == F.col("of_class")) \
        .withColumn("bin", F.floor(F.col("nth") / F.col("class")))
    within = (Window.partitionBy("class", "bin").orderBy("nth")
              .rowsBetween(Window.unboundedPreceding, -1))
    full = placed.where(F.col("bin") < F.col("n_full")).select(
        *pieces.columns, (F.col("first") + F.col("bin")).alias("sequence_id"),
        F.coalesce(F.sum("length").over(within), F.lit(0)).alias("offset"))
    rest = placed.where(F.col("bin") >= F.col("n_full")).select(*pieces.columns)
    schema = StructType(list(rest.schema.fields)).add("sequence_id", "long").add("offset", "long")
    rest = rest.repartition(1).mapInPandas(_first_fit(capacity), schema)
    return full.unionByName(rest.withColumn("sequence_id", F.col("sequence_id") + first))


def packed_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece with its token ids and its place in a sequence.

    ``tokenizer_dir`` defaults to the folder named by ``TOKENIZER_DIR``.  Places
    are worked out on lengths alone, so the ids move only once.
    """
    pieces = stored(tokenized_pieces(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"])
                    .withColumn("piece", F.monotonically_increasing_id()), "pieces")
    places = packed(pieces.select("piece", "length", F.xxhash64("piece").alias("key")))
    return pieces.join(places.select("piece", "sequence_id", "offset"), "piece").drop("piece")


def packing_report(spark: SparkSession, data_dir: str,
                   tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids.

    ``tokenizer_dir`` defaults to the folder named by ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = tokenized_pieces(documents(spark, data_dir), folder).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    keyed = stored(pieces.withColumn("key", F.xxhash64("doc_id", "start", "ids_crc32")), "pieces")
    return packed(keyed).drop("key")
