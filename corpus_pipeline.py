"""From raw documents to packed training sequences, in five stages.

Each stage works on all that the one before it kept.  Its result is written to
the shared folder and read back before the next stage begins, so a lost
executor never repeats more than the stage it was working on.  Intermediates of
a stage are removed when the next one begins.
"""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from lakeshelf.llm import line_dedup, mixing, near_duplicates, packing, quality_rules
from lakeshelf.llm.tables import (
    documents,
    noting_folders,
    remove_folders,
    stored,
)


# Documents are near-duplicates when this share of their five-word shingles is common.
SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
# So many that a pair at the threshold is missed less than once in a million.
BANDS = 80

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
# Each thread that runs a pipeline has its own list.
_intermediates: ContextVar[list[str] | None] = ContextVar("intermediates", default=None)


def stage(function: Stage) -> Stage:
    """Remove what the previous stage left behind, then run ``function``."""

    @wraps(function)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        folders = _intermediates.get()
        if folders is None:
            _intermediates.set(folders := [])
        remove_folders(spark, folders)
        with noting_folders(folders):
            return function(spark, docs, sf_dir)

    return run_stage


@stage
def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality_rules.passing_documents(docs)


@stage
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that many documents share out of all but one of them."""
    return line_dedup.deduplicated_documents(docs)


@stage
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.one_per_group(docs, SHINGLE_WORDS, SIMILAR_PERCENT, BANDS)


@stage
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out sources until each meets its target."""
    return mixing.mixed_documents(docs)


@stage
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into fixed-length sequences, one row per piece."""
    return packing.packed_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = documents(spark, sf_dir)
    for name, function in STAGES:
        docs = stored(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
