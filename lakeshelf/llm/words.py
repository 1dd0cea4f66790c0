"""Words, lower-casing and word hashes over UTF-8 bytes.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  That is what ``bytes.split()`` splits on, and
``bytes.lower()`` lower-cases A-Z only.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
_CACHED_WORDS = 200_000


class WordHashes(dict):
    """64-bit hash of each word, remembered for the words seen lately."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingles(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of runs of ``size`` words.

    A shorter text counts as one run; a text without words has none.
    """
    count = len(word_hashes)
    if count == 0:
        return np.empty(0, np.uint64)
    span = min(size, count)
    runs = np.full(count - span + 1, span, np.uint64)
    for i in range(span):
        runs = mixed(runs + word_hashes[i: i + len(runs)]) * np.uint64(0x9E3779B97F4A7C15)
    return np.unique(runs)


def split_words(text: Column) -> Column:
    """The words of a text as an array column; null has none."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(bare == "", F.array().cast("array<string>")) \
        .otherwise(F.split(bare, r"[\x20\x09-\x0D]+"))


def count_words(text: Column) -> Column:
    return F.size(split_words(text)).cast("long")
