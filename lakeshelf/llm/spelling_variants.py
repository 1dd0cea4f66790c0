"""Group spelling variants: words that differ by one character.

Comparing every word with every other one doesn't scale, so words meet through
an index of grams of variable length.  A gram starts at every character of a
word.  It begins with two characters and grows while it is common, up to
``LONGEST_GRAM``; the dictionary of common grams is pruned by frequency, so it
stays small however many words there are, and the lists of words that share a
gram stay short.

One edit changes only the grams that lie over it.  So each place of a word where
an edit could be has its bounds: the last gram that ends before it and the first
one that starts behind it.  Variants have all grams outside these bounds in
common.  The lists of words that hold those grams are merged in one step, by
looking up the grams together instead of one by one.  So words that merely have
many grams in common never meet.  Each pair that does is then verified.

Each word's form is its most frequent variant, if that is much more frequent;
following forms to the last one gives the word's root.

Defined results for unusual rows: a text without letters (null, empty) adds no
words; repeated rows count each time; a null doc_id counts as an empty one when
words are edited; letters outside A-Z, a-z and U+00C0 to U+00FF separate words;
very long texts are read whole; an empty table gives an empty result; further
columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lakeshelf.llm.tables import as_bytes, documents, stored

MIN_CHARS = 6
MIN_COUNT = 5
# A form is at least this many times as frequent as its variant.
FORM_TIMES = 5
# One in so many words of a document loses a character.
EDIT_ONE_IN = 199

SHORTEST_GRAM = 2
LONGEST_GRAM = 3
# Grams in more than so many words are common.
COMMON_WORDS = 100
# Of each length, fewer grams than this are in the dictionary.
MAX_COMMON_GRAMS = 50_000

_WORDS_AT_ONCE = 200_000
# Latin-1 has one byte per letter.  A-Z become a-z, and all but letters become spaces.
_LETTERS = bytes(
    c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))


class _Checksums(dict):
    """CRC-32 of a word's UTF-8 bytes, with their number in the high half."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _WORDS_AT_ONCE:
            self.clear()
        utf8 = word.decode("latin-1").encode()
        value = self[word] = crc32(utf8) | len(utf8) << 32
        return value

    def after(self, prefix: bytes, words: list[bytes]) -> np.ndarray:
        """CRC-32 of ``prefix`` and each word together.

        A checksum that starts from another one differs from the word's own by
        a value that depends only on that start and the word's length.
        """
        start = crc32(prefix)
        own = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        lengths, which = np.unique(own >> np.uint64(32), return_inverse=True)
        shifts = [crc32(bytes(int(n)), start) ^ crc32(bytes(int(n))) for n in lengths]
        return (own & np.uint64(0xFFFFFFFF)) ^ np.array(shifts, np.uint64)[which]


def edited_words(docs: DataFrame, min_chars: int = MIN_CHARS,
                 edit_one_in: int | None = EDIT_ONE_IN) -> DataFrame:
    """(word, n) of the lower-cased words; a word may stand in several rows.

    With ``edit_one_in``, a word whose CRC-32 after its document's id is
    divisible by that number loses one character, as if mistyped.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, total = _Checksums(), Counter()
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                letters = text.as_py().decode("utf-8", "replace").encode("latin-1", "replace")
                words = [w for w in letters.translate(_LETTERS).split() if len(w) >= min_chars]
                total.update(words)
                if edit_one_in and words:
                    own = Counter(words)
                    distinct = list(own)
                    prefix = f"{'' if doc_id is None else doc_id}:".encode()
                    found = sums.after(prefix, distinct)
                    for i in np.flatnonzero(found % np.uint64(edit_one_in) == 0):
                        word = distinct[i]
                        at = int(found[i]) % len(word)
                        total[word] -= own[word]
                        total[word[:at] + word[at + 1:]] += own[word]
                if len(total) >= _WORDS_AT_ONCE:
                    yield as_batch(total)
                    total.clear()
        yield as_batch(total)

    def as_batch(total: Counter) -> pa.RecordBatch:
        rows = [(w.decode("latin-1"), n) for w, n in total.items() if n and len(w) >= min_chars]
        return pa.RecordBatch.from_arrays(
            [pa.array([w for w, _ in rows], pa.string()), pa.array([n for _, n in rows], pa.int64())],
            names=["word", "n"])

    return docs.select("doc_id", as_bytes(F.col("text"))).mapInArrow(count, "word string, n long")


def common_grams(words: DataFrame) -> frozenset[str]:
    """Grams that stand in the distinct ``words`` more than ``COMMON_WORDS`` times.

    The limit rises with the words, so that of each length at most
    ``MAX_COMMON_GRAMS`` pass it.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for word in batch.column(0).to_pylist():
                marked = f"^{word}$"
                for size in range(SHORTEST_GRAM, LONGEST_GRAM + 1):
                    found.update(marked[i: i + size] for i in range(len(marked) - size + 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                names=["gram", "n"])

    total = words.agg(F.sum(F.length("word") + 1)).first()[0] or 0
    limit = max(COMMON_WORDS, total // MAX_COMMON_GRAMS)
    common = (words.select("word").mapInArrow(count, "gram string, n long")
              .groupBy("gram").agg(F.sum("n").alias("n")).where(F.col("n") > limit))
    return frozenset(r["gram"] for r in common.collect())


def variable_grams(word: str, common: frozenset[str]) -> list[str]:
    """The gram that starts at each character of the marked word."""
    marked, grams = f"^{word}$", []
    for start in range(len(marked) - SHORTEST_GRAM + 1):
        size = SHORTEST_GRAM
        while size < LONGEST_GRAM and start + size < len(marked) \
                and marked[start: start + size] in common:
            size += 1
        grams.append(marked[start: start + size])
    return grams


def untouched_grams(word: str, common: frozenset[str]) -> Iterator[tuple[int, bool]]:
    """What a variant of ``word`` has in common with it, for each place of the edit.

    Yields a hash of the grams that lie wholly before or behind the place and of
    the length that is left, and whether the word is whole there: either a
    character of the word is the edit, or one is missing between two of them.
    """
    grams = variable_grams(word, common)
    size = len(grams) + SHORTEST_GRAM - 1
    behind = [0] * (size + 1)
    for start in reversed(range(len(grams))):
        behind[start] = xxh64_intdigest(grams[start], behind[start + 1])
    before = 0
    ending = iter(sorted((start + len(gram), start) for start, gram in enumerate(grams)))
    end, start = next(ending)
    for at in range(1, size):
        while end <= at:
            before = xxh64_intdigest(grams[start], before)
            end, start = next(ending)
        yield (3 * before + behind[at] + size) % 2**64, True
        if at < size - 1:
            yield (3 * before + behind[at + 1] + size - 1) % 2**64, False


def index_entries(words: DataFrame, common: frozenset[str]) -> DataFrame:
    """(word_key, grams, whole) per word and place of an edit, from :func:`untouched_grams`."""
    dictionary = words.sparkSession.sparkContext.broadcast(common)

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = dictionary.value
        for batch in batches:
            rows, keys, whole = [], [], []
            for row, word in enumerate(batch.column(1).to_pylist()):
                for grams, is_whole in untouched_grams(word, common):
                    rows.append(row)
                    keys.append(grams)
                    whole.append(is_whole)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())),
                 pa.array(np.array(keys, np.uint64).view(np.int64)), pa.array(whole, pa.bool_())],
                names=["word_key", "grams", "whole"])

    return words.select("word_key", "word").mapInArrow(
        entries, "word_key long, grams long, whole boolean")


def variants(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for all pairs of distinct ``words`` one edit apart, both ways.

    ``words`` has one (word, n) row per word.  Words meet by a hash of theirs, so
    that a very long one isn't repeated for each of its places.
    """
    words = words.select("word", "n", F.xxhash64("word").alias("word_key"))
    entries = stored(index_entries(words, common_grams(words)), "gram-index")
    left = entries.where(~F.col("whole")).select("grams", F.col("word_key").alias("a_key"))
    right = entries.select("grams", F.col("word_key").alias("b_key"), "whole")
    # Words of equal length meet from both sides, so one order is enough.
    met = left.join(right, "grams").where(F.col("whole") | (F.col("a_key") < F.col("b_key"))) \
        .select("a_key", "b_key").distinct()
    a, b = (words.select(*(F.col(c).alias(f"{side}_{c.removeprefix('word_')}") for c in words.columns))
            for side in "ab")
    pairs = met.join(a, "a_key").join(b, "b_key").where(F.levenshtein("a_word", "b_word", 1) == 1)

    def seen_from(one: str, other: str) -> Column:
        return F.struct(F.col(f"{one}_word").alias("word"), F.col(f"{other}_word").alias("near"),
                        F.col(f"{other}_n").alias("near_n"))

    return pairs.select(F.explode(F.array(seen_from("a", "b"), seen_from("b", "a"))).alias("pair")) \
        .select("pair.*")


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form) rows: the end of each chain of forms.

    Each step doubles how far a word sees, and forms grow in frequency by
    ``FORM_TIMES``, so a handful of steps reach every end.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        beyond = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(reached.join(beyond, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
            "roots")
        if step.where("moved").isEmpty():
            return step.select("word", "root")
        reached = step.select("word", "root")


def spelling_groups(word_counts: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, form, root, n, n_near, form_n) per distinct word.

    ``word_counts`` has (word, n) rows, several per word if need be.  Words with
    fewer than ``min_count`` occurrences are left out.
    """
    words = stored(word_counts.groupBy("word").agg(F.sum("n").alias("n"))
                   .where(F.col("n") >= min_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near"))
    near = variants(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    is_form = -F.col("best.minus_n") >= FORM_TIMES * F.col("n")
    grouped = stored(words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("best.minus_n")).alias("form_n")), "forms")
    ends = roots(grouped.where(F.col("form").isNotNull()))
    return grouped.join(ends, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variant_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variants among the words of all documents, some of them mistyped on purpose."""
    return spelling_groups(edited_words(documents(spark, data_dir)))
