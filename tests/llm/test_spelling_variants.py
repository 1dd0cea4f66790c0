"""Spelling variants against comparing every word with every other one."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeshelf.llm import spelling_variants as variants


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(
        long[:i] + long[i + 1:] == short for i in range(len(long)))


def brute_force(rows: list[tuple]) -> dict[str, tuple]:
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda x: x[0].lower(), run)
            h = zlib.crc32(f"{doc_id}:{word}".encode())
            if h % 199 == 0:
                word = word[:h % len(word)] + word[h % len(word) + 1:]
            counts[word] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [x for x in words if one_edit_apart(w, x)] for w in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-words[x], x), default=None)
        if best and words[best] >= 5 * words[word]:
            form[word] = best

    def root(word):
        while word in form:
            word = form[word]
        return word

    return {w: (form.get(w), root(w), n, len(near[w]), words.get(form.get(w)))
            for w, n in words.items()}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts over a small alphabet, so that many words are one edit apart."""
    numbers = np.random.default_rng(4)
    letters = np.array(list("aéST"))
    lexicon = ["".join(numbers.choice(letters, numbers.integers(5, 9))) for _ in range(1500)]
    often = numbers.zipf(1.2, 80_000) % len(lexicon)
    texts = [" ".join(lexicon[i] for i in part) for part in np.array_split(often, 300)]
    odd = [None, "", "123 !?", "ŁódźŁódź xx", *["word" * 50_000] * 5, "Façade×façade÷ " * 9, "façadé " * 2]
    return list(enumerate(texts + odd))


def test_words_forms_and_roots(spark, tmp_path, rows):
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, word string, n int")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    result = variants.spelling_variant_report(spark, str(tmp_path))
    assert result.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    got = {r[0]: tuple(r[1:]) for r in result.collect()}
    want = brute_force(rows)
    assert got == want
    assert sum(f is not None for f, *_ in want.values()) > 50


def test_chains_of_forms_and_ties(spark):
    counts = [("aaaaaa", 5), ("aaaaab", 25), ("aaaabb", 125), ("aaabbb", 700), ("zzzzzz", 9),
              ("zzzzzy", 50), ("zzzzzx", 30), ("zzzzzx", 20), ("single", 4)]
    got = {r.word: (r.form, r.root) for r in
           variants.spelling_groups(spark.createDataFrame(counts, "word string, n long")).collect()}
    assert got["aaaaaa"] == ("aaaaab", "aaabbb") and got["aaabbb"] == (None, "aaabbb")
    assert got["zzzzzz"] == ("zzzzzx", "zzzzzx") and "single" not in got


def test_no_words(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert variants.spelling_groups(variants.edited_words(empty)).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.text("abc", min_size=6, max_size=12), st.data(), st.sets(st.text("abc^$", min_size=2, max_size=3)))
def test_a_variant_has_the_untouched_grams(word, data, common):
    """Whatever the dictionary holds, words one edit apart meet in the index."""
    at = data.draw(st.integers(0, len(word)))
    cut = data.draw(st.integers(0, 1))
    edited = word[:at] + data.draw(st.text("abc", min_size=1 - cut, max_size=1)) + word[at + cut:]
    one, other = (set(variants.untouched_grams(w, frozenset(common))) for w in (word, edited))
    shared = {grams for grams, _ in one} & {grams for grams, _ in other}
    assert any((grams, False) in one | other for grams in shared)
    if len(word) == len(edited):
        assert any((grams, False) in one & other for grams in shared)
