"""Corpus operators against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeshelf.llm import (
    fingerprints,
    language_model,
    line_dedup,
    mixing,
    near_duplicates,
    packing,
    quality_rules,
    sharding,
    toxicity,
    warc,
)
from lakeshelf.session import run_folder

SCHEMA = "doc_id long, text string, lang string, source string, size string, row string"
MENU = "Home | News | About us | Contact"


def long_text(seed: int, words: int) -> str:
    numbers = np.random.default_rng(seed)
    return " ".join(f"w{n}" for n in numbers.integers(0, 5000, words))


ROWS = [
    (1, f"{MENU}\n{long_text(1, 60)}", "en", "a"),
    (2, f"  {MENU.upper()}\t\n{long_text(2, 60)}", "en", "a"),
    (3, f"{MENU}\n{long_text(3, 60)}\n{MENU}", "en", "b"),
    (4, long_text(1, 300), "de", "a"),
    (5, long_text(1, 300) + " changed", "de", "b"),
    (6, long_text(1, 300), None, None),
    (7, None, "en", "b"),
    (8, "", None, "a"),
    (9, " \n\t\n", "en", "a"),
    (9, " \n\t\n", "en", "a"),
    (10, long_text(4, 20_000), "fr", "b"),
    (None, "no id\nbut text", "en", "c"),
    (12, "eight words said again and again here now " * 6, "en", "a"),
]


@pytest.fixture(scope="module")
def docs(spark):
    # The last two columns clash with names that operators could use inside.
    return spark.createDataFrame([(*r, "x", "y") for r in ROWS], SCHEMA)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_lines_stay_in_the_largest_document_only(docs):
    def key(line):
        return line.strip(" \t\n\x0b\f\r").lower()

    holders = defaultdict(Counter)
    for n, row in enumerate(ROWS):
        for line in {key(x) for x in (row[1] or "").split("\n")}:
            holders[line][row[0] if row[0] is not None else -1] += 1
    want = Counter()
    for doc_id, text, *_ in ROWS:
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(key(x)) < 20 or holders[key(x)].total() < 3
                or max(holders[key(x)]) == doc_id]
        want[doc_id, "\n".join(stay), len(lines) - len(stay)] += 1
    got = line_dedup.without_repeated_lines(docs).select("row.doc_id", "kept_text", "n_dropped")
    assert Counter(map(tuple, got.collect())) == want


def test_line_runs_settle_in_any_batch_order(spark):
    lines = spark.createDataFrame(
        [(d, k.encode()) for k, ids in {"x": range(9), "y": (1, 8), "z": (0, 4, 7)}.items()
         for d in ids], "doc_id long, line_key binary")
    for order in ((0, 1, 2), (2, 1, 0), (1, 2, 0)):
        runs = line_dedup.LineRuns(spark, 3)
        for part in order:
            runs.add(lines.where(F.floor(F.col("doc_id") / 3) == part))
        got = {bytes(r.line_key): (r.n_docs >= 3, r.last_doc) for r in runs.merged().collect()}
        assert got == {b"x": (True, 8), b"y": (False, 8), b"z": (True, 7)}


def test_quality_statistics(docs):
    want = Counter()
    for doc_id, text, *_ in ROWS:
        words = words_of(text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        seen = Counter(windows)
        covered = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 8)}
        failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
        want[doc_id, len(words), sum(map(len, words)), len(covered), failed] += 1
    got = quality_rules.judged(docs).select(
        "doc_id", "n_words", "word_chars", "n_repeat_words", "base_failed")
    assert Counter(map(tuple, got.collect())) == want


def test_documents_of_boilerplate_alone_are_depleted(spark):
    shared = "This line stands on every single page of that host, at the very top of it, always"
    rows = [(i, f"{shared}\n{long_text(i, 80)}", "h") for i in range(30)]
    rows += [(100, f"{shared}\n{shared} ", "h"), (101, f"{shared}\n{shared}", "other")]
    kept = quality_rules.judged(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    depleted = {r.doc_id for r in kept.where("depleted").collect()}
    assert depleted == {100}


@pytest.mark.parametrize("n_shared", [1, 2, 12])
def test_pages_are_depleted_however_many_lines_they_share(spark, n_shared):
    shared = "\n".join(long_text(i, 240 // n_shared) for i in range(n_shared))
    rows = [(i, f"{shared}\n{long_text(100 + i, 5)}", "h") for i in range(40)]
    rows += [(100 + i, long_text(200 + i, 80), "h") for i in range(40)]
    judged = quality_rules.judged(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    depleted = {r.doc_id for r in judged.where("depleted").collect()}
    assert depleted == set(range(1, 40))


def test_one_whole_copy_of_a_text_with_many_edited_copies_stays(spark):
    lines = [long_text(i, 12) for i in range(12)]
    # The text three times over repeats too many words, so it can't stand for the others.
    rows = [(0, "\n".join(lines * 3), "h"), (1, "\n".join(lines), "h"), (2, "\n".join(lines), "g")]
    for i in range(300):
        words = [x.split() for x in lines]
        words[i % 12][i // 12 % 12] = f"edit{i}"
        # On the other host, the copy with the smallest doc_id is an edited one.
        rows += [(10 + i, "\n".join(map(" ".join, words)), "h"),
                 (1000 + i, "\n".join(map(" ".join, words)), "e")]
    judged = quality_rules.judged(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    whole = {r.doc_id for r in judged.where("kept and removed_chars = 0").collect()}
    assert whole == {1, 2, 1000}


def test_near_duplicates_match_all_pairs(docs, spark):
    base = long_text(7, 200).split()
    copies = [(100 + i, " ".join(base[:i * 9] + ["edit"] + base[i * 9 + 1:]), "en", "a", "x", "y")
              for i in range(20)]
    # Copies with up to ten edits each, some of them copied again with one edit more.
    numbers = np.random.default_rng(5)
    for i in range(0, 36, 2):
        words = list(base)
        for at in numbers.integers(0, 200, i // 2 % 11):
            words[at] = f"edit{i}-{at}"
        again = words[:100] + ["more"] + words[101:180 + i]
        copies += [(200 + i, " ".join(words), "en", "a", "x", "y"),
                   (201 + i, " ".join(again), "en", "a", "x", "y")]
    both = docs.where("doc_id is not null").union(spark.createDataFrame(copies, SCHEMA))
    sets = {}
    for row in both.collect():
        words = words_of((row.text or "").lower())
        sets[row.doc_id] = {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} \
            if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and \
                        100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates.duplicate_groups(both).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == \
        {i: (len(sets[i]), group[i]) for i in sets}
    kept = near_duplicates.one_per_group(both)
    assert kept.columns == both.columns
    assert Counter(r.doc_id for r in kept.collect()) == \
        Counter({i for i in sets if group[i] == i})


def test_pipeline_drops_copies_from_four_fifths_of_common_five_word_runs(spark):
    pipeline = pytest.importorskip("corpus_pipeline")
    rows, want = [], set()
    for i, added in enumerate([75, 85, 95, 98, 100, 110] * 5):
        text = long_text(1000 + i, 400)
        rows += [(2 * i, text), (2 * i + 1, f"{text} {long_text(2000 + i, added)}")]
        # 396 runs are common; each added word makes one more.
        want |= {2 * i} if 396 >= 0.8 * (396 + added) else {2 * i, 2 * i + 1}
    kept = pipeline.drop_near_duplicates(
        spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert {r.doc_id for r in kept.collect()} == want


def test_mix_meets_every_target(docs):
    sized = docs.select("doc_id", "source", mixing.count_words(F.col("text")).alias("size"),
                        mixing.mixing_key().alias("key"))
    rows = mixing.taken_words(sized).collect()
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        taken = sum(r.epochs * r["size"] + r.extra for r in own)
        assert taken == round(own[0].target)
        assert all(r.epochs * r["size"] + r.extra <= 3 * r["size"] for r in own)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(words_of(r.text)) for r in mixed.collect()) == \
        sum(r.epochs * r["size"] + r.extra for r in rows)


def test_targets_share_out_what_small_sources_cannot_give():
    sizes = {"a": 10, "b": 100, "c": 890}
    targets = mixing.source_targets(sizes, {"a": 5, "b": 2, "c": 1})
    assert targets == {"a": 30.0, "b": 300.0, "c": 670.0}


def test_packed_pieces_rebuild_every_document(docs):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = packing.packed_documents(docs, folder).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length
        sequences[r.sequence_id].append((r.offset, r.length))
        texts[r.doc_id].append((r.start, bytes(r.ids)))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= packing.CAPACITY
    assert sorted(sequences) == list(range(len(sequences)))
    for doc_id, text, *_ in ROWS:
        if doc_id != 9:  # stands twice
            ids = np.frombuffer(b"".join(x for _, x in sorted(texts[doc_id])), "<u4").tolist()
            assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_shards_have_near_equal_bytes(spark):
    rows = [(i, "x" * (i % 300), "en", "hot" if i % 3 else f"s{i % 7}") for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    shards = defaultdict(list)
    for r in sharding.shard_documents(df).collect():
        assert r.text_crc32 == zlib.crc32(b"x" * (r.doc_id % 300))
        shards[r.shard].append((r.slot, r["size"]))
    assert sorted(shards) == list(range(sharding.SHARDS))
    sizes = [sum(s for _, s in x) for x in shards.values()]
    assert max(sizes) - min(sizes) < 0.05 * sum(sizes) / len(sizes)
    assert all(sorted(slot for slot, _ in x) == list(range(len(x))) for x in shards.values())


def test_archives_round_trip(spark):
    page = "<p>" + "a" * 2000
    pages = spark.createDataFrame(
        [(1, "http://a/ä b", page), (2, None, page), (None, "u", page), (4, "u", None),
         (5, "u", "short"), (6, "u", "short")], "page_id long, url string, html string")
    folder = run_folder(spark, "archives")
    read = warc.read_records(warc.normalize_archives(warc.write_archives(pages, folder), folder))
    got = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes, r.payload_digest)
           for r in read.collect()}
    digest = hashlib.sha1(page.encode()).hexdigest()
    assert got[1] == got[None] == ("revisit", 2, len(page), digest)
    assert got[2] == ("response", None, len(page), digest)
    assert got[5][:3] == got[6][:3] == ("response", None, 5) and got[4][2] == 0


def test_fingerprints_follow_texts(docs):
    rows = fingerprints.fingerprints(docs).collect()
    ordered = sorted(ROWS, key=lambda r: (r[0] is None, r[0] or 0, r[1] or ""))
    texts = [r[1] or "" for r in ordered]
    want = Counter()
    for i, text in enumerate(texts):
        moved = len(text) // 4
        edited = text[:len(text) - moved] + texts[(i + 1) % len(texts)][:moved]
        want[ordered[i][0], hashlib.sha256(edited.encode()).hexdigest()] += 1
    assert Counter((r.doc_id, r.edited_sha256) for r in rows) == want
    parts = {r.doc_id: r.fingerprint for r in rows}
    assert parts[4] == parts[6] != parts[1] and parts[7] == parts[8] == parts[9]


def test_forward_recursion_sums_over_all_state_paths():
    from itertools import product

    numbers = np.random.default_rng(1)
    model = language_model.HiddenMarkovModel(
        numbers.dirichlet(np.ones(3)), numbers.dirichlet(np.ones(3), 3),
        numbers.dirichlet(np.ones(4), 3).T)
    texts = [np.array(x) for x in ([0, 1, 3, 2], [2], [3, 3])]
    for text, log in zip(texts, model.log_probability(texts)):
        total = 0.0
        for path in product(range(3), repeat=len(text)):
            p = model.start[path[0]] * model.emission[text[0], path[0]]
            for t in range(1, len(text)):
                p *= model.transition[path[t - 1], path[t]] * model.emission[text[t], path[t]]
            total += p
        assert np.isclose(np.exp(log), total)


def test_training_counts_every_symbol_and_transition_of_long_texts_once(spark):
    numbers = np.random.default_rng(2)
    model = language_model.HiddenMarkovModel(
        numbers.dirichlet(np.ones(3)), numbers.dirichlet(np.ones(3), 3),
        numbers.dirichlet(np.ones(4), 3).T)
    texts = [numbers.integers(0, 4, n).astype(np.uint16) for n in (1, 255, 256, 257, 1000)]
    docs = spark.createDataFrame([(bytearray(x.tobytes()),) for x in texts], "symbols binary")
    starts, transitions, emissions = language_model._summed_counts(docs, model)
    assert np.isclose(starts.sum(), len(texts))
    assert np.isclose(transitions.sum(), sum(len(x) - 1 for x in texts))
    assert np.allclose(emissions.sum(axis=1), np.bincount(np.concatenate(texts)))


def test_language_model_beats_the_unigram_base_on_held_out_texts(spark, small_dir):
    rows = language_model.language_model_report(spark, small_dir).where("held_out").agg(
        F.sum("score").alias("score"), F.sum("base_score").alias("base")).first()
    assert rows.score > rows.base


def test_toxicity_finds_held_out_labels(spark):
    # Made-up texts; "blorp" stands for an insult.
    rows = [(i, long_text(i, 40) + (" blorp you" if i % 5 == 0 else " thank you"), int(i % 5 == 0))
            for i in range(800)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(
        df.select("doc_id", "text"), df.select("doc_id", "toxic")).collect()}
    held_out = [r for r in rows if zlib.crc32(str(r[0]).encode()) % 4 == 2]
    assert all((scores[i] >= toxicity.THRESHOLD) == bool(toxic) for i, _, toxic in held_out)


def test_pipeline_stages_keep_columns_and_take_empty_tables(docs, spark):
    pipeline = pytest.importorskip("corpus_pipeline")
    for rows in (docs, docs.limit(0)):
        out = rows
        for name, stage in pipeline.STAGES:
            out = stage(spark, out, "")
            folder = run_folder(spark, "stage")
            out.write.parquet(folder)
            out = spark.read.parquet(folder)
            assert name == pipeline.STAGES[-1][0] or out.columns == docs.columns


@pytest.mark.parametrize("operator", [
    line_dedup.without_repeated_lines, quality_rules.judged, near_duplicates.duplicate_groups,
    language_model.scored, sharding.shard_documents, fingerprints.fingerprints])
def test_empty_tables_give_empty_results(docs, operator):
    assert operator(docs.limit(0)).count() == 0


def test_archives_accept_spark_paths():
    assert warc.file_uri("s3a://bucket/pages/a.warc.gz") == "s3://bucket/pages/a.warc.gz"
    assert warc.file_uri("S3N://bucket/a") == "s3://bucket/a"
    for path in ("file:///data/a", "file:/data/a", "/data/s3a", "hdfs://name/a", "s3://bucket/a"):
        assert warc.file_uri(path) == path
