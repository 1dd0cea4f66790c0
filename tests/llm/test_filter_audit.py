"""The filter audit against running the filters one by one in every order."""

from __future__ import annotations

import re
from itertools import permutations

from lakeshelf.llm import filter_audit

SCHEMA = "doc_id long, text string, lang string, mask string, part string"
LONG = " ".join(f"w{i}" for i in range(250))

# Made-up texts that fail various filters, with columns whose names clash.
ROWS = [
    (1, LONG, "en"), (2, LONG, "en"), (3, LONG, "de"), (4, None, "en"), (5, "", None),
    (6, LONG.upper(), "en"), (7, LONG + " #", "de"), (8, "again " * 300, "en"),
    (9, "AGAIN | " * 300, None), (10, "Few WORDS", "en"), (11, "Few WORDS", "en"),
    (12, "é " * 10_000, "fr"), (13, LONG + " &", "en"), (14, " \t\n", "de"),
]
LABELS = [(1, 1, 0), (2, 1, 1), (4, 0, 1), (6, 1, None), (6, 0, 1), (9, None, 1), (11, 1, 0),
          (99, 1, 1), (None, 1, 1)]


def failures(text: str, earlier: list[str]) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    failed = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": re.search(r"[#$%&*|]", text) is not None,
        "E": text in earlier}
    return {name for name, bad in failed.items() if bad}


def one_by_one() -> dict[tuple, tuple]:
    good = {i for i, quality, _ in LABELS if quality == 1}
    toxic = {i for i, _, bad in LABELS if bad == 1}
    docs = [(i, lang or "", failures(text or "", [t or "" for _, t, _ in ROWS[:n]]))
            for n, (i, text, lang) in enumerate(ROWS)]
    steps, shares = {}, {}
    for part in {lang for _, lang, _ in docs}:
        of_part = [(i, failed) for i, lang, failed in docs if lang == part]
        for order in map("".join, permutations("ABCDE")):
            left = of_part
            for step, name in enumerate(order, 1):
                removed = [i for i, failed in left if name in failed]
                gone = {i for i, _ in of_part} - {i for i, _ in left}
                left = [x for x in left if x[0] not in removed]
                steps[part, order, step] = (
                    len(left), len(removed),
                    sum(i in gone and name in failed for i, failed in of_part),
                    sum(failed == {name} for _, failed in of_part),
                    len(good.intersection(removed)), len(toxic.intersection(removed)))
                shares[part, name] = shares.get((part, name), 0) + len(removed)
    return {key: (*row, shares[key[0], key[1][key[2] - 1]]) for key, row in steps.items()}


def test_every_order_is_counted(spark, tmp_path):
    rows = [(*row, "x", "y") for row in ROWS]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int") \
        .write.parquet(f"{tmp_path}/labels.parquet")
    result = filter_audit.filter_audit_report(spark, str(tmp_path))
    assert result.columns == ["part", "filter_order", "step", "kept", "removed", "redundant",
                              "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {tuple(r[:3]): tuple(r[3:]) for r in result.collect()} == one_by_one()


def test_repeated_rows_and_missing_ids(spark):
    rows = [(None, LONG, "en"), (7, LONG, "en"), (7, LONG, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    first = filter_audit.filter_interactions(docs, labels).where("filter_order = 'EABCD' and step = 1")
    assert [(r.kept, r.removed) for r in first.collect()] == [(1, 2)]
    assert filter_audit.filter_interactions(docs.limit(0), labels).count() == 0


def test_counts_do_not_run_into_the_next_field():
    sums = filter_audit.PartSums()
    times = 10 ** 13
    sums.add_document(0b00001, filter_audit.removal_counter(0b00001), True, False, times)
    packed = sums.row()[0]
    fields = [int.from_bytes(packed[i: i + 8], "little") for i in range(0, 8 * 600, 8)]
    assert fields.count(times) == 120 and fields.count(0) == 480
