"""The corpus pipeline as a whole, on small texts made up for the tests."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from lakeshelf.llm import line_dedup, packing
from lakeshelf.session import run_folder

pipeline = pytest.importorskip("corpus_pipeline")


def lines_of(seed: int, lines: int) -> list[str]:
    numbers = np.random.default_rng(seed)
    return [" ".join(f"w{n}" for n in numbers.integers(0, 9000, 12)) for _ in range(lines)]


def test_edited_copies_leave_one_whole_text(spark):
    rows = []
    for copy in range(6):
        lines = lines_of(1, 12)
        lines[copy] = lines[copy].replace(" ", f" edited{copy} ", 1)
        rows.append((copy, "\n".join(lines)))
    own = lines_of(2, 3)
    rows += [(10, "\n".join([lines_of(1, 12)[11], *own])), (11, None), (12, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r.doc_id: r.text for r in line_dedup.deduplicated_documents(docs).collect()}
    # Document 10 has the last line too, and the largest doc_id of its holders.
    assert kept.pop(10) == rows[6][1] and kept.pop(11) is None and kept.pop(12) == ""
    assert list(kept) == [5] and kept[5] == "\n".join(rows[5][1].split("\n")[:11])


@pytest.mark.parametrize("text", [" " * 2_000_000, "a\n" + "\n" * 2_000_000 + " b", "x " * 80_000])
def test_texts_of_white_space_are_encoded(text):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    ids = packing.Encoder(packing.vocabulary_files(folder)).encode(text)
    whole = Tokenizer.from_file(os.path.join(folder, packing.VOCABULARY_FILE))
    assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_pipelines_run_side_by_side(spark):
    folder = run_folder(spark, "corpus")
    rows = [(i, "\n".join(lines_of(i, 5)), "en", f"s{i % 3}", 0) for i in range(40)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{folder}/documents.parquet")
    with ThreadPoolExecutor(2) as threads:
        results = list(threads.map(lambda _: pipeline.run(spark, folder).select(
            "doc_id", "start", "length").collect(), range(2)))
    assert len(results[0]) > 0 and sorted(results[0]) == sorted(results[1])
