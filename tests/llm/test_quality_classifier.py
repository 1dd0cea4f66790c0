"""Quality scores: held-out accuracy, and the learner against plain sums."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeshelf.llm import quality_classifier as classifier
from lakeshelf.llm.words import WordHashes
from tests.conftest import tables_root


def test_held_out_documents_are_judged_well(spark):
    data_dir = os.path.join(tables_root(), "sf0.1")
    result = classifier.quality_score_report(spark, data_dir)
    assert result.columns == ["doc_id", "held_out", "score", "predicted"]
    rows = result.join(spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    assert all(r.predicted == (r.score >= 0.3) and 0 <= r.score <= 1 for r in rows)
    bad = [r.predicted for r in rows if r.held_out and r.quality == 0]
    good = [r.predicted for r in rows if r.held_out and r.quality == 1]
    assert 1 - np.mean(bad) > 0.93 and np.mean(good) > 0.99


def test_sparse_products_equal_plain_sums():
    weights = np.random.default_rng(1).normal(size=50)
    rows = [np.array([1, 4, 9]), np.array([], int), np.array([49]), np.arange(50)]
    sparse = classifier.SparseRows.of(rows)
    assert sparse.dot(weights) == pytest.approx([weights[r].sum() for r in rows])
    assert classifier.SparseRows.of([]).dot(weights).size == 0


def test_repetition_is_one_feature():
    a, b = (classifier.places(x, WordHashes()) for x in (b"one one one", b"two two two two"))
    assert len(np.intersect1d(a, b)) == 2  # a repeated word, and one repeated again


def test_odd_rows_get_defined_scores(spark):
    # Made-up texts: bad ones are all symbols.
    texts = ["plain words here"] * 40 + ["@@ ## @@ ##"] * 40
    docs = spark.createDataFrame(
        [*((i, x, 0.5) for i, x in enumerate(texts)), (100, None, 0.5), (101, "", 0.5),
         (None, "plain words here", 0.5), (102, "plain words here " * 50_000, 0.5), (103, "", 0.5)],
        "doc_id long, text string, score double")
    labels = spark.createDataFrame([*((i, int(i < 40)) for i in range(80)), (3, 0), (None, 0), (7, None)],
                                   "doc_id long, quality int")
    got = {r.doc_id: r.score for r in classifier.quality_scores(docs, labels).collect()}
    assert len(got) == 85 and got[100] == got[101] == got[103]
    assert min(got[1], got[102], got[None]) > 0.5 > got[70]
    assert classifier.quality_scores(docs.limit(0), labels).count() == 0
    unlabelled = classifier.quality_scores(docs, labels.limit(0))
    assert unlabelled.where(F.col("score") != 0.5).count() == 0
