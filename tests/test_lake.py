"""Versioned lake tables: snapshots for readers, nothing lost on failure."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeshelf.sources.files import csv_scan_by_header, parquet_overwrite
from lakeshelf.sources.lake import Lake


def test_readers_keep_their_version_and_failures_change_nothing(spark):
    lake = Lake.fresh(spark, "lake-test")
    first = lake.write(spark.range(10), "silver", "t")
    lake.write(spark.range(20), "silver", "t")
    assert first.count() == 10
    assert lake.read("silver", "t").count() == 20
    failing = spark.range(5).withColumn("x", F.raise_error(F.lit("boom")))
    with pytest.raises(Exception):
        lake.write(failing, "silver", "t")
    reopened = Lake(spark, lake.root)
    assert reopened.exists("silver", "t") and not reopened.exists("silver", "other")
    assert reopened.read("silver", "t").count() == 20


def test_existing_paths_are_never_replaced_unless_asked(spark, tmp_path):
    path = str(tmp_path / "table")
    parquet_overwrite(spark.range(3), path)
    with pytest.raises(Exception):
        parquet_overwrite(spark.range(4), path)
    assert spark.read.parquet(path).count() == 3
    parquet_overwrite(spark.range(4), path, replace=True)
    assert spark.read.parquet(path).count() == 4


def test_last_commit_wins_and_open_readers_see_it(spark, monkeypatch):
    one = Lake.fresh(spark, "lake-test")
    two = Lake(spark, one.root)
    one.write(spark.range(1), "silver", "t")
    assert two.read("silver", "t").count() == 1
    monkeypatch.setattr("time.time_ns", lambda: 5)  # a writer whose clock is far behind
    two.write(spark.range(2), "silver", "t")
    assert one.read("silver", "t").count() == 2


def test_a_landing_folder_has_one_lake(spark):
    lake = Lake.of(spark, "/landing/a/")
    assert lake == Lake.of(spark, "/landing/a") == Lake.of(spark, lake)
    assert lake != Lake.of(spark, "/landing/b")


def test_csv_headers_in_any_order(spark, tmp_path):
    for name, text in {"a b": "id,price,qty\n1,2.5,3\n", "c": "ID,QTY,PRICE\n2,4,7\n",
                       "d": "\ufeffid,price,qty,card\n3,1.5,x,K\n"}.items():
        (tmp_path / f"{name}.csv").write_text(text, encoding="utf-8")
    got = csv_scan_by_header(spark, str(tmp_path))
    assert dict(got.dtypes) == {"id": "int", "price": "double", "qty": "string", "card": "string"}
    assert sorted((r.id, r.price, r.qty, r.card) for r in got.collect()) == [
        (1, 2.5, "3", None), (2, 7.0, "4", None), (3, 1.5, "x", "K")]
