"""Store uploads, corrections and incremental loads.

The upload parser is checked against a brute-force reading of every file
with Python's csv module.
"""

from __future__ import annotations

import csv
import datetime as dt
import math
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from lakeshelf.plans.layers import silver
from lakeshelf.plans.uploads import loads
from lakeshelf.sources import feeds
from lakeshelf.sources.lake import Lake
from lakeshelf.sources.uploads import parse_upload_lines

KINDS = dict(feeds.DECLARED_SALES_FIELDS)
LIMITS = {"int": 2**31, "bigint": 2**63}


def _typed(text, kind):
    if text is None:
        return None, True
    if kind in LIMITS:
        if not re.fullmatch(r"[+-]?[0-9]+", text):
            return None, False
        value = int(text)
        return (value, True) if -LIMITS[kind] <= value < LIMITS[kind] else (None, False)
    if kind == "double":
        try:
            return float(text), True
        except ValueError:
            return None, False
    if kind == "timestamp_ntz":
        try:
            return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S"), True
        except ValueError:
            return None, False
    return text, True


def _clean(line):
    return re.sub("\r$", "", re.sub("^﻿", "", line))


def _fields(text):
    return [None if f == "" else f for f in next(csv.reader([text]))]


def brute_force(lines):
    """(valid rows keyed by file and line, reasons keyed by file and line)."""
    valid, reasons = {}, {}
    for name, group in lines.groupby("file_name"):
        group = group.sort_values("line_no")
        header = [h.lower() if h else h for h in _fields(_clean(group.line.iloc[0]))]
        ok = all(n in header for n in KINDS)
        for row in group.itertuples():
            if row.line_no == 1 or _clean(row.line) == "":
                continue
            key = (name, row.line_no)
            if not ok:
                reasons[key] = "header_missing_column"
                continue
            fields = _fields(_clean(row.line))
            if len(fields) != len(header):
                reasons[key] = "field_count"
                continue
            out, good = {}, True
            for col, kind in KINDS.items():
                value, fine = _typed(fields[header.index(col)], kind)
                out[col], good = value, good and fine
            if good:
                valid[key] = out
            else:
                reasons[key] = "bad_value"
    return valid, reasons


def same_value(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_parser_matches_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    lines = pq.read_table(os.path.join(data_dir, "pos_feed_lines.parquet")).to_pandas()
    want_valid, want_reasons = brute_force(lines)
    parsed = parse_upload_lines(feeds.feed_lines(spark, data_dir)).collect()
    got_valid = {(r.file_name, r.line_no): {c: r[c] for c in KINDS} for r in parsed if r.valid}
    got_reasons = {(r.file_name, r.line_no): r.reason for r in parsed if not r.valid}
    assert got_reasons == want_reasons
    assert got_valid.keys() == want_valid.keys()
    for key, row in want_valid.items():
        assert all(same_value(got_valid[key][c], row[c]) for c in KINDS), key


def test_made_up_lines(spark):
    # Invented upload lines covering each parsing rule.
    header = "TRANSACTION_ID,store_id,customer_id,product_id,category,price,quantity," \
             "discount,revenue,payment_type,region,timestamp,loyalty_card"
    rows = [
        ("uploads/store_7/a.csv", 1, "﻿" + header + "\r"),
        ("uploads/store_7/a.csv", 2, 'T1,7,,5,"Deli, ""Fine""",2.5,3,0,7.5,CARD,Metro,'
                                     '2025-01-01 10:00:00,X\r'),
        ("uploads/store_7/a.csv", 3, ""),
        ("uploads/store_7/a.csv", 4,
         "T2,7,,5,Deli,2.5,three,0,7.5,CARD,Metro,2025-01-01 10:00:00,X"),
        ("uploads/store_7/a.csv", 5, "T3,7,,5,Deli,2.5,3,0,7.5,CARD,Metro,01/01/2025 10:00,X"),
        ("uploads/store_7/a.csv", 6, "T4,7,,5,Deli,2.5,3"),
        ("uploads/store_8/b.csv", 1, "transaction_id,store_id"),
        ("uploads/store_8/b.csv", 2, "T5,8"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string") \
        .withColumn("received_at", F.lit("2025-01-02 00:00:00").cast("timestamp_ntz"))
    parsed = {r.line_no if r.file_name.endswith("a.csv") else -r.line_no: r
              for r in parse_upload_lines(lines).collect()}
    assert parsed[2].valid and parsed[2].category == 'Deli, "Fine"'
    assert parsed[2].quantity == 3 and parsed[2].price == 2.5 and parsed[2].customer_id is None
    assert 3 not in parsed
    assert parsed[4].reason == "bad_value" and parsed[5].reason == "bad_value"
    assert parsed[6].reason == "field_count"
    assert parsed[-2].reason == "header_missing_column"
    audit = {r.file_name: r for r in loads.feed_upload_audit(lines).collect()}
    assert audit["uploads/store_7/a.csv"].store_id == 7
    assert (audit["uploads/store_7/a.csv"].data_lines,
            audit["uploads/store_7/a.csv"].valid_lines) == (4, 1)
    assert audit["uploads/store_8/b.csv"].header_ok is False


def test_audit_adds_up(spark, small_dir):
    audit = loads.feed_upload_audit_job(spark, small_dir)
    ingested = loads.ingest_pos_feed_files_job(spark, small_dir)
    assert audit.agg(F.sum("valid_lines")).first()[0] == ingested.count()
    assert ingested.where(F.col("source_system") != "POS_SYSTEM").count() == 0


def test_upsert_rules_and_rerun(spark, small_dir):
    lake = Lake.fresh(spark, "upsert-test")
    clean = lake.write(silver.silver_sales(spark, small_dir), "silver", "sales")
    before = {r.transaction_id: r for r in clean.collect()}
    uploads = loads.ingest_pos_feed_files(feeds.feed_lines(spark, small_dir), lake)
    latest = {r.transaction_id: r for r in loads.latest_corrections(uploads).collect()}
    once = loads.merge_corrections_into(lake, uploads)
    after = {r.transaction_id: r for r in once.collect()}
    assert len(after) == once.count()
    for tid, row in latest.items():
        good = row.quantity is not None and row.quantity > 0 and row.price is not None \
            and (row.price > 0 or math.isnan(row.price))
        assert (tid in after) == good
        if good:
            assert after[tid].received_at == row.received_at
    for tid, row in before.items():
        if tid not in latest:
            assert all(same_value(a, b) for a, b in zip(after[tid], row))
    twice = loads.merge_corrections_into(lake, uploads)
    assert twice.exceptAll(once).count() == 0 and once.exceptAll(twice).count() == 0


def test_incremental_restart_resumes(spark, odd_dir):
    sales = feeds.sales(spark, odd_dir)
    days = sorted(r[0] for r in sales.select(F.to_date("received_at")).distinct().collect())
    load = loads.IncrementalSalesLoad(Lake.fresh(spark, "incremental-test"))
    for stop in (days[len(days) // 3], days[len(days) // 3], days[2 * len(days) // 3]):
        load.run(sales, until=stop)
        assert load.last_committed_day() == stop
    final = load.run(sales)
    one_shot = silver.silver_sales(spark, odd_dir)
    assert final.exceptAll(one_shot).count() == 0 and one_shot.exceptAll(final).count() == 0


def test_correction_impact_adds_up(spark, small_dir):
    lake = Lake.fresh(spark, "impact-test")
    clean = silver.silver_sales(spark, small_dir)
    uploads = loads.ingest_pos_feed_files(feeds.feed_lines(spark, small_dir), lake)
    impact = loads.late_correction_impact(clean, uploads)
    merged = loads.upsert_corrections(clean, uploads)

    def total(rows):
        rows = rows.where(F.col("timestamp").isNotNull())
        value = F.when(~F.isnan("validated_revenue"), F.col("validated_revenue"))
        return rows.agg(F.coalesce(F.sum(value), F.lit(0.0)), F.count(F.lit(1))).first()

    before, after = total(clean), total(merged)
    change, tx_before, tx_after = impact.agg(
        F.sum("revenue_change"), F.sum("transactions_before"), F.sum("transactions_after")).first()
    assert change == pytest.approx(after[0] - before[0], rel=1e-9, abs=1e-6)
    unchanged_days = clean.where(F.col("timestamp").isNotNull()).select(
        "store_id", F.to_date("timestamp").alias("sale_date")).distinct().join(
        impact.select("store_id", "sale_date"), ["store_id", "sale_date"], "left_anti")
    assert tx_after - tx_before == after[1] - before[1]
    assert impact.where(F.col("revenue_change").isNull()).count() == 0
    assert unchanged_days.count() > 0


def test_late_invalid_survivor_removes_a_kept_sale(spark):
    # Made-up till lines: T1 arrives valid on day 1; on day 2 a row for T1 that
    # sorts first (smaller store) but has quantity 0 arrives and wins the id.
    fields = feeds.ddl(feeds.SALES_FIELDS)
    day1, day2 = dt.datetime(2025, 1, 1, 10), dt.datetime(2025, 1, 2, 10)
    rows = [("T1", 20, 1, 5, "Deli", 2, 3.0, 0.0, 6.0, "CARD", "Metro", day1, day1),
            ("T2", 20, 1, 5, "Deli", 1, 3.0, 0.0, 3.0, "CARD", "Metro", day1, day1),
            ("T1", 10, 1, 5, "Deli", 0, 3.0, 0.0, 0.0, "CARD", "Metro", day1, day2)]
    sales = spark.createDataFrame(rows, fields)
    load = loads.IncrementalSalesLoad(Lake.fresh(spark, "late-survivor"))
    first = {r.transaction_id for r in load.run(sales, until=day1.date()).collect()}
    final = {r.transaction_id for r in load.run(sales).collect()}
    assert first == {"T1", "T2"} and final == {"T2"}
    one_shot = {r.transaction_id for r in silver.clean_sales(sales).collect()}
    assert final == one_shot


def test_long_runs_of_quotes_and_strict_numbers(spark):
    # Made-up junk lines that a recursive or backtracking splitter can't take.
    from lakeshelf.sources.uploads import split_fields, typed
    rows = [("'" + '"' * 8000, 1), ("," * 8000, 8001), ('a,"b,c",d', 3), ('"""a"",b",x', 2)]
    df = spark.createDataFrame(rows, "line string, n int")
    got = df.select(F.size(split_fields(F.col("line"))).alias("got"), "n").collect()
    assert all(r.got == r.n for r in got)
    numbers = spark.createDataFrame([("2.5",), ("-3",), (".5e3",), ("2.5d",), ("7.5f",), (" 2.5",)],
                                    "v string")
    assert [r[0] for r in numbers.select(typed(F.col("v"), "double")).collect()] == \
        [2.5, -3.0, 500.0, None, None, None]
