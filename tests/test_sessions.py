"""Hour-sliced gap sessions agree with a brute-force sessionization."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeshelf.operators.sessions import gap_sessions, timestamp_of

GAP = dt.timedelta(minutes=30)


def made_up_events():
    # Made-up click stream: a crawler every 2 s for five hours, gaps of exactly
    # 30 minutes and of 30 minutes plus 1 microsecond across hour boundaries,
    # repeated timestamps, and rows without a customer or a time.
    start = dt.datetime(2025, 3, 9, 0, 55, 0)
    rows = [(1, start + dt.timedelta(seconds=2 * i)) for i in range(9000)]
    t = dt.datetime(2025, 6, 1, 9, 45, 0)
    for gap in [GAP, GAP, GAP + dt.timedelta(microseconds=1), dt.timedelta(0), GAP * 3]:
        t = t + gap
        rows.append((2, t))
    rows += [(3, dt.datetime(2025, 6, 1, 23, 50)), (3, dt.datetime(2025, 6, 2, 0, 20)),
             (3, dt.datetime(2025, 6, 2, 0, 50, 0, 1)), (None, dt.datetime(2025, 6, 1)),
             (4, None)]
    return rows


def brute_force(rows, split_at_gap):
    sessions = {}
    per_key = {}
    for key, when in rows:
        if key is not None and when is not None:
            per_key.setdefault(key, []).append(when)
    for key, times in per_key.items():
        times.sort()
        number, first, last, count = 0, None, None, 0
        for when in times:
            gap = None if last is None else when - last
            new = gap is None or (gap >= GAP if split_at_gap else gap > GAP)
            if new:
                if last is not None:
                    sessions[(key, number)] = (first, last, count)
                number, first, count = number + 1, when, 0
            last, count = when, count + 1
        sessions[(key, number)] = (first, last, count)
    return sessions


@pytest.mark.parametrize("split_at_gap", [False, True])
def test_sessions_match_brute_force(spark, split_at_gap):
    rows = made_up_events()
    df = spark.createDataFrame(rows, "customer_id bigint, t timestamp_ntz")
    local = gap_sessions(df, "customer_id", "t", [F.count(F.lit(1)).alias("_n")],
                         split_at_gap=split_at_gap)
    got = {(r.customer_id, r.session_number): (r.start, r.end, r.n) for r in
           local.groupBy("customer_id", "session_number")
           .agg(timestamp_of(F.min("session_start_us")).alias("start"),
                timestamp_of(F.max("session_end_us")).alias("end"),
                F.sum("_n").alias("n")).collect()}
    assert got == brute_force(rows, split_at_gap)
