"""Zone-free timestamp arithmetic under a daylight-saving session zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakeshelf.functions.clock import epoch_micros, from_epoch_micros, lag_micros, truncate_micros


def test_clock_ignores_the_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:09 on 2025-03-09 does not exist in New York (clocks jump 02:00 -> 03:00).
        rows = [(dt.datetime(2025, 3, 3, 13, 50, 50, 296000),
                 dt.datetime(2025, 3, 9, 2, 9, 59, 281154)),
                (dt.datetime(1969, 12, 31, 23, 59, 59, 500000),
                 dt.datetime(1970, 1, 1, 0, 0, 0, 250000))]
        df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
        got = df.select(lag_micros("b", "a").alias("lag"),
                        from_epoch_micros(epoch_micros("b")).alias("back"),
                        truncate_micros("b", 3_600_000_000).alias("hour")).collect()
        assert got[0].lag == int((rows[0][1] - rows[0][0]) / dt.timedelta(microseconds=1))
        assert got[1].lag == 750_000
        assert [r.back for r in got] == [r[1] for r in rows]
        assert got[0].hour == dt.datetime(2025, 3, 9, 2, 0)
        assert got[1].hour == dt.datetime(1970, 1, 1, 0, 0)
        second_day = F.lit("1970-01-02 00:00:00").cast("timestamp_ntz")
        assert df.select(epoch_micros(second_day)).first()[0] == 86_400_000_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_lags_and_buckets_of_odd_moments(spark):
    # Made-up moments: missing, before 1970, and at the ends of a bucket.
    step = 300_000_000
    epoch, micro = dt.datetime(1970, 1, 1), dt.timedelta(microseconds=1)
    moments = [epoch - micro, epoch, epoch + 299_999_999 * micro, epoch + step * micro,
               dt.datetime(1900, 2, 28, 23, 59, 59, 1), dt.datetime(2199, 12, 31, 23, 59, 59, 999_999)]
    rows = [(at, other) for at in moments for other in moments] + [(None, epoch), (epoch, None)]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    got = df.select("a", "b", epoch_micros("a").alias("micros"), lag_micros("b", "a").alias("lag"),
                    truncate_micros("a", step).alias("bucket"))
    assert dict(got.dtypes) | {"a": "", "b": ""} == {
        "a": "", "b": "", "micros": "bigint", "lag": "bigint", "bucket": "timestamp_ntz"}
    for r in got.collect():
        micros = None if r.a is None else (r.a - epoch) // micro
        assert r.micros == micros
        assert r.lag == (None if r.a is None or r.b is None else (r.b - r.a) // micro)
        assert r.bucket == (None if r.a is None else epoch + micros // step * step * micro)


def test_lags_and_buckets_need_no_decimals(spark):
    df = spark.createDataFrame([], "a timestamp_ntz, b timestamp_ntz")
    plan = df.select(lag_micros("b", "a"), truncate_micros("a", 300_000_000))
    assert "decimal" not in plan._jdf.queryExecution().optimizedPlan().toString().lower()
