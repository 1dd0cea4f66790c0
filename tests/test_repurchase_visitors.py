"""Waits for the next purchase, and visitors from stored daily summaries."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from lakeshelf.plans import statement
from lakeshelf.plans.approx import visitors
from lakeshelf.plans.customers import repurchase
from lakeshelf.plans.layers import silver
from lakeshelf.session import run_folder
from tests.compare import assert_matches_sql
from tests.conftest import tables_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_waits_match_sql(spark, scale):
    data_dir = os.path.join(tables_root(), scale)
    assert_matches_sql(repurchase.repurchase_survival_job(spark, data_dir),
                       statement("lakeshelf.plans.customers", "repurchase_survival"), data_dir)


def test_open_waits_count_as_long_as_they_lasted(spark):
    # Made up: customer 1 returns after 2 days and then waits 8; customer 2 waits 5, customer 3 returns after 6.
    days = [(1, 0), (1, 2), (2, 5), (3, 4), (3, 10)]
    rows = [(c, dt.datetime(2025, 1, 1) + dt.timedelta(days=d), " Deli") for c, d in days]
    sales = spark.createDataFrame(rows, "customer_id long, timestamp timestamp_ntz, category string")
    got = repurchase.repurchase_survival(sales).orderBy("days").collect()
    # The wait that begins on the last day has length 0 and is never at risk.
    assert [tuple(r)[:4] for r in got] == [("deli", 2, 4, 1), ("deli", 6, 2, 1)]
    assert [r.waiting_share for r in got] == [pytest.approx(0.75), pytest.approx(0.375)]


def test_visitors_follow_exact_counts(spark, small_dir):
    events = silver.silver_events(spark, small_dir).where(
        "customer_id is not null and event_timestamp is not null") \
        .selectExpr("customer_id", "to_date(event_timestamp) as day").toPandas()
    got = visitors.visitors_any_period_job(spark, small_dir).collect()
    assert {(r.last_day, r.days) for r in got} == {(d, n) for d in set(events.day) for n in visitors.PERIODS}
    for r in sorted(got)[::7]:
        period = events[(events.day <= r.last_day) & (events.day > r.last_day - dt.timedelta(days=r.days))]
        assert r.events == len(period)
        assert abs(r.visitors - period.customer_id.nunique()) <= 0.02 * period.customer_id.nunique()


def test_a_new_day_leaves_the_others_alone(spark):
    def day(number, customers):
        return spark.createDataFrame([(c, dt.datetime(2025, 1, number)) for c in customers],
                                     "customer_id long, event_timestamp timestamp_ntz")

    daily = visitors.DailyVisitors(spark, run_folder(spark, "visitors"))
    daily.summarize(day(1, range(100)))
    before = daily.summaries().inputFiles()
    daily.summarize(day(2, range(50, 130)))
    assert set(before) < set(daily.summaries().inputFiles())
    assert daily.between(dt.date(2025, 1, 1), dt.date(2025, 1, 2)) == (130, 180)
    assert daily.between(dt.date(2025, 2, 1), dt.date(2025, 2, 2)) == (0, 0)
