"""Order plans and churn scores: their rules, and quality against plain baselines."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from lakeshelf.plans.customers import churn
from lakeshelf.plans.forecasting import replenishment
from lakeshelf.plans.layers import silver
from tests.conftest import duck_for, tables_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_orders_cover_demand(spark, scale):
    data_dir = os.path.join(tables_root(), scale)
    rows = replenishment.replenishment_plan_job(spark, data_dir).collect()
    stock = duck_for(data_dir).execute("""
        SELECT product_id, sum(coalesce(stock_level, 0)), sum(coalesce(reorder_point, 0)) FROM (
            SELECT *, row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY snapshot_date DESC,
                stock_level, reorder_point NULLS LAST, supplier_id NULLS LAST, last_restock_date NULLS LAST) AS k
            FROM inventory_snapshots WHERE stock_level >= 0 AND warehouse_id IS NOT NULL)
        WHERE k = 1 GROUP BY 1""").fetchall()
    assert sorted((r.product_id, r.stock_on_hand, r.reorder_level) for r in rows) == sorted(stock)
    for r in rows:
        assert r.order_units == max(0, math.ceil(r.forecast_units + r.reorder_level - r.stock_on_hand))
        assert 0 <= r.plain_units < math.inf and 0 <= r.forecast_units < math.inf and r.backtest_units >= 0


def test_backtest_beats_repeating_the_weeks_before(spark, small_dir):
    sales, signals = silver.silver_sales(spark, small_dir), silver.silver_signals(spark, small_dir)
    inventory = sales.select("product_id", F.lit(0).alias("stock_level"), F.lit(0).alias("reorder_point")).distinct()
    plan, _ = replenishment.replenishment_plan(
        inventory, sales, signals, spark.read.parquet(f"{small_dir}/signal_plan.parquet"))
    rows = plan.collect()
    assert sum(abs(r.actual_units - r.backtest_units) for r in rows) < \
        0.9 * sum(abs(r.actual_units - r.units_before) for r in rows)
    assert sum(r.backtest_units for r in rows) > sum(r.actual_units for r in rows) / 2


def test_lift_of_holidays_and_promotions():
    # Made-up days: 100 units, 50 more on holidays, up to 40 more with promotions.
    days = [dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(60)]
    signals = {d: (int(i % 10 == 0), i % 5 / 5) for i, d in enumerate(days)}
    lift = replenishment.fitted_lift({d: 100 + 50 * h + 40 * p for d, (h, p) in signals.items()}, signals)
    assert (lift.holiday, lift.promotion) == (pytest.approx(0.5), pytest.approx(0.4))
    assert lift.of({}, days[0]) == pytest.approx(1 + 0.4 * 0.4)
    assert replenishment.fitted_lift({}, signals) == replenishment.Lift()


def test_a_revised_plan_counts_as_announced_last(spark):
    day, first, last = dt.date(2026, 1, 5), dt.date(2025, 12, 1), dt.date(2025, 12, 9)
    plan = spark.createDataFrame([(day, 0, 0.9, first), (day, 0, 0.2, last)],
                                 "date date, holiday_flag int, promotion_intensity double, announced_on date")
    assert replenishment.known_signals(replenishment.latest_plan(plan)) == {day: (0, 0.2)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_churn_scores_beat_the_base_share(spark, scale):
    data_dir = os.path.join(tables_root(), scale)
    scores = churn.customer_churn_scores_job(spark, data_dir).collect()
    sales = silver.silver_sales(spark, data_dir).where("customer_id is not null and timestamp is not null") \
        .select("customer_id", F.to_date("timestamp").alias("day")).distinct().collect()
    end = max(r.day for r in sales)
    want = {}
    for scored_on in (end - dt.timedelta(days=60), end):
        for r in sales:
            if 0 <= (scored_on - r.day).days < 180:
                want[scored_on, r.customer_id] = None if scored_on == end else True
    for r in sales:
        if (end - r.day).days < 60 and (end - dt.timedelta(days=60), r.customer_id) in want:
            want[end - dt.timedelta(days=60), r.customer_id] = False
    assert {(r.scored_on, r.customer_id): r.churned for r in scores} == want and len(scores) == len(want)
    assert all(0 <= r.churn_probability <= 1 for r in scores)
    known = [(r.churn_probability, r.churned) for r in scores if r.churned is not None]
    share = sum(c for _, c in known) / len(known)
    assert sum((p - c) ** 2 for p, c in known) < sum((share - c) ** 2 for _, c in known)


def test_scores_ignore_what_comes_later(spark):
    # Made-up customers; the last sale date is the same in both histories.
    start = dt.datetime(2025, 1, 1)
    known = [(c, start + dt.timedelta(days=d)) for c in range(40) for d in range(c % 7, 300, 9 + 3 * c)]
    later = [(c, start + dt.timedelta(days=d)) for c in range(0, 40, 3) for d in range(305, 355, 5)]
    last = [(99, start + dt.timedelta(days=360))]
    events = spark.createDataFrame([(1, start)], "customer_id long, event_timestamp timestamp_ntz")

    def scores(rows):
        sales = spark.createDataFrame(rows, "customer_id long, timestamp timestamp_ntz")
        return {r.customer_id: round(r.churn_probability, 9) for r in
                churn.customer_churn_scores(sales, events).where("churned is not null").collect()}

    assert scores(known + last) == scores(known + later + last)
