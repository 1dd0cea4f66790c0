"""Demand forecasts: the seasonal naive matches its SQL, the model beats it."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from lakeshelf.plans import statement
from lakeshelf.plans.forecasting import demand
from lakeshelf.plans.layers import silver
from lakeshelf.sources.lake import Lake
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_seasonal_naive_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(demand.seasonal_naive_forecast_job(spark, data_dir),
                       statement("lakeshelf.plans.forecasting", "seasonal_naive_forecast"),
                       data_dir)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "tiny_dir"])
def test_model_beats_seasonal_naive_on_holdout(spark, request, which):
    data_dir = request.getfixturevalue(which)
    backtest = demand.demand_forecast_backtest_job(spark, data_dir)
    model, baseline, pairs = backtest.agg(F.sum("model_abs_error"), F.sum("baseline_abs_error"),
                                          F.count(F.lit(1))).first()
    naive_pairs = demand.seasonal_naive_forecast_job(spark, data_dir).select(
        "store_id", "category").distinct().count()
    assert pairs == naive_pairs
    assert model <= baseline
    if which == "small_dir":
        actual, forecast = backtest.agg(F.sum("actual_units"), F.sum("model_units")).first()
        assert forecast >= actual / 2


def test_daily_forecast_shape_and_run_record(spark, small_dir):
    sales = silver.silver_sales(spark, small_dir)
    signals = silver.silver_signals(spark, small_dir)
    forecast, params = demand.demand_model(sales, signals)
    rows = forecast.collect()
    as_of = dt.date.fromisoformat(params["as_of"])
    days = {r.forecast_date for r in rows}
    assert days == {as_of + dt.timedelta(days=i) for i in range(1, 29)}
    pairs = {(r.store_id, r.category) for r in rows}
    assert len(rows) == 28 * len(pairs)
    assert all(math.isfinite(r.forecast_units) and r.forecast_units >= 0 for r in rows)
    run = demand.record_run(Lake.fresh(spark, "forecast-test"), params,
                            demand.demand_forecast_backtest(sales, signals)).first()
    assert run.model == demand.MODEL_NAME
    assert json.loads(run.parameters)["window_days"] == demand.WINDOW_DAYS
    assert run.holdout_model_abs_error <= run.holdout_baseline_abs_error
