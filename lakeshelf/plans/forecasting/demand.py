"""Daily demand forecasts per store and category.

Units are summed per (store, normalized category, day); days without sales
count as 0.  Every step works on that daily table, whose size is bounded by
stores x categories x days, never by the number of sales.

* Seasonal naive: a day's forecast is the units of the same weekday one week
  earlier.
* Demand model ("signal-adjusted rolling mean"): a pair's forecast is the mean
  of its daily units over the last :data:`WINDOW_DAYS` days before the forecast
  origin, multiplied on public holidays by the holiday factor: mean units per
  pair-day on holidays over mean units on other days, fitted on the same
  history.  Days the signal calendar does not cover get factor 1.  Most pairs
  sell nothing on most days, so a median would forecast 0 for them; the mean
  keeps the total right.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.functions.text import with_normalized
from lakeshelf.plans.layers import silver
from lakeshelf.plans.signals.daily import signals_calendar_fill
from lakeshelf.session import materialize
from lakeshelf.sources.lake import Lake

PAIR = ["store_id", "category"]
RECENT_DAYS = 28
HORIZON_DAYS = 28
NAIVE_DAYS = 7
WINDOW_DAYS = 56
MODEL_NAME = "signal_adjusted_rolling_mean"


def daily_units(clean_sales: DataFrame) -> DataFrame:
    """Units per store, normalized category and sale date.

    Materialized once: the span, the fit and the scoring all read it, and it
    is small (stores x categories x days) next to the sales it summarizes.
    """
    rows = with_normalized(clean_sales.where(F.col("timestamp").isNotNull()), "category")
    return materialize(rows.groupBy("store_id", "category", F.to_date("timestamp").alias("day"))
                       .agg(F.sum("quantity").alias("units")))


def day_span(daily: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """First and last sale date (``as_of``)."""
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    return first, last


def active_pairs(daily: DataFrame, as_of: dt.date) -> DataFrame:
    """Pairs with a sale in the :data:`RECENT_DAYS` days ending at as_of."""
    return (daily.where(F.col("day") > F.date_sub(F.lit(as_of), RECENT_DAYS))
            .select(*PAIR).distinct())


def _on_pair_day(left: DataFrame, right: DataFrame, right_day: str) -> Column:
    return ((left["store_id"] == right["_s"]) & left["category"].eqNullSafe(right["_c"])
            & (left["day"] == right[right_day]))


def filled_units(daily: DataFrame, pairs: DataFrame, first: dt.date,
                 last: dt.date) -> DataFrame:
    """Units of every pair on every day from ``first`` to ``last``, 0 on
    days without sales.  Each pair row expands into its calendar."""
    grid = pairs.withColumn("day", F.explode(F.sequence(F.lit(first), F.lit(last))))
    found = daily.select(F.col("store_id").alias("_s"), F.col("category").alias("_c"),
                         F.col("day").alias("_d"), "units")
    joined = grid.join(found, _on_pair_day(grid, found, "_d"), "left")
    return joined.select(*PAIR, "day", F.coalesce("units", F.lit(0)).cast("bigint").alias("units"))


def seasonal_naive_forecast(clean_sales: DataFrame,
                            daily: DataFrame | None = None) -> DataFrame:
    """Next week's units per active pair: the same weekday of the last week."""
    daily = daily_units(clean_sales) if daily is None else daily
    _, as_of = day_span(daily)
    if as_of is None:
        return daily.select(*PAIR, F.col("day").alias("forecast_date"),
                            F.col("units").cast("bigint").alias("forecast_units"))
    last_week = filled_units(daily, active_pairs(daily, as_of),
                             as_of - dt.timedelta(days=NAIVE_DAYS - 1), as_of)
    return last_week.select(*PAIR, F.date_add("day", NAIVE_DAYS).alias("forecast_date"),
                            F.col("units").alias("forecast_units"))


def holiday_calendar(clean_signals: DataFrame) -> DataFrame:
    """Holiday flag per calendar day (null where the provider sent nothing)."""
    return signals_calendar_fill(clean_signals).select(F.col("date").alias("day"),
                                                       F.col("holiday_flag").alias("holiday"))


def fit(daily: DataFrame, pairs: DataFrame, holidays: DataFrame, first: dt.date,
        end: dt.date) -> tuple[DataFrame, float]:
    """Fit on days up to ``end``: per-pair mean level and holiday factor."""
    history = filled_units(daily, pairs, first, end)
    recent = history.where(F.col("day") > F.lit(end - dt.timedelta(days=WINDOW_DAYS)))
    levels = recent.groupBy(*PAIR).agg(F.avg("units").alias("level"))
    flagged = history.join(F.broadcast(holidays), "day")
    holiday_mean, normal_mean = flagged.agg(
        F.avg(F.when(F.col("holiday") == 1, F.col("units"))),
        F.avg(F.when(F.col("holiday") == 0, F.col("units")))).first()
    factor = 1.0
    if holiday_mean is not None and normal_mean:
        factor = float(holiday_mean) / float(normal_mean) or 1.0
    return levels, factor


def predict(levels: DataFrame, factor: float, holidays: DataFrame, pairs: DataFrame,
            first: dt.date, last: dt.date) -> DataFrame:
    """Forecast units of each pair on each day from ``first`` to ``last``."""
    grid = (pairs.withColumn("day", F.explode(F.sequence(F.lit(first), F.lit(last))))
            .join(F.broadcast(holidays), "day", "left"))
    level = levels.select(F.col("store_id").alias("_s"), F.col("category").alias("_c"), "level")
    joined = grid.join(level, (grid["store_id"] == level["_s"])
                       & grid["category"].eqNullSafe(level["_c"]), "left")
    scale = F.when(F.col("holiday") == 1, F.lit(factor)).otherwise(F.lit(1.0))
    forecast = F.greatest(F.coalesce("level", F.lit(0.0)) * scale, F.lit(0.0))
    return joined.select(*PAIR, F.col("day").alias("forecast_date"),
                         forecast.cast("double").alias("forecast_units"))


def demand_forecast_backtest(clean_sales: DataFrame, clean_signals: DataFrame,
                             daily: DataFrame | None = None) -> DataFrame:
    """Model against seasonal naive on the last 28 days, per active pair;
    the model is fitted on the days before them only."""
    daily = daily_units(clean_sales) if daily is None else daily
    first, as_of = day_span(daily)
    pairs = active_pairs(daily, as_of)
    holidays = holiday_calendar(clean_signals)
    cutoff = as_of - dt.timedelta(days=HORIZON_DAYS)
    levels, factor = fit(daily, pairs, holidays, first, cutoff)
    forecast = predict(levels, factor, holidays, pairs, cutoff + dt.timedelta(days=1), as_of)
    actual = filled_units(daily, pairs, cutoff - dt.timedelta(days=NAIVE_DAYS - 1), as_of)
    earlier = actual.select(F.col("store_id").alias("_s"), F.col("category").alias("_c"),
                            F.date_add("day", NAIVE_DAYS).alias("_d"),
                            F.col("units").alias("_week_before"))
    holdout = actual.where(F.col("day") > F.lit(cutoff))
    holdout = holdout.join(earlier, _on_pair_day(holdout, earlier, "_d"), "left")
    fc = forecast.select(F.col("store_id").alias("_s"), F.col("category").alias("_c"),
                         F.col("forecast_date").alias("_f"), "forecast_units")
    scored = holdout.join(fc, _on_pair_day(holdout, fc, "_f"), "left")
    return (scored.groupBy(*PAIR)
            .agg(F.sum("units").cast("bigint").alias("actual_units"),
                 F.sum(F.abs(F.col("units") - F.col("_week_before"))).cast("bigint")
                 .alias("baseline_abs_error"),
                 F.sum("forecast_units").alias("model_units"),
                 F.sum(F.abs(F.col("units") - F.col("forecast_units"))).alias("model_abs_error")))


def demand_model(clean_sales: DataFrame, clean_signals: DataFrame,
                 daily: DataFrame | None = None) -> tuple[DataFrame, dict]:
    """The 28-day forecast after the data ends, and the fitted parameters."""
    daily = daily_units(clean_sales) if daily is None else daily
    first, as_of = day_span(daily)
    pairs = active_pairs(daily, as_of)
    holidays = holiday_calendar(clean_signals)
    levels, factor = fit(daily, pairs, holidays, first, as_of)
    forecast = predict(levels, factor, holidays, pairs, as_of + dt.timedelta(days=1),
                       as_of + dt.timedelta(days=HORIZON_DAYS))
    params = {"window_days": WINDOW_DAYS, "horizon_days": HORIZON_DAYS,
              "recent_days": RECENT_DAYS, "holiday_factor": factor, "as_of": as_of.isoformat()}
    return forecast, params


def demand_forecast_daily(clean_sales: DataFrame, clean_signals: DataFrame) -> DataFrame:
    """Units per active pair for each of the 28 days after the data ends."""
    return demand_model(clean_sales, clean_signals)[0]


def record_run(lake: Lake, params: dict, backtest: DataFrame) -> DataFrame:
    """Store the model name, its parameters and its hold-out errors."""
    errors = backtest.agg(F.sum("model_abs_error").alias("holdout_model_abs_error"),
                          F.sum("baseline_abs_error").cast("double")
                          .alias("holdout_baseline_abs_error"))
    run = errors.select(F.lit(MODEL_NAME).alias("model"),
                        F.lit(json.dumps(params, sort_keys=True)).alias("parameters"),
                        "holdout_model_abs_error", "holdout_baseline_abs_error")
    return lake.write(run, "reports", "demand_model_runs")


def landed_daily_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_units(silver.silver_sales(spark, data_dir))


def seasonal_naive_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal naive next-week forecast from the landed sales."""
    return seasonal_naive_forecast(silver.silver_sales(spark, data_dir),
                                   daily=landed_daily_units(spark, data_dir))


def demand_forecast_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest of the demand model from the landed feeds."""
    return demand_forecast_backtest(silver.silver_sales(spark, data_dir),
                                    silver.silver_signals(spark, data_dir),
                                    daily=landed_daily_units(spark, data_dir))


def demand_forecast_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """28-day demand forecast; the model run is recorded beside it."""
    sales = silver.silver_sales(spark, data_dir)
    signals = silver.silver_signals(spark, data_dir)
    daily = landed_daily_units(spark, data_dir)
    lake = Lake.of(spark, data_dir)
    forecast, params = demand_model(sales, signals, daily=daily)
    record_run(lake, params, demand_forecast_backtest(sales, signals, daily=daily))
    return lake.write(forecast, "gold", "demand_forecast_daily")
