"""How many units of each product to order for the coming weeks.

A product sells at its own level, and holidays and promotions lift all products
alike.  The lift is fitted on the daily totals.  A product's level is what it
sold per ordinary day over the last months, so that a few promotion days don't
count as lasting demand.  Unusually large quantities, mostly typing errors at the
till, count only up to what 99 in 100 lines stay below.

Planned signals then give the forecast: a plan that is revised counts as
announced last.  The same model, fitted on what was known four weeks before the
sales end, is compared with what sold since.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.plans.inventory.stock import current_inventory_state
from lakeshelf.plans.layers import silver
from lakeshelf.plans.signals.daily import signals_calendar_fill
from lakeshelf.session import materialize
from lakeshelf.sources import feeds
from lakeshelf.sources.lake import Lake

HORIZON_DAYS = 28
LEVEL_DAYS = 280
USUAL_SHARE = 0.99
MIN_FITTED_DAYS = 28
MODEL_NAME = "product_level_with_signal_lift"

Signals = dict[dt.date, tuple[float | None, float | None]]


@dataclass(frozen=True)
class Lift:
    """Sales of a day relative to one without holiday and promotion."""

    holiday: float = 0.0
    promotion: float = 0.0
    usual_promotion: float = 0.0  # stands in where the level isn't known

    def of(self, signals: Signals, day: dt.date) -> float:
        holiday, promotion = signals.get(day, (None, None))
        promotion = self.usual_promotion if promotion is None else promotion
        return max(0.0, 1 + self.holiday * (holiday or 0) + self.promotion * promotion)

    def total(self, signals: Signals, first: dt.date, days: int) -> float:
        return sum(self.of(signals, first + dt.timedelta(days=i)) for i in range(days))


def fitted_lift(totals: dict[dt.date, float], signals: Signals) -> Lift:
    """Least squares over the days whose signals are known; one row per day."""
    known = [(signals[day], units) for day, units in totals.items()
             if day in signals and None not in signals[day]]
    if len(known) < MIN_FITTED_DAYS:
        return Lift()
    flags = np.array([s for s, _ in known], float)
    design = np.column_stack([np.ones(len(flags)), flags])
    plain, holiday, promotion = np.linalg.lstsq(design, np.array([u for _, u in known], float))[0]
    if plain <= 0:
        return Lift()
    return Lift(float(holiday / plain), float(promotion / plain), float(flags[:, 1].mean()))


def known_signals(rows: DataFrame) -> Signals:
    """(date, holiday_flag, promotion_intensity) rows, one per calendar day, as a dictionary."""
    promotion = F.when(~F.isnan("promotion_intensity"), F.col("promotion_intensity"))
    return {r[0]: (r[1], r[2]) for r in rows.where(F.col("date").isNotNull())
            .select("date", "holiday_flag", promotion).collect()}


def latest_plan(signal_plan: DataFrame) -> DataFrame:
    """The plan of each day as announced last."""
    return (signal_plan.groupBy("date")
            .agg(F.max(F.struct("announced_on", "holiday_flag", "promotion_intensity")).alias("last"))
            .select("date", "last.holiday_flag", "last.promotion_intensity"))


def daily_units(clean_sales: DataFrame) -> DataFrame:
    """(product_id, day, units, usual_units); stored, as several steps read it."""
    dated = clean_sales.where(F.col("timestamp").isNotNull())
    usual = dated.agg(F.percentile_approx("quantity", USUAL_SHARE).alias("usual"))  # one row
    return materialize(
        dated.select("product_id", "timestamp", "quantity").join(F.broadcast(usual))
        .groupBy("product_id", F.to_date("timestamp").alias("day"))
        .agg(F.sum("quantity").alias("units"),
             F.sum(F.least("quantity", "usual")).alias("usual_units")))


def levels(daily: DataFrame, signals: Signals, first: dt.date,
           last: dt.date) -> tuple[DataFrame, Lift]:
    """(product_id, level): units per ordinary day, from sales up to ``last``."""
    known = daily.where(F.col("day") <= F.lit(last))
    totals = {r["day"]: float(r["units"]) for r in
              known.groupBy("day").agg(F.sum("usual_units").alias("units")).collect()}
    lift = fitted_lift(totals, signals)
    start = max(first, last - dt.timedelta(days=LEVEL_DAYS - 1))
    ordinary_days = lift.total(signals, start, (last - start).days + 1) or 1.0
    return (known.where(F.col("day") >= F.lit(start)).groupBy("product_id")
            .agg((F.sum("usual_units") / ordinary_days).alias("level"))), lift


def replenishment_plan(inventory_state: DataFrame, clean_sales: DataFrame, clean_signals: DataFrame,
                       signal_plan: DataFrame) -> tuple[DataFrame, dict]:
    """One row per stocked product, and the parameters of the model."""
    stocked = inventory_state.groupBy("product_id").agg(
        F.coalesce(F.sum("stock_level"), F.lit(0)).alias("stock_on_hand"),
        F.coalesce(F.sum("reorder_point"), F.lit(0)).alias("reorder_level"))
    daily = daily_units(clean_sales)
    first, end = daily.agg(F.min("day"), F.max("day")).first()
    names = ["forecast_units", "plain_units", "actual_units", "backtest_units", "units_before"]
    if end is None:  # nothing was sold yet
        return _orders(stocked.withColumns({c: F.lit(0.0) for c in names})), {}
    signals, plan = known_signals(signals_calendar_fill(clean_signals)), known_signals(latest_plan(signal_plan))
    horizon, one_day = dt.timedelta(days=HORIZON_DAYS), dt.timedelta(days=1)
    level, lift = levels(daily, signals, first, end)
    earlier, earlier_lift = levels(daily, signals, first, end - horizon)
    recent = daily.where(F.col("day") > F.lit(end - 2 * horizon)).groupBy("product_id").agg(
        F.sum(F.when(F.col("day") > F.lit(end - horizon), F.col("units"))).alias("actual_units"),
        F.sum(F.when(F.col("day") <= F.lit(end - horizon), F.col("units"))).alias("units_before"))
    lifted = {"forecast_units": F.col("level") * lift.total(plan, end + one_day, HORIZON_DAYS),
              "plain_units": F.col("level") * HORIZON_DAYS}
    tested = F.col("level") * earlier_lift.total(signals, end - horizon + one_day, HORIZON_DAYS)
    rows = (stocked.join(level.withColumns(lifted).drop("level"), "product_id", "left")
            .join(earlier.select("product_id", tested.alias("backtest_units")), "product_id", "left")
            .join(recent, "product_id", "left").fillna(0, names))
    return _orders(rows), {"end": end.isoformat(), "level_days": LEVEL_DAYS, **asdict(lift)}


def _orders(rows: DataFrame) -> DataFrame:
    needed = F.ceil(F.col("forecast_units") + F.col("reorder_level") - F.col("stock_on_hand"))
    return rows.select(
        "product_id", "stock_on_hand", "reorder_level", "forecast_units", "plain_units",
        F.greatest(needed, F.lit(0)).cast("bigint").alias("order_units"),
        F.col("actual_units").cast("bigint").alias("actual_units"), "backtest_units",
        F.col("units_before").cast("bigint").alias("units_before"))


def replenishment_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plan from the landed feeds; the model and its errors are recorded with the run."""
    plan, parameters = replenishment_plan(
        current_inventory_state(silver.silver_inventory(spark, data_dir)),
        silver.silver_sales(spark, data_dir), silver.silver_signals(spark, data_dir),
        feeds.read_table(spark, data_dir, "signal_plan"))
    plan = materialize(plan)

    def error(column: str):
        return F.sum(F.abs(F.col("actual_units") - F.col(column))).cast("double")

    Lake.of(spark, data_dir).write(plan.agg(
        F.lit(MODEL_NAME).alias("model"), F.lit(json.dumps(parameters)).alias("parameters"),
        error("backtest_units").alias("backtest_abs_error"),
        error("units_before").alias("repeated_units_abs_error")), "reports", "replenishment_runs")
    return plan.drop("units_before")
