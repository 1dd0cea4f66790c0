"""Inventory, signal and data-quality reports against their SQL statements."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from lakeshelf.plans.inventory import stock
from lakeshelf.plans.layers import silver
from lakeshelf.plans.quality import expectations
from lakeshelf.plans.signals import daily
from lakeshelf.sources.lake import Lake

CASES = {
    ("lakeshelf.plans.inventory", "current_inventory_state"): stock.current_inventory_state_job,
    ("lakeshelf.plans.inventory", "inventory_history_scd2"): stock.inventory_history_scd2_job,
    ("lakeshelf.plans.inventory", "stock_status_transitions"): stock.stock_status_transitions_job,
    ("lakeshelf.plans.inventory", "reorder_recommendations"): stock.reorder_recommendations_job,
    ("lakeshelf.plans.inventory", "warehouse_stock_summary"): stock.warehouse_stock_summary_job,
    ("lakeshelf.plans.inventory", "supplier_low_stock"): stock.supplier_low_stock_job,
    ("lakeshelf.plans.signals", "signals_calendar_fill"): daily.signals_calendar_fill_job,
    ("lakeshelf.plans.signals", "daily_sales_with_signals"): daily.daily_sales_with_signals_job,
    ("lakeshelf.plans.signals", "holiday_uplift"): daily.holiday_uplift_job,
    ("lakeshelf.plans.signals", "promotion_revenue_correlation"):
        daily.promotion_revenue_correlation_job,
    ("lakeshelf.plans.signals", "temperature_band_sales"): daily.temperature_band_sales_job,
    ("lakeshelf.plans.quality", "sales_quality_report"): expectations.sales_quality_report_job,
    ("lakeshelf.plans.quality", "inventory_quality_report"):
        expectations.inventory_quality_report_job,
    ("lakeshelf.plans.quality", "event_quality_report"): expectations.event_quality_report_job,
    ("lakeshelf.plans.quality", "signal_quality_report"): expectations.signal_quality_report_job,
}


def test_regression_matches_least_squares(spark, small_dir):
    days = daily.daily_sales_with_signals_job(spark, small_dir).where(
        F.col("holiday_flag").isNotNull() & F.col("temperature").isNotNull()
        & F.col("promotion_intensity").isNotNull()).toPandas()
    x = np.column_stack([np.ones(len(days)), days.holiday_flag, days.temperature,
                         days.promotion_intensity]).astype(float)
    expected, *_ = np.linalg.lstsq(x, days.revenue.to_numpy(float), rcond=None)
    fit = {r.term: (r.coefficient, r.days)
           for r in daily.revenue_regression_on_signals_job(spark, small_dir).collect()}
    assert [fit[t][1] for t in fit] == [len(days)] * 4
    for term, value in zip(["intercept", "holiday_flag", "temperature", "promotion_intensity"],
                           expected):
        assert fit[term][0] == pytest.approx(value, rel=1e-6, abs=1e-6)


def test_regression_refuses_collinear_signals(spark):
    rows = [(f"2025-01-0{i}", 0, 20.0, 0.5, 100.0 + i) for i in range(1, 8)]
    frame = spark.createDataFrame(rows, "sale_date string, holiday_flag int, temperature double, "
                                        "promotion_intensity double, revenue double")
    with pytest.raises(ValueError):
        daily.revenue_regression_on_signals(frame, spark)


def test_snapshot_merges_equal_one_shot_and_are_idempotent(spark, odd_dir):
    clean = silver.silver_inventory(spark, odd_dir)
    dates = [r.snapshot_date for r in clean.select("snapshot_date").distinct().collect()]
    lake = Lake.fresh(spark, "inventory-test")
    one_shot = stock.current_inventory_state(clean)
    for batch in (dates, dates[-1:]):
        table = stock.apply_snapshots(lake, clean, batch)
        assert table.exceptAll(one_shot).count() == 0
        assert one_shot.exceptAll(table).count() == 0


def test_version_merges_equal_one_shot_and_are_idempotent(spark, odd_dir):
    clean = silver.silver_inventory(spark, odd_dir)
    dates = stock.snapshot_dates(clean)
    lake = Lake.fresh(spark, "versions-test")
    one_shot = stock.inventory_history_scd2(clean)
    for batch in (dates, dates[-1:]):
        table = stock.apply_versions(lake, clean, batch).select(*one_shot.columns)
        assert table.exceptAll(one_shot).count() == 0
        assert one_shot.exceptAll(table).count() == 0
