"""Physical plans and invariants: pushdown, pruning, shuffles, no Python."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from lakeshelf.plans.layers import gold, silver
from lakeshelf.plans.sales import reports
from lakeshelf.sources import feeds


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_stock_filter_reaches_the_scan(spark, small_dir):
    plan = plan_of(silver.silver_inventory(spark, small_dir))
    assert "GreaterThanOrEqual(stock_level,0)" in plan


def test_only_needed_columns_are_read(spark, small_dir):
    plan = plan_of(reports.late_arrival_report_job(spark, small_dir))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan) or \
        re.findall(r"struct<([^>]*)>", plan)
    assert schemas
    for schema in schemas:
        names = {field.split(":")[0] for field in schema.split(",")}
        assert names <= {"timestamp", "event_timestamp", "received_at"}


def test_dedup_limits_before_its_single_shuffle(spark, small_dir):
    plan = plan_of(silver.sales_survivors(feeds.sales(spark, small_dir)))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_kpis_stay_in_the_jvm(spark, small_dir):
    plan = plan_of(gold.sales_kpis(silver.silver_sales(spark, small_dir)))
    assert "EvalPython" not in plan
    assert "HashAggregate" in plan


def test_labels_are_normalized_after_grouping(spark, small_dir):
    plan = plan_of(reports.normalized_sales_kpis(silver.silver_sales(spark, small_dir)))
    assert "HashAggregate" in plan[plan.index("EvalPython"):]  # below it: done before
    assert plan.count("EvalPython") <= 2


def test_silver_invariants(spark, odd_dir):
    clean = silver.silver_sales(spark, odd_dir)
    assert clean.groupBy("transaction_id").count().where("count > 1").count() == 0
    inventory = silver.silver_inventory(spark, odd_dir)
    assert gold.inventory_kpis(inventory).agg(F.sum("count")).first()[0] == inventory.count()
    events = feeds.events(spark, odd_dir)
    kpis = gold.customer_kpis(silver.clean_events(events))
    assert kpis.agg(F.sum("count")).first()[0] == events.select("event_id").distinct().count()


def test_dedup_is_partition_independent(spark, odd_dir):
    raw = feeds.sales(spark, odd_dir)
    one = silver.clean_sales(raw.repartition(1))
    many = silver.clean_sales(raw.repartition(7, "store_id"))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
