"""Low-stock alerts don't depend on how the changes are dealt to triggers."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from lakeshelf.session import run_folder
from lakeshelf.sources.lake import Lake
from lakeshelf.streaming.stock_alerts import CHANGE_SCHEMA, LAST_SCHEMA, StockAlerts, stock_steps

LIMITS = [(1, 1, 10, 7), (1, 2, 5, None), (2, 1, None, 7), (3, 1, 8, 9)]


def moment(minute):
    return dt.datetime(2025, 5, 1) + dt.timedelta(minutes=minute)


def expected(changes):
    """The alerts of all changes, worked out pair by pair."""
    found = []
    for product, warehouse, limit, supplier in LIMITS:
        lowest = {}
        for p, w, at, _, stock in changes:
            if (p, w) == (product, warehouse) and at is not None and stock is not None and stock >= 0:
                lowest[at] = min(stock, lowest.get(at, stock))
        before = None
        for at in sorted(lowest):
            if limit is not None and lowest[at] < limit and (before is None or before >= limit):
                found.append((product, warehouse, at, lowest[at], limit, supplier))
            before = lowest[at]
    return sorted(found, key=lambda r: r[:3])


@pytest.fixture()
def limits(spark):
    return spark.createDataFrame(LIMITS, "product_id bigint, warehouse_id bigint, reorder_point int, "
                                         "supplier_id bigint")


@pytest.mark.parametrize("cuts", [[], [9], [9, 10, 25]])
def test_alerts_equal_those_of_all_changes(spark, limits, cuts):
    """Made-up changes; a moment at a cut is delivered by the triggers on both sides."""
    draw = random.Random(5)
    changes = [(p, w, moment(m), "sale", draw.choice([None, -1, 0, 3, 6, 9, 12, 12]))
               for m in range(40) for p, w in [(1, 1), (1, 2), (2, 1), (3, 1), (4, 1)] for _ in range(2)]
    changes += [(1, None, moment(3), "sale", 1), (1, 1, None, "sale", 1)]
    alerts, landing = StockAlerts(Lake.fresh(spark), limits), run_folder(spark, "landing")
    edges = [-1, *cuts, 40]
    for part, (start, end) in enumerate(zip(edges, edges[1:])):
        rows = [c for c in changes if c[2] is None or start < (c[2] - moment(0)).seconds // 60 <= end]
        # Half of the last moment comes again later, with the first half of the next trigger.
        rows += [c for c in changes if c[2] == moment(start)][::2]
        spark.createDataFrame(rows, CHANGE_SCHEMA).write.parquet(f"{landing}/part={part}")
        alerts.run(landing)
    assert sorted(map(tuple, alerts.alerts().collect()), key=lambda r: r[:3]) == expected(changes)


def test_a_lower_stock_of_the_last_moment_counts_when_it_comes_later(spark, limits):
    alerts, landing = StockAlerts(Lake.fresh(spark), limits), run_folder(spark, "landing")
    for part, rows in enumerate([[(1, 1, moment(0), "sale", 20), (1, 1, moment(1), "sale", 12)],
                                 [(1, 1, moment(1), "sale", 9), (1, 1, moment(1), "sale", 15)],
                                 [(1, 1, moment(1), "sale", 4), (1, 1, moment(2), "sale", 3)]]):
        spark.createDataFrame(rows, CHANGE_SCHEMA).write.parquet(f"{landing}/part={part}")
        alerts.run(landing)
    assert list(map(tuple, alerts.alerts().collect())) == [(1, 1, moment(1), 4, 10, 7)]


def test_pairs_need_no_python(spark):
    steps = stock_steps(spark.createDataFrame([], CHANGE_SCHEMA), spark.createDataFrame([], LAST_SCHEMA))
    plan = steps._jdf.queryExecution().executedPlan().toString()
    assert "Pandas" not in plan and "Python" not in plan
