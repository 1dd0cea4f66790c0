"""Active customers and visits both come from one row per customer and 15 minutes."""

from __future__ import annotations

import datetime as dt
import re

from lakeshelf.sources.lake import Lake
from lakeshelf.streaming.pipelines import EVENT_SCHEMA, EventStreams


def test_customers_count_once_per_window_across_batches_and_midnight(spark):
    # Made-up events: around midnight, exactly 30 minutes apart, repeated, late or without a customer.
    lake = Lake.fresh(spark, "active-test")
    streams = EventStreams(lake)
    midnight, minute = dt.datetime(2025, 1, 2), dt.timedelta(minutes=1)
    batches = [[(1, -50), (1, -20), (1, -6), (2, -1), (None, -1)],
               [(1, -5), (1, 5), (1, 29), (1, 59), (2, 44), (3, 300), (1, 700), (1, 729.999)]]
    on_time = []
    for part, events in enumerate(batches):
        arrived = midnight + (800 + part) * minute
        rows = [(f"{part}-{i}", customer, 1, "view", midnight + at * minute, arrived)
                for i, (customer, at) in enumerate(events)]
        on_time += [(r[1], r[4]) for r in rows if r[1] is not None]
        rows += [rows[0], (f"{part}-late", 4, 1, "view", arrived - dt.timedelta(hours=49), arrived),
                 (f"{part}-never", 4, 1, None, None, arrived)]
        spark.createDataFrame(rows, EVENT_SCHEMA).write.parquet(f"{lake.root}/landing/{part}")
        streams.run(f"{lake.root}/landing")

    expected = {}
    start = midnight - 120 * minute
    while start < midnight + 800 * minute:
        inside = [c for c, at in on_time if start <= at < start + 60 * minute]
        if inside:
            expected[start] = (start + 60 * minute, len(set(inside)), len(inside))
        start += 15 * minute
    active = streams.active_customers_sliding()
    assert {r.window_start: tuple(r)[1:] for r in active.collect()} == expected

    visits = sorted((r.customer_id, (r.session_start - midnight) / minute,
                     (r.session_end - midnight) / minute, r.events)
                    for r in streams.session_windows().collect())
    assert visits == [(1, -50, -20, 1), (1, -20, 59, 5), (1, 59, 89, 1), (1, 700, 759.999, 2),
                      (2, -1, 29, 1), (2, 44, 74, 1), (3, 300, 330, 1)]

    # Shuffling customer by window would move each bucket four times.
    plan = active._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert keys and not any("window_start" in k and "customer_id" in k for k in keys)
