"""Open visits of the event stream are few, whatever has passed before."""

from __future__ import annotations

import datetime as dt

from lakeshelf.sources.lake import Lake
from lakeshelf.streaming.pipelines import EVENT_SCHEMA, EventStreams


def test_visits_go_on_across_batches_and_close_in_time(spark):
    # Made-up events: each week customer 1 is active around midnight, when a batch ends.
    lake = Lake.fresh(spark, "visits-test")
    streams = EventStreams(lake)
    landing = f"{lake.root}/landing"
    start = dt.datetime(2025, 1, 1)
    open_visits = []
    for week in range(3):
        midnight = start + dt.timedelta(weeks=week)
        for part, minutes in enumerate([(-50, -10), (5, 34, 64)]):
            at = [midnight + dt.timedelta(minutes=m) for m in minutes]
            rows = [(f"{week}-{t}", 1, 2, "view", t, t) for t in at]
            if part:
                # Late by less than two days, it joins the visits before and after midnight.
                rows.append((f"{week}-slow", 1, 2, "view", midnight - dt.timedelta(minutes=20),
                             midnight + dt.timedelta(hours=40)))
                rows.append(rows[0])  # sent again
            spark.createDataFrame(rows, EVENT_SCHEMA).write.parquet(f"{landing}/{week}-{part}")
            streams.run(landing)
            open_visits.append(lake.read("stream", "open_visits").count())
    visits = sorted((r.session_start, r.session_end, r.events)
                    for r in streams.session_windows().collect())
    minute = dt.timedelta(minutes=1)
    expected = []
    for week in range(3):
        midnight = start + dt.timedelta(weeks=week)
        expected += [(midnight - 50 * minute, midnight - 20 * minute, 1),
                     (midnight - 20 * minute, midnight + 64 * minute, 4),
                     (midnight + 64 * minute, midnight + 94 * minute, 1)]
    assert visits == expected
    assert max(open_visits) <= 3


def test_a_late_row_that_arrives_last_closes_visits(spark):
    # Made-up events: the last to arrive is too late to count, but shows how far arrivals are.
    lake = Lake.fresh(spark, "late-test")
    streams = EventStreams(lake)
    start, last = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 5)
    rows = [("a", 1, 2, "view", start, start), ("b", 1, 2, "view", start, last)]
    spark.createDataFrame(rows, EVENT_SCHEMA).write.parquet(f"{lake.root}/landing/0")
    streams.run(f"{lake.root}/landing")
    assert streams._last_arrival(0) == last
    assert lake.read("stream", "open_visits").count() == 0
    assert [r.events for r in streams.session_windows().collect()] == [1]
