"""The first arrival is kept however the landed files are cut and ordered."""

from __future__ import annotations

import datetime as dt

from lakeshelf.plans.layers.silver import EVENT_SURVIVOR_ORDER
from lakeshelf.session import run_folder
from lakeshelf.sources import feeds
from lakeshelf.streaming.arrivals import kept_rows, run_first_arrival


def test_files_landing_in_reverse_keep_the_first_arrival(spark):
    # Made-up events: one id arrives every hour, and the last arrival lands first.
    schema = feeds.ddl(feeds.EVENT_FIELDS)
    start = dt.datetime(2025, 1, 1)
    base = run_folder(spark, "arrivals-test")

    def land(hours) -> None:
        for hour in hours:
            at = start + dt.timedelta(hours=hour)
            rows = [("E1", hour, None, "view", start, at), (f"only-{hour}", 1, 2, None, start, at)]
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{base}/in/{hour}")

    def kept() -> dict:
        run_first_arrival(spark, f"{base}/in", schema, f"{base}/kept", f"{base}/checkpoint",
                          "event_id", EVENT_SURVIVOR_ORDER[:-1])
        rows = kept_rows(spark, f"{base}/kept", schema).collect()
        assert len({r.event_id for r in rows}) == len(rows)
        return {r.event_id: r.customer_id for r in rows}

    land(reversed(range(10)))
    first = kept()
    assert len(first) == 11 and first["E1"] == 0
    land(reversed(range(10, 13)))
    again = kept()
    assert len(again) == 14 and again["E1"] == 0
