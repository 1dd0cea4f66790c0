"""View-to-store attribution on boundary cases against a brute force."""

from __future__ import annotations

import datetime as dt


from lakeshelf.plans.customers.digital import views_to_store_purchase_attribution

WEEK = dt.timedelta(days=7)
US = dt.timedelta(microseconds=1)


def test_trailing_week_boundaries(spark):
    # Made-up sales and views of one product by two customers.
    sale_times = [dt.datetime(2025, 1, 8, 0, 0), dt.datetime(2025, 1, 15, 12, 0),
                  dt.datetime(2025, 1, 15, 12, 0), dt.datetime(2025, 3, 1, 9, 30)]
    sales = [(f"T{i}", 1, 7, t) for i, t in enumerate(sale_times)]
    sales.append(("T9", 2, 7, dt.datetime(2025, 1, 15, 12, 0)))
    views = []
    for t in sale_times:
        views += [t - WEEK, t - WEEK - US, t, t + US, t - dt.timedelta(days=3)]
    view_rows = [(f"E{i}", 1, 7, "View ", v, v) for i, v in enumerate(views)]
    view_rows.append(("E-other", 1, 8, "view", sale_times[0], sale_times[0]))
    clean_sales = spark.createDataFrame(
        sales, "transaction_id string, customer_id bigint, product_id bigint, "
               "timestamp timestamp_ntz")
    clean_events = spark.createDataFrame(
        view_rows, "event_id string, customer_id bigint, product_id bigint, event_type string, "
                   "event_timestamp timestamp_ntz, received_at timestamp_ntz")
    got = {r.transaction_id: (r.matched_views, r.last_view_at, r.attributed) for r in
           views_to_store_purchase_attribution(clean_sales, clean_events).collect()}
    want = {}
    for tid, customer, product, t in sales:
        hits = [v for v in views if customer == 1 and product == 7 and t - WEEK <= v <= t]
        want[tid] = (len(hits), max(hits) if hits else None, bool(hits))
    assert got == want
