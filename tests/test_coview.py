"""Co-viewed pairs, including salted large visits, against a brute force."""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import functions as F

from lakeshelf.plans.customers import digital


def test_large_visits_are_paired_exactly(spark):
    # Made-up browsing: customer 1 views 200 products in each of five visits a
    # day apart; customer 2 views a few products in visits of its own.
    rows, n = [], 0
    for day in range(5):
        start = dt.datetime(2025, 5, 1 + day, 10, 0)
        for p in range(200):
            rows.append((f"E{n}", 1, 1000 + p, "view", start + dt.timedelta(seconds=p)))
            n += 1
    for day in range(6):
        start = dt.datetime(2025, 5, 10 + day, 8, 0)
        for p in (1000, 1001, 5000 + day):
            rows.append((f"E{n}", 2, p, "view", start + dt.timedelta(seconds=p % 50)))
            n += 1
    events = spark.createDataFrame(
        [(e, c, p, k, t, t) for e, c, p, k, t in rows],
        "event_id string, customer_id bigint, product_id bigint, event_type string, "
        "event_timestamp timestamp_ntz, received_at timestamp_ntz")
    got = {(r.product_a, r.product_b): (r.sessions, r.customers)
           for r in digital.product_coview_pairs(events).collect()}
    visits = {}
    for _, c, p, _, t in rows:
        visits.setdefault((c, t.date()), set()).add(p)
    counts, customers = {}, {}
    for (c, _), products in visits.items():
        for a, b in itertools.combinations(sorted(products), 2):
            counts[(a, b)] = counts.get((a, b), 0) + 1
            customers.setdefault((a, b), set()).add(c)
    want = {k: (v, len(customers[k])) for k, v in counts.items() if v >= 5}
    assert got == want
    assert got[(1000, 1001)] == (11, 2)


def test_huge_visit_is_looked_up_not_expanded(spark):
    # Made-up browsing: a crawler (customer 9) views 20,000 products within one
    # visit; products 1 to 3 are viewed together in four small visits.
    start = dt.datetime(2025, 5, 1, 10, 0)
    crawl = spark.range(20_000).selectExpr(
        "concat('C', id) event_id", "9L customer_id", "id product_id", "'view' event_type",
        "timestamp_ntz'2025-06-01 10:00:00' + make_dt_interval(0, 0, 0, id / 10) event_timestamp")
    small = spark.createDataFrame(
        [(f"S{day}-{p}", day % 2, p, "view", start + dt.timedelta(days=day))
         for day in range(4) for p in (1, 2, 3)],
        "event_id string, customer_id bigint, product_id bigint, event_type string, "
        "event_timestamp timestamp_ntz")
    events = crawl.unionByName(small).withColumn("received_at", F.col("event_timestamp"))
    got = {(r.product_a, r.product_b, r.sessions, r.customers)
           for r in digital.product_coview_pairs(events).collect()}
    assert got == {(1, 2, 5, 3), (1, 3, 5, 3), (2, 3, 5, 3)}
    crawler = digital.customer_sessions(events).where("customer_id = 9").first()
    assert (crawler.events, crawler.products_viewed) == (20_000, 20_000)
