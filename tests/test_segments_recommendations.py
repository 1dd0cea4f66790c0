"""Customer segments and recommendations against brute-force versions."""

from __future__ import annotations

import unicodedata

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from lakeshelf.plans.customers import segments
from lakeshelf.plans.layers import silver
from lakeshelf.sources import feeds


def test_each_customer_sits_in_its_nearest_segment(spark, small_dir):
    clean = silver.silver_sales(spark, small_dir)
    assigned, model = segments.customer_segments(clean)
    rfm = segments.rfm_values(clean)
    features = model.stages[1].transform(model.stages[0].transform(
        segments.segment_features(rfm))).select("customer_id", "features").toPandas()
    centers = np.array(model.stages[2].clusterCenters())
    nearest = {row.customer_id: int(np.argmin(((centers - row.features.toArray()) ** 2).sum(1)))
               for row in features.itertuples()}
    got = {r.customer_id: r.segment for r in assigned.collect()}
    assert got == nearest
    assert len(set(got.values())) == segments.SEGMENTS
    known = clean.where(F.col("customer_id").isNotNull() & F.col("timestamp").isNotNull())
    assert len(got) == known.select("customer_id").distinct().count()


def _norm(value):
    if value is None or value is pd.NA or (isinstance(value, float) and np.isnan(value)):
        return None
    return unicodedata.normalize("NFC", value).strip(" ").lower()


def brute_force_recommendations(events: pd.DataFrame, sales: pd.DataFrame, top=10):
    kind = events.event_type.map(lambda v: None if v is None else v.strip(" ").lower())
    bought = set()
    for c, p, k in zip(events.customer_id, events.product_id, kind):
        if k == "purchase" and pd.notna(c) and pd.notna(p):
            bought.add((int(c), int(p)))
    for c, p in zip(sales.customer_id, sales.product_id):
        if pd.notna(c):
            bought.add((int(c), int(p)))
    scores: dict = {}
    for c, p, k in zip(events.customer_id, events.product_id, kind):
        if pd.notna(c) and pd.notna(p) and k in segments.INTEREST_WEIGHTS:
            key = (int(c), int(p))
            scores[key] = scores.get(key, 0.0) + segments.INTEREST_WEIGHTS[k]
    sales = sales[sales.category.notna()].assign(category=lambda d: d.category.map(_norm))
    units = sales.groupby(["category", "product_id"]).quantity.sum().reset_index()
    units = units.sort_values(["category", "quantity", "product_id"],
                              ascending=[True, False, True])
    units["rank"] = units.groupby("category").cumcount() + 1
    known = sales[sales.customer_id.notna()]
    spend = known.groupby(["customer_id", "category"]).quantity.sum().reset_index()
    spend = spend.sort_values(["customer_id", "quantity", "category"],
                              ascending=[True, False, True])
    favourite = spend.groupby("customer_id").head(1)
    for c, cat in zip(favourite.customer_id, favourite.category):
        sellers = units[units.category == cat]
        for p, r in zip(sellers.product_id, sellers["rank"]):
            key = (int(c), int(p))
            score = 1 / (r + 1)
            scores[key] = max(scores.get(key, 0.0), score)
    per_customer: dict = {}
    for (c, p), s in scores.items():
        if (c, p) not in bought:
            per_customer.setdefault(c, []).append((-s, p))
    out = {}
    for c, items in per_customer.items():
        for rank, (neg, p) in enumerate(sorted(items)[:top], start=1):
            out[(c, rank)] = (p, -neg)
    return out


def test_recommendations_match_brute_force(spark, odd_dir):
    events = silver.silver_events(spark, odd_dir)
    sales = silver.silver_sales(spark, odd_dir)
    want = brute_force_recommendations(events.toPandas(), sales.toPandas())
    got = {(r.customer_id, r.rank): (r.product_id, r.score)
           for r in segments.product_recommendations(events, sales).collect()}
    assert got.keys() == want.keys()
    for key, (product, score) in want.items():
        assert got[key][0] == product and abs(got[key][1] - score) < 1e-9


def test_owner_of_all_best_sellers_still_gets_ten(spark):
    # Made-up sales: product p sells 100 - p units; customer 1 owns the 30 best sellers.
    clean = silver.clean_sales(spark.createDataFrame(
        [(f"T{c}-{p}", 1, c, p, "Deli", 100 - p, 1.0, 0.0, 1.0, "CARD", "Metro", None, None)
         for c, first, last in ((1, 0, 30), (2, 0, 60)) for p in range(first, last)],
        feeds.ddl(feeds.SALES_FIELDS)))
    events = spark.createDataFrame([], feeds.ddl(feeds.EVENT_FIELDS))
    got = segments.product_recommendations(events, clean).where("customer_id = 1").collect()
    assert [r.product_id for r in sorted(got, key=lambda r: r["rank"])] == list(range(30, 40))
