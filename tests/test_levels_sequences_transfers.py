"""Revenue levels, purchase sequences, transfers, the stock ledger and combined sales."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import random
from collections import Counter, defaultdict
from statistics import median

import pytest

from lakeshelf.plans import statement
from lakeshelf.plans.customers import sequences
from lakeshelf.plans.inventory import ledger, stock, transfers
from lakeshelf.plans.layers import silver
from lakeshelf.plans.sales import channels, levels
from tests.compare import assert_matches_sql
from tests.conftest import tables_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ledger_and_channels_match_sql(spark, scale):
    data_dir = os.path.join(tables_root(), scale)
    assert_matches_sql(ledger.stock_ledger_reconciliation_job(spark, data_dir),
                       statement("lakeshelf.plans.inventory", "stock_ledger_reconciliation"), data_dir)
    assert_matches_sql(channels.all_channel_sales_job(spark, data_dir),
                       statement("lakeshelf.plans.sales", "all_channel_sales"), data_dir)


def cheapest_split(values):
    """Every split into levels of at least 7 days, tried one by one."""
    n = len(values)
    penalty = median(abs(a - b) for a, b in zip(values, values[1:])) * math.log(n)
    best = None
    for count in range(n // 7):
        for cuts in itertools.combinations(range(7, n - 6), count):
            edges = [0, *cuts, n]
            parts = [values[a:b] for a, b in zip(edges, edges[1:])]
            if min(map(len, parts)) >= 7:
                cost = sum(abs(v - median(p)) for p in parts for v in p) + penalty * count
                if best is None or (round(cost, 6), edges[:-1]) < best:
                    best = round(cost, 6), edges[:-1]
    return best[1]


def test_levels_equal_an_exhaustive_search():
    draw = random.Random(5)
    for case in range(60):
        steps = [draw.choice([0, 3, 8, 20]) for _ in range(4)]
        values = [steps[i * 4 // 30] * 5 + draw.randint(0, 1 + case % 9) for i in range(draw.randint(14, 30))]
        if median(abs(a - b) for a, b in zip(values, values[1:])) > 0:
            assert levels.level_starts(values) == cheapest_split(values), values
    assert levels.level_starts([5] * 20 + [9] * 20) == [0]  # days that usually don't move have one level
    assert levels.level_starts(list(range(13))) == [0]
    assert levels.level_starts([3]) == [0]


def test_a_planted_shift_is_found(spark):
    first = dt.datetime(2025, 1, 1, 9)
    rows = [(1, first + dt.timedelta(days=d), (100.0 if d < 40 else 160.0) + d % 3) for d in range(90)]
    rows.append((2, first, 7.5))
    sales = spark.createDataFrame(rows, "store_id long, timestamp timestamp_ntz, validated_revenue double")
    got = [tuple(r) for r in levels.store_revenue_changepoints(sales.selectExpr("*", "'x' transaction_id")).orderBy(
        "store_id", "level").collect()]
    day = dt.date(2025, 1, 1)
    assert got == [
        (1, 1, day, day + dt.timedelta(days=39), 40, 101.0, None),
        (1, 2, day + dt.timedelta(days=40), day + dt.timedelta(days=89), 50, 161.0, 60.0),
        (2, 1, day, day, 1, 7.5, None)]


def test_sequences_equal_a_brute_force(spark):
    draw = random.Random(3)
    rows = [(c if c < 40 else None, draw.choice([1, 1, 2, 3, None]),
             dt.datetime(2025, 1, draw.randint(1, 6), draw.randint(0, 23)))
            for c in range(42) for _ in range(draw.randint(1, 14))]
    sales = spark.createDataFrame(rows, "customer_id long, product_id long, timestamp timestamp_ntz")
    by_customer = defaultdict(lambda: defaultdict(set))
    for customer, product, at in rows:
        if customer is not None:
            by_customer[customer][at.date()].add(product)
    followed = Counter()
    for days in by_customer.values():
        own = set()
        for length in range(2, len(days) + 1):
            for chosen in itertools.combinations(sorted(days), length):
                own.update(s for s in itertools.product(*(days[d] for d in chosen)) if None not in s)
        followed.update(own)
    want = {s: n for s, n in followed.items() if n >= 4 and 100 * n >= 15 * len(by_customer)}
    got = sequences.purchase_sequences(sales, least_customers=4, least_percent=15).collect()
    assert {tuple(r.sequence): r.customers for r in got} == want and max(map(len, want)) > 2
    assert all(r.support == r.customers / len(by_customer) for r in got)
    assert sequences.purchase_sequences(sales.limit(0)).count() == 0


def moved_by_hand(rows):
    """Move units one giver and taker at a time."""
    plan, products = {}, defaultdict(list)
    for r in rows:
        if r.reorder_point is not None:
            products[r.product_id].append((r.stock_level - r.reorder_point, r.warehouse_id))
    for product, stocks in products.items():
        givers = sorted([[-s, w] for s, w in stocks if s > 0])
        takers = sorted([[s, w] for s, w in stocks if s < 0])
        while givers and takers:
            units = min(-givers[0][0], -takers[0][0])
            plan[product, givers[0][1], takers[0][1]] = units
            for side in (givers, takers):
                side[0][0] += units
                if side[0][0] == 0:
                    side.pop(0)
    return plan


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_transfers_equal_moving_by_hand(spark, scale):
    data_dir = os.path.join(tables_root(), scale)
    current = stock.current_inventory_state(silver.silver_inventory(spark, data_dir)).collect()
    got = transfers.warehouse_transfer_plan_job(spark, data_dir).collect()
    assert {tuple(r)[:3]: r.units for r in got} == moved_by_hand(current) and got


def test_transfers_between_many_warehouses(spark):
    draw = random.Random(8)
    rows = [(p, w, draw.randint(0, 30), draw.choice([5, 15, 25, None])) for p in range(40) for w in range(9)]
    current = spark.createDataFrame(rows, "product_id long, warehouse_id long, stock_level int, reorder_point int")
    got = transfers.warehouse_transfer_plan(current).collect()
    assert {tuple(r)[:3]: r.units for r in got} == moved_by_hand(current.collect())
