"""Lasting shifts in each store's daily revenue.

A store's days are split into levels.  Every day costs its distance from the
median of its level, and every further level costs a penalty that grows with the
store's usual day-to-day movement.  The cheapest split shows when revenue moved
to a new level and stayed there; single odd days don't make one.
"""

from __future__ import annotations

from decimal import Decimal, localcontext
from heapq import heappush, heappushpop

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.plans.layers import silver
from lakeshelf.plans.sales.reports import store_moving_average_7d

SHORTEST = 7  # days of a level
TICKS = 10_000  # revenue is compared in whole ten-thousandths
LEVEL_SCHEMA = ("store_id bigint, level int, first_day date, last_day date, days int, "
                "median_revenue double, change double")


def level_costs(values: list[int]) -> list[int]:
    """Sum of distances from the median over the first 1, 2, ... values.

    Two heaps hold the lower and the upper half, so each value costs a few
    steps and all sums stay exact.
    """
    low, high, costs = [], [], []
    low_sum = high_sum = 0
    for value in values:
        if len(low) == len(high):
            moved = heappushpop(high, value)
            heappush(low, -moved)
            high_sum += value - moved
            low_sum += moved
            costs.append(high_sum - low_sum - low[0])  # the median itself costs nothing
        else:
            moved = -heappushpop(low, -value)
            heappush(high, moved)
            low_sum += value - moved
            high_sum += moved
            costs.append(high_sum - low_sum)
    return costs


def level_starts(values: list[int]) -> list[int]:
    """First positions of the levels in the cheapest split of ``values``.

    Works from the end: the best split from a day on is one level up to some later
    day, followed by the best split from there.  Splits that are equally cheap up to
    rounding are compared with 60 digits; of equal ones the earliest next level wins.
    """
    n = len(values)
    # Twice the usual movement, like twice the costs below, is a whole number.
    movement = int(np.median(np.abs(np.diff(values))) * 2) if n > 1 else 0
    if n < 2 * SHORTEST or movement == 0:
        return [0]
    with localcontext() as context:
        context.prec = 60
        exact_penalty = movement * Decimal(n).ln()
        penalty = float(exact_penalty)
        distance, further = np.zeros(n + 1, dtype=np.int64), np.zeros(n + 1, dtype=np.int64)
        following = [n] * (n + 1)
        for start in range(n - SHORTEST, -1, -1):
            ends = np.array([*range(start + SHORTEST, n - SHORTEST + 1), n])
            costs = np.array(level_costs(values[start:]), dtype=np.int64)[ends - start - 1] + distance[ends]
            levels = further[ends] + (ends < n)
            rough = 2.0 * costs + penalty * levels
            close = np.flatnonzero(rough <= rough.min() * (1 + 1e-12) + 1e-6)
            best = min(close, key=lambda i: (2 * int(costs[i]) + int(levels[i]) * exact_penalty, ends[i]))
            distance[start], further[start], following[start] = costs[best], levels[best], int(ends[best])
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(following[starts[-1]])
    return starts


def _store_levels(days: pd.DataFrame) -> pd.DataFrame:
    """Levels of one store; ``days`` has one row per calendar day."""
    days = days.sort_values("sale_date", ignore_index=True)
    ticks = [round(v * TICKS) for v in days.revenue]
    starts = level_starts(ticks)
    ends = [*starts[1:], len(ticks)]
    medians = [float(np.median(ticks[a:b])) for a, b in zip(starts, ends)]
    return pd.DataFrame({
        "store_id": days.store_id[0], "level": range(1, len(starts) + 1),
        "first_day": [days.sale_date[a] for a in starts], "last_day": [days.sale_date[b - 1] for b in ends],
        "days": [b - a for a, b in zip(starts, ends)], "median_revenue": [m / TICKS for m in medians],
        "change": [None, *[(b - a) / TICKS for a, b in zip(medians, medians[1:])]]})


def store_revenue_changepoints(clean_sales: DataFrame) -> DataFrame:
    """Per store and level: its days, median revenue and change from the level before.

    A store is one group of at most one row per calendar day, whatever it sells.
    """
    daily = store_moving_average_7d(clean_sales).select(
        "store_id", "sale_date", F.round("revenue", 4).alias("revenue"))
    # Few bytes but much work: a fixed number of partitions keeps stores from ending up in one task.
    tasks = int(clean_sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return daily.repartition(tasks, "store_id").groupBy("store_id").applyInPandas(_store_levels, LEVEL_SCHEMA)


def store_revenue_changepoints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue levels of every store from the landed sales."""
    return store_revenue_changepoints(silver.silver_sales(spark, data_dir))
