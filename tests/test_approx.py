"""Approximate reports stay within their stated error bounds."""

from __future__ import annotations

import bisect

import pytest

from lakeshelf.plans import statement
from lakeshelf.plans.approx import sketches
from tests.conftest import duck_for

PKG = "lakeshelf.plans.approx"


def _exact(data_dir, name):
    return duck_for(data_dir).execute(statement(PKG, name)).fetchall()


def _within(estimate, exact, share):
    return abs(estimate - exact) <= share * exact


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_distinct_visitors_daily(spark, request, which):
    data_dir = request.getfixturevalue(which)
    exact = {r[0]: (r[1], r[2]) for r in _exact(data_dir, "exact_distinct_visitors_daily")}
    got = {r.event_date: (r.visitors, r.events) for r in
           sketches.approx_distinct_visitors_daily_job(spark, data_dir).collect()}
    assert got.keys() == exact.keys()
    assert sum(_within(got[k][0], exact[k][0], 0.05) for k in exact) >= 0.99 * len(exact)
    assert all(_within(got[k][0], exact[k][0], 0.10) and got[k][1] == exact[k][1] for k in exact)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_price_quantiles(spark, request, which):
    data_dir = request.getfixturevalue(which)
    prices: dict = {}
    for category, price in _exact(data_dir, "exact_category_prices"):
        prices.setdefault(category, []).append(price)
    got = {r.category: r for r in sketches.approx_price_quantiles_job(spark, data_dir).collect()}
    assert got.keys() == prices.keys()
    for category, values in prices.items():
        values.sort()
        n = len(values)
        row = got[category]
        assert row.rows == n
        for estimate, q in ((row.median_price, 0.5), (row.p90_price, 0.9)):
            low, high = bisect.bisect_left(values, estimate), bisect.bisect_right(values, estimate)
            assert low < high, "estimate must be one of the prices"
            assert low - 0.01 * n <= q * n <= high + 0.01 * n
