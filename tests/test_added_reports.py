"""Promotion lift and repeat purchase intervals against their SQL."""

from __future__ import annotations

import pytest

from lakeshelf.plans import statement
from lakeshelf.plans.customers import purchases
from lakeshelf.plans.signals import daily
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_promotion_lift(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(daily.promotion_lift_by_category_job(spark, data_dir),
                       statement("lakeshelf.plans.signals", "promotion_lift_by_category"),
                       data_dir)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_repeat_purchase_interval(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(purchases.repeat_purchase_interval_job(spark, data_dir),
                       statement("lakeshelf.plans.customers", "repeat_purchase_interval"),
                       data_dir)
