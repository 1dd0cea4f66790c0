"""Basket reports, stockout days and the gold rebuild against their SQL."""

from __future__ import annotations

from collections import Counter

import pytest

from lakeshelf.plans import statement
from lakeshelf.plans.baskets import receipts
from lakeshelf.plans.inventory import stockouts
from lakeshelf.plans.layers import refresh
from lakeshelf.plans.sales import classes
from lakeshelf.sources.lake import Lake
from tests.compare import assert_matches_sql

BASKETS = "lakeshelf.plans.baskets"
REPORTS = [
    (receipts.basket_size_monthly_job, BASKETS, "basket_size_monthly"),
    (receipts.market_basket_rules_job, BASKETS, "market_basket_rules"),
    (stockouts.stockout_days_job, "lakeshelf.plans.inventory", "stockout_days"),
    (classes.product_abc_classes_job, "lakeshelf.plans.sales", "product_abc_classes"),
]


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
@pytest.mark.parametrize("job, package, name", REPORTS)
def test_report_matches_sql(spark, request, which, job, package, name):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), statement(package, name), data_dir)


def test_gold_rebuild_needs_only_silver_and_repeats(spark, tiny_dir):
    first = Counter(refresh.rebuild_gold_from_silver_job(spark, tiny_dir).collect())
    marts = refresh.rebuild_gold(Lake.of(spark, tiny_dir))
    assert sum(first.values()) == sum(mart.count() for mart in marts)
    sales = Counter((r.region, r.category, r.transaction_count) for r in marts[0].collect())
    assert sales == Counter((r.region, r.category, r.row_count)
                            for r in first.elements() if r.mart == "sales_mart")
