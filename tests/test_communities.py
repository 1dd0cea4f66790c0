"""Product families: planted groups, the best possible split, laws on real links."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lakeshelf.plans.baskets.communities import product_communities, product_links
from lakeshelf.sources import feeds


def modularity(links, group) -> float:
    total = sum(w for _, _, w in links)
    inside, size = defaultdict(int), defaultdict(int)
    for a, b, w in links:
        size[group[a]] += w
        size[group[b]] += w
        if group[a] == group[b]:
            inside[group[a]] += w
    return sum(inside[g] / total - (size[g] / (2 * total)) ** 2 for g in size)


def splits(items):
    """Every way to split ``items`` into groups."""
    if not items:
        yield []
        return
    for rest in splits(items[1:]):
        yield [[items[0]], *rest]
        for i, group in enumerate(rest):
            yield [*rest[:i], [items[0], *group], *rest[i + 1:]]


def best_score(links) -> float:
    products = sorted({p for a, b, _ in links for p in (a, b)})
    return max(modularity(links, {p: i for i, g in enumerate(split) for p in g})
               for split in splits(products))


def found(spark, links):
    frame = spark.createDataFrame(links, "a bigint, b bigint, weight bigint")
    return {r.product_id: r for r in product_communities(frame).collect()}


@pytest.mark.parametrize("links", [
    # Two triangles and a weak bridge.
    [(1, 2, 9), (2, 3, 9), (1, 3, 9), (4, 5, 7), (5, 6, 7), (4, 6, 7), (3, 4, 1)],
    # One product linked to all others.
    [(1, 2, 5), (1, 3, 6), (1, 4, 7), (1, 5, 8), (2, 3, 20)],
])
def test_no_other_split_is_clearly_better(spark, links):
    rows = found(spark, links)
    group = {p: r.community for p, r in rows.items()}
    assert modularity(links, group) >= best_score(links) - 0.02
    for product, row in rows.items():
        mine = [(a, b, w) for a, b, w in links if product in (a, b)]
        assert row.weight == sum(w for *_, w in mine)
        assert row.inside_weight == sum(w for a, b, w in mine if group[a] == group[b])


def test_planted_groups_are_found(spark):
    # Twelve groups of ten products; each product also has a weak link to the next group.
    links = []
    for g in range(12):
        members = [100 * g + i for i in range(10)]
        links += [(a, b, 20 + (a * b) % 7) for a in members for b in members if a < b]
        links += [tuple(sorted((m, 100 * ((g + 1) % 12) + m % 10))) + (5,) for m in members]
    rows = found(spark, links)
    assert {p: r.community for p, r in rows.items()} == {p: p // 100 * 100 for p in rows}
    assert len(rows) == 120


def test_no_links_give_no_rows(spark):
    assert found(spark, []) == {}


def test_groups_of_receipts_hang_together_and_do_not_depend_on_row_order(spark, odd_dir):
    lines = feeds.read_table(spark, odd_dir, feeds.RECEIPT_LINES)
    links = [tuple(r) for r in product_links(lines).collect()]
    rows = found(spark, links)
    group = {p: r.community for p, r in rows.items()}
    shuffled = lines.repartition(7, "line_no").sortWithinPartitions(F.desc("receipt_id"))
    again = product_communities(product_links(shuffled)).collect()
    assert {r.product_id: r for r in again} == rows
    reach = {p: p for p in group}
    for _ in group:
        for a, b, _w in links:
            if group[a] == group[b]:
                reach[a] = reach[b] = min(reach[a], reach[b])
    assert reach == group
    # No single product, and no whole group, would clearly be better elsewhere.
    score = modularity(links, group)
    groups = sorted(set(group.values()))
    assert all(modularity(links, {**group, p: g}) <= score + 0.002
               for p in group for g in groups)
    assert all(modularity(links, {p: h if c == g else c for p, c in group.items()}) <= score + 1e-9
               for g in groups for h in groups)
