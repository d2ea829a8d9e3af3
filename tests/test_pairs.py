"""Pair counting against a brute-force count, on small made-up baskets."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

from tillscope.operators import pairs


def brute_force(rows):
    """(split, basket, item) rows -> Counter of (split, item_a, item_b) over distinct rows."""
    baskets = {}
    for split, basket, item in set(rows):
        baskets.setdefault((split, basket), set()).add(item)
    out = Counter()
    for (split, _), items in baskets.items():
        for a, b in combinations(sorted(items), 2):
            out[(split, a, b)] += 1
    return out


def test_blocked_counts_equal_all_pairs_within_each_split(spark):
    # Made-up baskets: one large basket spread over many blocks, a one-item
    # basket, one basket id reused in two splits, and repeated rows.
    rows = [("m1", 1, i) for i in range(23)]
    rows += [("m1", 2, 3), ("m1", 2, 7), ("m1", 2, 7), ("m1", 3, 5)]
    rows += [("m2", 1, 3), ("m2", 1, 7), ("m2", 1, 11), ("m2", 4, 3), ("m2", 4, 11)]
    df = spark.createDataFrame(rows, "split string, basket int, item int").distinct()
    got = pairs.co_occurrence(df, "basket", "item", block_items=4, by=["split"])
    assert got.columns == ["split", "item_a", "item_b", "baskets"]
    counted = Counter({(r.split, r.item_a, r.item_b): r.baskets for r in got.collect()})
    assert counted == brute_force(rows)


def test_block_size_does_not_change_the_counts(spark):
    rows = [(b, (b * 7 + i) % 40) for b in range(12) for i in range(b * 3 % 17 + 1)]
    df = spark.createDataFrame(rows, "basket int, item int").distinct()
    small = {tuple(r) for r in pairs.co_occurrence(df, "basket", "item", block_items=2).collect()}
    large = {tuple(r) for r in pairs.co_occurrence(df, "basket", "item").collect()}
    assert small == large
    assert Counter({(a, b): n for a, b, n in large}) == Counter(
        {(a, b): n for (_, a, b), n in brute_force([("", b, i) for b, i in rows]).items()})
