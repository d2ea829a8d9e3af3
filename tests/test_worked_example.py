"""A small hand-checked example covering the NULL card, NULL product, returns and thin categories.

All rows are made up for the test.  Expected values were worked out by hand
with exact fractions and are compared to six decimals.
"""

from __future__ import annotations

import datetime as dt

import pytest

from support import assert_same_rows, rows_of_df
from tillscope.config import CUSTOMER_SEGMENT_LABELS as SEG
from tillscope.config import TIER_HIGH, TIER_LOW, TIER_MIDDLE
from tillscope.operators import customers, enrich, pricing, products, summaries
from tillscope.operators.purchases import purchases
from tillscope.sources.storage import write_table
from tillscope.sources.tables import CATALOG_SCHEMA, LINE_SCHEMA

SALE, RET = "Продажа", "Возврат"

PRODUCTS = [  # product_id, group1, group2, group3, weight
    (1, "food", "dairy", "milk", 1.0),
    (2, "food", "dairy", "milk", 0.5),
    (3, "food", "dairy", "cheese", 0.25),
    (4, "food", "deli", "caviar", 0.125),
    (5, "food", "deli", None, None),
    (6, "food", "dairy", "milk", 1.0),
]

SALES = [  # receipt, card, product, store, day, slot, type, quantity, unit price
    (1, 1, 1, 10, "2024-01-05", "am", SALE, 2, 10),
    (1, 1, 1, 10, "2024-01-05", "am", SALE, 1, 10),
    (1, 1, 3, 10, "2024-01-05", "am", SALE, 4, 20),
    (2, 1, 1, 10, "2024-01-20", "am", SALE, 3, 10),
    (3, 1, 2, 20, "2024-01-21", "pm", SALE, 2, 20),
    (4, 1, 4, 20, "2024-02-02", "pm", SALE, 2, 50),
    (5, 2, 4, 10, "2024-01-07", "pm", SALE, 1, 50),
    (5, 2, 3, 10, "2024-01-07", "pm", SALE, 1, 20),
    (6, 3, 5, 10, "2024-02-10", None, SALE, 1, 5),
    (7, 3, 3, 10, "2024-02-11", "am", RET, 1, 20),
    (8, 4, 1, 20, "2024-02-12", "am", RET, 1, 10),
    (9, None, 1, 20, "2024-02-13", "am", SALE, 1, 10),
    (10, 1, 1, None, "2024-02-14", "pm", SALE, 1, 10),
    (11, 3, None, 20, "2024-02-15", None, SALE, 1, 5),
]


@pytest.fixture(scope="module")
def example(spark):
    catalog = spark.createDataFrame(
        [(p, f"A{p}", f"item {p}", g1, g2, g3, w) for p, g1, g2, g3, w in PRODUCTS], CATALOG_SCHEMA)
    rows = [(r, c, p, s, dt.date.fromisoformat(d), slot, t, float(q), float(q * u), float(u), None, "1", "f",
             dt.datetime(2024, 3, 1)) for r, c, p, s, d, slot, t, q, u in SALES]
    lines = spark.createDataFrame(rows, LINE_SCHEMA)
    members = spark.createDataFrame([], "client_id long, buyer_category string, gender string, "
                                        "marital_status string, enrolled_on date")
    outlets = spark.createDataFrame([], "store_id long, store_name string, city string")
    areas = spark.createDataFrame([], "store_id long, store_area double, area_cluster string")
    enriched = enrich.enrich_lines(lines, catalog, members, outlets, areas)
    return lines, catalog, enriched


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


def test_customer_segments(example):
    lines, _, _ = example
    got = by_key(customers.customer_segments(lines), "card_id")
    assert set(got) == {1, 2, 3, None}
    expected = {1: (15, 290, 1.5, 96.666667, 14.77193, SEG[4]), 2: (2, 70, 1, 70, 4.051462, SEG[1]),
                3: (2, 10, 1, 10, 2.788304, SEG[0]), None: (1, 10, 1, 10, 2.388304, SEG[0])}
    for card, (q, spend, mvc, avg, g, seg) in expected.items():
        r = got[card]
        assert (r.prod_count, r.buy_sum, r.monthly_visits_count) == (q, spend, mvc)
        assert r.avg_buy == pytest.approx(avg, abs=1e-6) and r.group_coeff == pytest.approx(g, abs=1e-6)
        assert r.cluster_name == seg
    assert sum(r.group_coeff for r in got.values()) / 4 == pytest.approx(6.0)


def test_products_and_matrix(example):
    _, _, enriched = example
    ranks = products.product_ranks(enriched)
    got = by_key(ranks, "product_id")
    expected = {1: (6, 1, 7.015385, "5"), 2: (1, 1 / 6, 1.169231, "3"), 3: (3, 1, 4.707692, "4"),
                4: (2, 1, 3.938462, "4"), 5: (1, 1, 3.169231, "4")}
    assert set(got) == set(expected)
    for p, (freq, hit, score, rank) in expected.items():
        assert got[p].freq == freq and got[p].hit_rate == pytest.approx(hit)
        assert got[p].summ_coeff == pytest.approx(score, abs=1e-6) and got[p].rank == rank
    assert (got[1].rank_name, got[2].rank_name) == ("T10", "T2")
    matrix = by_key(products.product_segment_matrix(enriched, customers.customer_segments(enriched), ranks),
                    "product_id")
    reach = {p: (r.unique_cluster_count, r.rank_cross) for p, r in matrix.items()}
    assert reach == {1: (1, "5_1"), 2: (1, "3_1"), 3: (3, "4_3"), 4: (2, "4_2"), 5: (1, "4_1"), None: (1, "1")}
    assert matrix[None].rank is None


def test_segment_affinity(example):
    _, _, enriched = example
    ranks = products.product_ranks(enriched)
    matrix = products.product_segment_matrix(enriched, customers.customer_segments(enriched), ranks)
    got = {(r.segment, r.product_id): r for r in products.segment_affinity_ranks(matrix).collect()}
    expected = {(1, 3): (1, 1, 4, "4"), (1, 5): (1, 1, 4, "4"), (1, None): (1, 1, 4, "4"),
                (2, 3): (1, 1, 4, "4"), (2, 4): (1, 1, 4, "4"),
                (5, 1): (4, 0.8, 6.704762, "5"), (5, 2): (1, 0.2, 1.67619, "2"),
                (5, 3): (1, 1, 3.809524, "4"), (5, 4): (1, 1, 3.809524, "4")}
    assert set(got) == set(expected)
    for key, (n, share, score, rank) in expected.items():
        r = got[key]
        assert r.lines == n and r.share_cluster == pytest.approx(share)
        assert r.summ_cluster_coeff == pytest.approx(score, abs=1e-6) and r.rank == rank


def test_price_tiers_shares_and_store_mix(example):
    lines, catalog, _ = example
    tiers = pricing.product_price_tiers(lines, catalog)
    got = by_key(tiers, "product_id")
    expected = {1: (10, 7, 0.7, TIER_LOW), 2: (40, 7, 2.8, TIER_HIGH), 3: (80, 3, 80 / 34, TIER_MIDDLE),
                4: (400, 2, 400 / (1140 / 13), TIER_HIGH), 5: (None, None, None, ""),
                6: (None, 7, None, "")}
    for p, (price_kg, n3, coeff, tier) in expected.items():
        r = got[p]
        assert r.group3_products_count == n3 and r.price_segment == tier
        if price_kg is None:
            assert r.price_kg is None and r.price_kg_coeff is None
        else:
            assert r.price_kg == pytest.approx(price_kg) and r.price_kg_coeff == pytest.approx(coeff)
    shares = by_key(pricing.customer_price_segments(lines, tiers), "client_id")
    expected_shares = {1: (7, 4 / 7, 1 / 7, 2 / 7, 0, TIER_LOW), 2: (2, 0, 0.5, 0.5, 0, TIER_HIGH),
                       3: (3, 0, 1 / 3, 0, 0, TIER_MIDDLE), 4: (1, 1, 0, 0, 0, TIER_LOW),
                       None: (1, 1, 0, 0, 0, TIER_LOW)}
    for c, (n, low, mid, high, mx, seg) in expected_shares.items():
        r = shares[c]
        assert r.product_count == n and r.price_segment == seg
        assert (r.low_segment_share, r.middle_segment_share, r.high_segment_share, r.max_segment_share) == \
            pytest.approx((low, mid, high, mx))
    mix = by_key(pricing.store_price_mix(lines, pricing.customer_price_segments(lines, tiers)), "store_id")
    assert (mix[10].low, mix[10].middle, mix[10].high) == (33.33, 33.33, 33.33)
    assert (mix[20].low, mix[20].middle, mix[20].high) == (66.67, 33.33, 0.0)
    assert (mix[None].low, mix[None].middle, mix[None].high) == (None, None, None)


def test_summaries_of_the_example(spark, example):
    lines, catalog, enriched = example
    segments, ranks = customers.customer_segments(lines), products.product_ranks(enriched)
    tiers = pricing.product_price_tiers(lines, catalog)
    price = pricing.customer_price_segments(lines, tiers)
    matrix = products.product_segment_matrix(enriched, segments, ranks)

    crosstab = {(r.cluster_name, r.price_segment): r.cards
                for r in summaries.value_price_crosstab(segments, price).collect()}
    assert crosstab == {(SEG[4], TIER_LOW): 1, (SEG[1], TIER_HIGH): 1, (SEG[0], TIER_MIDDLE): 1, (None, TIER_LOW): 1}
    per_tier = {r.price_segment: (r.products, r.lines) for r in summaries.price_tier_summary(lines, tiers).collect()}
    assert per_tier == {TIER_LOW: (1, 6), TIER_MIDDLE: (1, 3), TIER_HIGH: (2, 3), "": (2, 1)}
    reach = {r.rank_cross: (r.products, r.lines) for r in products.rank_reach_crosstab(matrix).collect()}
    assert reach == {"5_1": (1, 4), "3_1": (1, 1), "4_3": (1, 3), "4_2": (1, 2), "4_1": (1, 1), "1": (1, 1)}

    top = products.top_products_per_segment(products.segment_affinity_ranks(matrix), catalog, top=3)
    assert [(r.segment, r.position, r.product_id) for r in top.orderBy("segment", "position").collect()] == [
        (1, 1, 3), (1, 2, 5), (2, 1, 3), (2, 2, 4), (5, 1, 1), (5, 2, 3), (5, 3, 4)]
    outlets = spark.createDataFrame([(10, "a", "X"), (20, "b", "X")], "store_id long, store_name string, city string")
    cities = by_key(pricing.city_price_mix(lines, outlets, price), "city")
    assert {c: (r.low, r.middle, r.high) for c, r in cities.items()} == {"X": (50, 25, 25), None: (100, 0, 0)}


def test_raw_lines_purchases_and_enriched_lines_give_the_same(example):
    lines, catalog, enriched = example
    bought, segments = purchases(lines), customers.customer_segments(lines)
    ranks = products.product_ranks(lines, catalog, bought)
    assert_same_rows(rows_of_df(ranks), rows_of_df(products.product_ranks(enriched)))
    want = by_key(products.product_segment_matrix(enriched, segments, ranks), "product_id")
    for given in (lines, bought):
        assert by_key(products.product_segment_matrix(given, segments, ranks, catalog), "product_id") == want
