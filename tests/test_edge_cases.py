"""Edge cases of the report rules, on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tillscope.config import CUSTOMER_SEGMENT_LABELS as SEG
from tillscope.config import TIER_HIGH, TIER_LOW, TIER_MIDDLE
from tillscope.operators import customers, enrich, pricing, products
from tillscope.sources.tables import CATALOG_SCHEMA, LINE_SCHEMA

SALE = "Продажа"


def lines_df(spark, rows):
    """rows: (receipt, card, product, store, quantity, unit_price[, day, slot, type])."""
    out = []
    for r in rows:
        receipt, card, product, store, qty, price = r[:6]
        day = r[6] if len(r) > 6 else "2026-01-05"
        slot = r[7] if len(r) > 7 else "9-11"
        kind = r[8] if len(r) > 8 else SALE
        amount = None if price is None else float(qty * price)
        out.append((receipt, card, product, store, dt.date.fromisoformat(day), slot, kind, float(qty), amount,
                    None if price is None else float(price), None, "1", "f", dt.datetime(2026, 2, 1)))
    return spark.createDataFrame(out, LINE_SCHEMA)


def catalog_df(spark, rows):
    return spark.createDataFrame([(p, f"A{p}", f"item {p}", g1, g2, g3, w) for p, g1, g2, g3, w in rows],
                                 CATALOG_SCHEMA)


def test_category_paths_collide_when_a_level_is_missing(spark):
    cat = catalog_df(spark, [(1, "A", None, "B", 1.0), (2, "A", "B", None, 1.0), (3, None, None, None, 1.0),
                             (4, "abc ", "x", "y", 1.0)])
    got = {r.product_id: r.group_id for r in enrich.category_paths(cat).collect()}
    assert got == {1: "A - B", 2: "A - B", 3: "", 4: "abc  - x - y"}


def test_unknown_product_gets_empty_path_and_hit_rate_can_exceed_one(spark):
    cat = catalog_df(spark, [(1, "A", "B", "C", 1.0)])
    lines = lines_df(spark, [(1, 1, 1, 1, 1, 1.0), (1, 1, 1, 1, 1, 1.0), (2, 1, 99, 1, 1, 1.0)])
    hits = {r.product_id: r for r in products.product_hit_rates(enrich.lines_with_path(lines, cat)).collect()}
    assert hits[1].freq == 2 and hits[1].hit_rate == 2.0
    assert hits[99].group_id == ""


def test_thin_leaf_categories_fall_back_to_a_parent(spark):
    # Leaf categories with 2, 3, 6 and 7 lines use levels 1, 2, 2 and 3.
    rows, cat = [], []
    for product, n in ((1, 2), (2, 3), (3, 6), (4, 7)):
        cat.append((product, "G", "H", f"leaf{product}", 1.0))
        rows += [(100 * product + i, 1, product, 1, 1, float(product)) for i in range(n)]
    cat.append((5, "G", None, "leaf5", 1.0))
    cat.append((6, None, "H", "leaf6", 1.0))
    cat.append((7, "G", "H", "leaf7", 0.0))
    rows += [(900, 1, 5, 1, 1, 5.0), (901, 1, 6, 1, 1, 6.0), (902, 1, 7, 1, 1, 7.0)]
    index = {r.product_id: r for r in pricing.product_price_tiers(lines_df(spark, rows), catalog_df(spark, cat))
             .collect()}
    assert [index[p].group3_products_count for p in (1, 2, 3, 4)] == [2, 3, 6, 7]
    for p, level in ((1, 1), (2, 2), (3, 2), (4, 3)):
        bench = {1: index[p].group1_price_kg, 2: index[p].group2_price_kg, 3: index[p].group3_price_kg}[level]
        assert abs(index[p].price_kg_coeff - index[p].price_kg / bench) < 1e-12
    # NULL group2 matches no level-2 or level-3 row and falls to level 1.
    assert index[5].group2_price_kg is None and index[5].price_kg_coeff == index[5].price_kg / index[5].group1_price_kg
    # NULL group1 gives no index and tier ''; a zero weight gives no price per kg.
    assert index[6].price_kg_coeff is None and index[6].price_segment == ""
    assert index[7].price_kg is None and index[7].price_segment == ""


def test_zero_weight_lines_stay_in_the_benchmark_denominator(spark):
    cat = catalog_df(spark, [(1, "G", "H", "L", 1.0), (2, "G", "H", "L", 0.0), (3, "G", "H", "L", None)])
    lines = lines_df(spark, [(1, 1, 1, 1, 1, 10.0), (2, 1, 2, 1, 1, 10.0), (3, 1, 3, 1, 1, 10.0),
                             (4, 1, 1, 1, 1, None)])
    bench = {r.level: r for r in pricing.category_price_benchmarks(lines, cat).collect()}
    assert bench[1].lines == 4 and bench[1].price_kg == 10.0 / 4


def test_price_segment_rules(spark):
    # Shares (7 low, 13 middle) -> middle; (8 low, 12 high) -> low; (4 high, 4 max, 12 middle) -> high.
    tiers = spark.createDataFrame([(1, TIER_LOW), (2, TIER_MIDDLE), (3, TIER_HIGH), (4, "Максимальный")],
                                  "product_id long, price_segment string")
    rows = [(1, 1, 1, 1, 1, 1.0)] * 7 + [(1, 1, 2, 1, 1, 1.0)] * 13
    rows += [(2, 2, 1, 1, 1, 1.0)] * 8 + [(2, 2, 3, 1, 1, 1.0)] * 12
    rows += [(3, 3, 3, 1, 1, 1.0)] * 4 + [(3, 3, 4, 1, 1, 1.0)] * 4 + [(3, 3, 2, 1, 1, 1.0)] * 12
    rows += [(4, 4, 99, 1, 1, 1.0)]
    segs = {r.client_id: r.price_segment for r in pricing.customer_price_segments(lines_df(spark, rows), tiers)
            .collect()}
    assert segs == {1: TIER_MIDDLE, 2: TIER_LOW, 3: TIER_HIGH, 4: TIER_MIDDLE}


def test_negative_score_card_counts_in_reach_but_no_segment(spark):
    # Card 2 returns more than it buys, so its score is negative and its segment ''.
    lines = lines_df(spark, [(1, 1, 1, 1, 5, 10.0), (2, 2, 2, 1, -9, 10.0), (3, 3, 3, 1, 5, 10.0)])
    cat = catalog_df(spark, [(1, "G", "H", "L", 1.0), (2, "G", "H", "L", 1.0), (3, "G", "H", "L", 1.0)])
    plines = enrich.lines_with_path(lines, cat)
    segments = customers.customer_segments(plines)
    assert {r.card_id: r.cluster_name for r in segments.collect()}[2] == ""
    matrix = {r.product_id: r for r in products.product_segment_matrix(
        plines, segments, products.product_ranks(plines)).collect()}
    assert matrix[2].unique_cluster_count == 1
    assert sum(matrix[2][f"cluster{k}"] for k in range(1, 7)) == 0


def test_cards_with_only_null_dates_or_slots(spark):
    lines = lines_df(spark, [(1, 1, 1, 1, 1, 1.0, "2026-01-05", None), (2, 1, 1, 1, 1, 1.0, "2026-01-06", "9-11"),
                             (3, 2, 1, 1, 1, 1.0, "2026-02-01", None)])
    act = {r.card_id: r for r in customers.customer_activity(lines).collect()}
    assert act[1].month_count == 1 and act[1].visits_count == 2
    assert act[2].visits_count == 1 and act[2].monthly_visits_count == 1.0


def test_stray_sale_spelling_is_not_a_sale(spark):
    lines = lines_df(spark, [(1, 1, 1, 1, 1, 1.0, "2026-01-05", "9-11", "продажа "),
                             (2, 2, 1, 1, 1, 1.0, "2026-01-05", "9-11", SALE)])
    assert [r.card_id for r in customers.customer_segments(lines).collect()] == [2]
    assert customers.customer_segments(lines).select(F.first("cluster_name")).first()[0] in SEG
