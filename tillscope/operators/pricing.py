"""Price per kg benchmarks, product price tiers and customer price segments.

The receipt lines are reduced to one row per product (line count, price sum
and count) before anything is joined to them; benchmarks at the three
category levels are rolled up from that product table, and product tiers
join only small category tables.

``by`` names columns, such as a month, that split the lines into parts which are
priced each for itself, with benchmarks and tiers of their own.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.config import (SALE, CUSTOMER_SEGMENTS, LEVEL2_MIN_LINES, LEVEL3_MIN_LINES, PRICE_SHARE_THRESHOLD, PRICE_TIERS,
                              TIER_HIGH, TIER_LOW, TIER_MAXIMUM, TIER_MIDDLE)
from tillscope.functions.expressions import band, round_percent, safe_div, with_totals
from tillscope.operators.purchases import MEASURES, counted, purchases

BENCHMARK_COLUMNS = ("level", "group1", "group2", "group3", "lines", "price_kg")
PRICE_INDEX_COLUMNS = ("group1_id", "group2_id", "group3_id", "product_id", "price", "weight", "price_kg",
                       "group1_price_kg", "group2_price_kg", "group3_price_kg", "group3_products_count",
                       "price_kg_coeff")
PRICE_TIER_COLUMNS = PRICE_INDEX_COLUMNS + ("price_segment",)
PRICE_SHARE_COLUMNS = ("client_id", "product_count", "low_segment_share", "middle_segment_share",
                       "high_segment_share", "max_segment_share")
PRICE_SEGMENT_COLUMNS = PRICE_SHARE_COLUMNS + ("price_segment",)
CUSTOMER_PRICE_SEGMENTS = (TIER_LOW, TIER_MIDDLE, TIER_HIGH)


def product_price_totals(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per product id (NULL included): lines, and count and sum of unit prices.

    ``lines`` may be the purchases table here and in all functions built on this one.
    """
    return counted(lines).groupBy(*by, "product_id").agg(*[F.sum(c).alias(c) for c in MEASURES])


def _product_groups(totals: DataFrame, catalog: DataFrame) -> DataFrame:
    """Product totals with the catalogue's levels and weight; unknown products get NULLs."""
    cat = catalog.select("product_id", "group1", "group2", "group3", "weight")
    return totals.join(cat, "product_id", "left").withColumn(
        # Sum over the product's lines of unit_price / weight; the weight is the
        # same on all of them.  A zero or NULL weight leaves the term out.
        "price_kg_sum", safe_div("price_sum", "weight"))


def category_price_benchmarks(lines: DataFrame, catalog: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean price per kg of the lines at each of three category levels.

    One rollup over the per-product table gives all three levels; the
    totals above them are dropped.  NULL is a group value of its own at every level.
    """
    prods = _product_groups(product_price_totals(lines, by), catalog)
    rolled = prods.rollup(*by, "group1", "group2", "group3").agg(
        F.grouping_id().alias("gid"),
        F.sum("lines").alias("lines"),
        F.sum("price_kg_sum").alias("price_kg_sum"),
    )
    level = F.when(F.col("gid") == 0, 3).when(F.col("gid") == 1, 2).when(F.col("gid") == 3, 1)
    return (rolled.withColumn("level", level.cast("int"))
            .filter(F.col("level").isNotNull())
            .select(*by, "level", "group1", "group2", "group3", F.col("lines").cast("long").alias("lines"),
                    safe_div("price_kg_sum", "lines").alias("price_kg")))


def product_price_index(lines: DataFrame, catalog: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every catalogue product's price per kg over its category benchmark.

    With ``by``, every part has the catalogue products on its own lines.

    The benchmark is the leaf category's when it has at least 7 lines, the
    parent's when it has 3 to 6, else the top category's.  Category levels
    match only when equal and non-NULL.
    """
    totals = product_price_totals(lines, by)
    bench = category_price_benchmarks(lines, catalog, by)
    part = [F.col(c).alias(f"part_{c}") for c in by]
    g3 = bench.filter(F.col("level") == 3).select(*part,
        F.col("group1").alias("b1"), F.col("group2").alias("b2"), F.col("group3").alias("b3"),
        F.col("price_kg").alias("group3_price_kg"), F.col("lines").alias("group3_products_count"))
    g2 = bench.filter(F.col("level") == 2).select(*part,
        F.col("group1").alias("c1"), F.col("group2").alias("c2"), F.col("price_kg").alias("group2_price_kg"))
    g1 = bench.filter(F.col("level") == 1).select(*part,
        F.col("group1").alias("d1"), F.col("price_kg").alias("group1_price_kg"))
    cat = catalog.select("product_id", "group1", "group2", "group3", "weight")
    prices = totals.filter(F.col("product_id").isNotNull()).select(
        *by, "product_id", safe_div("price_sum", "priced_lines").alias("price"))
    out = cat.join(prices, "product_id", "inner" if by else "left")
    for side, levels in ((g3, {"group1": "b1", "group2": "b2", "group3": "b3"}), (g2, {"group1": "c1", "group2": "c2"}),
                         (g1, {"group1": "d1"})):
        same = [out[c] == side[f"part_{c}"] for c in by] + [out[c] == side[other] for c, other in levels.items()]
        out = out.join(side, reduce(and_, same), "left").drop(*[side[f"part_{c}"] for c in by])
    out = out.withColumn("price_kg", safe_div("price", "weight"))
    n3 = F.col("group3_products_count")
    coeff = (F.when(n3 >= LEVEL3_MIN_LINES, safe_div("price_kg", "group3_price_kg"))
             .when(n3.between(LEVEL2_MIN_LINES, LEVEL3_MIN_LINES - 1), safe_div("price_kg", "group2_price_kg"))
             .otherwise(safe_div("price_kg", "group1_price_kg")))
    return out.select(
        *by, F.col("group1").alias("group1_id"), F.col("group2").alias("group2_id"), F.col("group3").alias("group3_id"),
        "product_id", "price", "weight", "price_kg", "group1_price_kg", "group2_price_kg", "group3_price_kg",
        "group3_products_count", coeff.alias("price_kg_coeff"))


def product_price_tiers(lines: DataFrame, catalog: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Price tier of every catalogue product; '' when it has no price index."""
    return product_price_index(lines, catalog, by).withColumn(
        "price_segment", band("price_kg_coeff", PRICE_TIERS))


def customer_price_shares(lines: DataFrame, tiers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per card (NULL card as one row): share of its lines in each price tier.

    Lines are reduced to (card, product) counts before the product tiers are
    attached, so the join carries one row per distinct card and product.
    """
    tagged = purchases(lines, *by).join(tiers.select(*by, "product_id", "price_segment"), [*by, "product_id"], "left")

    def lines_in(tier: str):
        return F.sum(F.when(F.col("price_segment") == tier, F.col("lines")).otherwise(F.lit(0)))

    agg = tagged.groupBy(*by, "card_id").agg(
        F.sum("lines").alias("product_count"),
        lines_in(TIER_LOW).alias("low"), lines_in(TIER_MIDDLE).alias("middle"),
        lines_in(TIER_HIGH).alias("high"), lines_in(TIER_MAXIMUM).alias("maximum"))
    return agg.select(
        *by, F.col("card_id").alias("client_id"), F.col("product_count").cast("long").alias("product_count"),
        safe_div("low", "product_count").alias("low_segment_share"),
        safe_div("middle", "product_count").alias("middle_segment_share"),
        safe_div("high", "product_count").alias("high_segment_share"),
        safe_div("maximum", "product_count").alias("max_segment_share"))


def price_segments_from_shares(shares: DataFrame) -> DataFrame:
    """Low if the low share exceeds 0.35, else high if high plus maximum does, else middle."""
    seg = (F.when(F.col("low_segment_share") > PRICE_SHARE_THRESHOLD, TIER_LOW)
           .when(F.col("high_segment_share") + F.col("max_segment_share") > PRICE_SHARE_THRESHOLD, TIER_HIGH)
           .otherwise(TIER_MIDDLE))
    return shares.withColumn("price_segment", seg)


def customer_price_segments(lines: DataFrame, tiers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return price_segments_from_shares(customer_price_shares(lines, tiers, by))


def _segment_mix(pairs: DataFrame, key: str, card_segments: DataFrame, labels: dict[str, object],
                 null_key_is_null: bool) -> DataFrame:
    """Percentages of a key's distinct cards per segment.

    ``pairs`` holds distinct (key, card_id) rows, NULL cards included so that
    every key occurs.  ``labels`` maps each output column to the condition
    (a Column over ``segment``) that a card's segment must meet.
    """
    tagged = pairs.join(card_segments, "card_id", "left")
    counts = {name: F.count(F.when(F.col("card_id").isNotNull() & cond, True)).alias(f"n_{name}")
              for name, cond in labels.items()}
    agg = tagged.groupBy(key).agg(F.count("card_id").alias("customers"), *counts.values())
    cols = []
    for name in labels:
        pct = round_percent(f"n_{name}", "customers")
        if null_key_is_null:
            pct = F.when(F.col(key).isNotNull(), pct)
        cols.append(pct.alias(name))
    return agg.select(key, "customers", *cols)


def store_price_mix(lines: DataFrame, price_segments: DataFrame, with_customers: bool = False) -> DataFrame:
    """Per store: percentage of its distinct cards in each customer price segment.

    (store, card) pairs are deduplicated once; NULL cards stay so their store
    still gets a row, but are not counted.  The NULL store's percentages are
    NULL.
    """
    pairs = lines.select("store_id", "card_id").distinct()
    segs = price_segments.filter(F.col("client_id").isNotNull()).select(
        F.col("client_id").alias("card_id"), F.col("price_segment").alias("segment"))
    labels = {"low": F.col("segment") == TIER_LOW, "middle": F.col("segment") == TIER_MIDDLE,
              "high": F.col("segment") == TIER_HIGH}
    out = _segment_mix(pairs, "store_id", segs, labels, null_key_is_null=True)
    return out if with_customers else out.drop("customers")


def city_price_mix(lines: DataFrame, outlets: DataFrame, price_segments: DataFrame) -> DataFrame:
    """Per city of the store: percentage of its distinct cards in each price segment."""
    store_cities = outlets.select("store_id", "city")
    pairs = (lines.select("store_id", "card_id").distinct()
             .join(store_cities, "store_id", "left")
             .select("city", "card_id").distinct())
    segs = price_segments.filter(F.col("client_id").isNotNull()).select(
        F.col("client_id").alias("card_id"), F.col("price_segment").alias("segment"))
    labels = {"low": F.col("segment") == TIER_LOW, "middle": F.col("segment") == TIER_MIDDLE,
              "high": F.col("segment") == TIER_HIGH}
    return _segment_mix(pairs, "city", segs, labels, null_key_is_null=False)


def store_value_mix(lines: DataFrame, segments: DataFrame) -> DataFrame:
    """Per store: percentage of its distinct cards in each value segment, plus the unsegmented."""
    pairs = lines.select("store_id", "card_id").distinct()
    segs = segments.filter(F.col("card_id").isNotNull()).select(
        "card_id", F.col("cluster_name").alias("segment"))
    labels = {f"seg{k}": F.col("segment") == label
              for k, label in enumerate(CUSTOMER_SEGMENTS.labels, start=1)}
    labels["unsegmented"] = F.col("segment").isNull() | (F.col("segment") == "")
    return _segment_mix(pairs, "store_id", segs, labels, null_key_is_null=True).drop("customers")


def price_tier_migration(lines: DataFrame, catalog: DataFrame, period: Column) -> DataFrame:
    """Catalogue products counted by (price tier in period A, price tier in period B).

    ``period`` labels every line 'A', 'B' or NULL (dropped).  Tiers are
    computed within each period from that period's lines alone, so category
    benchmarks are the period's own; a product without a price index in a
    period (not sold then) counts as 'none'.  A product listed twice in the
    catalogue under different categories counts once per distinct tier pair.
    """
    labelled = lines.withColumn("_period", period).filter(F.col("_period").isNotNull())

    def tiers(label: str, name: str) -> DataFrame:
        t = product_price_tiers(labelled.filter(F.col("_period") == label).drop("_period"), catalog)
        tier = F.when(F.col("price_segment").isNull() | (F.col("price_segment") == ""), F.lit("none")) \
            .otherwise(F.col("price_segment"))
        return t.select("product_id", tier.alias(name)).distinct()

    moved = tiers("A", "tier_a").join(tiers("B", "tier_b"), "product_id", "full_outer").select(
        F.coalesce("tier_a", F.lit("none")).alias("tier_a"), F.coalesce("tier_b", F.lit("none")).alias("tier_b"))
    return moved.groupBy("tier_a", "tier_b").agg(F.count(F.lit(1)).alias("products"))


def price_tier_shift_by_category(lines: DataFrame, catalog: DataFrame, period: Column) -> DataFrame:
    """Per top category, how many products moved to a higher or a lower price tier from period A to B.

    Only products with a tier in both periods count; a category without any
    still has its row.
    """
    split = lines.withColumn("period", period).filter(F.col("period").isNotNull())
    tiers = product_price_tiers(split, catalog, by=("period",))
    level = sum((F.when(F.col("price_segment") == tier, F.lit(i)).otherwise(F.lit(0))
                 for i, tier in enumerate(PRICE_TIERS.labels, start=1)), F.lit(0))
    levels = tiers.groupBy("product_id").agg(*[
        F.max(F.when(F.col("period") == p, F.nullif(level, F.lit(0)))).alias(f"tier_{p}") for p in "AB"])
    moved = catalog.select("group1", "product_id").join(levels, "product_id", "left")
    step = F.col("tier_B") - F.col("tier_A")
    counts = moved.groupBy("group1").agg(F.count(step).alias("products"), F.count(F.when(step > 0, True)).alias("higher"),
                                         F.count(F.when(step < 0, True)).alias("lower"))
    return counts.select("*", safe_div("higher", "products").alias("higher_share"),
                         safe_div("lower", "products").alias("lower_share"))


def category_price_inflation(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Price index of each top category's fixed basket; the first month of the data is 100.

    A product weighs as much as was sold of it in the first month, so a change
    in what shoppers buy does not move the index.  The basket of a month holds the
    products sold both then and in the first month.
    """
    sold = lines.filter((F.col("receipt_type") == SALE) & F.col("product_id").isNotNull() & F.col("unit_price").isNotNull())
    months = sold.groupBy("product_id", F.date_format("sale_date", "yyyy-MM").alias("month")).agg(
        F.avg("unit_price").alias("price"), F.sum("quantity").alias("quantity"))
    months = with_totals(months, {"base_month": F.min("month")})
    base = months.filter(F.col("month") == F.col("base_month")).select(
        "product_id", F.col("price").alias("base_price"), "quantity")
    basket = months.select("product_id", "month", "price").join(base, "product_id").join(
        catalog.select("product_id", "group1").distinct(), "product_id", "left")
    return basket.groupBy("group1", "month").agg(
        F.count(F.lit(1)).alias("products"),
        (100 * F.try_divide(F.sum(F.col("quantity") * F.col("price")),
                            F.sum(F.col("quantity") * F.col("base_price")))).alias("price_index"))
