"""Co-occurrence of items within baskets: product pairs on receipts, store pairs per card,
and products with similar buyers.

Exact pair counts come from a blocked self-join.  Each basket's distinct items
are split into blocks of at most ``block_items`` items, and each pair of
blocks of one basket is joined in its own group, so no join group holds more
than ``block_items`` squared item pairs, however large a basket is.  Counts
are summed per pair by ordinary (partially pre-aggregated) aggregation.

Similar products use MinHash signatures with banding (locality sensitive
hashing) to find candidate pairs, and then compute the exact Jaccard index
of each candidate from the buyer sets.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.expressions import safe_div, with_totals
from tillscope.sources.storage import shared_root

BLOCK_ITEMS = 512


def co_occurrence(baskets: DataFrame, basket: str, item: str, block_items: int = BLOCK_ITEMS,
                  by: Sequence[str] = ()) -> DataFrame:
    """(*by, item_a, item_b, baskets) for item_a < item_b over distinct (*by, basket, item) rows.

    ``by`` names columns that split the counting (a segment, a month): a
    basket is the pair (by values, basket), and pairs are counted per ``by``.
    """
    keys = [*by, basket]
    sizes = baskets.groupBy(*keys).agg(F.count(F.lit(1)).alias("_k"))
    blocked = (baskets.join(sizes, keys, "inner")
               .withColumn("_blocks", F.greatest(F.lit(1), F.ceil(F.col("_k") / F.lit(block_items))).cast("int"))
               .withColumn("_block", F.pmod(F.xxhash64(F.col(item)), F.col("_blocks")).cast("int"))
               .drop("_k"))
    pair_blocks = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    left = blocked.select(*keys, F.col(item).alias("item_a"), F.col("_block").alias("_ba"), pair_blocks.alias("_bb"))
    right = blocked.select(*keys, F.col(item).alias("item_b"), F.col("_block").alias("_bb"), pair_blocks.alias("_ba"))
    pairs = left.join(right, [*keys, "_ba", "_bb"], "inner").filter(F.col("item_a") < F.col("item_b"))
    return pairs.groupBy(*by, "item_a", "item_b").agg(F.count(F.lit(1)).alias("baskets"))


def co_purchase_pairs(lines: DataFrame, min_receipts: int = 10) -> DataFrame:
    """Product pairs held together by at least ``min_receipts`` receipts, with their lift.

    A pair can only reach ``min_receipts`` if both products do, so rarer
    products are dropped before any pair is formed.
    """
    held = (lines.filter(F.col("receipt_id").isNotNull() & F.col("product_id").isNotNull())
            .select("receipt_id", "product_id").distinct())
    support = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("support"))
    frequent = held.join(support.filter(F.col("support") >= min_receipts).select("product_id"), "product_id",
                         "left_semi")
    pairs = co_occurrence(frequent, "receipt_id", "product_id").filter(F.col("baskets") >= min_receipts)
    sa = support.select(F.col("product_id").alias("item_a"), F.col("support").alias("support_a"))
    sb = support.select(F.col("product_id").alias("item_b"), F.col("support").alias("support_b"))
    receipts = held.select("receipt_id").distinct().agg(F.count(F.lit(1)).alias("total"))
    out = pairs.join(sa, "item_a", "inner").join(sb, "item_b", "inner").join(F.broadcast(receipts), how="inner")
    return out.select(
        F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"),
        F.col("baskets").alias("receipts"), "support_a", "support_b",
        safe_div(F.col("baskets") * F.col("total"), F.col("support_a") * F.col("support_b")).alias("lift"))


def basket_affinity_by_segment(lines: DataFrame, segments: DataFrame, min_receipts: int = 10) -> DataFrame:
    """Co-purchase pairs within each value segment's receipts, with the lift inside the segment.

    A receipt belongs to the segment of its card; receipts without a card or
    of unsegmented cards are left out.  Support, pair counts and the receipt
    total are all taken within the segment, so a lift above 1 says the pair
    is bought together more often than the segment's own buying would predict.
    Lines are reduced to distinct (card, receipt, product) rows before the
    segment (one row per card) is attached.
    """
    held = (lines.filter(F.col("receipt_id").isNotNull() & F.col("product_id").isNotNull()
                         & F.col("card_id").isNotNull())
            .select("card_id", "receipt_id", "product_id").distinct()
            .join(segments.filter(F.col("card_id").isNotNull() & (F.col("cluster_name") != ""))
                  .select("card_id", F.col("cluster_name").alias("segment")), "card_id", "inner")
            .select("segment", "receipt_id", "product_id").distinct())
    support = held.groupBy("segment", "product_id").agg(F.count(F.lit(1)).alias("support"))
    frequent = held.join(support.filter(F.col("support") >= min_receipts).select("segment", "product_id"),
                         ["segment", "product_id"], "left_semi")
    pairs = (co_occurrence(frequent, "receipt_id", "product_id", by=["segment"])
             .filter(F.col("baskets") >= min_receipts))
    sa = support.select("segment", F.col("product_id").alias("item_a"), F.col("support").alias("support_a"))
    sb = support.select("segment", F.col("product_id").alias("item_b"), F.col("support").alias("support_b"))
    # One row per segment: the segment's receipt count.
    receipts = held.groupBy("segment").agg(F.count_distinct("receipt_id").alias("total"))
    out = (pairs.join(sa, ["segment", "item_a"], "inner").join(sb, ["segment", "item_b"], "inner")
           .join(F.broadcast(receipts), "segment", "inner"))
    return out.select(
        "segment", F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"),
        F.col("baskets").alias("receipts"), "support_a", "support_b",
        safe_div(F.col("baskets") * F.col("total"), F.col("support_a") * F.col("support_b")).alias("lift"))


def _jaccard_from_counts(pairs: DataFrame, sizes: DataFrame, a: str, b: str) -> DataFrame:
    na = sizes.select(F.col("item").alias(a), F.col("n").alias("n_a"))
    nb = sizes.select(F.col("item").alias(b), F.col("n").alias("n_b"))
    return (pairs.join(na, a, "inner").join(nb, b, "inner")
            .withColumn("jaccard", safe_div("baskets", F.col("n_a") + F.col("n_b") - F.col("baskets"))))


def store_pair_card_overlap(lines: DataFrame, min_jaccard: float = 0.05) -> DataFrame:
    """Jaccard index of the loyalty card sets of store pairs (exact), reported from ``min_jaccard``."""
    visits = (lines.filter(F.col("store_id").isNotNull() & F.col("card_id").isNotNull())
              .select("card_id", "store_id").distinct())
    sizes = visits.groupBy(F.col("store_id").alias("item")).agg(F.count(F.lit(1)).alias("n"))
    shared = co_occurrence(visits, "card_id", "store_id")
    scored = _jaccard_from_counts(shared, sizes, "item_a", "item_b")
    return scored.filter(F.col("jaccard") >= min_jaccard).select(
        F.col("item_a").alias("store_a"), F.col("item_b").alias("store_b"), "jaccard")


def store_overlap_by_month(lines: DataFrame) -> DataFrame:
    """Per calendar month, the Jaccard index of the card sets of store pairs that shop in both stores.

    The month trend of a pair's overlap shows whether a store draws
    customers from its neighbour (for instance after one of them opens).
    Every pair that shares a card in the month is reported.
    """
    visits = (lines.filter(F.col("store_id").isNotNull() & F.col("card_id").isNotNull())
              .select(F.date_format("sale_date", "yyyy-MM").alias("month"), "card_id", "store_id").distinct())
    sizes = visits.groupBy("month", "store_id").agg(F.count(F.lit(1)).alias("n"))
    shared = co_occurrence(visits, "card_id", "store_id", by=["month"])
    na = sizes.select("month", F.col("store_id").alias("item_a"), F.col("n").alias("cards_a"))
    nb = sizes.select("month", F.col("store_id").alias("item_b"), F.col("n").alias("cards_b"))
    scored = (shared.join(na, ["month", "item_a"], "inner").join(nb, ["month", "item_b"], "inner")
              .withColumn("jaccard", safe_div("baskets", F.col("cards_a") + F.col("cards_b") - F.col("baskets"))))
    return scored.select(
        "month", F.col("item_a").alias("store_a"), F.col("item_b").alias("store_b"),
        F.col("baskets").alias("shared_cards"), "cards_a", "cards_b", "jaccard")


def store_overlap_change(lines: DataFrame) -> DataFrame:
    """How the card overlap of store pairs changed from the first to the last month, the largest growth first.

    A pair that shares no card in one of the months has overlap 0 there.
    """
    dated = lines.filter(F.col("store_id").isNotNull() & F.col("card_id").isNotNull())
    month = F.date_format("sale_date", "yyyy-MM")
    ends = with_totals(dated.select(month.alias("month")).distinct(), {"first": F.min("month"), "last": F.max("month")})
    ends = ends.filter(F.col("month").isin(F.col("first"), F.col("last")))
    overlap = store_overlap_by_month(dated.join(ends.select(F.col("month").alias("end")), month == F.col("end"), "left_semi"))
    overlap = overlap.join(F.broadcast(ends), "month")
    pairs = overlap.groupBy("store_a", "store_b").agg(*[
        F.coalesce(F.max(F.when(F.col("month") == F.col(end), F.col("jaccard"))), F.lit(0.0)).alias(f"jaccard_{end}")
        for end in ("first", "last")]).withColumn("change", F.round(F.col("jaccard_last") - F.col("jaccard_first"), 9))
    # Stores are few, and so are their pairs.
    position = F.row_number().over(Window.orderBy(F.desc("change"), "store_a", "store_b"))
    return pairs.withColumn("position", position.cast("long"))


def similar_products_by_buyers(lines: DataFrame, min_buyers: int = 50, min_jaccard: float = 0.3,
                               bands: int = 80, rows_per_band: int = 2) -> DataFrame:
    """Ordered pairs of products whose buyer sets have a Jaccard index of at least ``min_jaccard``.

    Only products with at least ``min_buyers`` distinct cards are considered.
    Each product gets ``bands * rows_per_band`` MinHash values (one
    aggregation pass, minimum of a seeded hash over its buyers); products
    sharing all values of a band become candidates.  With the defaults a
    pair at the threshold is missed with probability 0.91^80, about 0.05%.
    Candidates are dropped when their set sizes alone rule out the threshold,
    or when they share so few MinHash values that a pair at the threshold would
    do so in about one case in a thousand.  The rest get their exact Jaccard
    index by joining the smaller product's buyers against the larger's.
    """
    buyers = (lines.filter(F.col("product_id").isNotNull() & F.col("card_id").isNotNull())
              .select("product_id", "card_id").distinct())
    sizes = buyers.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_buyers)
    considered = buyers.join(sizes.select("product_id"), "product_id", "left_semi")
    n_hash = bands * rows_per_band
    shared_root(lines.sparkSession)
    # Stored, because the candidates and the check of both their sides read it.
    signature = considered.groupBy("product_id").agg(
        *[F.min(F.xxhash64(F.lit(i), F.col("card_id"))).alias(f"h{i}") for i in range(n_hash)]).checkpoint()
    band_keys = [F.struct(F.lit(b).alias("band"),
                          F.xxhash64(*[F.col(f"h{b * rows_per_band + j}") for j in range(rows_per_band)]).alias("key"))
                 for b in range(bands)]
    buckets = signature.select("product_id", F.explode(F.array(*band_keys)).alias("bk")).select(
        "product_id", "bk.band", "bk.key")
    cand = (buckets.alias("x").join(buckets.alias("y"), ["band", "key"], "inner")
            .filter(F.col("x.product_id") < F.col("y.product_id"))
            .select(F.col("x.product_id").alias("p"), F.col("y.product_id").alias("q")).distinct())
    sized = (cand.join(sizes.select(F.col("product_id").alias("p"), F.col("n").alias("n_p")), "p")
             .join(sizes.select(F.col("product_id").alias("q"), F.col("n").alias("n_q")), "q")
             .filter(F.least("n_p", "n_q") >= F.lit(min_jaccard) * F.greatest("n_p", "n_q")))
    # Shared values of a pair at the threshold: binomial; three deviations below its mean are the least accepted.
    least_shared = n_hash * min_jaccard - 3 * math.sqrt(n_hash * min_jaccard * (1 - min_jaccard))
    values = F.array(*[F.col(f"h{i}") for i in range(n_hash)])
    alike = (sized.join(signature.select(F.col("product_id").alias("p"), values.alias("values_p")), "p")
             .join(signature.select(F.col("product_id").alias("q"), values.alias("values_q")), "q")
             .filter(F.size(F.filter(F.zip_with("values_p", "values_q", lambda a, b: a == b), lambda same: same))
                     >= least_shared))
    # Walk the smaller buyer set of each candidate and look its cards up in the larger one.
    oriented = alike.select(
        F.when(F.col("n_p") <= F.col("n_q"), F.col("p")).otherwise(F.col("q")).alias("small"),
        F.when(F.col("n_p") <= F.col("n_q"), F.col("q")).otherwise(F.col("p")).alias("large"),
        "n_p", "n_q")
    walked = oriented.join(considered.select(F.col("product_id").alias("small"), "card_id"), "small")
    common = walked.join(considered.select(F.col("product_id").alias("large"), "card_id"),
                         ["large", "card_id"], "left_semi")
    inter = common.groupBy("small", "large", "n_p", "n_q").agg(F.count(F.lit(1)).alias("inter"))
    scored = inter.withColumn("jaccard", safe_div("inter", F.col("n_p") + F.col("n_q") - F.col("inter"))) \
        .filter(F.col("jaccard") >= min_jaccard)
    forward = scored.select(F.col("small").alias("product_id"), F.col("large").alias("similar_id"), "jaccard")
    backward = scored.select(F.col("large").alias("product_id"), F.col("small").alias("similar_id"), "jaccard")
    return forward.unionByName(backward)
