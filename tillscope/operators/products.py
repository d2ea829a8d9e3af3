"""Product popularity and per-segment product affinity.

Product popularity: per (category path, product) the line count ``freq`` and
its ratio to the distinct receipts of the category, each scaled against the
mean product and banded into seven ranks.

Affinity: per product the lines bought by each customer value segment; within
each segment a product's lines and its share of the segment's lines in the
same category are scaled against that segment's mean product and banded into
seven ranks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tillscope.config import SALE, AFFINITY_RANKS, CUSTOMER_SEGMENTS, PRODUCT_RANK_NAMES, PRODUCT_RANKS, SEGMENT_COUNT
from tillscope.functions.expressions import band, norm, safe_div, with_means
from tillscope.operators.enrich import lines_with_path
from tillscope.operators.purchases import counted, path_column, purchases

HIT_RATE_COLUMNS = ("group_id", "product_id", "freq", "hit_rate")
PRODUCT_SCORE_COLUMNS = HIT_RATE_COLUMNS + ("freq_coeff", "hit_rate_coeff", "summ_coeff")
PRODUCT_RANK_COLUMNS = PRODUCT_SCORE_COLUMNS + ("rank", "rank_name")
CLUSTER_COLUMNS = tuple(f"cluster{k}" for k in range(1, SEGMENT_COUNT + 1))
MATRIX_COLUMNS = ("group_id", "product_id", "rank", "rank_name", "unique_cluster_count") + CLUSTER_COLUMNS + (
    "rank_cross",)
AFFINITY_COLUMNS = ("segment", "group_id", "product_id", "lines", "share_cluster", "cluster_coeff",
                    "share_cluster_coeff", "summ_cluster_coeff")
AFFINITY_RANK_COLUMNS = AFFINITY_COLUMNS + ("rank",)


def line_counts(lines: DataFrame, catalog: DataFrame | None, *by: str) -> DataFrame:
    """Lines per (category path, known product), counted per product before the catalogue is joined."""
    counts = (counted(lines).filter(F.col("product_id").isNotNull())
              .groupBy(*by, *path_column(lines), "product_id").agg(F.sum("lines").alias("freq")))
    return (lines_with_path(counts, catalog).groupBy(*by, "group_id", "product_id")
            .agg(F.sum("freq").alias("freq")))


def receipt_counts(lines: DataFrame, catalog: DataFrame | None, *by: str) -> DataFrame:
    """Distinct receipts per category path, over all its lines, NULL products included."""
    keys = lines.select(*by, *path_column(lines), "product_id", "receipt_id")
    return (lines_with_path(keys, catalog).groupBy(*by, "group_id")
            .agg(F.count_distinct("receipt_id").alias("tx_count")))


def product_hit_rates(lines: DataFrame, catalog: DataFrame | None = None,
                      bought: DataFrame | None = None) -> DataFrame:
    """Lines per (category path, product) and their ratio to the category's receipts.

    ``catalog`` gives the category paths; lines that carry ``group_id`` need
    none.  ``bought`` is the stored purchases table of the lines, if there is
    one.  Both sides are aggregated before they meet, so the join is between
    two small tables.
    """
    freq = line_counts(lines if bought is None else bought, catalog)
    return (freq.join(receipt_counts(lines, catalog), "group_id", "left")
            .select("group_id", "product_id", "freq", safe_div("freq", "tx_count").alias("hit_rate")))


def product_scores_from_hit_rates(hits: DataFrame) -> DataFrame:
    scored = with_means(hits, "freq", "hit_rate").select(
        *HIT_RATE_COLUMNS,
        norm("freq", F.col("mean_freq")).alias("freq_coeff"),
        norm("hit_rate", F.col("mean_hit_rate")).alias("hit_rate_coeff"),
    )
    return scored.withColumn("summ_coeff", F.col("freq_coeff") + F.col("hit_rate_coeff"))


def product_scores(lines: DataFrame, catalog: DataFrame | None = None, bought: DataFrame | None = None) -> DataFrame:
    """Score each product by its line count and hit rate against the mean product."""
    return product_scores_from_hit_rates(product_hit_rates(lines, catalog, bought))


def ranks_from_scores(scores: DataFrame) -> DataFrame:
    return scores.withColumns({
        "rank": band("summ_coeff", PRODUCT_RANKS),
        "rank_name": band("summ_coeff", PRODUCT_RANK_NAMES),
    })


def product_ranks(lines: DataFrame, catalog: DataFrame | None = None, bought: DataFrame | None = None) -> DataFrame:
    """Popularity rank '1'..'7' and rank name of every sold product."""
    return ranks_from_scores(product_scores(lines, catalog, bought))


def segment_counts(lines: DataFrame, segments: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Per (category path, product): lines bought by each value segment and the number of segments reached.

    The lines (or their purchases table) are first reduced to one row per
    product and card; only then is each card's segment attached, and the
    category path after that, per product.  Lines of the NULL card and of
    cards without a sale line have no segment.
    """
    bought = purchases(lines)
    labelled = bought.join(segments.select("card_id", "cluster_name"), "card_id", "left")
    per_segment = [F.sum(F.when(F.col("cluster_name") == label, F.col("lines")).otherwise(F.lit(0))).alias(name)
                   for label, name in zip(CUSTOMER_SEGMENTS.labels, CLUSTER_COLUMNS)]
    products = labelled.groupBy(*path_column(bought), "product_id").agg(
        F.size(F.collect_set("cluster_name")).cast("long").alias("unique_cluster_count"), *per_segment)
    return lines_with_path(products, catalog).groupBy("group_id", "product_id").agg(
        F.max("unique_cluster_count").alias("unique_cluster_count"), *[F.sum(c).alias(c) for c in CLUSTER_COLUMNS])


def product_segment_matrix(lines: DataFrame, segments: DataFrame, ranks: DataFrame,
                           catalog: DataFrame | None = None) -> DataFrame:
    """The segment counts of every product with its popularity rank and rank-reach code."""
    rank_keys = ranks.select("group_id", "product_id", "rank", "rank_name")
    out = segment_counts(lines, segments, catalog).join(rank_keys, ["group_id", "product_id"], "left")
    return out.withColumn(
        "rank_cross", F.concat_ws("_", F.col("rank"), F.col("unique_cluster_count").cast("string"))
    ).select(*MATRIX_COLUMNS)


def segment_affinity(matrix: DataFrame) -> DataFrame:
    """Score, within each value segment, how strongly the segment buys each product.

    ``matrix`` is the segment matrix or the segment counts: ranks are not used.

    The six segment columns are turned into one long table keyed by segment,
    so all six segments are scored by one plan.  The category totals and the
    per-segment means are small aggregates joined back by key.
    """
    stack = ", ".join(f"{k}, {c}" for k, c in enumerate(CLUSTER_COLUMNS, start=1))
    long = (matrix.select("group_id", "product_id",
                          F.expr(f"stack({SEGMENT_COUNT}, {stack}) as (segment, lines)"))
            .withColumn("segment", F.col("segment").cast("int"))
            .filter(F.col("lines") > 0))
    totals = long.groupBy("segment", "group_id").agg(F.sum("lines").alias("segment_group_lines"))
    shared = (long.join(totals, ["segment", "group_id"], "inner")
              .withColumn("share_cluster", safe_div("lines", "segment_group_lines")))
    means = shared.groupBy("segment").agg(F.avg("lines").alias("mean_lines"),
                                          F.avg("share_cluster").alias("mean_share"))
    scored = shared.join(F.broadcast(means), "segment", "inner").select(
        "segment", "group_id", "product_id", "lines", "share_cluster",
        norm("lines", F.col("mean_lines")).alias("cluster_coeff"),
        norm("share_cluster", F.col("mean_share")).alias("share_cluster_coeff"),
    )
    return scored.withColumn("summ_cluster_coeff", F.col("cluster_coeff") + F.col("share_cluster_coeff"))


def segment_affinity_ranks(matrix: DataFrame) -> DataFrame:
    """Affinity rows banded into ranks '1'..'7'."""
    return segment_affinity(matrix).withColumn("rank", band("summ_cluster_coeff", AFFINITY_RANKS))


def affinity_rank_columns(affinity_ranks: DataFrame) -> DataFrame:
    """One row per product with its affinity rank in each segment (NULL if unbought)."""
    ranks = [F.max(F.when(F.col("segment") == k, F.col("rank"))).alias(f"segment{k}_rank")
             for k in range(1, SEGMENT_COUNT + 1)]
    return (affinity_ranks.filter(F.col("product_id").isNotNull())
            .groupBy("product_id").agg(*ranks))


def top_products_per_segment(affinity_ranks: DataFrame, catalog: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` products of each segment by affinity score.

    Each task keeps only its own best ``top`` rows per segment before the
    rows meet in the window, so the ranking step sees at most
    ``top`` rows per segment and task, whatever the segment's size.
    """
    order = Window.partitionBy("segment").orderBy(F.desc("summ_cluster_coeff"), F.asc("product_id"))
    ranked = (affinity_ranks
              .filter(F.col("product_id").isNotNull() & F.col("summ_cluster_coeff").isNotNull())
              .withColumn("position", F.row_number().over(order))
              .filter(F.col("position") <= top))
    names = catalog.select("product_id", "product_name")
    return ranked.join(names, "product_id", "left").select(
        "segment", F.col("position").cast("int").alias("position"), "product_id", "product_name",
        "group_id", "summ_cluster_coeff", "rank")


def product_ranks_by(lines: DataFrame, catalog: DataFrame, period: Column) -> DataFrame:
    """Product ranks computed separately within each period, means per period.

    ``period`` labels each line (NULL drops it).
    """
    tagged = lines.withColumn("period", period).filter(F.col("period").isNotNull())
    hits = (line_counts(tagged, catalog, "period")
            .join(receipt_counts(tagged, catalog, "period"), ["period", "group_id"], "left")
            .withColumn("hit_rate", safe_div("freq", "tx_count")))
    means = hits.groupBy("period").agg(F.avg("freq").alias("m_freq"), F.avg("hit_rate").alias("m_hit"))
    scored = hits.join(means, "period", "inner").withColumn(
        "summ_coeff", norm("freq", F.col("m_freq")) + norm("hit_rate", F.col("m_hit")))
    return scored.select("period", "group_id", "product_id", band("summ_coeff", PRODUCT_RANKS).alias("rank"))


def product_rank_migration(lines: DataFrame, catalog: DataFrame, period: Column) -> DataFrame:
    """Products counted by (rank in period A, rank in period B); 'none' when absent."""
    ranks = product_ranks_by(lines, catalog, period)
    keys = ["group_id", "product_id"]
    a = ranks.filter(F.col("period") == "A").select(*keys, F.col("rank").alias("rank_a"))
    b = ranks.filter(F.col("period") == "B").select(*keys, F.col("rank").alias("rank_b"))
    moved = a.join(b, keys, "full_outer").select(
        F.coalesce("rank_a", F.lit("none")).alias("rank_a"), F.coalesce("rank_b", F.lit("none")).alias("rank_b"))
    return moved.groupBy("rank_a", "rank_b").agg(F.count(F.lit(1)).alias("products"))


def product_rank_summary(ranks: DataFrame) -> DataFrame:
    """Products and their lines in each popularity rank."""
    return ranks.groupBy("rank", "rank_name").agg(
        F.count(F.lit(1)).alias("products"), F.sum("freq").cast("long").alias("lines"))


def rank_reach_crosstab(matrix: DataFrame) -> DataFrame:
    """Products and segment lines per rank-reach code."""
    seg_lines = sum((F.col(c) for c in CLUSTER_COLUMNS[1:]), F.col(CLUSTER_COLUMNS[0]))
    return matrix.groupBy("rank_cross", "rank", "unique_cluster_count").agg(
        F.count(F.lit(1)).alias("products"), F.sum(seg_lines).cast("long").alias("lines"))


def top_products_per_store(lines: DataFrame, top: int = 10) -> DataFrame:
    """Each store's ``top`` products by number of sale lines, ties by product id.

    The row-number filter lets Spark keep only each task's best ``top`` rows
    per store before the rows are shuffled to the ranking step.
    """
    per = (lines.filter((F.col("receipt_type") == SALE) & F.col("store_id").isNotNull()
                        & F.col("product_id").isNotNull())
           .groupBy("store_id", "product_id")
           .agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("amount")))
    order = Window.partitionBy("store_id").orderBy(F.desc("lines"), F.asc("product_id"))
    return (per.withColumn("position", F.row_number().over(order)).filter(F.col("position") <= top)
            .select("store_id", F.col("position").cast("int").alias("position"), "product_id", "lines", "amount"))


def approx_category_hit_rates(lines: DataFrame, catalog: DataFrame, rsd: float = 0.004) -> DataFrame:
    """Product hit rates with the category's distinct receipts estimated by HyperLogLog.

    ``rsd`` is the sketch's relative standard deviation; the default keeps
    every category's estimate within 2% with a wide margin.
    """
    keys = lines.select("product_id", "receipt_id")
    tx = lines_with_path(keys, catalog).groupBy("group_id").agg(
        F.approx_count_distinct("receipt_id", rsd).cast("double").alias("tx_count_est"))
    return (line_counts(lines, catalog).join(tx, "group_id", "left")
            .select("group_id", "product_id", "freq", "tx_count_est",
                    safe_div("freq", "tx_count_est").alias("hit_rate_est")))
