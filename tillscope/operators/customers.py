"""Customer value scoring and segmentation.

A card's activity is measured on sale lines only.  Three measures (quantity,
monthly visit frequency and spend) are each scaled against their mean over
all cards and summed into ``group_coeff``, which is then banded into six
value segments.  The NULL card (shoppers without a loyalty card) is scored
as one pseudo-customer and takes part in the means.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.config import CUSTOMER_SEGMENTS, PATH_SEPARATOR, SALE
from tillscope.functions.expressions import band, norm, safe_div, with_means

ACTIVITY_COLUMNS = ("card_id", "prod_count", "buy_sum", "month_count", "visits_count",
                    "monthly_visits_count", "avg_buy")
SCORE_COLUMNS = ("card_id", "prod_count", "buy_sum", "monthly_visits_count", "avg_buy",
                 "prod_count_coeff", "visits_count_coeff", "buy_sum_coeff", "group_coeff")
SEGMENT_COLUMNS = SCORE_COLUMNS + ("cluster_name",)


def sale_lines(lines: DataFrame) -> DataFrame:
    """Lines whose receipt type is exactly the sale marker."""
    return lines.filter(F.col("receipt_type") == SALE)


def visit_partials(lines: DataFrame) -> DataFrame:
    """Sale lines reduced to one row per (card, year-month, time slot).

    Quantity and amount are summed per visit key.  This is the grain from
    which every per-card activity figure follows, and it is far smaller than
    the lines, so the per-card step shuffles little even for a hot card.
    """
    return (sale_lines(lines)
            .withColumn("month", F.date_format("sale_date", "yyyy-MM"))
            .groupBy("card_id", "month", "time_slot")
            .agg(F.sum("quantity").alias("prod_count"), F.sum("amount").alias("buy_sum")))


def activity_from_partials(partials: DataFrame) -> DataFrame:
    """Per-card activity from (card, month, time slot) partial sums.

    A visit is a distinct 'YYYY-MM - time_slot' string; a NULL slot leaves just
    'YYYY-MM'.
    """
    visit = F.concat_ws(PATH_SEPARATOR, F.col("month"), F.col("time_slot"))
    agg = partials.groupBy("card_id").agg(
        F.sum("prod_count").alias("prod_count"),
        F.sum("buy_sum").alias("buy_sum"),
        F.count_distinct("month").alias("month_count"),
        F.count_distinct(visit).alias("visits_count"),
    )
    return agg.select(
        "card_id", "prod_count", "buy_sum", "month_count", "visits_count",
        safe_div("visits_count", "month_count").alias("monthly_visits_count"),
        safe_div("buy_sum", "visits_count").alias("avg_buy"),
    )


def customer_activity(lines: DataFrame) -> DataFrame:
    """Per card: total quantity and spend, active months and visits over sale lines."""
    return activity_from_partials(visit_partials(lines))


def customer_scores_from_activity(activity: DataFrame) -> DataFrame:
    """Add the three mean-normalised coefficients and their sum."""
    scored = with_means(activity, "prod_count", "monthly_visits_count", "buy_sum").select(
        "card_id", "prod_count", "buy_sum", "monthly_visits_count", "avg_buy",
        norm("prod_count", F.col("mean_prod_count")).alias("prod_count_coeff"),
        norm("monthly_visits_count", F.col("mean_monthly_visits_count")).alias("visits_count_coeff"),
        norm("buy_sum", F.col("mean_buy_sum")).alias("buy_sum_coeff"),
    )
    return scored.withColumn(
        "group_coeff", F.col("prod_count_coeff") + F.col("visits_count_coeff") + F.col("buy_sum_coeff"))


def customer_scores(lines: DataFrame) -> DataFrame:
    """Score each card by its quantity, visit frequency and spend against the mean card."""
    return customer_scores_from_activity(customer_activity(lines))


def segments_from_scores(scores: DataFrame) -> DataFrame:
    return scores.withColumn("cluster_name", band("group_coeff", CUSTOMER_SEGMENTS))


def customer_segments(lines: DataFrame) -> DataFrame:
    """Place each card with a sale line in one of six value segments."""
    return segments_from_scores(customer_scores(lines))


def segment_number(cluster_name: str = "cluster_name") -> Column:
    """Segment 1..6 of a value segment label, NULL for '' or NULL."""
    expr = None
    for k, label in enumerate(CUSTOMER_SEGMENTS.labels, start=1):
        cond = F.col(cluster_name) == label
        expr = F.when(cond, k) if expr is None else expr.when(cond, k)
    return expr


def customer_segments_by(lines: DataFrame, period: Column) -> DataFrame:
    """Value segments computed separately within each period.

    ``period`` labels every line (NULL drops the line).  Activity, means and
    bands are all taken within the period, so each period's cards are scored
    only against that period's cards.  The per-period means are a small
    table (one row per period) joined back by key.
    """
    tagged = sale_lines(lines).withColumn("period", period).filter(F.col("period").isNotNull())
    partials = (tagged.withColumn("month", F.date_format("sale_date", "yyyy-MM"))
                .groupBy("period", "card_id", "month", "time_slot")
                .agg(F.sum("quantity").alias("prod_count"), F.sum("amount").alias("buy_sum")))
    visit = F.concat_ws(PATH_SEPARATOR, F.col("month"), F.col("time_slot"))
    act = (partials.groupBy("period", "card_id").agg(
        F.sum("prod_count").alias("prod_count"), F.sum("buy_sum").alias("buy_sum"),
        F.count_distinct("month").alias("month_count"), F.count_distinct(visit).alias("visits_count"))
        .withColumn("monthly_visits_count", safe_div("visits_count", "month_count")))
    means = act.groupBy("period").agg(F.avg("prod_count").alias("m_prod"),
                                      F.avg("monthly_visits_count").alias("m_visits"),
                                      F.avg("buy_sum").alias("m_spend"))
    scored = act.join(means, "period", "inner").withColumn(
        "group_coeff", norm("prod_count", F.col("m_prod")) + norm("monthly_visits_count", F.col("m_visits"))
        + norm("buy_sum", F.col("m_spend")))
    return scored.select("period", "card_id", "group_coeff",
                         band("group_coeff", CUSTOMER_SEGMENTS).alias("cluster_name"))


def monthly_customer_segments(lines: DataFrame) -> DataFrame:
    """Each card's value segment in each calendar month, from that month's lines alone."""
    out = customer_segments_by(lines, F.date_format("sale_date", "yyyy-MM"))
    return out.filter(F.col("card_id").isNotNull()).select(
        F.col("period").alias("month"), "card_id", "group_coeff", "cluster_name")


def period_label(first_start: str, first_end: str, second_start: str, second_end: str) -> Column:
    """'A' for sale dates in the first inclusive range, 'B' in the second, else NULL."""
    d = F.col("sale_date")
    return (F.when(d.between(F.lit(first_start).cast("date"), F.lit(first_end).cast("date")), "A")
            .when(d.between(F.lit(second_start).cast("date"), F.lit(second_end).cast("date")), "B"))


def segment_migration(lines: DataFrame, period: Column) -> DataFrame:
    """Cards counted by (segment in period A, segment in period B); 'none' when absent."""
    segs = customer_segments_by(lines, period).filter(F.col("card_id").isNotNull())
    a = segs.filter(F.col("period") == "A").select("card_id", F.col("cluster_name").alias("segment_a"))
    b = segs.filter(F.col("period") == "B").select("card_id", F.col("cluster_name").alias("segment_b"))
    moved = a.join(b, "card_id", "full_outer").select(
        F.coalesce("segment_a", F.lit("none")).alias("segment_a"),
        F.coalesce("segment_b", F.lit("none")).alias("segment_b"))
    return moved.groupBy("segment_a", "segment_b").agg(F.count(F.lit(1)).alias("cards"))


def customer_rfm(lines: DataFrame) -> DataFrame:
    """Recency, frequency and spend of every card over its sale lines.

    Recency is measured to the latest sale date of all lines.  The lines are
    first reduced to (card, day, receipt) rows so both distinct counts run on
    the reduced table.
    """
    # The latest sale date of all lines: one narrow column, read by a scalar subquery.
    as_of = lines.select(F.max("sale_date")).scalar()
    per_receipt = (sale_lines(lines).filter(F.col("card_id").isNotNull())
                   .groupBy("card_id", "sale_date", "receipt_id").agg(F.sum("amount").alias("amount")))
    agg = per_receipt.groupBy("card_id").agg(
        F.max("sale_date").alias("last_purchase"),
        F.count_distinct("receipt_id").alias("receipts"),
        F.count_distinct("sale_date").alias("active_days"),
        F.sum("amount").alias("spend"))
    return agg.select("card_id", "last_purchase",
                      F.datediff(as_of, F.col("last_purchase")).cast("int").alias("recency_days"),
                      "receipts", "active_days", "spend")


def customer_home_store(lines: DataFrame) -> DataFrame:
    """The store holding most of each card's sale lines (ties to the smallest id)."""
    per_store = (sale_lines(lines).filter(F.col("card_id").isNotNull() & F.col("store_id").isNotNull())
                 .groupBy("card_id", "store_id").agg(F.count(F.lit(1)).alias("n")))
    # The largest (lines, -store_id) pair names the home store: most lines, then smallest id.
    best = F.max(F.struct(F.col("n").alias("n"), (-F.col("store_id")).alias("neg_store")))
    agg = per_store.groupBy("card_id").agg(
        best.alias("best"), F.sum("n").alias("lines"), F.count(F.lit(1)).alias("stores"))
    return agg.select(
        "card_id", (-F.col("best.neg_store")).alias("home_store"), F.col("best.n").alias("home_lines"),
        F.col("lines").cast("long").alias("lines"), safe_div("best.n", "lines").alias("home_share"), "stores")


def basket_size_by_segment(lines: DataFrame, segments: DataFrame) -> DataFrame:
    """Mean basket size and value per value segment ('none' for unsegmented cards).

    Lines are reduced to baskets, one per (receipt, card), before the card's
    segment is attached.
    """
    baskets = (sale_lines(lines).filter(F.col("receipt_id").isNotNull())
               .groupBy("receipt_id", "card_id")
               .agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("amount")))
    seg = segments.filter(F.col("card_id").isNotNull()).select("card_id", "cluster_name")
    tagged = baskets.join(seg, "card_id", "left").withColumn(
        "segment", F.coalesce("cluster_name", F.lit("none")))
    agg = tagged.groupBy("segment").agg(F.count(F.lit(1)).alias("baskets"), F.sum("lines").alias("lines"),
                                        F.sum("amount").alias("amount"))
    return agg.select("segment", "baskets", F.col("lines").cast("long").alias("lines"),
                      safe_div("lines", "baskets").alias("mean_lines"),
                      safe_div("amount", "baskets").alias("mean_amount"))
