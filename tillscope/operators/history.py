"""How customers change over time: dated label history, cohorts, cards to win back, purchases that are due."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.expressions import safe_div
from tillscope.operators import customers, pricing
from tillscope.operators.customers import sale_lines

MONTH = "yyyy-MM"


def monthly_labels(lines: DataFrame, bought: DataFrame, catalog: DataFrame) -> DataFrame:
    """Value and price segment of every card in each month with a line, from that month's lines alone.

    ``bought`` is the purchases table of the lines by ``period``, the first day of the month.
    """
    by = ("period",)
    prices = pricing.customer_price_segments(bought, pricing.product_price_tiers(bought, catalog, by), by)
    values = customers.customer_segments_by(lines, F.trunc("sale_date", "month")).select("period", "card_id", "cluster_name")
    return (prices.select("period", F.col("client_id").alias("card_id"), "price_segment")
            .filter(F.col("card_id").isNotNull()).join(values, ["period", "card_id"], "left"))


def label_history(labels: DataFrame) -> DataFrame:
    """One row per card and stretch of unchanged labels; the latest stretch is open.

    Months without labels leave the ones before in force.
    """
    card = Window.partitionBy("card_id").orderBy("period")
    pair = F.struct("cluster_name", "price_segment")
    # The first row has no row before it; two NULL labels are the same.
    starts = labels.withColumn("before", F.lag(pair).over(card)).filter(
        F.col("before").isNull() | ~F.col("cluster_name").eqNullSafe(F.col("before.cluster_name"))
        | ~F.col("price_segment").eqNullSafe(F.col("before.price_segment")))
    return starts.select("card_id", F.col("period").alias("valid_from"), F.lead("period").over(card).alias("valid_to"),
                         "cluster_name", "price_segment")


def purchase_cohort_retention(lines: DataFrame) -> DataFrame:
    """Share of the cards that first bought in a month which buy again in each later month."""
    active = (sale_lines(lines).filter(F.col("card_id").isNotNull())
              .select("card_id", F.trunc("sale_date", "month").alias("month")).distinct())
    firsts = active.groupBy("card_id").agg(F.min("month").alias("cohort"))
    counts = active.join(firsts, "card_id").groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active_cards"))
    # At most one row for each pair of months from here on.
    cohorts = counts.filter(F.col("cohort") == F.col("month")).select("cohort", F.col("active_cards").alias("cards"))
    last = counts.agg(F.max("month").alias("last"))
    grid = cohorts.join(F.broadcast(last)).select("cohort", "cards", F.explode(
        F.sequence("cohort", "last", F.expr("interval 1 month"))).alias("month"))
    return grid.join(counts, ["cohort", "month"], "left").fillna(0, ["active_cards"]).select(
        F.date_format("cohort", MONTH).alias("cohort"), F.date_format("month", MONTH).alias("month"),
        F.months_between("month", "cohort").cast("int").alias("months_since"), "cards", "active_cards",
        safe_div("active_cards", "cards").alias("retention"))


def replenishment_reminders(lines: DataFrame, catalog: DataFrame, least_days: int = 3) -> DataFrame:
    """When each card is due to buy a product again that it bought on ``least_days`` days or more.

    The due date is the last purchase plus the mean gap between purchase days, in whole days.
    """
    as_of = lines.select(F.max("sale_date")).scalar()
    days = (sale_lines(lines).filter(F.col("card_id").isNotNull() & F.col("product_id").isNotNull())
            .select("card_id", "product_id", "sale_date").distinct())
    regular = days.groupBy("card_id", "product_id").agg(
        F.count("sale_date").alias("purchase_days"), F.max("sale_date").alias("last_purchase"),
        F.datediff(F.max("sale_date"), F.min("sale_date")).alias("span")).filter(F.col("purchase_days") >= least_days)
    gaps = F.col("purchase_days") - 1
    due = F.date_add("last_purchase", F.floor((2 * F.col("span") + gaps) / (2 * gaps)).cast("int"))
    names = catalog.groupBy("product_id").agg(F.min("product_name").alias("product_name"))
    return regular.withColumn("due_date", due).join(names, "product_id", "left").select(
        "card_id", "product_id", "product_name", "purchase_days", "last_purchase",
        safe_div("span", gaps).alias("mean_gap_days"), "due_date", F.datediff(as_of, F.col("due_date")).alias("overdue_days"))


def win_back_targets(lines: DataFrame, catalog: DataFrame, period: Column) -> DataFrame:
    """Cards whose value segment fell from period A to B, with the spend, category and store they left."""
    split = lines.withColumn("period", period).filter(F.col("period").isNotNull() & F.col("card_id").isNotNull())
    segments = customers.customer_segments_by(lines, period).filter(F.col("card_id").isNotNull())
    number = F.coalesce(customers.segment_number(), F.lit(0))
    fallen = segments.groupBy("card_id").agg(*[
        F.coalesce(F.max(F.when(F.col("period") == p, number)), F.lit(0)).alias(name)
        for p, name in (("A", "segment_a"), ("B", "segment_b"))]).filter("segment_b < segment_a")

    signed = F.when(F.col("period") == "A", F.col("amount")).otherwise(-F.col("amount"))
    products = sale_lines(split).groupBy("card_id", "product_id").agg(
        F.sum(signed).alias("lost"), F.max(F.col("period") == "A").alias("in_a"))
    groups = (products.join(catalog.select("product_id", "group1").distinct(), "product_id", "left")
              .groupBy("card_id", "group1").agg(F.coalesce(F.sum("lost"), F.lit(0.0)).alias("lost"), F.max("in_a").alias("in_a")))
    order = F.struct((-F.round("lost", 2)).alias("gain"), F.col("group1").isNull().alias("unknown"), F.col("group1").alias("group1"))
    lost = groups.groupBy("card_id").agg(F.round(F.sum("lost"), 2).alias("lost_spend"),
                                         F.min(F.when(F.col("in_a"), order)).alias("most"))
    home = customers.customer_home_store(split.filter(F.col("period") == "A")).select("card_id", "home_store")
    return fallen.join(lost, "card_id", "left").join(home, "card_id", "left").select(
        "card_id", "segment_a", "segment_b", "lost_spend", F.col("most.group1").alias("lost_category"), "home_store")
