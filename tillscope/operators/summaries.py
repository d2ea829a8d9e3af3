"""Small summaries over the segment, rank and tier reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.config import LOYAL_SEGMENT, NULL_MARKER, SALE
from tillscope.functions.expressions import safe_div, with_totals
from tillscope.sources.tables import MEMBER_ATTRIBUTES


def segment_size_summary(segments: DataFrame) -> DataFrame:
    """Cards per value segment and their share of all scored cards."""
    counts = segments.groupBy("cluster_name").agg(F.count(F.lit(1)).alias("cards"))
    return with_totals(counts, {"total": F.sum("cards")}).select(
        "cluster_name", "cards", safe_div("cards", "total").alias("share"))


def customer_segment_profile(segments: DataFrame, members: DataFrame) -> DataFrame:
    """Cards per (value segment, marketing category, gender)."""
    attrs = members.select(F.col("client_id").alias("card_id"), "buyer_category", "gender")
    return (segments.filter(F.col("card_id").isNotNull()).select("card_id", "cluster_name")
            .join(attrs, "card_id", "left")
            .groupBy("cluster_name", "buyer_category", "gender").agg(F.count(F.lit(1)).alias("cards")))


def value_price_crosstab(segments: DataFrame, price_segments: DataFrame) -> DataFrame:
    """Cards per (value segment, price segment); NULL value segment for cards without a sale."""
    value = segments.filter(F.col("card_id").isNotNull()).select("card_id", "cluster_name")
    price = price_segments.filter(F.col("client_id").isNotNull()).select(
        F.col("client_id").alias("card_id"), "price_segment")
    return (price.join(value, "card_id", "left")
            .groupBy("cluster_name", "price_segment").agg(F.count(F.lit(1)).alias("cards")))


def price_tier_summary(lines: DataFrame, tiers: DataFrame) -> DataFrame:
    """Catalogue products and their lines in each price tier."""
    per_product = lines.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n"))
    return (tiers.select("product_id", "price_segment").join(per_product, "product_id", "left")
            .groupBy("price_segment").agg(F.count(F.lit(1)).alias("products"),
                                          F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("lines")))


def member_enrolment_cohorts(members: DataFrame, segments: DataFrame) -> DataFrame:
    """Members, active and loyal members and mean value score per enrolment year."""
    seg = segments.filter(F.col("card_id").isNotNull()).select(
        F.col("card_id").alias("client_id"), "cluster_name", "group_coeff", F.lit(True).alias("active"))
    tagged = members.select("client_id", F.year("enrolled_on").alias("enrol_year")).join(seg, "client_id", "left")
    return tagged.groupBy("enrol_year").agg(
        F.count(F.lit(1)).alias("members"),
        F.count("active").alias("active"),
        F.count(F.when(F.col("cluster_name") == LOYAL_SEGMENT, True)).alias("loyal"),
        F.avg("group_coeff").alias("mean_group_coeff"))


def category_spend_by_segment(lines: DataFrame, catalog: DataFrame, segments: DataFrame) -> DataFrame:
    """Each value segment's sale lines and spend per top category, and the category's share of its spend.

    Sale lines are reduced to (card, product) totals before the card's
    segment and the product's category are attached.  Lines of the NULL card
    and of unsegmented cards form the segment 'none'; unknown products form the
    NULL category.
    """
    per = (lines.filter(F.col("receipt_type") == SALE).groupBy("card_id", "product_id")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")))
    seg = segments.filter(F.col("card_id").isNotNull()).select("card_id", "cluster_name")
    cat = catalog.select("product_id", "group1")
    tagged = (per.join(seg, "card_id", "left").join(cat, "product_id", "left")
              .withColumn("segment", F.coalesce("cluster_name", F.lit("none"))))
    agg = tagged.groupBy("segment", "group1").agg(F.sum("n").cast("long").alias("lines"),
                                                  F.sum("amount").alias("spend"))
    totals = agg.groupBy("segment").agg(F.sum("spend").alias("segment_spend"))
    return agg.join(totals, "segment", "inner").select(
        "segment", "group1", "lines", "spend", safe_div("spend", "segment_spend").alias("spend_share"))


def member_attribute_quality(members: DataFrame) -> DataFrame:
    """Per member attribute: rows whose value is unknown ('-'), NULL, or differs from its trimmed lower-case form."""
    parts = []
    for attr in MEMBER_ATTRIBUTES:
        c = F.col(attr)
        parts.append(members.agg(
            F.count(F.lit(1)).alias("members"),
            F.count(F.when(c == NULL_MARKER, True)).alias("unknown"),
            F.count(F.when(c.isNull(), True)).alias("nulls"),
            F.count(F.when((c != NULL_MARKER) & (c != F.lower(F.trim(c))), True)).alias("non_canonical"),
            F.count_distinct(F.when(c != NULL_MARKER, c)).alias("distinct_values"),
        ).select(F.lit(attr).alias("attribute"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
