"""Data quality audits and line-level summaries of the receipt exports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tillscope.config import RECEIPT_TYPES, RETURN, SALE
from tillscope.functions.expressions import safe_div
from tillscope.sources.tables import LINE_COLUMNS


def repeated_keys(table: DataFrame, table_name: str, key: str) -> DataFrame:
    """Non-NULL key values that occur in two or more rows of ``table``."""
    return (table.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2)
            .select(F.lit(table_name).alias("table_name"), F.col(key).cast("long").alias("key"), "copies"))


def validate_dimension_keys(catalog: DataFrame, members: DataFrame, outlets: DataFrame,
                            store_areas: DataFrame) -> DataFrame:
    """Every repeated lookup key; empty when the lookups are safe to join."""
    return (repeated_keys(catalog, "catalog", "product_id")
            .unionByName(repeated_keys(members, "members", "client_id"))
            .unionByName(repeated_keys(outlets, "outlets", "store_id"))
            .unionByName(repeated_keys(store_areas, "store_areas", "store_id")))


def _miss_counts(lines: DataFrame, lookup_name: str, line_key: str, lookup: DataFrame, lookup_key: str) -> DataFrame:
    per_key = lines.groupBy(line_key).agg(F.count(F.lit(1)).alias("n"))
    known = lookup.select(F.col(lookup_key).alias(line_key)).distinct().withColumn("known", F.lit(True))
    tagged = per_key.join(known, line_key, "left")
    missing = F.col(line_key).isNotNull() & F.col("known").isNull()
    return tagged.agg(
        F.coalesce(F.sum(F.when(F.col(line_key).isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_key_lines"),
        F.coalesce(F.sum(F.when(missing, F.col("n"))), F.lit(0)).cast("long").alias("missing_key_lines"),
        F.count(F.when(missing, True)).alias("missing_keys"),
    ).select(F.lit(lookup_name).alias("lookup"), "*")


def join_miss_audit(lines: DataFrame, catalog: DataFrame, members: DataFrame, outlets: DataFrame,
                    store_areas: DataFrame) -> DataFrame:
    """Lines whose product, card or store key is NULL or unknown, per lookup table.

    The lines are reduced to one row per key before the lookup keys are
    attached, and each lookup yields exactly one row.
    """
    return (_miss_counts(lines, "catalog", "product_id", catalog, "product_id")
            .unionByName(_miss_counts(lines, "members", "card_id", members, "client_id"))
            .unionByName(_miss_counts(lines, "outlets", "store_id", outlets, "store_id"))
            .unionByName(_miss_counts(lines, "store_areas", "store_id", store_areas, "store_id")))


def duplicate_line_audit(lines: DataFrame) -> DataFrame:
    """Per export file: lines, distinct lines and exact repeats.

    Rows are grouped on all columns first; copies of one line fold together
    in the map-side partial aggregation, so even a line repeated many times
    costs one shuffled row per task.
    """
    copies = lines.groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    agg = copies.groupBy("source_file").agg(F.sum("n").alias("lines"), F.count(F.lit(1)).alias("distinct_lines"))
    return agg.select("source_file", F.col("lines").cast("long").alias("lines"), "distinct_lines",
                      (F.col("lines") - F.col("distinct_lines")).cast("long").alias("repeated_lines"))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(86400)).cast("int"))


def load_lag_days(lines: DataFrame) -> Column:
    return F.datediff(utc_date("loaded_at"), F.col("sale_date"))


LATE_AFTER_DAYS = 2


def late_line_report(lines: DataFrame) -> DataFrame:
    """Per export file: lines, late lines (loaded more than 2 days after sale) and lateness."""
    lag = load_lag_days(lines)
    return lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(lag > LATE_AFTER_DAYS, True)).alias("late_lines"),
        F.max(lag).cast("int").alias("max_lag_days"),
        F.min("sale_date").alias("min_sale_date"),
        F.max("sale_date").alias("max_sale_date"))


def invalid_reason() -> Column:
    """Name of the first failed attribution check of a line, NULL for a valid line."""
    return (F.when(F.col("receipt_id").isNull(), "no_receipt")
            .when(F.col("product_id").isNull(), "no_product")
            .when(F.col("store_id").isNull(), "no_store")
            .when(~F.coalesce(F.col("receipt_type").isin(*RECEIPT_TYPES), F.lit(False)), "bad_type")
            .when(F.col("unit_price").isNull(), "no_price"))


def split_invalid_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid lines, quarantined lines with their reason); together they are the input."""
    tagged = lines.withColumn("reason", invalid_reason())
    valid = tagged.filter(F.col("reason").isNull()).drop("reason")
    quarantine = tagged.filter(F.col("reason").isNotNull())
    return valid, quarantine


def _shared(c: str) -> Column:
    """The value all rows of the group share, NULL counting as a value; NULL if they differ."""
    return F.when((F.count(c) == F.count(F.lit(1))) & (F.min(c) == F.max(c)), F.max(c))


def receipt_totals(lines: DataFrame) -> DataFrame:
    """One row per receipt with its shared attributes, line count and totals."""
    return (lines.filter(F.col("receipt_id").isNotNull()).groupBy("receipt_id").agg(
        _shared("store_id").alias("store_id"), _shared("card_id").alias("card_id"),
        _shared("sale_date").alias("sale_date"), _shared("receipt_type").alias("receipt_type"),
        F.count(F.lit(1)).alias("lines"), F.count_distinct("product_id").alias("products"),
        F.sum("quantity").alias("quantity"), F.sum("amount").alias("amount")))


def returns_by_product(lines: DataFrame) -> DataFrame:
    """Units sold and returned per product and the return rate."""
    is_sale = F.col("receipt_type") == SALE
    is_return = F.col("receipt_type") == RETURN
    agg = (lines.filter(F.col("product_id").isNotNull() & (is_sale | is_return)).groupBy("product_id").agg(
        F.count(F.when(is_sale, True)).alias("sold_lines"),
        F.count(F.when(is_return, True)).alias("returned_lines"),
        F.sum(F.when(is_sale, F.col("quantity")).otherwise(F.lit(0.0))).alias("sold_quantity"),
        F.sum(F.when(is_return, F.col("quantity")).otherwise(F.lit(0.0))).alias("return_sum")))
    return agg.select("product_id", "sold_lines", "returned_lines", "sold_quantity",
                      (F.lit(0.0) - F.col("return_sum")).alias("returned_quantity"),
                      safe_div(F.lit(0.0) - F.col("return_sum"), "sold_quantity").alias("return_rate"))


def program_key_summary(lines: DataFrame) -> DataFrame:
    """Lines, cards, receipts and spend per loyalty programme code (exact text).

    Lines are reduced to receipts first, so the distinct counts run on few rows.
    """
    receipts = lines.groupBy("program_key", "card_id", "receipt_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    return receipts.groupBy("program_key").agg(
        F.sum("n").alias("lines"), F.count_distinct("card_id").alias("cards"),
        F.count_distinct("receipt_id").alias("receipts"), F.sum("amount").alias("amount"))


def category_sales_rollup(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lines, receipts, quantity and sales at each category level with subtotals and total.

    Lines are reduced to one row per receipt and leaf category, and these level by
    level to one row per receipt and parent category, so each level counts its
    receipts on fewer rows than the one below it and no distinct count is needed.
    """
    levels = ["group1", "group2", "group3"]
    sums = ("lines", "quantity", "amount")
    rows = lines.select("product_id", "receipt_id", F.lit(1).alias("lines"), "quantity", "amount").join(
        catalog.select("product_id", *levels), "product_id", "left")
    tables = []
    for level in range(len(levels), -1, -1):
        kept = levels[:level]
        rows = rows.groupBy(*kept, "receipt_id").agg(*[F.sum(c).alias(c) for c in sums])
        total = rows.groupBy(F.lit(level).alias("level"), *kept).agg(
            *[F.sum(c).alias(c) for c in sums], F.count("receipt_id").alias("receipts"))
        tables.append(total.select(
            "level", *[F.col(c) if c in kept else F.lit(None).cast("string").alias(c) for c in levels],
            "lines", "receipts", "quantity", "amount"))
    return reduce(DataFrame.unionByName, tables)


def store_sales_density(lines: DataFrame, store_areas: DataFrame) -> DataFrame:
    """Sale amount per square metre of each store, ranked within its size cluster."""
    sales = (lines.filter(F.col("store_id").isNotNull()).groupBy("store_id").agg(
        F.coalesce(F.sum(F.when(F.col("receipt_type") == SALE, F.col("amount"))), F.lit(0.0)).alias("sale_amount")))
    areas = store_areas.select("store_id", "store_area", "area_cluster")
    dens = sales.join(areas, "store_id", "left").withColumn("amount_per_m2", safe_div("sale_amount", "store_area"))
    order = Window.partitionBy("area_cluster").orderBy(F.desc_nulls_last("amount_per_m2"), F.asc("store_id"))
    return dens.select("store_id", "sale_amount", "store_area", "area_cluster", "amount_per_m2",
                       F.row_number().over(order).cast("int").alias("rank_in_cluster"))


def approx_store_customer_counts(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact and HyperLogLog-estimated distinct cards per store.

    Lines are reduced to one row per store and card first: counted in one step with
    the exact number, every card of a store would hold a sketch of its own.
    """
    return lines.select("store_id", "card_id").distinct().groupBy("store_id").agg(
        F.count("card_id").alias("exact_cards"),
        F.approx_count_distinct("card_id", rsd).cast("double").alias("approx_cards"))


def price_per_kg_quantiles(lines: DataFrame, catalog: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Estimated median and 90th percentile of line price per kg per top category.

    ``percentile_approx`` keeps a bounded-size quantile summary per group and
    merges the summaries across tasks, so no group's values are gathered.
    The rank error is at most lines / ``accuracy``.
    """
    cat = catalog.select("product_id", "group1", "weight")
    priced = (lines.select("product_id", "unit_price").join(cat, "product_id", "inner")
              .filter(F.col("group1").isNotNull() & F.col("unit_price").isNotNull() & (F.col("weight") > 0))
              .withColumn("v", F.col("unit_price") / F.col("weight")))
    q = F.percentile_approx("v", [0.5, 0.9], accuracy)
    return (priced.groupBy("group1").agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
            .select("group1", "lines", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def stratified_line_sample(lines: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A reproducible Bernoulli sample of lines with the same chance ``fraction`` for every line.

    Each line is kept when a hash of its values and the seed falls below
    ``fraction``; the decision depends only on the line and the seed, so the
    same seed gives the same rows whatever the partitioning, and every store
    is sampled at the same rate.
    """
    scale = 1 << 30
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in LINE_COLUMNS]), F.lit(scale))
    return lines.filter(h < F.lit(int(fraction * scale))).select(*LINE_COLUMNS)


def month_close_revisions(lines: DataFrame) -> DataFrame:
    """Per store and month, the sales known when the month was closed and those that were loaded later.

    A month closes at the end of the first day of the next one, in UTC.
    """
    close = F.add_months(F.trunc("sale_date", "month"), 1)
    late = F.coalesce(utc_date("loaded_at") > close, F.lit(False))
    sums = lines.filter(F.col("receipt_type") == SALE).groupBy(
        "store_id", F.date_format("sale_date", "yyyy-MM").alias("month")).agg(
        *[F.coalesce(F.sum(F.when(side, F.col("amount"))), F.lit(0.0)).alias(name)
          for name, side in (("closed_amount", ~late), ("late_amount", late))],
        F.count(F.when(late, True)).alias("late_lines"))
    return sums.withColumn("late_share", safe_div("late_amount", F.col("closed_amount") + F.col("late_amount")))
