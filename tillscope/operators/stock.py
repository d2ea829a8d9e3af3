"""Assortment and demand of products: gaps per store, ABC-XYZ classes, price elasticity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.functions.expressions import safe_div, with_totals
from tillscope.functions.ordering import with_sum_before
from tillscope.operators.customers import sale_lines

POPULAR_RANKS = ("6", "7")
ABC_SHARES = (0.8, 0.95)
XYZ_VARIATIONS = (0.5, 1.0)


def store_assortment_gaps(lines: DataFrame, ranks: DataFrame, catalog: DataFrame) -> DataFrame:
    """The popular products that each store has never sold.

    Stores are few and their number does not grow, so each popular product carries
    the list of stores that sell it and is compared with the list of all stores.
    """
    sold = (sale_lines(lines).filter(F.col("store_id").isNotNull() & F.col("product_id").isNotNull())
            .select("product_id", "store_id").distinct())
    stores = sold.agg(F.collect_set("store_id").alias("stores"))
    popular = ranks.filter(F.col("rank").isin(*POPULAR_RANKS)).groupBy("product_id").agg(F.max("rank").alias("rank"))
    sellers = sold.join(popular, "product_id", "left_semi").groupBy("product_id").agg(F.collect_set("store_id").alias("sellers"))
    names = catalog.groupBy("product_id").agg(F.min("product_name").alias("product_name"))
    rows = popular.join(sellers, "product_id", "left").join(names, "product_id", "left").join(F.broadcast(stores))
    selling = F.coalesce("sellers", F.array().cast("array<bigint>"))
    return rows.select(F.explode(F.array_except("stores", selling)).alias("store_id"), "product_id", "product_name", "rank",
                       F.size(selling).cast("long").alias("selling_stores"))


def _product_weeks(lines: DataFrame) -> DataFrame:
    return (sale_lines(lines).filter(F.col("product_id").isNotNull())
            .groupBy("product_id", F.date_trunc("week", F.col("sale_date")).cast("date").alias("week"))
            .agg(F.sum("quantity").alias("quantity"), F.sum("amount").alias("amount")))


def product_abc_xyz(lines: DataFrame) -> DataFrame:
    """Every sold product's class by its part in total sales (ABC) and by how steady its weekly demand is (XYZ).

    Weeks without a line count as weeks without demand.
    """
    weeks = with_totals(_product_weeks(lines), {"first_week": F.min("week"), "last_week": F.max("week")})
    count = F.datediff("last_week", "first_week") / 7 + 1
    demand = F.coalesce("quantity", F.lit(0.0))
    products = weeks.groupBy("product_id").agg(
        F.round(F.coalesce(F.sum("amount"), F.lit(0.0)), 2).alias("sales"), F.max(count).alias("weeks"),
        F.count(F.lit(1)).alias("n"), F.sum(demand).alias("total"), F.avg(demand).alias("mean_n"), F.var_pop(demand).alias("var_n"))
    mean = F.col("total") / F.col("weeks")
    # Variance around the mean of all weeks, from that of the weeks with lines.
    variance = (F.col("n") * (F.col("var_n") + (F.col("mean_n") - mean) ** 2) + (F.col("weeks") - F.col("n")) * mean ** 2) / F.col("weeks")
    products = products.select("product_id", "sales", F.round(F.col("sales") * 100).cast("long").alias("cents"),
                               safe_div(F.sqrt(variance), mean).alias("variation"))
    ahead = with_totals(with_sum_before(products, [F.desc("cents"), F.asc("product_id")], "cents"), {"all_cents": F.sum("cents")})
    share, variation = safe_div("sum_before", "all_cents"), F.col("variation")
    return ahead.select(
        "product_id", "sales", share.alias("share_before"),
        F.when(share < ABC_SHARES[0], "A").when(share < ABC_SHARES[1], "B").otherwise("C").alias("abc"), "variation",
        F.when(variation <= XYZ_VARIATIONS[0], "X").when(variation <= XYZ_VARIATIONS[1], "Y").otherwise("Z").alias("xyz"))


def product_price_elasticity(lines: DataFrame, least_weeks: int = 10, least_spread: float = 1.01) -> DataFrame:
    """Percent by which a product's weekly units change for one percent of price: the slope between their logarithms.

    Only products with enough weeks and a price that varied are measured.
    """
    weeks = _product_weeks(lines).filter((F.col("quantity") > 0) & (F.col("amount") > 0)).select(
        "product_id", (F.col("amount") / F.col("quantity")).alias("price"), F.ln("quantity").alias("units_log"))
    log = F.ln("price")
    fit = weeks.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("weeks"), F.avg("price").alias("mean_price"), F.min("price").alias("lowest"),
        F.max("price").alias("highest"), F.var_pop(log).alias("xx"), F.covar_pop(log, "units_log").alias("xy"),
        F.var_pop("units_log").alias("yy")).filter(
        (F.col("weeks") >= least_weeks) & (F.col("highest") >= least_spread * F.col("lowest")))
    slope = F.col("xy") / F.col("xx")
    unexplained = F.greatest(F.col("yy") - slope * F.col("xy"), F.lit(0.0))
    return fit.select("product_id", "weeks", "mean_price", slope.alias("elasticity"),
                      F.sqrt(unexplained / F.col("xx") / (F.col("weeks") - 2)).alias("std_error"))
