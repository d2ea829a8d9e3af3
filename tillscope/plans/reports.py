"""Named jobs over a data folder: each reads the input tables and returns one report.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds one
Parquet dataset per input table, and returns a lazy DataFrame.  The plan is
declared with DataFrame operations only; Spark decides the physical joins and
aggregation strategy when the result is written or collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.operators import (
    audits, customers, enrich, history, labelled, models, pairs, pricing, products, stock, summaries,
)
from tillscope.operators.purchases import purchases
from tillscope.sources import tables
from tillscope.sources.storage import new_work_dir, write_table


def _inputs(spark: SparkSession, data_dir: str) -> tables.Inputs:
    return tables.read_inputs(spark, data_dir)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.LINES)


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.CATALOG)


# --- enrichment -----------------------------------------------------------

def enrich_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir)
    return enrich.enrich_lines(i.lines, i.catalog, i.members, i.outlets, i.store_areas)


def category_path(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.category_paths(_catalog(spark, data_dir))


# --- customers ------------------------------------------------------------

def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_activity(_lines(spark, data_dir))


def customer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_scores(_lines(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_segments(_lines(spark, data_dir))


# --- products -------------------------------------------------------------

def product_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_hit_rates(_lines(spark, data_dir), _catalog(spark, data_dir))


def product_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_scores(_lines(spark, data_dir), _catalog(spark, data_dir))


def product_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_ranks(_lines(spark, data_dir), _catalog(spark, data_dir))


def product_segment_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, catalog, keep = _lines(spark, data_dir), _catalog(spark, data_dir), _storing(spark)
    bought, segments = keep(purchases(lines)), keep(customers.customer_segments(lines))
    return products.product_segment_matrix(bought, segments, products.product_ranks(lines, catalog, bought), catalog)


def _segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, keep = _lines(spark, data_dir), _storing(spark)
    return keep(products.segment_counts(lines, keep(customers.customer_segments(lines)), _catalog(spark, data_dir)))


def segment_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.segment_affinity(_segment_counts(spark, data_dir))


def segment_affinity_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.segment_affinity_ranks(_segment_counts(spark, data_dir))


def top_products_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.top_products_per_segment(segment_affinity_ranks(spark, data_dir), _catalog(spark, data_dir))


# --- prices ---------------------------------------------------------------

def category_price_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.category_price_benchmarks(_lines(spark, data_dir), _catalog(spark, data_dir))


def product_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.product_price_index(_lines(spark, data_dir), _catalog(spark, data_dir))


def product_price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.product_price_tiers(_lines(spark, data_dir), _catalog(spark, data_dir))


def _price_segments(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    return pricing.customer_price_segments(lines, pricing.product_price_tiers(lines, catalog))


def customer_price_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, catalog = _lines(spark, data_dir), _catalog(spark, data_dir)
    return pricing.customer_price_shares(lines, pricing.product_price_tiers(lines, catalog))


def customer_price_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _price_segments(_lines(spark, data_dir), _catalog(spark, data_dir))


def store_price_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, catalog = _lines(spark, data_dir), _catalog(spark, data_dir)
    return pricing.store_price_mix(lines, _price_segments(lines, catalog))


def store_mix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, catalog = _lines(spark, data_dir), _catalog(spark, data_dir)
    mix = pricing.store_price_mix(lines, _price_segments(lines, catalog), with_customers=True)
    outlets = tables.read_table(spark, data_dir, tables.OUTLETS).select("store_id", "store_name", "city")
    areas = tables.read_table(spark, data_dir, tables.STORE_AREAS).select("store_id", "store_area", "area_cluster")
    return (mix.join(outlets, "store_id", "left").join(areas, "store_id", "left")
            .select("store_id", "store_name", "city", "store_area", "area_cluster", "customers",
                    "low", "middle", "high"))


def city_price_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, catalog = _lines(spark, data_dir), _catalog(spark, data_dir)
    outlets = tables.read_table(spark, data_dir, tables.OUTLETS)
    return pricing.city_price_mix(lines, outlets, _price_segments(lines, catalog))


def store_value_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir)
    return pricing.store_value_mix(lines, customers.customer_segments(lines))


# --- line-level report ----------------------------------------------------

def labelled_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_from_inputs(_inputs(spark, data_dir))


def report_inputs(i: tables.Inputs) -> dict[str, DataFrame]:
    """The labelled report's label tables.

    The purchases of each card and the label tables that several reports use
    (one row per card or product) are stored in the shared folder.  The receipt
    lines are then read three times in all: for the purchases, for the cards'
    visits and for the receipts per category.
    """
    keep = _storing(i.lines.sparkSession)
    bought = keep(purchases(i.lines))
    segments = keep(customers.customer_segments(i.lines))
    ranks = keep(products.product_ranks(i.lines, i.catalog, bought))
    matrix = keep(products.product_segment_matrix(bought, segments, ranks, i.catalog))
    tiers = keep(pricing.product_price_tiers(bought, i.catalog))
    return {
        "customer_segments": segments, "product_ranks": ranks, "product_segment_matrix": matrix,
        "segment_affinity_ranks": products.segment_affinity_ranks(matrix), "product_price_tiers": tiers,
        "customer_price_segments": keep(pricing.customer_price_segments(bought, tiers)),
    }


def _storing(spark: SparkSession):
    """A function that stores a DataFrame as a compressed table in the cluster's shared folder and reads it back."""
    return lambda df: spark.read.schema(df.schema).parquet(write_table(df, new_work_dir(spark, "labels")))


def labelled_from_inputs(i: tables.Inputs, label_tables: dict[str, DataFrame] | None = None) -> DataFrame:
    t = label_tables or report_inputs(i)
    lines = enrich.with_card_and_store(i.lines, i.members, i.outlets, i.store_areas)
    return labelled.labelled_sales(lines, t["customer_segments"], t["product_segment_matrix"],
                                   t["segment_affinity_ranks"], t["product_price_tiers"],
                                   t["customer_price_segments"], i.catalog)


# --- summaries --------------------------------------------------------------

# The two halves of the sales history compared by the migration reports.
FIRST_QUARTER = ("2026-01-01", "2026-03-31")
SECOND_QUARTER = ("2026-04-01", "2026-06-30")


def _quarters():
    return customers.period_label(*FIRST_QUARTER, *SECOND_QUARTER)


def segment_size_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.segment_size_summary(customers.customer_segments(_lines(spark, data_dir)))


def customer_segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    members = tables.clean_members(tables.read_table(spark, data_dir, tables.MEMBERS))
    return summaries.customer_segment_profile(customers.customer_segments(_lines(spark, data_dir)), members)


def value_price_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, catalog = _lines(spark, data_dir), _catalog(spark, data_dir)
    return summaries.value_price_crosstab(customers.customer_segments(lines), _price_segments(lines, catalog))


def price_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, catalog = _lines(spark, data_dir), _catalog(spark, data_dir)
    return summaries.price_tier_summary(lines, pricing.product_price_tiers(lines, catalog))


def product_rank_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_rank_summary(product_ranks(spark, data_dir))


def rank_reach_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.rank_reach_crosstab(product_segment_matrix(spark, data_dir))


def member_enrolment_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    members = tables.read_table(spark, data_dir, tables.MEMBERS)
    return summaries.member_enrolment_cohorts(members, customers.customer_segments(_lines(spark, data_dir)))


def basket_size_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir)
    return customers.basket_size_by_segment(lines, customers.customer_segments(lines))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.segment_migration(_lines(spark, data_dir), _quarters())


def monthly_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.monthly_customer_segments(_lines(spark, data_dir))


def product_rank_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_rank_migration(_lines(spark, data_dir), _catalog(spark, data_dir), _quarters())


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_rfm(_lines(spark, data_dir))


def customer_home_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_home_store(_lines(spark, data_dir))


def top_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.top_products_per_store(_lines(spark, data_dir))


def approx_category_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.approx_category_hit_rates(_lines(spark, data_dir), _catalog(spark, data_dir))


# --- audits -------------------------------------------------------------------

def validate_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir)
    return audits.validate_dimension_keys(i.catalog, i.members, i.outlets, i.store_areas)


def join_miss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir)
    return audits.join_miss_audit(i.lines, i.catalog, i.members, i.outlets, i.store_areas)


def duplicate_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.duplicate_line_audit(_lines(spark, data_dir))


def late_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.late_line_report(_lines(spark, data_dir))


def receipt_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.receipt_totals(_lines(spark, data_dir))


def returns_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.returns_by_product(_lines(spark, data_dir))


def program_key_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.program_key_summary(_lines(spark, data_dir))


def category_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.category_sales_rollup(_lines(spark, data_dir), _catalog(spark, data_dir))


def store_sales_density(spark: SparkSession, data_dir: str) -> DataFrame:
    areas = tables.read_table(spark, data_dir, tables.STORE_AREAS)
    return audits.store_sales_density(_lines(spark, data_dir), areas)


def approx_store_customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.approx_store_customer_counts(_lines(spark, data_dir))


def price_per_kg_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.price_per_kg_quantiles(_lines(spark, data_dir), _catalog(spark, data_dir))


def stratified_line_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.stratified_line_sample(_lines(spark, data_dir))


# --- pairs ------------------------------------------------------------------------

def co_purchase_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairs.co_purchase_pairs(_lines(spark, data_dir))


def store_pair_card_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairs.store_pair_card_overlap(_lines(spark, data_dir))


def similar_products_by_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairs.similar_products_by_buyers(_lines(spark, data_dir))


# --- models ------------------------------------------------------------------------

def customer_kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.customer_kmeans_segments(_lines(spark, data_dir))


def next_month_purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.next_month_purchase_propensity(_lines(spark, data_dir))


def store_daily_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.store_daily_sales_forecast(_lines(spark, data_dir))


def customer_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.customer_spend_forecast(_lines(spark, data_dir), tables.read_table(spark, data_dir, tables.MEMBERS))


def customer_product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.customer_product_recommendations(_lines(spark, data_dir), _catalog(spark, data_dir))


# --- further summaries ------------------------------------------------------------

def category_spend_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir)
    return summaries.category_spend_by_segment(lines, _catalog(spark, data_dir), customers.customer_segments(lines))


def member_attribute_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.member_attribute_quality(tables.read_table(spark, data_dir, tables.MEMBERS))


def price_tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.price_tier_migration(_lines(spark, data_dir), _catalog(spark, data_dir), _quarters())


def basket_affinity_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir)
    return pairs.basket_affinity_by_segment(lines, customers.customer_segments(lines))


def store_overlap_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairs.store_overlap_by_month(_lines(spark, data_dir))


def price_tier_shift_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.price_tier_shift_by_category(_lines(spark, data_dir), _catalog(spark, data_dir), _quarters())


def category_price_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.category_price_inflation(_lines(spark, data_dir), _catalog(spark, data_dir))


def store_overlap_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairs.store_overlap_change(_lines(spark, data_dir))


def month_close_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.month_close_revisions(_lines(spark, data_dir))


# --- customers over time ------------------------------------------------------------

def customer_label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir)
    dated = lines.withColumn("period", F.trunc("sale_date", "month"))
    bought = _storing(spark)(purchases(dated, "period"))
    return history.label_history(history.monthly_labels(lines, bought, _catalog(spark, data_dir)))


def purchase_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.purchase_cohort_retention(_lines(spark, data_dir))


def replenishment_reminders(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.replenishment_reminders(_lines(spark, data_dir), _catalog(spark, data_dir))


def win_back_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.win_back_targets(_lines(spark, data_dir), _catalog(spark, data_dir), _quarters())


# --- assortment and demand ------------------------------------------------------------

def store_assortment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, catalog = _lines(spark, data_dir), _catalog(spark, data_dir)
    return stock.store_assortment_gaps(lines, products.product_ranks(lines, catalog), catalog)


def product_abc_xyz(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock.product_abc_xyz(_lines(spark, data_dir))


def product_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock.product_price_elasticity(_lines(spark, data_dir))
