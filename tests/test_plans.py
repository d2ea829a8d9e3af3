"""Physical plan checks: built-in operators only, no all-pairs products, pushed-down scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from pyspark.sql import functions as F

from support import sf_dir
from tillscope.operators import enrich
from tillscope.plans import io_jobs, reports

CORE = ("enrich_lines", "customer_segments", "product_ranks", "product_segment_matrix", "segment_affinity_ranks",
        "product_price_tiers", "customer_price_segments", "store_price_mix", "labelled_sales", "store_value_mix",
        "co_purchase_pairs", "store_pair_card_overlap", "similar_products_by_buyers", "receipt_totals",
        "duplicate_line_audit", "category_sales_rollup", "top_products_per_store", "price_tier_migration",
        "basket_affinity_by_segment", "store_overlap_by_month")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", CORE)
def test_plan_has_no_python_udf_or_cartesian_product(spark, name):
    text = plan_text(getattr(reports, name)(spark, sf_dir("sf0.001")))
    for banned in ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert banned not in text, banned


def test_sale_filter_and_columns_reach_the_scan(spark):
    text = plan_text(reports.customer_segments(spark, sf_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(receipt_type), EqualTo(receipt_type,Продажа)]" in text
    scans = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert scans and all("product_id" not in s and "loaded_at" not in s for s in scans)


def test_means_are_attached_from_a_one_row_broadcast(spark):
    text = plan_text(reports.customer_scores(spark, sf_dir("sf0.001")))
    assert "BroadcastExchange" in text
    assert "Subquery" not in text


@pytest.fixture()
def line_reads(spark, monkeypatch):
    """Counts the scans of the receipt lines in a report's plan and in those of the tables it stores."""
    stored = []

    def keep(_):
        def checkpoint(df):
            stored.append(plan_text(df))
            return df.checkpoint()
        return checkpoint

    monkeypatch.setattr(reports, "_storing", keep)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # shows reused shuffles before the run
    yield lambda name: sum(text.count("receipt_lines.parquet]") for text in
                           (plan_text(getattr(reports, name)(spark, sf_dir("sf0.001"))), *stored))
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)


@pytest.mark.parametrize(("name", "most"), [("segment_affinity_ranks", 2), ("product_segment_matrix", 3),
                                            ("labelled_sales", 4)])
def test_receipt_lines_are_read_few_times(line_reads, name, most):
    assert 0 < line_reads(name) <= most


def test_exported_lines_are_joined_before_they_are_sorted(spark):
    text = plan_text(io_jobs._report_tables(spark, sf_dir("sf0.001"))["labelled_sales"])
    assert "Scan parquet" in text
    assert "Join" not in text


def test_only_stores_hold_a_sketch_of_their_cards(spark):
    text = plan_text(reports.approx_store_customer_counts(spark, sf_dir("sf0.001")))
    assert "partial_approx_count_distinct" in text
    assert "merge_approx_count_distinct" not in text


def test_category_rollup_does_not_multiply_its_rows(spark):
    assert "Expand" not in plan_text(reports.category_sales_rollup(spark, sf_dir("sf0.001")))


def test_lines_without_a_card_are_enriched_by_many_tasks(spark):
    lines = spark.range(1000).select(F.col("id").alias("receipt_id"), F.when(F.col("id") < 5, F.col("id")).alias("card_id"),
                                     F.lit(1).cast("long").alias("store_id"))
    members = spark.createDataFrame([(2, "A", "f", None)], "client_id long, buyer_category string, gender string, marital_status string")
    outlets = spark.createDataFrame([(1, "Shop", "Town")], "store_id long, store_name string, city string")
    areas = spark.createDataFrame([(1, 50.0, "small")], "store_id long, store_area double, area_cluster string")
    kept = {name: spark.conf.get(name) for name in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        # The stores are broadcast, so that the join with the members alone deals the lines.
        joined = enrich.with_card_and_store(lines, members, F.broadcast(outlets), F.broadcast(areas))
        tasks = joined.filter("card_id IS NULL").groupBy(F.spark_partition_id()).count().count()
        rows = joined.select("receipt_id", "card_id", "gender").collect()
    finally:
        for name, value in kept.items():
            spark.conf.set(name, value)
    assert tasks == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert {r.receipt_id for r in rows} == set(range(1000)) and len(rows) == 1000
    assert {r.receipt_id for r in rows if r.gender} == {2}
