"""The full run: thirteen reports, all-or-nothing publication, restarts and staged recompute."""

from __future__ import annotations

import os

import pytest

from support import  sf_dir
from tillscope.plans import io_jobs, pipeline, reports
from tillscope.sources import tables
from tillscope.sources.tables import Inputs


def _counts(df) -> dict[str, int]:
    return {r.report: r.rows for r in df.collect()}


@pytest.fixture(scope="module")
def expected_counts(spark):
    d = sf_dir("sf0.001")
    affinity = reports.segment_affinity_ranks(spark, d)
    out = {name: getattr(reports, name)(spark, d).count() for name in (
        "customer_segments", "product_ranks", "product_segment_matrix", "product_price_tiers",
        "customer_price_segments", "store_price_mix", "labelled_sales")}
    for k in range(1, 7):
        out[f"segment_affinity_{k}"] = affinity.filter(affinity.segment == k).count()
    return out


def test_restarted_run_equals_clean_run_and_publishes_once(spark, scratch_dir, expected_counts):
    inputs = tables.read_inputs(spark, sf_dir("sf0.001"))
    for stop in ("stage_inputs", "customer_segments", "export_labelled_sales", "publish"):
        with pytest.raises(pipeline.StoppedEarly):
            pipeline.full_run(spark, inputs, scratch_dir, run_id="r1", until=stop)
        assert pipeline.published_reports(spark, scratch_dir).count() == 0
    for _ in range(2):
        published = pipeline.full_run(spark, inputs, scratch_dir, run_id="r1")
        assert published.count() == len(pipeline.REPORTS)
        assert _counts(published) == expected_counts
    first = pipeline.published_report_paths(spark, scratch_dir)
    pipeline.recompute_from_staged(spark, scratch_dir)
    assert not set(first.values()) & set(pipeline.published_report_paths(spark, scratch_dir).values())


def test_recompute_from_staged_matches(spark, scratch_dir, expected_counts):
    inputs = tables.read_inputs(spark, sf_dir("sf0.001"))
    pipeline.stage_inputs(spark, inputs, scratch_dir)
    assert _counts(pipeline.recompute_from_staged(spark, scratch_dir)) == expected_counts


def test_repeated_lookup_key_stops_the_run_before_writing(spark, scratch_dir):
    i = tables.read_inputs(spark, sf_dir("sf0.001"))
    doubled = Inputs(i.lines, i.catalog.unionByName(i.catalog.limit(1)), i.members, i.outlets, i.store_areas)
    with pytest.raises(pipeline.DuplicateKeyError):
        pipeline.full_run(spark, doubled, scratch_dir)
    assert os.listdir(scratch_dir) == []


def test_anonymised_lines_keep_every_line(spark):
    assert io_jobs.anonymise_lapsed_cards(spark, sf_dir("sf0.001")).count() == reports.enrich_lines(spark, sf_dir("sf0.001")).count()
