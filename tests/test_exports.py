"""The CSV exports hold the reports' rows under their headers."""

from __future__ import annotations

import glob
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from support import  sf_dir
from tillscope.plans import io_jobs, reports
from tillscope.sources import storage


def test_exported_reports_hold_all_rows(spark):
    d = sf_dir("sf0.001")
    files = {r.report: r for r in io_jobs.export_reports_csv(spark, d).collect()}
    assert set(files) == set(io_jobs.SINGLE_TABLE_REPORTS)
    for name, file in files.items():
        report = getattr(reports, name)(spark, d)
        assert (file.data_rows, file.header) == (report.count(), ";".join(report.columns))


def test_affinity_files_hold_their_segment(spark):
    d = sf_dir("sf0.001")
    expected = dict.fromkeys(range(1, 7), 0) | {
        r.segment: r["count"] for r in reports.segment_affinity_ranks(spark, d).groupBy("segment").count().collect()}
    assert {r.segment: r.data_rows for r in io_jobs.export_affinity_by_segment(spark, d).collect()} == expected


def test_legacy_layout_has_thirteen_files_with_headers(spark):
    files = io_jobs.export_reports_source_bytes(spark, sf_dir("sf0.001")).collect()
    assert len(files) == 13
    assert all(tuple(f)[2] for f in files)


@pytest.mark.parametrize("write", [storage.write_table])
def test_writing_leaves_no_shuffle_files(spark, scratch_dir, write):
    folder = spark.conf.get("spark.local.dir", tempfile.gettempdir())
    setting = spark.conf.get(storage.SHUFFLE_CLEANUP)

    def shuffled():
        return set(glob.glob(f"{folder}/**/shuffle_*.data", recursive=True))

    before = shuffled()
    sums = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).agg(F.sum("id").alias("s"))
    write(sums, os.path.join(scratch_dir, "sums"))
    deadline = time.monotonic() + 10
    while shuffled() - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not shuffled() - before
    assert spark.conf.get(storage.SHUFFLE_CLEANUP) == setting
