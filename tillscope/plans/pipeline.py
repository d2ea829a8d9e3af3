"""The whole job: from the raw inputs (or staged lines) to thirteen published reports.

A run is a sequence of steps.  Each step writes its table to a fresh folder
of the run and appends one row to the run's step ledger; later steps read the
written tables, which cuts the lineage and lets every report reuse the
shared intermediate tables instead of recomputing them.  Restarting a run
with the same ``run_id`` skips the steps already in the ledger, so a run
stopped anywhere resumes where it stopped.

The reports are published together: only after all thirteen are written is a
row per report appended to the output folder's publication table.  Readers
take the newest published run, so they see either the previous complete set
of reports or the new one, never a mix.  Nothing is deleted or overwritten.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillscope.config import SEGMENT_COUNT
from tillscope.operators import audits, customers, enrich, labelled, pricing, products
from tillscope.operators.purchases import purchases
from tillscope.sources import csv as csv_io
from tillscope.sources.staging import TableSet
from tillscope.sources.storage import read_parquet_or_none, time_id, write_table
from tillscope.sources.tables import Inputs

REPORTS = ("customer_segments", "product_ranks", "product_segment_matrix") + tuple(
    f"segment_affinity_{k}" for k in range(1, SEGMENT_COUNT + 1)) + (
    "product_price_tiers", "customer_price_segments", "store_price_mix", "labelled_sales")


def report_order(report: str) -> list | None:
    """Sort order of a report that is exported sorted (NULL keys last), else None."""
    if report.startswith("segment_affinity"):
        return [F.desc_nulls_last("summ_cluster_coeff")]
    if report == "product_price_tiers":
        return [F.desc_nulls_last("price_kg_coeff")]
    if report == "store_price_mix":
        return [F.asc_nulls_last("store_id")]
    if report == "labelled_sales":
        return [F.asc_nulls_last(c) for c in labelled.EXPORT_ORDER]
    return None


def first_key(report: str) -> str | None:
    """The column by which a report with a row for every line is written range by range."""
    return labelled.EXPORT_ORDER[0] if report == "labelled_sales" else None


STEP_SCHEMA = T.StructType([T.StructField("step", T.StringType()), T.StructField("path", T.StringType())])
PUBLISHED_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("report", T.StringType()),
    T.StructField("path", T.StringType()), T.StructField("rows", T.LongType()),
    T.StructField("published", T.StringType())])
COUNTS_SCHEMA = T.StructType([T.StructField("report", T.StringType()), T.StructField("rows", T.LongType())])


class DuplicateKeyError(RuntimeError):
    """A lookup table repeats a key, which would multiply receipt lines in the joins."""


class StoppedEarly(RuntimeError):
    """The run was asked to stop after a given step."""


# The staged tables: enriched lines and the catalogue they were enriched with.
STAGED = ("enriched_lines", "catalog")


def staged_tables(spark: SparkSession, out_dir: str) -> TableSet:
    return TableSet(spark, f"{out_dir.rstrip('/')}/staged")


def check_dimension_keys(inputs: Inputs) -> None:
    """Raise when any lookup repeats a key; nothing has been written at that point."""
    repeated = audits.validate_dimension_keys(inputs.catalog, inputs.members, inputs.outlets, inputs.store_areas)
    sample = repeated.limit(5).collect()
    if sample:
        raise DuplicateKeyError(f"lookup keys repeat: {[tuple(r) for r in sample]}")


def stage_inputs(spark: SparkSession, inputs: Inputs, out_dir: str, mode: str = "replace") -> str:
    """Store the enriched lines and the catalogue together for later runs; return their folder."""
    enriched = enrich.enrich_lines(inputs.lines, inputs.catalog, inputs.members, inputs.outlets,
                                   inputs.store_areas)
    return staged_tables(spark, out_dir).write_all(dict(zip(STAGED, (enriched, inputs.catalog))), mode)


def correct_catalog(spark: SparkSession, out_dir: str, catalog: DataFrame) -> None:
    """Bring the staged lines and catalogue up to date with a corrected catalogue, both in one step.

    The lines are corrected from the staged ones alone.  A catalogue that repeats
    a product would multiply them and is refused.
    """
    repeated = audits.repeated_keys(catalog, "catalog", "product_id").limit(5).collect()
    if repeated:
        raise DuplicateKeyError(f"lookup keys repeat: {[tuple(r) for r in repeated]}")
    tables = staged_tables(spark, out_dir)
    lines, _ = tables.read_all(STAGED)
    tables.write_all(dict(zip(STAGED, (enrich.with_catalog(lines, catalog), catalog))))


@dataclass
class Run:
    """One run of the job under ``out_dir``, resumable by ``run_id``."""

    spark: SparkSession
    out_dir: str
    run_id: str = field(default_factory=time_id)
    until: str | None = None

    @property
    def run_dir(self) -> str:
        return f"{self.out_dir.rstrip('/')}/runs/{self.run_id}"

    @property
    def published_path(self) -> str:
        return f"{self.out_dir.rstrip('/')}/_published"

    def _done(self) -> dict[str, str]:
        ledger = read_parquet_or_none(self.spark, f"{self.run_dir}/_steps")
        if ledger is None:
            return {}
        return {r["step"]: r["path"] for r in ledger.collect()}

    def _record(self, step: str, path: str) -> None:
        self.spark.createDataFrame([(step, path)], STEP_SCHEMA).coalesce(1).write.mode("append") \
            .parquet(f"{self.run_dir}/_steps")
        if self.until == step:
            raise StoppedEarly(step)

    def _published(self) -> bool:
        known = read_parquet_or_none(self.spark, self.published_path)
        return known is not None and not known.filter(F.col("run_id") == self.run_id).isEmpty()

    def table(self, step: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The step's table: read back if the step is done, else built, written and recorded."""
        done = self._done().get(step)
        if done is not None:
            return self.spark.read.parquet(done)
        path = f"{self.run_dir}/{step}/attempt={time_id()}"
        write_table(build(), path)
        self._record(step, path)
        return self.spark.read.parquet(path)

    def export(self, report: str, df: DataFrame, order_by: list | None) -> str:
        """Write one CSV report of the run (once), returning its folder."""
        step = f"export_{report}"
        done = self._done().get(step)
        if done is not None:
            return done
        path = f"{self.run_dir}/reports/{report}/attempt={time_id()}"
        csv_io.write_csv(df, path, order_by, first_key=first_key(report))
        self._record(step, path)
        return path

    def staged(self, inputs: Inputs) -> tuple[DataFrame, DataFrame]:
        """Stage the enriched lines and catalogue once per run; return them read back."""
        folder = self._done().get("stage_inputs")
        if folder is None:
            check_dimension_keys(inputs)
            folder = stage_inputs(self.spark, inputs, self.out_dir)
            self._record("stage_inputs", folder)
        lines, catalog = (self.spark.read.parquet(f"{folder}/{name}") for name in STAGED)
        return lines, catalog

    def reports(self, lines: DataFrame, catalog: DataFrame) -> DataFrame:
        """Compute, export and publish the thirteen reports from staged lines and catalogue.

        A run is published once: restarted after that, it changes nothing.
        """
        if self._published():
            return published_reports(self.spark, self.out_dir)
        segments = self.table("customer_segments", lambda: customers.customer_segments(lines))
        bought = self.table("purchases", lambda: purchases(lines))
        ranks = self.table("product_ranks", lambda: products.product_ranks(lines, bought=bought))
        matrix = self.table("product_segment_matrix",
                            lambda: products.product_segment_matrix(bought, segments, ranks))
        affinity = self.table("segment_affinity_ranks", lambda: products.segment_affinity_ranks(matrix))
        tiers = self.table("product_price_tiers", lambda: pricing.product_price_tiers(bought, catalog))
        price_segments = self.table("customer_price_segments",
                                    lambda: pricing.customer_price_segments(bought, tiers))
        store_mix = self.table("store_price_mix", lambda: pricing.store_price_mix(lines, price_segments))
        labelled_lines = self.table("labelled_sales", lambda: labelled.labelled_sales(
            lines, segments, matrix, affinity, tiers, price_segments, catalog))

        tables = {"customer_segments": segments, "product_ranks": ranks, "product_segment_matrix": matrix,
                  "product_price_tiers": tiers, "customer_price_segments": price_segments,
                  "store_price_mix": store_mix, "labelled_sales": labelled_lines}
        for k in range(1, SEGMENT_COUNT + 1):
            tables[f"segment_affinity_{k}"] = affinity.filter(F.col("segment") == k)
        published, now = [], time_id()
        for name in REPORTS:
            path = self.export(name, tables[name], report_order(name))
            published.append((self.run_id, name, path, tables[name].count(), now))
        if self.until == "publish":
            raise StoppedEarly("publish")
        self.spark.createDataFrame(published, PUBLISHED_SCHEMA).coalesce(1).write.mode("append") \
            .parquet(self.published_path)
        return published_reports(self.spark, self.out_dir)


def published_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """(report, rows) of the run that was published last under ``out_dir``."""
    pub = read_parquet_or_none(spark, f"{out_dir.rstrip('/')}/_published")
    if pub is None:
        return spark.createDataFrame([], COUNTS_SCHEMA)
    latest = pub.select(F.max("published")).scalar()
    return pub.filter(F.col("published") == latest).select("report", "rows")


def published_report_paths(spark: SparkSession, out_dir: str) -> dict[str, str]:
    pub = read_parquet_or_none(spark, f"{out_dir.rstrip('/')}/_published")
    if pub is None:
        return {}
    latest = pub.select(F.max("published")).scalar()
    return {r["report"]: r["path"] for r in pub.filter(F.col("published") == latest).collect()}


def read_published(spark: SparkSession, out_dir: str, report: str) -> DataFrame:
    """A report of the run that was published last, read back from its file with the types it was computed in."""
    path = published_report_paths(spark, out_dir)[report]
    run_dir = path.split("/reports/")[0]
    steps = {r.step: r.path for r in spark.read.parquet(f"{run_dir}/_steps").collect()}
    table = "segment_affinity_ranks" if report.startswith("segment_affinity") else report
    return csv_io.read_report_csv(spark, path, spark.read.parquet(steps[table]).schema)


def full_run(spark: SparkSession, inputs: Inputs, out_dir: str, run_id: str | None = None,
             until: str | None = None) -> DataFrame:
    """Run the whole job from the raw inputs; return the published report row counts.

    Fails before writing anything when a lookup table repeats a key.
    """
    run = Run(spark, out_dir, run_id or time_id(), until)
    lines, catalog = run.staged(inputs)
    return run.reports(lines, catalog)


def recompute_from_staged(spark: SparkSession, out_dir: str, run_id: str | None = None,
                          until: str | None = None) -> DataFrame:
    """Recompute and publish all reports from the staged lines and catalogue only."""
    run = Run(spark, out_dir, run_id or time_id(), until)
    return run.reports(*staged_tables(spark, out_dir).read_all(STAGED))
