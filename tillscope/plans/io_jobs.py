"""Named jobs that read or write files: staging, CSV export, the full run, the catalogue feed.

Each takes ``(spark, data_dir)`` like the report jobs.  Output files go to a
fresh folder under the cluster's shared checkpoint folder; the returned
DataFrame describes or reads back what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillscope.config import SEGMENT_COUNT
from tillscope.operators import audits, enrich, pricing
from tillscope.plans import pipeline, reports, retention
from tillscope.sources import catalog_feed, source_profile, tables, till_files
from tillscope.sources import csv as csv_io
from tillscope.sources.staging import TableSet, VersionedTable
from tillscope.sources.storage import new_work_dir, write_table

EXPORT_SCHEMA = T.StructType([T.StructField("report", T.StringType()), T.StructField("data_rows", T.LongType()),
                              T.StructField("header", T.StringType())])
SEGMENT_FILES_SCHEMA = T.StructType([T.StructField("segment", T.IntegerType()),
                                     T.StructField("data_rows", T.LongType())])

SOURCE_FILES_SCHEMA = T.StructType([T.StructField("file", T.StringType()), T.StructField("data_rows", T.LongType()),
                                    T.StructField("header", T.StringType())])

# The seven single-table reports.
SINGLE_TABLE_REPORTS = ("customer_segments", "product_ranks", "product_segment_matrix", "product_price_tiers",
                        "customer_price_segments", "store_price_mix", "labelled_sales")


def full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    out_dir = new_work_dir(spark, "full_run")
    return pipeline.full_run(spark, tables.read_inputs(spark, data_dir), out_dir)


def recompute_from_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the inputs once, then rebuild every report from the staged tables alone."""
    out_dir = new_work_dir(spark, "recompute")
    inputs = tables.read_inputs(spark, data_dir)
    pipeline.check_dimension_keys(inputs)
    pipeline.stage_inputs(spark, inputs, out_dir)
    return pipeline.recompute_from_staged(spark, out_dir)


def load_till_files(spark: SparkSession, files: till_files.TillFiles, date_format: str | None = None) -> DataFrame:
    """The receipt lines of the till system's files with the attributes of their products, stores and cards."""
    i = till_files.read_till_files(spark, files, date_format)
    enriched = enrich.enrich_lines(i.lines, i.catalog, i.members, i.outlets, i.store_areas)
    return enriched.drop(*till_files.FILE_COLUMNS)


def stage_enriched_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    out_dir = new_work_dir(spark, "stage")
    staged = VersionedTable(spark, f"{out_dir}/enriched_lines")
    staged.write(reports.enrich_lines(spark, data_dir), mode="replace")
    return staged.read()


def anonymise_lapsed_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the enriched lines with the members, remove lapsed cards from both; return the lines read back."""
    inputs = tables.read_inputs(spark, data_dir)
    staged = TableSet(spark, f"{new_work_dir(spark, 'retention')}/staged")
    enriched = enrich.enrich_lines(inputs.lines, inputs.catalog, inputs.members, inputs.outlets, inputs.store_areas)
    staged.write_all({retention.LINES: enriched, retention.MEMBERS: tables.read_table(spark, data_dir, tables.MEMBERS)})
    retention.anonymise_lapsed_cards(staged)
    return staged.read_all([retention.LINES])[0]


def _report_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    i = tables.read_inputs(spark, data_dir)
    built = reports.report_inputs(i)
    built["store_price_mix"] = pricing.store_price_mix(i.lines, built["customer_price_segments"])
    # Stored, so that the shuffles of its joins are gone before the export sorts it.
    labelled_lines = write_table(reports.labelled_from_inputs(i, built), new_work_dir(spark, "labelled_sales"))
    built["labelled_sales"] = spark.read.parquet(labelled_lines)
    return built


def export_reports_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the seven single-table reports as CSV files; describe each file as read back."""
    out_dir = new_work_dir(spark, "export")
    built = _report_tables(spark, data_dir)
    rows = []
    for name in SINGLE_TABLE_REPORTS:
        df = built[name]
        path = csv_io.write_csv(df, f"{out_dir}/{name}", pipeline.report_order(name),
                                first_key=pipeline.first_key(name))
        back = csv_io.read_report_csv(spark, path, df.schema)
        rows.append((name, back.count(), csv_io.header_of(spark, path)))
    return spark.createDataFrame(rows, EXPORT_SCHEMA)


def export_labelled_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the line-level report as CSV, sorted by store, card and receipt; return it read back."""
    out_dir = new_work_dir(spark, "export_labelled")
    report = spark.read.parquet(write_table(reports.labelled_sales(spark, data_dir), f"{out_dir}/_lines"))
    path = csv_io.write_csv(report, f"{out_dir}/labelled_sales", pipeline.report_order("labelled_sales"),
                            first_key=pipeline.first_key("labelled_sales"))
    return csv_io.read_report_csv(spark, path, report.schema)


def export_affinity_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one affinity CSV per value segment (header even when empty); count each file's rows."""
    out_dir = new_work_dir(spark, "export_affinity")
    affinity = reports.segment_affinity_ranks(spark, data_dir)
    staged = f"{out_dir}/segment_affinity_ranks"
    write_table(affinity, staged)
    affinity = spark.read.parquet(staged)
    rows = []
    for k in range(1, SEGMENT_COUNT + 1):
        part = affinity.filter(F.col("segment") == k)
        path = csv_io.write_csv(part, f"{out_dir}/segment_{k}", pipeline.report_order("segment_affinity"))
        rows.append((k, csv_io.read_report_csv(spark, path, part.schema).count()))
    return spark.createDataFrame(rows, SEGMENT_FILES_SCHEMA)


def quarantine_invalid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and quarantined lines as two tables; return the quarantine read back."""
    out_dir = new_work_dir(spark, "quarantine")
    valid, quarantine = audits.split_invalid_lines(tables.read_table(spark, data_dir, tables.LINES))
    valid_table = VersionedTable(spark, f"{out_dir}/valid_lines")
    quarantine_table = VersionedTable(spark, f"{out_dir}/quarantined_lines")
    valid_table.write(valid)
    quarantine_table.write(quarantine)
    return quarantine_table.read()


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.CATALOG_FEED)


def clean_catalog_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = catalog_feed.clean_placeholders(_feed(spark, data_dir))
    catalog_feed.write_lines(cleaned, f"{new_work_dir(spark, 'catalog_feed')}/clean")
    return cleaned


def clean_catalog_feed_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = catalog_feed.clean_placeholders_literal(_feed(spark, data_dir))
    catalog_feed.write_lines(cleaned, f"{new_work_dir(spark, 'catalog_feed')}/clean_literal")
    return cleaned


def parse_catalog_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_feed.parse_catalog_feed(_feed(spark, data_dir))


def export_reports_source_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all thirteen reports in the legacy file layout; describe each file."""
    out_dir = new_work_dir(spark, "export_source")
    built = _report_tables(spark, data_dir)
    staged = f"{out_dir}/_segment_affinity_ranks"
    write_table(built["segment_affinity_ranks"], staged)
    affinity = spark.read.parquet(staged)
    for k in range(1, SEGMENT_COUNT + 1):
        built[f"segment_affinity_{k}"] = affinity.filter(F.col("segment") == k).drop("segment")
    rows = []
    for name in source_profile.FILE_SUFFIXES:
        path = source_profile.write_source_report(name, built[name], out_dir, pipeline.report_order(name),
                                                  pipeline.first_key(name))
        back = spark.read.options(**csv_io.REPORT_OPTIONS).csv(path)
        rows.append((path.rsplit("/", 1)[1], back.count(), csv_io.header_of(spark, path)))
    return spark.createDataFrame(rows, SOURCE_FILES_SCHEMA)
