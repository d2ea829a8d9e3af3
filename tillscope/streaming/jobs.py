"""Structured Streaming jobs over receipt lines arriving as files.

Every job reads the landing folder of receipt export files as a stream
(oldest files first) and stores the partial sums of each micro-batch.
Stopping and restarting a job resumes from its checkpoint: no line is lost
or counted twice.  None of them sets a watermark, because a line may arrive
weeks after its sale date and must still count.

``run_*`` processes everything available and returns; call it again, later,
to process newly arrived files.  ``read_*`` gives the job's current result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tillscope.config import RETURN, SALE
from tillscope.operators import customers
from tillscope.operators.audits import LATE_AFTER_DAYS, load_lag_days, utc_date
from tillscope.sources.tables import LINE_SCHEMA
from tillscope.streaming.totals import BatchTotals

# Sketch size of the daily distinct-card estimate: 2^16 registers, a relative
# standard error of about 0.4%.
HLL_LG_K = 16


def receipt_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Receipt lines of the Parquet files in ``landing_dir``, as a stream."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _run_totals(spark: SparkSession, landing_dir: str, work_dir: str, name: str,
                reduce_lines: Callable[[DataFrame], DataFrame], max_files_per_trigger: int | None) -> None:
    """Add the reduced lines of every new batch to the totals called ``name``."""
    totals = BatchTotals(spark, f"{work_dir}/{name}")
    lines = receipt_stream(spark, landing_dir, max_files_per_trigger)
    _run(lines.writeStream.foreachBatch(lambda batch, number: totals.add(number, reduce_lines(batch))),
         f"{work_dir}/_checkpoints/{name}")


def _read_totals(spark: SparkSession, work_dir: str, name: str, reduce_lines: Callable[[DataFrame], DataFrame]) -> DataFrame:
    return BatchTotals(spark, f"{work_dir}/{name}").read(reduce_lines(_no_lines(spark)))


def _no_lines(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LINE_SCHEMA)


# --- ingest ---------------------------------------------------------------

def run_receipt_ingest(spark: SparkSession, landing_dir: str, work_dir: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Append arriving lines to the staged lines table, exactly once per input row.

    The file sink records each committed batch in its own log, and readers of
    the table see only committed files, so a restart neither loses nor
    doubles lines.
    """
    lines = receipt_stream(spark, landing_dir, max_files_per_trigger)
    _run(lines.writeStream.format("parquet").option("path", f"{work_dir}/staged_lines").outputMode("append"),
         f"{work_dir}/_checkpoints/ingest")


def read_receipt_ingest(spark: SparkSession, work_dir: str) -> DataFrame:
    return spark.read.schema(LINE_SCHEMA).parquet(f"{work_dir}/staged_lines")


# --- per-card activity and segments -------------------------------------------

def run_customer_activity(spark: SparkSession, landing_dir: str, work_dir: str,
                          max_files_per_trigger: int | None = None) -> None:
    """Keep quantity and spend per card, month and time slot, from which activity and value segments follow."""
    _run_totals(spark, landing_dir, work_dir, "visits", customers.visit_partials, max_files_per_trigger)


def read_customer_activity(spark: SparkSession, work_dir: str) -> DataFrame:
    """Activity of every card over all lines so far."""
    return customers.activity_from_partials(_read_totals(spark, work_dir, "visits", customers.visit_partials))


def read_customer_segments(spark: SparkSession, work_dir: str) -> DataFrame:
    """Value segment of every card over all lines so far.

    Scores are relative to the mean card, so one line can move any card; they
    are taken when the segments are read.
    """
    return customers.segments_from_scores(customers.customer_scores_from_activity(read_customer_activity(spark, work_dir)))


# --- store days -----------------------------------------------------------------

def receipts_by_day(lines: DataFrame) -> DataFrame:
    """Lines, sales and returns per (store, day, receipt)."""
    return lines.groupBy("store_id", "sale_date", "receipt_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(F.col("receipt_type") == SALE, F.col("amount")).otherwise(F.lit(0.0))).alias("sale_amount"),
        F.sum(F.when(F.col("receipt_type") == RETURN, F.col("amount")).otherwise(F.lit(0.0))).alias("return_amount"))


def run_store_daily_sales(spark: SparkSession, landing_dir: str, work_dir: str,
                          max_files_per_trigger: int | None = None) -> None:
    """Keep lines, sales and returns per store, day and receipt, so that distinct receipts stay exact."""
    _run_totals(spark, landing_dir, work_dir, "receipt_days", receipts_by_day, max_files_per_trigger)


def read_store_daily_sales(spark: SparkSession, work_dir: str) -> DataFrame:
    """Lines, distinct receipts, sales and returns per store and day."""
    return _read_totals(spark, work_dir, "receipt_days", receipts_by_day).groupBy("store_id", "sale_date").agg(
        F.sum("lines").cast("long").alias("lines"), F.count_distinct("receipt_id").alias("receipts"),
        F.sum("sale_amount").alias("sale_amount"), F.sum("return_amount").alias("return_amount"))


# --- loading lateness ------------------------------------------------------------

def loads_by_day(lines: DataFrame) -> DataFrame:
    """Per loading day (UTC): lines loaded, late lines and the largest lag."""
    lag = load_lag_days(lines)
    return lines.groupBy(utc_date("loaded_at").alias("load_day")).agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(lag > LATE_AFTER_DAYS, True)).alias("late_lines"),
        F.max(lag).cast("int").alias("max_lag_days"))


def run_late_line_monitor(spark: SparkSession, landing_dir: str, work_dir: str,
                          max_files_per_trigger: int | None = None) -> None:
    """Keep the lines loaded and the late ones among them per loading day."""
    _run_totals(spark, landing_dir, work_dir, "late_lines", loads_by_day, max_files_per_trigger)


def read_late_line_monitor(spark: SparkSession, work_dir: str) -> DataFrame:
    return _read_totals(spark, work_dir, "late_lines", loads_by_day).groupBy("load_day").agg(
        F.sum("lines").alias("lines"), F.sum("late_lines").alias("late_lines"), F.max("max_lag_days").alias("max_lag_days"))


# --- daily distinct cards ----------------------------------------------------------

def run_daily_active_cards(spark: SparkSession, landing_dir: str, work_dir: str,
                           max_files_per_trigger: int | None = None) -> None:
    """Keep a distinct-card sketch per sale day, and the distinct (day, card) pairs as its exact reference."""
    _run_totals(spark, landing_dir, work_dir, "day_sketches", _day_sketch, max_files_per_trigger)
    _run_totals(spark, landing_dir, work_dir, "day_cards", _day_cards, max_files_per_trigger)


def _day_sketch(lines: DataFrame) -> DataFrame:
    return lines.groupBy("sale_date").agg(F.hll_sketch_agg("card_id", HLL_LG_K).alias("sketch"))


def _day_cards(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("card_id").isNotNull()).select("sale_date", "card_id").distinct()


def read_daily_active_cards(spark: SparkSession, work_dir: str) -> DataFrame:
    """Estimated and exact distinct cards per sale day."""
    sketches = _read_totals(spark, work_dir, "day_sketches", _day_sketch).groupBy("sale_date").agg(
        F.hll_union_agg("sketch").alias("sketch"))
    exact = _read_totals(spark, work_dir, "day_cards", _day_cards).distinct().groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("exact_cards"))
    return (sketches.join(exact, sketches["sale_date"].eqNullSafe(exact["sale_date"]), "left")
            .select(sketches["sale_date"], F.coalesce("exact_cards", F.lit(0)).cast("long").alias("exact_cards"),
                    F.hll_sketch_estimate("sketch").cast("double").alias("cards_est")))


# --- weekly top products --------------------------------------------------------------

def products_by_week(lines: DataFrame) -> DataFrame:
    """Sale lines per (week, product); a week starts on Monday."""
    return (lines.filter((F.col("receipt_type") == SALE) & F.col("product_id").isNotNull())
            .groupBy(F.date_trunc("week", F.col("sale_date")).cast("date").alias("week_start"), "product_id")
            .agg(F.count(F.lit(1)).alias("lines")))


def run_weekly_top_products(spark: SparkSession, landing_dir: str, work_dir: str,
                            max_files_per_trigger: int | None = None) -> None:
    """Keep the sale lines per sale week and product."""
    _run_totals(spark, landing_dir, work_dir, "week_products", products_by_week, max_files_per_trigger)


def read_weekly_top_products(spark: SparkSession, work_dir: str, top: int = 5) -> DataFrame:
    counts = _read_totals(spark, work_dir, "week_products", products_by_week).groupBy("week_start", "product_id").agg(
        F.sum("lines").alias("lines"))
    order = Window.partitionBy("week_start").orderBy(F.desc("lines"), F.asc("product_id"))
    return (counts.withColumn("position", F.row_number().over(order)).filter(F.col("position") <= top)
            .select("week_start", F.col("position").cast("int").alias("position"), "product_id", "lines"))
