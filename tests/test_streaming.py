"""Streaming jobs fed small made-up files in rounds, with restarts between rounds."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tillscope.operators import customers
from tillscope.sources.tables import LINE_SCHEMA
from tillscope.streaming import jobs
from tillscope.streaming.totals import BatchTotals

SALE, RET = "Продажа", "Возврат"


def _line(receipt, card, product, store, day, slot, kind, qty, amount, loaded):
    return (receipt, card, product, store, dt.date.fromisoformat(day), slot, kind, float(qty), float(amount), 1.0,
            None, "007", "f", dt.datetime.fromisoformat(loaded))


# Made-up lines: a NULL card and store, a NULL slot, a line repeated exactly,
# and a line loaded 30 days after its sale (it arrives in the last round).
ROUNDS = [
    [_line(1, 7, 100, 1, "2026-01-02", "9-11", SALE, 2, 20, "2026-01-03 01:00:00"),
     _line(1, 7, 100, 1, "2026-01-02", "9-11", SALE, 2, 20, "2026-01-03 01:00:00"),
     _line(2, None, 101, None, "2026-01-02", None, SALE, 1, 5, "2026-01-03 02:00:00")],
    [_line(3, 8, 100, 1, "2026-01-09", "17-19", RET, -1, -10, "2026-01-10 01:00:00"),
     _line(4, 7, 102, 2, "2026-02-01", "17-19", SALE, 3, 30, "2026-02-02 01:00:00")],
    [_line(5, 8, 101, 1, "2026-01-05", "9-11", SALE, 1, 7, "2026-02-04 01:00:00")],
]


def _drive(spark, tmp, run):
    landing, work = os.path.join(tmp, "landing"), os.path.join(tmp, "work")
    for i, rows in enumerate(ROUNDS):
        spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"round={i}"))
        run(spark, os.path.join(landing, "*"), work, max_files_per_trigger=1)
    all_lines = spark.createDataFrame([r for rows in ROUNDS for r in rows], LINE_SCHEMA)
    return work, all_lines


def test_ingest_keeps_every_row_once(spark, scratch_dir):
    work, lines = _drive(spark, scratch_dir, jobs.run_receipt_ingest)
    got = jobs.read_receipt_ingest(spark, work)
    assert got.count() == 6 and got.exceptAll(lines).count() == 0 and lines.exceptAll(got).count() == 0


def test_activity_counts_late_and_repeated_lines(spark, scratch_dir):
    work, lines = _drive(spark, scratch_dir, jobs.run_customer_activity)
    got = {r.card_id: r for r in jobs.read_customer_activity(spark, work).collect()}
    want = {r.card_id: r for r in customers.customer_activity(lines).collect()}
    assert got == want
    assert got[7].prod_count == 7 and got[7].month_count == 2 and got[8].visits_count == 1
    assert None in got


def test_store_days_correct_past_days(spark, scratch_dir):
    work, _ = _drive(spark, scratch_dir, jobs.run_store_daily_sales)
    got = {(r.store_id, r.sale_date.isoformat()): r for r in jobs.read_store_daily_sales(spark, work).collect()}
    assert got[(1, "2026-01-02")].lines == 2 and got[(1, "2026-01-02")].receipts == 1
    assert got[(1, "2026-01-05")].sale_amount == 7.0
    assert got[(1, "2026-01-09")].return_amount == -10.0 and got[(1, "2026-01-09")].sale_amount == 0.0
    assert got[(None, "2026-01-02")].lines == 1


def test_late_monitor_and_weekly_top(spark, scratch_dir):
    work, _ = _drive(spark, scratch_dir, jobs.run_late_line_monitor)
    late = {r.load_day.isoformat(): r for r in jobs.read_late_line_monitor(spark, work).collect()}
    assert late["2026-02-04"].late_lines == 1 and late["2026-02-04"].max_lag_days == 30
    work2, _ = _drive(spark, os.path.join(scratch_dir, "w"), jobs.run_weekly_top_products)
    weeks = jobs.read_weekly_top_products(spark, work2)
    first = weeks.filter(F.col("week_start") == "2025-12-29").orderBy("position").collect()
    assert [(r.position, r.product_id, r.lines) for r in first] == [(1, 100, 2), (2, 101, 1)]
    # The late line of 2026-01-05 (a Monday) lands in its own sale week.
    late_week = weeks.filter(F.col("week_start") == "2026-01-05").collect()
    assert [(r.position, r.product_id, r.lines) for r in late_week] == [(1, 101, 1)]


def test_batches_add_their_own_rows_only_and_count_once(spark, scratch_dir):
    # Made-up sums per card: the second batch brings one card and is stored twice, as after a failure.
    totals = BatchTotals(spark, scratch_dir)
    nothing = spark.createDataFrame([], "card_id long, lines long")
    assert totals.read(nothing).isEmpty()
    totals.add(0, spark.createDataFrame([(card, 1) for card in [None, *range(200)]], nothing.schema))
    for _ in range(2):
        totals.add(1, spark.createDataFrame([(3, 5)], nothing.schema))
        rows = {r.card_id: r.n for r in totals.read(nothing).groupBy("card_id").agg(F.sum("lines").alias("n")).collect()}
        assert rows == {card: 6 if card == 3 else 1 for card in [None, *range(200)]}
    assert spark.read.parquet(os.path.join(scratch_dir, "batch=1")).count() == 2


def test_jobs_without_lines_give_empty_tables(spark, scratch_dir):
    for read in (jobs.read_customer_activity, jobs.read_customer_segments, jobs.read_store_daily_sales,
                 jobs.read_late_line_monitor, jobs.read_daily_active_cards, jobs.read_weekly_top_products):
        assert read(spark, scratch_dir).isEmpty()
