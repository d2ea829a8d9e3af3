"""Label history and tier shifts against the reports of each period alone, and hand-computed rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from support import sf_dir
from tillscope.operators import customers, history, pricing
from tillscope.plans import reports
from tillscope.sources import tables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_label_history_follows_the_monthly_reports(spark, folder):
    lines = tables.read_table(spark, sf_dir(folder), tables.LINES)
    catalog = tables.read_table(spark, sf_dir(folder), tables.CATALOG)
    labels = defaultdict(dict)
    for month in [r[0] for r in lines.select(F.trunc("sale_date", "month")).distinct().collect() if r[0]]:
        own = lines.filter(F.trunc("sale_date", "month") == F.lit(month))
        values = {r.card_id: r.cluster_name for r in customers.customer_segments(own).collect()}
        prices = pricing.customer_price_segments(own, pricing.product_price_tiers(own, catalog)).collect()
        for r in prices:
            labels[r.client_id][month] = (values.get(r.client_id), r.price_segment)
    del labels[None]
    expected = set()
    for card, months in labels.items():
        stretches = []
        for month in sorted(months):
            if not stretches or stretches[-1][1] != months[month]:
                stretches.append((month, months[month]))
        ends = [start for start, _ in stretches[1:]] + [None]
        expected |= {(card, start, end, *pair) for (start, pair), end in zip(stretches, ends)}
    found = [tuple(r) for r in reports.customer_label_history(spark, sf_dir(folder)).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert Counter(r[0] for r in found if r[2] is None) == Counter(labels.keys())


def test_stretches_of_equal_labels_merge(spark):
    rows = [(1, "2026-01-01", "a", None), (1, "2026-02-01", "a", None), (1, "2026-05-01", None, None), (1, "2026-06-01", "", None),
            (2, "2026-03-01", None, "x")]
    labels = spark.createDataFrame(rows, "card_id long, period string, cluster_name string, price_segment string").withColumn(
        "period", F.to_date("period"))
    day = dt.date
    assert sorted((tuple(r) for r in history.label_history(labels).collect()), key=lambda r: r[:2]) == [
        (1, day(2026, 1, 1), day(2026, 5, 1), "a", None), (1, day(2026, 5, 1), day(2026, 6, 1), None, None),
        (1, day(2026, 6, 1), None, "", None), (2, day(2026, 3, 1), None, None, "x")]


def test_tier_shifts_follow_the_tiers_of_each_quarter(spark):
    folder = sf_dir("sf0.001")
    lines, catalog = (tables.read_table(spark, folder, name) for name in (tables.LINES, tables.CATALOG))
    tiers = []
    for start, end in (reports.FIRST_QUARTER, reports.SECOND_QUARTER):
        own = lines.filter(F.col("sale_date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
        tiers.append({r.product_id: r.price_segment for r in pricing.product_price_tiers(own, catalog).collect()})
    order = ["Низкий", "Средний", "Высокий", "Максимальный"]
    expected = {r.group1: [0, 0, 0] for r in catalog.select("group1").distinct().collect()}
    for r in catalog.collect():
        before, after = (side[r.product_id] for side in tiers)
        if before and after:
            row, step = expected[r.group1], order.index(after) - order.index(before)
            expected[r.group1] = [row[0] + 1, row[1] + (step > 0), row[2] + (step < 0)]
    found = reports.price_tier_shift_by_category(spark, folder).collect()
    assert {r.group1: [r.products, r.higher, r.lower] for r in found} == expected
    assert all(r.higher_share == (r.higher / r.products if r.products else None) for r in found)


def test_price_index_of_a_fixed_basket(spark):
    # Made-up sales: product 1 rises from 10 to 12, product 2 stays at 5, product 3 is new in February.
    rows = [(1, "2026-01-05", 10.0, 3.0), (2, "2026-01-06", 5.0, 2.0), (1, "2026-02-05", 12.0, 50.0), (2, "2026-02-05", 5.0, 1.0),
            (3, "2026-02-05", 99.0, 9.0)]
    lines = spark.createDataFrame(rows, "product_id long, sale_date string, unit_price double, quantity double").select(
        "product_id", F.to_date("sale_date").alias("sale_date"), "unit_price", "quantity", F.lit("Продажа").alias("receipt_type"))
    catalog = spark.createDataFrame([(1, "food"), (2, "food"), (3, "food")], "product_id long, group1 string")
    found = sorted(tuple(r) for r in pricing.category_price_inflation(lines, catalog).collect())
    assert found == [("food", "2026-01", 2, 100.0), ("food", "2026-02", 2, pytest.approx(100 * (3 * 12 + 2 * 5) / (3 * 10 + 2 * 5)))]
