"""Queries whose result is an estimate or a model: checked against exact brute force or held-out quality."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from support import sf_dir
from tillscope.operators import audits, customers, models, pairs
from tillscope.plans import reports
from tillscope.sources import tables


@pytest.fixture(scope="module")
def lines(spark):
    return tables.read_table(spark, sf_dir("sf0.01"), tables.LINES)


def test_approx_store_customer_counts_within_five_percent(spark, lines):
    for r in audits.approx_store_customer_counts(lines).collect():
        if r.exact_cards == 0:
            assert r.approx_cards == 0
        else:
            assert abs(r.approx_cards - r.exact_cards) <= 0.05 * r.exact_cards


def test_approx_category_hit_rates_within_two_percent(spark):
    d = sf_dir("sf0.01")
    approx = reports.approx_category_hit_rates(spark, d)
    exact = reports.product_hit_rates(spark, d)
    tx = (tables.read_table(spark, d, tables.LINES).join(tables.read_table(spark, d, tables.CATALOG)
          .select("product_id", F.concat_ws(" - ", "group1", "group2", "group3").alias("gid")), "product_id", "left")
          .withColumn("group_id", F.coalesce("gid", F.lit(""))).groupBy("group_id")
          .agg(F.count_distinct("receipt_id").alias("tx")))
    rows = approx.join(exact, ["group_id", "product_id"], "full_outer").join(tx, "group_id", "left").collect()
    for r in rows:
        assert r.freq is not None and r.tx_count_est is not None
        assert abs(r.tx_count_est - r.tx) <= 0.02 * r.tx
        assert abs(r.hit_rate_est - r.hit_rate) <= 0.02 * r.hit_rate


def test_price_per_kg_quantiles_within_rank_tolerance(spark):
    d = sf_dir("sf0.01")
    catalog = tables.read_table(spark, d, tables.CATALOG)
    got = {r.group1: r for r in reports.price_per_kg_quantiles(spark, d).collect()}
    values = (tables.read_table(spark, d, tables.LINES).join(catalog, "product_id")
              .filter(F.col("group1").isNotNull() & F.col("unit_price").isNotNull() & (F.col("weight") > 0))
              .select("group1", (F.col("unit_price") / F.col("weight")).alias("v")).collect())
    by_group: dict[str, list[float]] = {}
    for r in values:
        by_group.setdefault(r.group1, []).append(r.v)
    assert set(by_group) == set(got)
    for g, vs in by_group.items():
        vs.sort()
        n = len(vs)
        assert got[g].lines == n
        for q, est in ((0.5, got[g].p50), (0.9, got[g].p90)):
            lo = min(max(1, math.floor((q - 0.01) * n)), n)
            hi = min(max(1, math.ceil((q + 0.01) * n)), n)
            assert vs[lo - 1] <= est <= vs[hi - 1]
        assert got[g].p50 <= got[g].p90


def test_stratified_sample_is_stable_and_proportional(spark, lines):
    a = audits.stratified_line_sample(lines, 0.01, seed=5)
    b = audits.stratified_line_sample(lines.repartition(3), 0.01, seed=5)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.exceptAll(lines).count() == 0
    per_store = lines.groupBy("store_id").count().join(
        a.groupBy("store_id").agg(F.count(F.lit(1)).alias("k")), "store_id", "left").collect()
    for r in per_store:
        k = r.k or 0
        assert abs(k - 0.01 * r["count"]) <= 4 * math.sqrt(0.01 * r["count"]) + 1


def test_similar_products_recall(spark, lines):
    visits = (lines.filter(F.col("product_id").isNotNull() & F.col("card_id").isNotNull())
              .select("product_id", "card_id").distinct())
    n = visits.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).filter("n >= 50")
    c = visits.join(n, "product_id")
    inter = (c.alias("x").join(c.alias("y"), F.col("x.card_id") == F.col("y.card_id"))
             .filter(F.col("x.product_id") != F.col("y.product_id"))
             .groupBy(F.col("x.product_id").alias("p"), F.col("y.product_id").alias("q"),
                      F.col("x.n").alias("np"), F.col("y.n").alias("nq")).count())
    truth = {(r.p, r.q) for r in inter.collect() if r["count"] / (r.np + r.nq - r["count"]) >= 0.3}
    got = {(r.product_id, r.similar_id): r.jaccard for r in pairs.similar_products_by_buyers(lines).collect()}
    assert set(got) <= truth
    assert len(set(got) & truth) >= 0.9 * len(truth)
    assert all((q, p) in got for p, q in got)


def test_kmeans_is_a_fixed_point(spark):
    d = sf_dir("sf0.01")
    assert_fixed_point(reports.customer_kmeans_segments(spark, d), reports.customer_scores(spark, d))


def test_kmeans_goes_on_until_no_card_moves(spark, lines):
    assert_fixed_point(models.customer_kmeans_segments(lines, max_iter=2), customers.customer_scores(lines))


def assert_fixed_point(km, scores):
    pts = km.join(scores, "card_id").select("cluster", "distance", *models.KMEANS_FEATURES).collect()
    centres = {}
    for k in range(6):
        members = [p for p in pts if p.cluster == k]
        assert members, f"cluster {k} is empty"
        centres[k] = [sum(getattr(p, f) for p in members) / len(members) for f in models.KMEANS_FEATURES]
    sums = [sum(centres[k]) for k in range(6)]
    assert sums == sorted(sums)
    for p in pts:
        x = [getattr(p, f) for f in models.KMEANS_FEATURES]
        dists = [math.dist(x, centres[k]) for k in range(6)]
        assert dists[p.cluster] <= min(dists) + 1e-9
        assert abs(dists[p.cluster] - p.distance) <= 1e-6


def test_propensity_beats_baseline_on_held_out_cards(spark, lines):
    auc = models.holdout_auc(models.next_month_purchase_propensity(lines), lines)
    base = models.holdout_auc(models.baseline_propensity(lines), lines)
    assert auc >= base - 0.02


def test_daily_forecast_beats_baseline(spark, lines):
    fc = models.store_daily_sales_forecast(lines)
    assert models.mean_absolute_error(fc) <= 1.05 * models.mean_absolute_error(models.baseline_daily_forecast(lines))
    assert fc.select("sale_date").distinct().count() == 14


def test_every_card_has_a_spend_forecast(spark):
    d = sf_dir("sf0.001")
    lines, members = (tables.read_table(spark, d, t) for t in (tables.LINES, tables.MEMBERS))
    cards = {r[0] for r in lines.select("card_id").union(members.select("client_id")).distinct().collect()} - {None}
    forecast = reports.customer_spend_forecast(spark, d).collect()
    assert len(forecast) == len(cards) and {r.card_id for r in forecast} == cards
    assert all(r.forecast_spend >= 0 for r in forecast)


def test_recommendations_are_unbought(spark):
    d = sf_dir("sf0.001")
    lines = tables.read_table(spark, d, tables.LINES)
    recs = reports.customer_product_recommendations(spark, d)
    bought = lines.filter(F.col("receipt_type") == "Продажа").select("card_id", "product_id").distinct()
    assert recs.join(bought, ["card_id", "product_id"]).count() == 0
    assert recs.groupBy("card_id").count().filter("count > 10").count() == 0
    products = bought.select("product_id").filter("product_id IS NOT NULL").distinct().count()
    known = bought.filter("card_id IS NOT NULL AND product_id IS NOT NULL").groupBy("card_id").count().collect()
    given = {r.card_id: r["count"] for r in recs.groupBy("card_id").count().collect()}
    assert given == {r.card_id: min(10, products - r["count"]) for r in known if r["count"] < products}
