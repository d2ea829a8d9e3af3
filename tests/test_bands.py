"""Band edges: a value on an edge takes the lower band; negative or NULL gives ''."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillscope.config import AFFINITY_RANKS, CUSTOMER_SEGMENTS, PRICE_TIERS, PRODUCT_RANK_NAMES, PRODUCT_RANKS
from tillscope.functions.expressions import band, round_percent


@pytest.mark.parametrize("bands", [CUSTOMER_SEGMENTS, PRODUCT_RANKS, PRODUCT_RANK_NAMES, AFFINITY_RANKS, PRICE_TIERS])
def test_edges_take_the_lower_band(spark, bands):
    values = [0.0, -0.01, None] + [e for e in bands.edges] + [e + 1e-9 for e in bands.edges]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = {r.v: r.label for r in df.select("v", band("v", bands).alias("label")).collect()}
    assert got[0.0] == bands.labels[0]
    assert got[-0.01] == bands.missing and got[None] == bands.missing
    for i, e in enumerate(bands.edges):
        assert got[e] == bands.labels[i]
        assert got[e + 1e-9] == bands.labels[i + 1]


def test_rank_names_share_the_cyrillic_first_letter(spark):
    assert [ord(n[0]) for n in PRODUCT_RANK_NAMES.labels[:3]] == [0x422, 0x422, 0x54]


@pytest.mark.parametrize("part,whole,expected", [(1, 32, 3.13), (1, 3, 33.33), (2, 3, 66.67), (0, 5, 0.0),
                                                 (201, 20000, 1.01), (1, 8000, 0.01), (3, 0, None)])
def test_percent_rounds_half_up_from_the_exact_fraction(spark, part, whole, expected):
    df = spark.createDataFrame([(part, whole)], "p long, w long")
    assert df.select(round_percent("p", "w").alias("x")).first().x == expected


def test_zero_division_gives_null(spark):
    from tillscope.functions.expressions import safe_div
    df = spark.createDataFrame([(1.0, 0.0), (0.0, 0.0), (None, 1.0)], "a double, b double")
    assert [r.x for r in df.select(safe_div("a", "b").alias("x")).collect()] == [None, None, None]
    assert df.select(F.count(F.lit(1))).first()[0] == 3
