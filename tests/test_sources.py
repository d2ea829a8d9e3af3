"""CSV scans and exports, the catalogue feed, and append-only staging."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import types as T

from support import sf_dir
from tillscope.sources import catalog_feed, tables


def test_clean_feed_blanks_only_lone_placeholders(spark):
    # Made-up feed lines: a lone '-' field, a real minus sign and a leading '-'.
    feed = spark.createDataFrame([(1, "1;-;-5"), (2, "-;a;-"), (3, "2;-20% pack;x;-;-")], "line_no long, line string")
    cleaned = {r.line_no: r.line for r in catalog_feed.clean_placeholders(feed).collect()}
    assert cleaned == {1: "1;;-5", 2: "-;a;", 3: "2;-20% pack;x;;"}
    literal = {r.line_no: r.line for r in catalog_feed.clean_placeholders_literal(feed).collect()}
    assert literal == {1: "1;;5", 2: "-;a;", 3: "2;20% pack;x;;"}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_parsed_feed_equals_catalog(spark, folder):
    feed = tables.read_table(spark, sf_dir(folder), tables.CATALOG_FEED)
    catalog = tables.read_table(spark, sf_dir(folder), tables.CATALOG)
    parsed = catalog_feed.parse_catalog_feed(feed)
    assert parsed.exceptAll(catalog).count() == 0 and catalog.exceptAll(parsed).count() == 0


def test_clean_feed_laws(spark):
    feed = tables.read_table(spark, sf_dir("sf0.01"), tables.CATALOG_FEED)
    once = catalog_feed.clean_placeholders(feed)
    assert catalog_feed.clean_placeholders(once).exceptAll(once).count() == 0
    joined = once.join(feed.withColumnRenamed("line", "orig"), "line_no")
    assert all(r.line.count(";") == r.orig.count(";") for r in joined.collect())


def test_quoted_placeholder_is_text(spark):
    # Made-up feed lines: '-' unquoted, quoted, and between ';' inside a quoted name.
    feed = spark.createDataFrame(
        [(0, "header"), (1, '1;"-";-;"a;-;""b""";"";;0.5'), (2, '2;007;5" pipe;-;-20%;x;-')],
        "line_no long, line string")
    rows = {r.product_id: tuple(r)[1:] for r in catalog_feed.parse_catalog_feed(feed).collect()}
    assert rows == {1: ("-", None, 'a;-;"b"', "", None, 0.5), 2: ("007", '5" pipe', None, "-20%", "x", None)}
