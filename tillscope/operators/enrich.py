"""Star join of the receipt lines with their lookup tables.

Every receipt line keeps its row: all four lookups are left joins, so a NULL
or unknown key gives NULL attributes instead of dropping the line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.functions.expressions import category_path, left_join_evenly
from tillscope.sources.tables import CATALOG_COLUMNS, LINE_COLUMNS, MEMBER_ATTRIBUTES

ENRICHED_COLUMNS = LINE_COLUMNS + CATALOG_COLUMNS[1:] + (
    "store_name", "city") + MEMBER_ATTRIBUTES + ("store_area", "area_cluster", "group_id")


def with_category_path(catalog: DataFrame) -> DataFrame:
    """Catalogue rows with their category path ``group_id``."""
    return catalog.withColumn("group_id", category_path("group1", "group2", "group3"))


def category_paths(catalog: DataFrame) -> DataFrame:
    """One row per catalogue product with its category path."""
    return with_category_path(catalog).select("product_id", "group_id")


def enrich_lines(lines: DataFrame, catalog: DataFrame, members: DataFrame,
                 outlets: DataFrame, store_areas: DataFrame) -> DataFrame:
    """Receipt lines with product, store, member and floor-area attributes.

    ``members`` must already have its '-' placeholders read as NULL.  The
    category path is computed after the join, so lines of unknown products
    get '' like the NULL product.  Spark broadcasts the lookups that are small
    in bytes and joins the others by shuffle; the catalogue's long texts come last.
    """
    return with_catalog(with_card_and_store(lines, members, outlets, store_areas), catalog)


def with_card_and_store(lines: DataFrame, members: DataFrame, outlets: DataFrame, store_areas: DataFrame) -> DataFrame:
    """Receipt lines with the attributes of their member and store."""
    out = left_join_evenly(lines, members.select(F.col("client_id").alias("card_id"), *MEMBER_ATTRIBUTES), "card_id")
    out = out.join(outlets.select("store_id", "store_name", "city"), "store_id", "left")
    return out.join(store_areas.select("store_id", "store_area", "area_cluster"), "store_id", "left")


def with_catalog(enriched: DataFrame, catalog: DataFrame) -> DataFrame:
    """Enriched lines with the attributes of another catalogue; nothing else changes."""
    kept = enriched.drop(*CATALOG_COLUMNS[1:], "group_id")
    return (left_join_evenly(kept, catalog.select(*CATALOG_COLUMNS), "product_id")
            .withColumn("group_id", category_path("group1", "group2", "group3")).select(*ENRICHED_COLUMNS))


def lines_with_path(lines: DataFrame, catalog: DataFrame | None) -> DataFrame:
    """Rows with a ``product_id`` and, if they lack it, the category path of their product.

    Works on raw lines, on staged enriched lines and on rows counted per product.
    """
    if "group_id" in lines.columns:
        return lines
    paths = category_paths(catalog)
    return lines.join(paths, "product_id", "left").withColumn(
        "group_id", F.coalesce(F.col("group_id"), F.lit("")))
