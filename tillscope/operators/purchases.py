"""The receipt lines reduced to what each card bought of each product.

Product ranks, the segment matrix, price tiers and price segments all follow
from this one table.  Jobs that build several of them store it once; each
operator accepts it in place of the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEASURES = ("lines", "priced_lines", "price_sum")


def is_reduced(lines: DataFrame) -> bool:
    return set(MEASURES) <= set(lines.columns)


def path_column(lines: DataFrame) -> list[str]:
    """The category path, if the lines already carry it."""
    return [c for c in ("group_id",) if c in lines.columns]


def counted(lines: DataFrame) -> DataFrame:
    """Rows with the number of lines, of priced lines and the sum of unit prices that each stands for."""
    if is_reduced(lines):
        return lines
    return lines.withColumns({"lines": F.lit(1), "priced_lines": F.col("unit_price").isNotNull().cast("int"),
                              "price_sum": F.col("unit_price")})


def purchases(lines: DataFrame, *by: str) -> DataFrame:
    """One row per product and card (and ``by`` columns), NULL ones included; a reduced table is returned as it is."""
    if is_reduced(lines):
        return lines
    return counted(lines).groupBy(*by, *path_column(lines), "product_id", "card_id").agg(
        *[F.sum(c).alias(c) for c in MEASURES])
