"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from Spark's own functions, so the
work stays inside generated JVM code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.config import NORM_FACTOR, PATH_SEPARATOR, Bands


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(num: str | Column, den: str | Column) -> Column:
    """num / den as double; NULL when den is 0 or either side is NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def category_path(*levels: str) -> Column:
    """Non-NULL category levels joined by ' - ', '' when all are NULL."""
    return F.concat_ws(PATH_SEPARATOR, *[F.col(c) for c in levels])


def band(value: str | Column, bands: Bands) -> Column:
    """Label of the first band whose inclusive range holds ``value``.

    Written as the same chain of inclusive ranges the business rules state,
    so a value on an edge takes the lower band and a negative or NULL value
    gets ``bands.missing``.
    """
    v = col(value)
    lows = (0.0,) + bands.edges
    expr = None
    for lo, hi, label in zip(lows, bands.edges, bands.labels):
        cond = v.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.when(v > bands.edges[-1], bands.labels[-1]).otherwise(bands.missing)


def left_join_evenly(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """``df`` left-joined with ``lookup`` on an integer ``key`` that many rows lack.

    Rows with a NULL key match nothing; a plain join by shuffle would still gather
    them all in one task.  Here their other values decide where they go.
    """
    others = [c for c in df.columns if c != key]
    dealt = df.withColumn("_dealt", F.coalesce(F.col(key).cast("long"), F.xxhash64(*others)))
    return dealt.join(lookup.withColumn("_dealt", F.col(key).cast("long")), [key, "_dealt"], "left").drop("_dealt")


def with_totals(df: DataFrame, aggregates: dict[str, Column]) -> DataFrame:
    """``df`` with whole-table aggregates (for example means) attached to every row.

    The aggregates form a one-row table (partial per task, merged on one row),
    which is broadcast and appended to each row.  Because both branches read
    the same ``df`` within one plan, Spark computes ``df`` once and reuses its
    shuffle output for the aggregate; no row of ``df`` is moved to one task.
    """
    totals = df.agg(*[agg.alias(name) for name, agg in aggregates.items()])
    return df.join(F.broadcast(totals), how="inner")


def with_means(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` with ``mean_<column>`` (over all rows, NULLs skipped) attached to every row."""
    return with_totals(df, {f"mean_{c}": F.avg(c) for c in columns})


def norm(value: str | Column, mean: Column) -> Column:
    """Mean-normalised score 2 * x / mean(x); NULL on a zero or NULL mean."""
    return safe_div(F.lit(NORM_FACTOR) * col(value), mean)


def round_percent(part: str | Column, whole: str | Column) -> Column:
    """100 * part / whole rounded half up to 2 decimals, from the exact fraction.

    Computed in integers as floor((20000 * part + whole) / (2 * whole)) / 100,
    so no binary floating point error can move a value across a rounding
    edge.  NULL when whole is 0 or NULL.
    """
    p = col(part).cast("long")
    w = col(whole).cast("long")
    hundredths = F.floor(F.try_divide(F.lit(20000) * p + w, F.lit(2) * w))
    return F.when(w > 0, hundredths.cast("double") / F.lit(100.0))
