"""The catalogue export as raw text lines: clean-up and parsing.

Each row is one line of the ';'-separated export with its position
``line_no`` (0 is the header).  All work runs as column expressions over the
lines, so the feed is processed in parallel however large it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.sources.csv import READ_OPTIONS
from tillscope.sources.tables import CATALOG_COLUMNS, CATALOG_SCHEMA

# A field after the first that is exactly '-': preceded by ';' and followed by
# ';' or the end of the line.
_LONE_PLACEHOLDER = r"(?<=;)-(?=;|$)"

# A whole quoted field (kept as group 1), or an unquoted field that is exactly '-'.
_QUOTED_OR_PLACEHOLDER = r'((?<![^;])"(?:[^"]++|"")*+")|(?<![^;])-(?![^;])'


def clean_placeholders(feed: DataFrame) -> DataFrame:
    """Blank every field after the first that is exactly '-', leaving all other text as is.

    Fields such as '-20% pack' keep their minus sign, the number of ';' is
    unchanged and cleaning twice equals cleaning once.
    """
    return feed.select("line_no", F.regexp_replace("line", _LONE_PLACEHOLDER, "").alias("line"))


def clean_placeholders_literal(feed: DataFrame) -> DataFrame:
    """Replace every ';-' by ';' in one left-to-right pass, for users who rely on the legacy clean-up.

    This also strips a minus sign at the start of a field.
    """
    return feed.select("line_no", F.replace(F.col("line"), F.lit(";-"), F.lit(";")).alias("line"))


def write_lines(feed: DataFrame, path: str) -> str:
    """Write the lines as UTF-8 text: the part files, in name order, hold them in line order."""
    feed.orderBy("line_no").select("line").write.mode("errorifexists").text(path)
    return path


def parse_catalog_feed(feed: DataFrame) -> DataFrame:
    """The typed product table from the export lines.

    The header line gives no row.  Fields are split at ';' outside '"'
    quotes, '""' inside quotes stands for '"', and an unquoted '-' or empty
    field is NULL; a quoted "-" or "" is text.  Spark's CSV parser does the splitting, one line at a time
    inside the JVM.
    """
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CATALOG_SCHEMA.fields)
    options = {name: str(value) for name, value in READ_OPTIONS.items() if name not in ("header", "encoding")}
    line = F.regexp_replace("line", _QUOTED_OR_PLACEHOLDER, "$1")
    parsed = feed.filter(F.col("line_no") != 0).select(F.from_csv(line, schema, options).alias("r"))
    return parsed.select(*[F.col(f"r.{c}").alias(c) for c in CATALOG_COLUMNS])
