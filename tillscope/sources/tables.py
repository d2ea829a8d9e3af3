"""Access to the input tables of the job.

The inputs are one Parquet dataset per table in a data folder.  Reading goes
through Spark's Parquet source, so column pruning and filter push-down reach
the files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillscope.config import NULL_MARKER

LINES = "receipt_lines"
CATALOG = "catalog"
CATALOG_FEED = "catalog_feed"
MEMBERS = "members"
OUTLETS = "outlets"
STORE_AREAS = "store_areas"

# Declared schema of the receipt lines, in export order.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("receipt_id", T.LongType()),
        T.StructField("card_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("sale_date", T.DateType()),
        T.StructField("time_slot", T.StringType()),
        T.StructField("receipt_type", T.StringType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("commission", T.DoubleType()),
        T.StructField("program_key", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
LINE_COLUMNS = tuple(f.name for f in LINE_SCHEMA.fields)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("article", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("group1", T.StringType()),
        T.StructField("group2", T.StringType()),
        T.StructField("group3", T.StringType()),
        T.StructField("weight", T.DoubleType()),
    ]
)
CATALOG_COLUMNS = tuple(f.name for f in CATALOG_SCHEMA.fields)

MEMBER_ATTRIBUTES = ("buyer_category", "gender", "marital_status")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def blank_marker(df: DataFrame, columns: tuple[str, ...], marker: str = NULL_MARKER) -> DataFrame:
    """Turn values that are exactly ``marker`` into NULL; all else is kept as is."""
    return df.withColumns(
        {c: F.when(F.col(c) == marker, F.lit(None).cast("string")).otherwise(F.col(c)) for c in columns}
    )


def clean_members(members: DataFrame) -> DataFrame:
    """Members with the export's '-' placeholder read as NULL."""
    return blank_marker(members, MEMBER_ATTRIBUTES)


@dataclass(frozen=True)
class Inputs:
    """The five inputs of a full run."""

    lines: DataFrame
    catalog: DataFrame
    members: DataFrame
    outlets: DataFrame
    store_areas: DataFrame


def read_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    return Inputs(
        lines=read_table(spark, data_dir, LINES),
        catalog=read_table(spark, data_dir, CATALOG),
        members=clean_members(read_table(spark, data_dir, MEMBERS)),
        outlets=read_table(spark, data_dir, OUTLETS),
        store_areas=read_table(spark, data_dir, STORE_AREAS),
    )
