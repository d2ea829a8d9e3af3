"""Small helpers that the corpus operators share: words, stored intermediates, stable row keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillscope.sources.storage import new_work_dir, write_table

DOCUMENTS = "documents"

# Words are runs of anything but the six ASCII blanks (space, \t, \n, \v, \f, \r).
BLANKS = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """The words of a text in order; an empty array for a null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    Cuts the lineage and survives lost executors; a later read does not run
    the plan of ``df`` again.
    """
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(write_table(df, new_work_dir(spark, purpose)))


def scan_texts(docs: DataFrame, scan: Callable[[Iterator[tuple[list, list]]], Iterator[list[tuple]]],
               columns: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Run ``scan`` over each task's (ids, texts) batches; it yields lists of result rows.

    Batches pass through Arrow, so 64-bit ids stay whole beside nulls.
    ``columns`` declares the result's columns after ``doc_id``, which keeps its type.
    """
    wanted = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    schema = StructType([wanted.schema["doc_id"], *StructType.fromDDL(columns).fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in scan((b.column(0).to_pylist(), b.column(1).to_pylist()) for b in batches):
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, type=field.type) for values, field in zip(zip(*rows), arrow)], schema=arrow)

    return wanted.mapInArrow(run, schema)
