"""Totals of a stream, kept as the partial sums of its batches.

Each micro-batch adds one small folder with its own lines reduced to the job's
grain; nothing that is stored is read or written again.  Reading combines the
batches, so a late line counts in its own day, month or week however late it
arrives.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.sources.storage import read_parquet_or_none, time_id


@dataclass(frozen=True)
class BatchTotals:
    """The partial sums of all batches under ``path``."""

    spark: SparkSession
    path: str

    def add(self, batch: int, rows: DataFrame) -> None:
        """Store the partial sums of a batch.

        A batch that is replayed after a failure is stored once more; readers
        take its latest attempt only.
        """
        rows.write.mode("errorifexists").parquet(f"{self.path.rstrip('/')}/batch={batch}/attempt={time_id()}")

    def read(self, otherwise: DataFrame) -> DataFrame:
        """The partial sums of every batch, or ``otherwise`` (an empty table) before there are any."""
        stored = read_parquet_or_none(self.spark, self.path)
        if stored is None:
            return otherwise
        latest = stored.groupBy("batch").agg(F.max("attempt").alias("attempt"))
        return stored.join(latest, ["batch", "attempt"], "left_semi").select(*otherwise.columns)
