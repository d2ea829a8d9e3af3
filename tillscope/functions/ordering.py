"""Running totals over a whole table without gathering it in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.sources.storage import shared_root


def with_sum_before(df: DataFrame, order: Sequence[Column], value: str) -> DataFrame:
    """``df`` with ``sum_before``: the sum of ``value`` over all rows that come earlier in ``order``.

    The rows are sorted across the cluster and stored; each partition adds up its
    own rows and starts from the total of the partitions before it.
    """
    shared_root(df.sparkSession)
    placed = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_at", F.monotonically_increasing_id()).checkpoint().withColumn("_part", F.shiftright("_at", 33)))
    totals = placed.groupBy("_part").agg(F.sum(value).alias("_total"))
    starts = totals.select("_part", F.coalesce(F.sum("_total").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_start"))
    inside = F.sum(value).over(Window.partitionBy("_part").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1))
    return placed.join(F.broadcast(starts), "_part").withColumn(
        "sum_before", F.col("_start") + F.coalesce(inside, F.lit(0))).drop("_at", "_part", "_start")
