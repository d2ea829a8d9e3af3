"""Where jobs keep their intermediate and published tables.

Jobs that stage data or publish files work under the shared folder that the
cluster names in ``spark.checkpoint.dir``.  That folder must be visible to
every executor (HDFS, S3, a shared mount), so staged tables survive the loss
of any executor.  Only a local session without that setting gets a private
folder of its own.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (set for local sessions that lack one)."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillscope-checkpoints-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared root for one job run."""
    return f"{shared_root(spark)}/tillscope/{purpose}/{time_id()}"


def time_id() -> str:
    """An id that sorts by creation time and is unique across processes."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


# Row-group size of the tables the jobs write.  Smaller than Spark's read split
# size, so every written file can be read back by several tasks in parallel
# (a split holds whole row groups only).
ROW_GROUP_BYTES = 8 * 1024 * 1024


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """The session's setting ``name`` is ``value`` inside this block."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def shuffles_removed(spark: SparkSession) -> AbstractContextManager[None]:
    """Spark removes the shuffle files of each query that ends inside this block.

    Otherwise they stay on the executors' disks until the driver happens to collect
    its garbage, so a job of many writes would need room for the shuffles of all of them.
    """
    return setting(spark, SHUFFLE_CLEANUP, "true")


FILE_SIZE_FACTOR = "spark.sql.sources.fileCompressionFactor"


def broadcasts_shared(spark: SparkSession, jobs: int) -> AbstractContextManager[None]:
    """Stored tables are broadcast in joins up to the ``jobs``-th part of the usual size only.

    Spark's driver holds every table that it broadcasts, so jobs that run at the same
    time would otherwise need that many times the memory of one.
    """
    return setting(spark, FILE_SIZE_FACTOR, str(jobs * float(spark.conf.get(FILE_SIZE_FACTOR))))


def write_table(df: DataFrame, path: str) -> str:
    """Write ``df`` as a new Parquet table at ``path``; fail if something is already there."""
    with shuffles_removed(df.sparkSession):
        df.write.mode("errorifexists").option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return path


def remove_written(spark: SparkSession, path: str) -> None:
    """Remove a folder; callers pass only folders that they made themselves in the same run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def read_parquet_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet dataset at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
