"""Byte-bounded shards by extendible hashing.

A directory maps hash prefixes to shards.  It starts with a single bucket, and
only buckets over the byte limit split on their next hash bit, until every
shard fits.  Sizes are aggregated by prefix before anything is shuffled, so the
directory's input is a small table however large or skewed the rows are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm.texts import DOCUMENTS, stored
from tillscope.sources.tables import read_table

SHARD_BYTES = 64 * 1024 * 1024
# Bits that one pass over the buckets can split on.
BITS_PER_PASS = 12
HASH_BITS = 60


def hash_path(key: Column, copy: Column) -> Column:
    """Sixty hash bits as text: forty from the key, then twenty from the row's copy number.

    Rows split by key alone until one key is itself over the limit; only then do
    the bits that tell its rows apart come into play.
    """
    def bits(value: Column, count: int) -> Column:
        return F.lpad(F.bin(value.bitwiseAND(F.lit((1 << count) - 1))), count, "0")

    return F.concat(bits(F.xxhash64(key), 40), bits(F.xxhash64(copy), 20))


def split_directory(sizes: DataFrame, limit: int) -> DataFrame:
    """Directory of (prefix, depth, shard_bytes, n_rows) for rows of (path, n_bytes).

    Each pass totals the open buckets' sizes at the next few prefix lengths and
    closes every bucket at the shortest prefix that fits.  Buckets that are still
    too large go to the next pass; at the last bit they close whatever their size.
    """
    open_rows, closed = sizes, None
    for depth in range(0, HASH_BITS, BITS_PER_PASS):
        deepest = depth + BITS_PER_PASS
        cells = open_rows.groupBy(F.substring("path", 1, deepest).alias("cell")).agg(
            F.sum("n_bytes").alias("n_bytes"), F.count(F.lit(1)).alias("n_rows"))
        first = 0 if depth == 0 else depth + 1
        totals = (cells.select("n_bytes", "n_rows", F.explode(F.transform(
                      F.sequence(F.lit(first), F.lit(deepest)),
                      lambda d: F.struct(d.alias("depth"), F.substring(F.col("cell"), F.lit(1), d).alias("prefix"))))
                      .alias("at"))
                  .groupBy("at.depth", "at.prefix")
                  .agg(F.sum("n_bytes").alias("shard_bytes"), F.sum("n_rows").alias("n_rows")))
        fits = (F.col("shard_bytes") <= limit) | (F.col("n_rows") == 1) | (F.col("depth") == HASH_BITS)
        totals = stored(totals.withColumn("fits", fits), "shard-directory")
        parents = totals.where("NOT fits").select(
            F.col("prefix").alias("parent"), (F.col("depth") + 1).alias("depth"))
        # A bucket of the directory: it fits and its parent did not (or it is where this pass began).
        fitting = totals.where("fits")
        buckets = fitting.where(F.col("depth") == first).unionByName(
            fitting.join(parents, (fitting.depth == parents.depth)
                         & (F.expr("left(prefix, length(prefix) - 1)") == parents.parent), "left_semi"))
        closed = buckets if closed is None else closed.unionByName(buckets)
        too_large = totals.where((F.col("depth") == deepest) & ~F.col("fits")).select(F.col("prefix").alias("cell"))
        if too_large.isEmpty():
            break
        open_rows = open_rows.join(too_large, F.substring("path", 1, deepest) == F.col("cell"), "left_semi")
    return closed.select("prefix", "depth", "shard_bytes", "n_rows")


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Shard of every row: ``doc_id``, ``n_bytes``, ``shard`` (its hash prefix), ``shard_bytes``, ``shard_rows``.

    Sizes are the texts' UTF-8 bytes (null: zero).  No shard exceeds ``limit``
    unless it is a single row.  Rows of one key, null included, share a shard
    as long as they fit together; a key too large for one shard is spread.  An empty table has no shards.
    """
    rows = stored(docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.octet_length(F.col(text_col)), F.lit(0)).cast("long").alias("n_bytes"),
        hash_path(F.col(id_col), F.monotonically_increasing_id()).alias("path")), "shard-sizes")
    directory = stored(split_directory(rows.select("path", "n_bytes"), limit), "shard-directory")
    depths = [r.depth for r in directory.select("depth").distinct().collect()]
    if not depths:
        return rows.select("doc_id", "n_bytes", F.lit("").alias("shard"), F.lit(0).cast("long").alias("shard_bytes"),
                           F.lit(0).cast("long").alias("shard_rows"))
    # One equality per prefix length in use: exactly one of them is in the directory.
    candidates = rows.withColumn("shard", F.explode(F.array(*[F.substring("path", 1, d) for d in sorted(depths)])))
    return candidates.join(directory, F.col("shard") == F.col("prefix")).select(
        "doc_id", "n_bytes", "shard", "shard_bytes", F.col("n_rows").alias("shard_rows"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of at most 64 MiB of text."""
    return assign_shards(read_table(spark, data_dir, DOCUMENTS))
