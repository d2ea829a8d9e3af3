"""A Merkle manifest of a dataset, with a witness for every row.

Rows are hashed and put into trees of fan-out ``FANOUT``, one tree for each value
of a column (a series) and one over the series' roots.  A tree grows by
appending: a node waits until its run is full, then the run's digest is appended
one level higher and each node of the run learns its siblings.  The members of
the node share that step, so the witness of every row below it grows at once.

Series of any length are cut into aligned blocks of ``BLOCK`` nodes.  Each block
is grown by a task of its own, and the roots of the blocks are the nodes of the
next, shorter series.  On the way back each block hands the witness of its
root down to its members.  No task ever holds more than one block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillscope.llm.texts import DOCUMENTS, stored
from tillscope.sources.tables import read_table

FANOUT = 8
BLOCK_LEVELS = 3
BLOCK = FANOUT ** BLOCK_LEVELS

WITNESS = "witness array<struct<before: string, after: string>>"
SERIES_COLUMN = "lang"
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
# One document in so many is checked against a changed text.
TAMPERED_ONE_IN = 3
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field_code(value: Column) -> Column:
    """A value with its length in bytes in front, so that no two rows read alike; '-' for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(*values: Column) -> Column:
    return F.sha2(F.concat(*map(field_code, values)).cast("binary"), 256)


@dataclass
class Node:
    """A subtree; ``step`` (siblings before and after) and ``parent`` are known once its run is complete."""

    digest: str
    parent: Node | None = None
    step: tuple[str, str] | None = None


class Tree:
    """A tree that grows by appending leaves."""

    def __init__(self) -> None:
        self.waiting: list[list[Node]] = [[]]

    def append(self, node: Node, level: int = 0) -> None:
        if level == len(self.waiting):
            self.waiting.append([])
        self.waiting[level].append(node)
        if len(self.waiting[level]) == FANOUT:
            self.complete(level)

    def complete(self, level: int) -> None:
        run, self.waiting[level] = self.waiting[level], []
        parent = Node(digest(*(node.digest for node in run)))
        for place, node in enumerate(run):
            node.parent = parent
            node.step = ("".join(n.digest for n in run[:place]), "".join(n.digest for n in run[place + 1:]))
        self.append(parent, level + 1)

    def finish(self, levels: int) -> Node:
        """Complete the open runs up to a height; the node that is left there is the root."""
        for level in range(levels):
            if self.waiting[level]:
                self.complete(level)
        return self.waiting[levels][0]


def height(nodes: int) -> int:
    """Levels above so many nodes until one remains."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // FANOUT), levels + 1
    return levels


def grown(digests: Sequence[str], series_size: int) -> tuple[Node, list[Node]]:
    """Root and leaves of one block; a block of a longer series has its full height even if it is short."""
    tree, leaves = Tree(), [Node(d) for d in digests]
    for leaf in leaves:
        tree.append(leaf)
    return tree.finish(height(series_size) if series_size <= BLOCK else BLOCK_LEVELS), leaves


def path_above(node: Node) -> list[dict[str, str]]:
    steps = []
    while node.parent is not None:
        steps.append({"before": node.step[0], "after": node.step[1]})
        node = node.parent
    return steps


def in_series(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``place`` (from 0) of every row in its series, and the series' ``size``.

    Rows are sorted across the cluster; only a count per partition and series is
    needed to number them, however many rows a series has.
    """
    ranged = stored(rows.repartitionByRange("series", *order).sortWithinPartitions("series", *order)
                    .withColumn("at", F.monotonically_increasing_id()), "ordered-leaves")
    part = F.shiftright("at", 33)
    counts = ranged.groupBy("series", part.alias("part")).agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
    series = Window.partitionBy("series")
    before = series.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("series", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                            F.sum("n").over(series).alias("size"))
    return (ranged.withColumn("part", part).join(offsets, ["series", "part"])
            .withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift"))


def block_roots(nodes: DataFrame) -> DataFrame:
    """The next, shorter series: one node for each block of this one."""
    def grow(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        size, first = block["size"][0].as_py(), block["place"][0].as_py()
        root, _ = grown(block["digest"].to_pylist(), size)
        return pa.table({"series": block["series"][:1], "place": [first // BLOCK], "size": [-(-size // BLOCK)],
                         "digest": [root.digest]})

    return nodes.select("series", "place", "size", "digest").groupBy("series", F.expr(f"place div {BLOCK}")).applyInArrow(
        grow, "series string, place long, size long, digest string")


def witnessed(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``nodes`` with their witnesses, given those of the next series (series, place, witness)."""
    schema = StructType([*nodes.schema, *StructType.fromDDL(WITNESS).fields])
    arrow = to_arrow_schema(schema)

    def extend(block: pa.Table, root: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        higher = root["witness"][0].as_py()
        _, leaves = grown(block["digest"].to_pylist(), block["size"][0].as_py())
        return block.append_column(arrow.field("witness"), pa.array(
            [path_above(leaf) + higher for leaf in leaves], arrow.field("witness").type)).cast(arrow)

    return nodes.groupBy("series", F.expr(f"place div {BLOCK}")).cogroup(
        above.groupBy("series", "place")).applyInArrow(extend, schema)


def roots_and_witnesses(rows: DataFrame, order: Sequence[str], above: DataFrame | None = None):
    """All levels of a set of series: (the levels from the leaves up, the top one with one node for each series)."""
    levels = [in_series(rows, order)]
    longest = levels[0].agg(F.max("size")).scalar()
    size = rows.sparkSession.range(1).select(longest).first()[0] or 0
    while True:
        levels.append(stored(block_roots(levels[-1]), "block-roots"))
        if size <= BLOCK:
            return levels
        size = -(-size // BLOCK)


def merkle_manifest(rows: DataFrame, series: Column, leaf: Column, order: Sequence[str]) -> DataFrame:
    """``row`` (all columns), ``leaf``, ``subroot``, ``root`` and ``witness`` of every row.

    Leaves ascend by ``order`` within their series, equal ones by digest; null
    comes first, in the series as well.  ``witness`` lists the siblings before and
    after the row's node on every level up to the root.  Repeated rows are leaves
    of their own; an empty table gives an empty result.
    """
    leaves = stored(rows.select(F.struct("*").alias("row"), series.cast("string").alias("series"), leaf.alias("digest")),
                    "leaves")
    keys = [f"key{i}" for i in range(len(order))]
    keyed = leaves.select("row", field_code(F.col("series")).alias("series"), "digest", F.col("series").alias("name"),
                          *[F.col("row")[c].alias(k) for c, k in zip(order, keys)])
    levels = roots_and_witnesses(keyed, [*keys, "digest"])
    names = keyed.select("series", "name").distinct()
    subroots = levels[-1].join(names, "series").select(
        F.lit("all").alias("series"), F.col("series").alias("member"), "name", "digest")
    upper = roots_and_witnesses(subroots, ["name"])
    root = upper[-1].select("series", "place", F.array().cast("array<struct<before: string, after: string>>").alias("witness"))
    for level in reversed(upper[:-1]):
        root = witnessed(level, root)
    tops = stored(root.select("member", F.col("digest").alias("subroot"), "witness"), "series-witnesses")
    above = tops.select(F.col("member").alias("series"), F.lit(0).cast("long").alias("place"), "witness")
    for level in reversed(levels[:-1]):
        above = witnessed(level, above)
    whole = F.broadcast(upper[-1].select(F.col("digest").alias("root")))
    return (above.join(tops.select(F.col("member").alias("series"), "subroot"), "series").join(whole)
            .select("row", F.col("digest").alias("leaf"), "subroot", "root", "witness"))


def folded(leaf: Column, witness: Column) -> Column:
    """The root that a leaf and its witness lead to."""
    return F.aggregate(witness, leaf, lambda below, step: F.sha2(
        F.concat(step["before"], below, step["after"]).cast("binary"), 256))


def witness_digest(witness: Column) -> Column:
    siblings = F.transform(witness, lambda step: F.concat(step["before"], step["after"]))
    return F.sha2(F.array_join(siblings, "").cast("binary"), 256)


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest entry of every document, and whether its witness tells a changed text from the original.

    For a third of the documents, chosen by their id, the text is lower-cased before the check.
    """
    docs = read_table(spark, data_dir, DOCUMENTS)
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % TAMPERED_ONE_IN == 0
    values = {c: F.col(c) for c in LEAF_COLUMNS}
    found = row_digest(*(values | {"text": F.when(changed, F.translate("text", UPPER, LOWER)).otherwise(F.col("text"))}).values())
    leaves = docs.select("doc_id", F.col(SERIES_COLUMN).alias("series"), row_digest(*values.values()).alias("leaf"),
                         found.alias("found"))
    entries = merkle_manifest(leaves, F.col("series"), F.col("leaf"), ["doc_id"])
    entries = entries.withColumn("folded_root", folded(F.col("row.found"), F.col("witness")))
    return entries.select("row.doc_id", "leaf", "subroot", "root", witness_digest(F.col("witness")).alias("proof_sha256"),
                          "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
