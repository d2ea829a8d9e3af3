"""Approximate nearest neighbours with a forest of random-projection trees.

The trees are grown on a bounded sample, then every vector of the table is put
into its leaf of every tree.  A query walks all trees through one shared
priority queue, the nearest split first, until the leaves it has reached hold
enough candidates; these are ranked by their exact distance.  Index rows and
queries meet by leaf in a shuffle, so no task sees the whole table.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillscope.llm.texts import stored
from tillscope.sources.tables import read_table

EMBEDDINGS = "embeddings"
QUERY_EVERY = 100
NEIGHBOURS = 10

TREES = 8
LEAF_ROWS = 256
# Vectors that the trees are grown on, at most.
SAMPLE_ROWS = 50_000
# The search goes as far as finds this share of the true neighbours of trial queries on the sample.
RECALL = 0.97
TRIALS = 100
# Vectors of one leaf that are compared with its queries at a time.
ROWS_AT_ONCE = 2048
SEED = 7


@dataclass(frozen=True)
class Tree:
    """Splits by number: direction, threshold, and both children (negative: leaf ~number)."""

    directions: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    leaf_rows: np.ndarray

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector."""
        at = np.full(len(vectors), 0 if len(self.thresholds) else -1)
        while len(inner := np.flatnonzero(at >= 0)):
            node = at[inner]
            side = np.einsum("ij,ij->i", vectors[inner], self.directions[node]) > self.thresholds[node]
            at[inner] = self.children[node, side.astype(int)]
        return ~at


def grow_tree(vectors: np.ndarray, random: np.random.Generator) -> Tree:
    """Split by the difference of two random members at the median until leaves are small.

    Vectors that no direction tells apart share a leaf.
    """
    directions, thresholds, children, leaf_rows = [], [], [], []
    waiting: list[tuple[np.ndarray, int, int]] = [(np.arange(len(vectors)), -1, 0)]
    while waiting:
        members, parent, side = waiting.pop()
        above = None
        for _ in range(5 if len(members) > LEAF_ROWS else 0):
            a, b = vectors[random.choice(members, 2, replace=False)]
            direction = (a - b) / max(np.linalg.norm(a - b), 1e-300)
            places = vectors[members] @ direction
            threshold = float(np.median(places))
            if (above := places > threshold).any():
                break
            above = None
        if above is None:
            number = ~len(leaf_rows)
            leaf_rows.append(len(members))
        else:
            number = len(thresholds)
            directions.append(direction)
            thresholds.append(threshold)
            children.append([0, 0])
            waiting += [(members[~above], number, 0), (members[above], number, 1)]
        if parent >= 0:
            children[parent][side] = number
    width = vectors.shape[1]
    return Tree(np.array(directions).reshape(-1, width), np.array(thresholds),
                np.array(children, dtype=int).reshape(-1, 2), np.array(leaf_rows))


def reached_leaves(forest: list[Tree], query: np.ndarray, candidates: float) -> list[tuple[int, int]]:
    """(tree, leaf) pairs in the order of a search through one queue for all trees.

    A branch's urgency is the sum of the squared distances to the splits that the
    query is on the wrong side of to get there.
    """
    sides = [tree.directions @ query - tree.thresholds for tree in forest]
    queue = [(0.0, number, 0 if len(tree.thresholds) else -1) for number, tree in enumerate(forest)]
    heapq.heapify(queue)
    found, rows = [], 0
    while queue and rows < candidates:
        detour, number, node = heapq.heappop(queue)
        tree = forest[number]
        while node >= 0:
            margin = sides[number][node]
            near, far = tree.children[node, int(margin > 0)], tree.children[node, int(margin <= 0)]
            heapq.heappush(queue, (detour + margin * margin, number, int(far)))
            node = int(near)
        found.append((number, ~node))
        rows += int(tree.leaf_rows[~node])
    return found


def enough_candidates(forest: list[Tree], sample: np.ndarray, k: int, random: np.random.Generator) -> float:
    """Candidates after which trial queries have met ``RECALL`` of their true ``k`` nearest vectors."""
    leaves = [tree.leaves(sample) for tree in forest]
    needed: list[int] = []
    for trial in random.choice(len(sample), min(TRIALS, len(sample)), replace=False):
        order = reached_leaves(forest, sample[trial], math.inf)
        sizes = [forest[tree].leaf_rows[leaf] for tree, leaf in order]
        reached = dict(zip(order, np.cumsum(sizes).tolist()))
        distance = ((sample - sample[trial]) ** 2).sum(axis=1)
        for near in np.argsort(distance, kind="stable")[:k]:
            needed.append(min(reached[tree, int(leaves[tree][near])] for tree in range(len(forest))))
    return float(np.quantile(needed, RECALL)) if needed else math.inf


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(vec_id, vector) of the rows that can be compared: an id, and a vector of finite numbers that aren't all zero."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return (vectors.select(F.col(id_col).alias("vec_id"), vector.alias("vector"))
            .where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & finite
                   & F.exists("vector", lambda x: x != 0)))


def nearest_in_leaves(entries: DataFrame, k: int) -> DataFrame:
    """(query_id, vec_ids, score): the nearest distinct vectors that each query meets in each of its leaves.

    ``entries`` (leaf, is_row, query_number, limit, vec_ids, vector) come grouped by leaf,
    queries first.  Vectors beyond a query's limit can't be among its nearest.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaf, queries, block = None, [], None
        for batch in batches:
            leaves = batch.column(0).to_numpy()
            rows = batch.column(1).to_numpy(zero_copy_only=False)
            values = batch.column(5)
            width = len(values[0]) if len(values) else 0
            flat = values.flatten().to_numpy().reshape(-1, width)
            edges = np.flatnonzero(np.diff(leaves) | (rows[1:] != rows[:-1])) + 1 if len(leaves) else []
            for start, end in zip([0, *edges], [*edges, len(leaves)]):
                if start == end:
                    continue
                if leaves[start] != leaf:
                    leaf, queries, block = leaves[start], [], None
                if not rows[start]:
                    queries.append((flat[start:end], *(batch.column(i).to_numpy()[start:end] for i in (2, 3))))
                    continue
                if not queries:
                    continue
                if block is None:
                    block = tuple(map(np.concatenate, zip(*queries)))
                for first in range(start, end, ROWS_AT_ONCE):
                    last = min(end, first + ROWS_AT_ONCE)
                    picked, scores, owners = [], [], []
                    for query, number, limit in zip(*block):
                        distance = np.sqrt(((flat[first:last] - query) ** 2).sum(axis=1))
                        # The furthest of the nearest k may be tied: all that are as near go on.
                        if len(distance) > k:
                            limit = min(limit, np.partition(distance, k - 1)[k - 1])
                        near = np.flatnonzero(distance <= limit)
                        picked.append(near + first)
                        scores.append(distance[near])
                        owners.append(np.full(len(near), number))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(owners)), batch.column(4).take(pa.array(np.concatenate(picked))),
                         pa.array(np.concatenate(scores))], names=["query_number", "vec_ids", "score"])

    return entries.mapInArrow(search, "query_number long, vec_ids array<long>, score double")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS,
                       candidates: float | None = None, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``, the Euclidean distance, of each query's nearest vectors.

    A query's own id is no candidate; equal distances rank by id.  Vectors that
    are null, zero or hold null or non-finite numbers take no part, nor do those
    of another length than the most common.  Equal vectors are indexed once with their smallest ``k + 1`` ids, all that can be among the
    nearest ``k``.  ``candidates`` is how many sampled vectors the reached leaves
    hold together; by default it is measured on the sample.  An id that occurs in
    several rows keeps its nearest one; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    usable = usable_vectors(vectors, id_col, vector_col)
    asked = usable_vectors(queries, id_col, vector_col)
    widths = usable.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").limit(1).collect()
    width = widths[0].width if widths else 0
    usable, asked = (side.where(F.size("vector") == width).distinct() for side in (usable, asked))

    copy = Window.partitionBy("vector").orderBy("vec_id")
    points = stored(usable.withColumn("copy", F.row_number().over(copy)).where(F.col("copy") <= k + 1)
                    .groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("vec_ids")), "index-vectors")
    sampled = points.orderBy(F.xxhash64("vector")).limit(SAMPLE_ROWS).select("vector").collect()
    sample = np.array([row.vector for row in sampled], dtype=float).reshape(len(sampled), width)
    random = np.random.default_rng(SEED)
    forest = [grow_tree(sample, random) for _ in range(TREES)] if len(sample) else []
    if candidates is None:
        candidates = enough_candidates(forest, sample, k + 1, random)
    first_leaf = np.cumsum([0, *(len(tree.leaf_rows) for tree in forest)])
    shipped = spark.sparkContext.broadcast((forest, sample, [tree.leaves(sample) for tree in forest]))

    def in_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                flat = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)
                for number, tree in enumerate(shipped.value[0]):
                    leaf = pa.array(tree.leaves(flat) + first_leaf[number])
                    yield pa.RecordBatch.from_arrays([leaf, *batch.columns], names=["leaf", *batch.schema.names])

    def in_reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest, sample, sample_leaves = shipped.value
        for batch in batches:
            if batch.num_rows:
                flat = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)
                for row, query in enumerate(flat):
                    reached = reached_leaves(forest, query, candidates)
                    # The search over the sampled vectors alone bounds the distance of the nearest.
                    met = np.zeros(len(sample), dtype=bool)
                    for tree in range(len(forest)):
                        met |= np.isin(sample_leaves[tree], [leaf for number, leaf in reached if number == tree])
                    distance = np.sqrt(((sample[met] - query) ** 2).sum(axis=1))
                    limit = np.partition(distance, k)[k] if len(distance) > k else math.inf
                    same = batch.take(pa.array(np.full(len(reached), row)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(first_leaf[tree] + leaf) for tree, leaf in reached], pa.int64()),
                         pa.array(np.full(len(reached), limit)), *same.columns],
                        names=["leaf", "limit", *batch.schema.names])

    # Equal query vectors search once.
    asked = stored(asked.withColumn("query_number", F.xxhash64("vector")), "queries")
    searched = asked.select("query_number", "vector").dropDuplicates(["query_number"])
    columns = ["leaf", "is_row", "query_number", "limit", "vec_ids", "vector"]
    index = points.select("vec_ids", "vector").mapInArrow(
        in_leaves, "leaf long, vec_ids array<long>, vector array<double>").select(
        "leaf", F.lit(True).alias("is_row"), F.lit(0).cast("long").alias("query_number"),
        F.lit(0.0).alias("limit"), "vec_ids", "vector")
    visits = searched.mapInArrow(in_reach, "leaf long, limit double, query_number long, vector array<double>").select(
        "leaf", F.lit(False).alias("is_row"), "query_number", "limit", F.array().cast("array<long>").alias("vec_ids"), "vector")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    entries = index.select(columns).unionByName(visits.select(columns)).repartition(
        partitions, "leaf").sortWithinPartitions("leaf", "is_row")

    # The nearest k + 1 ids of each searched vector, its own among them.
    found = nearest_in_leaves(entries, k + 1).select("query_number", "score", F.explode("vec_ids").alias("vec_id"))
    near = found.groupBy("query_number", "vec_id").agg(F.min("score").alias("score"))
    by_distance = Window.partitionBy("query_number").orderBy("score", "vec_id")
    near = near.withColumn("place", F.row_number().over(by_distance)).where(F.col("place") <= k + 1)
    lists = near.groupBy("query_number").agg(F.array_sort(F.collect_list(F.struct("score", "vec_id"))).alias("near"))
    others = F.slice(F.filter("near", lambda n: n["vec_id"] != F.col("query_id")), 1, k)
    return (asked.select(F.col("vec_id").alias("query_id"), "query_number").join(lists, "query_number")
            .select("query_id", F.posexplode(others).alias("place", "at"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "at.vec_id", "at.score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = read_table(spark, data_dir, EMBEDDINGS)
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
