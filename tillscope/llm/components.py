"""Connected components of a link table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.llm.texts import stored


def spanning_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Star edges (node, smallest node of its component) that connect what the edges a-b connect."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        # Hang both ends' roots below the smaller one, then flatten.
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        while not np.array_equal(flat := new[new], new):
            new = flat
        if np.array_equal(new, label):
            break
        label = new
    inner = label != np.arange(len(nodes))
    return nodes[inner], nodes[label[inner]]


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b); nodes of one component share a root.

    Each round joins every node to its smallest neighbour in an order drawn anew
    and contracts the edges, so long chains shrink by a constant factor a round.
    """
    edges = stored(edges.where("a <> b"), "links")
    roots = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    turn = 0
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order, own = (F.struct(F.xxhash64(F.lit(turn), F.col(c)).alias("place"), F.col(c).alias("node")) for c in "ba")
        chosen = stored(both.groupBy("a").agg(F.min(order).alias("near")).select(
            "a", F.least(F.col("near"), own)["node"].alias("to")), "contraction")
        left, right = chosen.toDF("a", "new_a"), chosen.toDF("b", "new_b")
        roots = stored(roots.join(chosen.toDF("root", "to"), "root", "left").select(
            "node", F.coalesce("to", "root").alias("root")), "roots")
        edges = stored(edges.join(left, "a").join(right, "b").where("new_a <> new_b").select(
            F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct(), "links")
        turn += 1
    return roots
