"""Exact similarity join of documents by the Jaccard distance of their word n-grams.

Regions are joined around pivots.  A pivot is compared with every member of its
region: those within the largest distance are linked to it, and by the triangle
inequality only the members near that boundary can still be linked to the
members outside.  Both make up the region that the next pivot joins, until one
component is left.

Unrelated documents are all at distance 1, so pivots drawn from the corpus could
not divide it.  The first regions therefore come from what two linked sets must
share: one of their rarest n-grams.  N-grams are dealt to buckets by their hash,
where their holders are counted; sets whose rarest n-grams meet, directly or
through others, form a family.  A set with enough text of its own meets nobody.

Groups of copies that are too large for one task are joined block by block
around common pivots, so no task depends on the size of a family.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillscope.llm.components import components
from tillscope.llm.texts import DOCUMENTS, scan_texts, stored
from tillscope.sources.tables import read_table

SHINGLE_WORDS = 4
# Sets are linked when they share at least this percentage of their union.
LEAST_PERCENT = 85
SEED = 42
# N-grams that a task joins at a time, about.
REGION_SHINGLES = 500_000
# Sets of a large family that every block of it is compared with first.
PIVOTS = 8

# N-grams whose holders a task counts at a time, in regions.
BUCKET_REGIONS = 8

_BLANKS = b" \t\n\v\f\r"
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)
# Bytes that are hashed at a time.
_CHUNK = 1 << 16


def _symbols() -> np.ndarray:
    """A random number for every byte: zero for blanks, the same for both cases of A-Z."""
    symbols = np.random.default_rng(SEED).integers(1, 1 << 63, 256).astype(np.uint64)
    symbols[list(_BLANKS)] = 0
    symbols[65:91] = symbols[97:123]
    return symbols


_SYMBOLS = _symbols()


@lru_cache(maxsize=2)
def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, dtype=np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> _HALF)) * _MIX
    return values ^ (values >> _HALF)


def word_hashes(text: bytes) -> np.ndarray:
    """A hash of every word in order: a polynomial over its bytes, whatever its place in the text."""
    data, found, start, size = np.frombuffer(text, np.uint8), [np.zeros(0, np.uint64)], 0, _CHUNK
    while start < len(data):
        terms = _SYMBOLS[data[start:start + size]]
        if start + size < len(data):
            blanks = np.flatnonzero(terms == 0)
            if not len(blanks):
                size *= 2
                continue
            terms = terms[:blanks[-1] + 1]
        inside = terms != 0
        begins = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
        if len(begins):
            sums = np.add.reduceat(terms * _powers(_BASE, size)[:len(terms)], begins)
            found.append(_mixed(sums * _powers(pow(_BASE, -1, 1 << 64), size)[begins]))
        start, size = start + len(terms), _CHUNK
    return np.concatenate(found)


def shingle_set(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """The hashes of a text's distinct word n-grams in ascending order.

    A-Z are lower-cased and words separated by ASCII blanks.  Fewer words are
    one n-gram; no words give an empty set.
    """
    found = word_hashes((text or "").encode("utf-8", "surrogatepass"))
    if not len(found):
        return found
    size = min(words, len(found))
    grams = np.full(len(found) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        grams = _mixed(grams * np.uint64(_BASE) + found[i:i + len(grams)])
    return np.unique(grams)


def _set_key(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def neighbours_by_key(keys: DataFrame) -> DataFrame:
    """(a, b): chains through all nodes of (key, node) that have a key in common."""
    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = [np.zeros(0, np.int64)] * 2
        for batch in batches:
            key, node = (np.concatenate([last, column.to_numpy()]) for last, column in zip(before, batch.columns))
            linked = np.flatnonzero((key[1:] == key[:-1]) & (node[1:] != node[:-1]))
            before = [key[-1:], node[-1:]]
            yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[linked + 1])], names=["a", "b"])

    partitions = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = keys.repartition(partitions, "key").sortWithinPartitions("key", "node")
    return ordered.mapInArrow(chain, "a long, b long").distinct()


class Region:
    """Sets that are joined in one task, with the component that each belongs to so far."""

    def __init__(self, sizes: np.ndarray, shingles: np.ndarray, percent: int) -> None:
        self.percent, self.sizes = percent, sizes
        self.begins = np.cumsum(sizes) - sizes
        _, self.codes, self.holders = np.unique(shingles, return_inverse=True, return_counts=True)
        self.marked = np.zeros(len(self.holders), dtype=bool)
        self.component = np.arange(len(sizes))

    def join(self) -> None:
        for members, leads in self.rarest_shared():
            self.join_around_pivots(members, leads)

    def rarest_shared(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Groups of sets that share one of their rarest n-grams; a linked pair meets where the smaller set leads."""
        owner = np.repeat(np.arange(len(self.sizes)), self.sizes)
        order = np.lexsort((self.codes, self.holders[self.codes], owner))
        place = np.arange(len(order)) - self.begins[owner]
        needed = -(-self.percent * self.sizes // 100)
        needed_if_smaller = -(-2 * self.percent * self.sizes // (100 + self.percent))
        code = self.codes[order]
        rare = (place <= (self.sizes - needed)[owner]) & (self.holders[code] > 1)
        code, leads, owner = code[rare], (place <= (self.sizes - needed_if_smaller)[owner])[rare], owner[rare]
        order = np.argsort(code, kind="stable")
        code, leads, owner = code[order], leads[order], owner[order]
        begins = np.flatnonzero(np.diff(code, prepend=-1))
        if not len(begins):
            return
        # Many n-grams are shared by the same sets: one group is enough.
        mark = np.random.default_rng(SEED).integers(0, 1 << 62, size=(2, len(self.sizes)))
        _, first = np.unique(np.add.reduceat(mark[leads.astype(int), owner], begins), return_index=True)
        ends = np.append(begins[1:], len(code))
        for begin, end in zip(begins[first].tolist(), ends[first].tolist()):
            if end - begin > 1 and leads[begin:end].any():
                yield owner[begin:end], leads[begin:end]

    def join_around_pivots(self, members: np.ndarray, leads: np.ndarray) -> None:
        most = 1 - self.percent / 100
        while leads.any() and (self.component[members] != self.component[members[0]]).any():
            pivot = members[np.argmax(leads)]
            shared = self.shared_with(pivot, members)
            union = self.sizes[pivot] + self.sizes[members] - shared
            near = 100 * shared >= self.percent * union
            joined = np.unique(self.component[members[near]])
            if len(joined) > 1:
                self.component[np.isin(self.component, joined)] = joined[0]
            distance = 1 - shared / union
            closest = distance[~near].min(initial=np.inf)
            left = (~near | (distance >= closest - most - 1e-9)) & (members != pivot)
            members, leads = members[left], leads[left]
            if not len(members):
                return

    def shared_with(self, pivot: int, members: np.ndarray) -> np.ndarray:
        """How many n-grams each member shares with the pivot."""
        own = self.codes[self.begins[pivot]:self.begins[pivot] + self.sizes[pivot]]
        self.marked[own] = True
        sizes = self.sizes[members]
        starts = np.cumsum(sizes) - sizes
        at = np.arange(int(sizes.sum())) + np.repeat(self.begins[members] - starts, sizes)
        shared = np.add.reduceat(self.marked[self.codes[at]], starts, dtype=np.int64)
        self.marked[own] = False
        return shared


def links_in_regions(sets: DataFrame, percent: int) -> DataFrame:
    """Edges (a, b) that connect what the links inside each region of (region, node, shingles) connect."""
    def join(region: pa.Table) -> pa.Table:
        region = region.combine_chunks()
        nodes, first = np.unique(region["node"].to_numpy(), return_index=True)
        lists = region["shingles"].combine_chunks().take(pa.array(first))
        joined = Region(lists.value_lengths().to_numpy().astype(np.int64), lists.flatten().to_numpy(), percent)
        joined.join()
        linked = joined.component != np.arange(len(nodes))
        return pa.table({"a": nodes[linked], "b": nodes[joined.component[linked]]})

    return sets.groupBy("region").applyInArrow(join, "a long, b long")


def together(families: DataFrame) -> DataFrame:
    """(region, node) for (root, node, size): several small families to a region."""
    total = families.agg(F.sum("size")).first()[0] or 0
    bins = F.lit(max(1, -(-total // REGION_SHINGLES)))
    return families.select(F.pmod(F.xxhash64("root"), bins).alias("region"), "node")


def with_weight(families: DataFrame) -> DataFrame:
    """(root, node, size) with the n-grams of each whole family."""
    weights = families.groupBy("root").agg(F.sum("size").alias("weight"))
    return families.select("root", "node", "size").join(weights, "root")


BLOCKS = "bucket long, origin long, nodes binary, sizes binary, counts binary, codes binary, holders binary"


def packed(bucket: np.ndarray, origin: int, node: np.ndarray, size: np.ndarray, code: np.ndarray,
           holders: np.ndarray) -> list[tuple]:
    """Rows of ``BLOCKS``, one a bucket, for n-grams that lie together by node."""
    order = np.argsort(bucket, kind="stable")
    bucket, node, size, code, holders = (values[order] for values in (bucket, node, size, code, holders))
    ends = np.append(np.flatnonzero(np.diff(bucket)) + 1, len(bucket)) if len(bucket) else []
    rows, begin = [], 0
    for end in ends:
        own = node[begin:end]
        first = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        rows.append((int(bucket[begin]), origin, own[first].tobytes(), size[begin:end][first].astype("<u4").tobytes(),
                     np.diff(np.append(first, end - begin)).astype("<u4").tobytes(), code[begin:end].astype("<u4").tobytes(),
                     holders[begin:end].astype("u1").tobytes()))
        begin = end
    return rows


def unpacked(blocks: pa.Table, column: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(blocks[column].to_pylist()), kind)


def dealt_shingles(docs: DataFrame, words: int, buckets: int, id_col: str, text_col: str) -> DataFrame:
    """``BLOCKS`` of all n-grams, dealt to buckets by their hash; a task deals repeated sets once."""
    def deal(batches: Iterator[tuple[list, list]]) -> Iterator[list[tuple]]:
        seen: set[int] = set()
        for _, texts in batches:
            fresh = {}
            for text in texts:
                shingles = shingle_set(text, words)
                if len(shingles) and (key := _set_key(shingles)) not in seen:
                    seen.add(key)
                    fresh[key] = shingles
            if fresh:
                sizes = np.array([len(s) for s in fresh.values()])
                code = np.concatenate(list(fresh.values()))
                bucket = ((code >> _HALF) * np.uint64(buckets) >> _HALF).astype(np.int32)
                rows = packed(bucket, 0, np.repeat(np.array(list(fresh), np.int64), sizes), np.repeat(sizes, sizes),
                              code & np.uint64(0xFFFFFFFF), np.zeros(len(code)))
                yield [(None, *row) for row in rows]

    return scan_texts(docs, deal, BLOCKS, id_col, text_col).drop("doc_id")


def held_by_others(blocks: DataFrame, buckets: int) -> DataFrame:
    """``BLOCKS`` of the n-grams that several sets hold, with the number of holders in steps, dealt anew by node."""
    def count(group: pa.Table) -> pa.Table:
        nodes, counts = unpacked(group, "nodes", "<i8"), unpacked(group, "counts", "<u4")
        # Several tasks may have met the same set.
        first = np.zeros(len(nodes), dtype=bool)
        first[np.unique(nodes, return_index=True)[1]] = True
        kept = np.repeat(first, counts)
        code, node = unpacked(group, "codes", "<u4")[kept], np.repeat(nodes[first], counts[first])
        size = np.repeat(unpacked(group, "sizes", "<u4")[first], counts[first])
        _, own, holders = np.unique(code, return_inverse=True, return_counts=True)
        steps = np.minimum(np.ceil(8 * np.log2(holders)), 255).astype(np.uint8)[own]
        shared = steps > 0
        code, node, size, steps = code[shared], node[shared], size[shared], steps[shared]
        bucket = (_mixed(node.view(np.uint64)) >> _HALF) * np.uint64(buckets) >> _HALF
        rows = packed(bucket.astype(np.int32), group["bucket"][0].as_py(), node, size, code, steps)
        return pa.Table.from_pylist([dict(zip(group.column_names, row)) for row in rows], group.schema)

    return blocks.groupBy("bucket").applyInArrow(count, BLOCKS)


def rarest_shared_shingles(shared: DataFrame, percent: int) -> DataFrame:
    """(key, node): the n-grams among each set's rarest that other sets hold too.

    Linked sets have one of them in common, in whatever order all sets rank their n-grams.
    """
    def choose(group: pa.Table) -> pa.Table:
        counts = unpacked(group, "counts", "<u4")
        node, size = np.repeat(unpacked(group, "nodes", "<i8"), counts), np.repeat(unpacked(group, "sizes", "<u4"), counts).astype(np.int64)
        origin = np.repeat(group["origin"].to_numpy(), [len(codes) // 4 for codes in group["codes"].to_pylist()])
        key, holders = (origin << 32) | unpacked(group, "codes", "<u4"), unpacked(group, "holders", "u1")
        _, own, held = np.unique(node, return_inverse=True, return_counts=True)
        rare = size - -(-percent * size // 100) + 1
        alone = size - held[own]
        left = np.flatnonzero(alone < rare)
        left = left[np.lexsort((key[left], holders[left], own[left]))]
        own = own[left]
        begins = np.flatnonzero(np.diff(own, prepend=-1))
        place = np.arange(len(own)) - np.repeat(begins, np.diff(np.append(begins, len(own))))
        left = left[place < (rare - alone)[left]]
        return pa.table({"key": key[left], "node": node[left]})

    return shared.groupBy("bucket").applyInArrow(choose, "key long, node long")


def links_in_large(families: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links inside families that are too large for one region.

    Every block of a family is joined around the same few pivots, which leaves most
    copies in one component.  Only the sets outside of it meet the other blocks.
    """
    blocks = F.ceil(F.col("weight") / REGION_SHINGLES)
    placed = stored(families.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("node"), "blocks")),
                    "large-families")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))

    def joined(members: DataFrame) -> DataFrame:
        return stored(links_in_regions(members.distinct().join(sets, "node"), percent), "large-links")

    place = F.row_number().over(Window.partitionBy("root").orderBy(F.xxhash64("node"), "node"))
    pivots = placed.withColumn("place", place).where(F.col("place") <= PIVOTS).select("root", every.alias("block"), "node")
    links = joined(placed.select("root", "block", "node").unionByName(pivots).select(
        F.xxhash64("root", "block").alias("region"), "node"))
    part = components(links).withColumnRenamed("root", "part")
    placed = placed.join(part, "node", "left").withColumn("part", F.coalesce("part", "node"))
    main = placed.groupBy("root", "part").count().groupBy("root").agg(F.max_by("part", F.struct("count", "part")).alias("main"))
    rest = stored(placed.join(main, "root").where("part <> main").select("root", "blocks", "block", "node"), "outside-main")
    if rest.isEmpty():
        return links
    met = rest.select("root", "blocks", F.col("block").alias("rest_block")).distinct()
    outside = rest.select("root", F.col("block").alias("rest_block"), every.alias("block"), "node")
    inside = placed.select("root", "block", "node").join(met.drop("blocks"), "root").select("root", "rest_block", "block", "node")
    return links.unionByName(joined(outside.unionByName(inside).select(
        F.xxhash64("root", "rest_block", "block").alias("region"), "node")))


def similar_documents(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = LEAST_PERCENT,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable over links, of every row.

    Texts without words link with nothing and keep their own id.  Null ids take
    part but never name a component that has another id.  Repeated rows stay; an
    empty table gives an empty result.
    """
    def scan(batches: Iterator[tuple[list, list]]) -> Iterator[list[tuple]]:
        for ids, texts in batches:
            sets = [shingle_set(text, words) for text in texts]
            yield [(i, len(s), _set_key(s) if len(s) else None) for i, s in zip(ids, sets)]

    def list_shingles(batches: Iterator[tuple[list, list]]) -> Iterator[list[tuple]]:
        for ids, texts in batches:
            sets = [shingle_set(text, words) for text in texts]
            yield [(i, _set_key(s), s.view(np.int64)) for i, s in zip(ids, sets)]

    rows = stored(scan_texts(docs, scan, "n_shingles long, node long", id_col, text_col), "shingle-sets")
    sets = rows.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.max("n_shingles").alias("size"))
    total = sets.agg(F.sum("size")).first()[0] or 0
    buckets = -(-total // (BUCKET_REGIONS * REGION_SHINGLES)) or 1
    shared = held_by_others(dealt_shingles(docs, words, buckets, id_col, text_col), buckets)
    related = components(neighbours_by_key(rarest_shared_shingles(shared, percent)))
    families = stored(with_weight(related.join(sets, "node")).join(sets.select("node", "first_id"), "node"), "related-sets")
    wanted = families.select("first_id").distinct()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    texts = texts.join(wanted, texts["doc_id"].eqNullSafe(wanted["first_id"]), "left_semi")
    shingles = stored(scan_texts(texts, list_shingles, "node long, shingles array<long>").drop("doc_id"), "related-shingles")

    small = F.col("weight") <= REGION_SHINGLES
    links = links_in_regions(shingles.join(together(families.where(small)), "node"), percent)
    large = families.where(~small).drop("first_id")
    if not large.isEmpty():
        links = links.unionByName(links_in_large(large, shingles, percent))
    linked = components(links)

    named = linked.join(sets, "node")
    smallest = named.groupBy("root").agg(F.min("first_id").alias("smallest"))
    groups = sets.join(linked, "node", "left").join(smallest, "root", "left").select(
        "node", F.coalesce("smallest", "first_id").alias("component_id"))
    return rows.join(groups, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def document_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by at least 85 percent of common 4-word n-grams."""
    return similar_documents(read_table(spark, data_dir, DOCUMENTS))
