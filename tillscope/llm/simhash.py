"""Near-duplicate documents by SimHash and a positional byte index.

A text's fingerprint has 64 bits.  Two fingerprints that differ in at most four
bits share at least four of their eight bytes in place.  The index therefore
posts every distinct fingerprint under each choice of four positional bytes:
exactly the pairs whose tally of shared bytes reaches four meet there, and
their bits are then compared.  Only confirmed links leave a task, reduced to a
spanning forest, so a large group of copies costs links in proportion to its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm.components import components, spanning_forest
from tillscope.llm.texts import DOCUMENTS, scan_texts, stored
from tillscope.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
BYTES = 8

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
# Links gathered in a task before they are reduced to a forest.
LINKS_AT_ONCE = 1_000_000


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a whole text as a signed 64-bit number; zero when it has no words.

    A-Z are lower-cased, words are separated by ASCII blanks, and a bit is set
    when it is set in over half of the shingles' hashes, repeats included.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(shingle_words, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:len(words) - size] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[size - 1:].tolist())], dtype=">u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, BYTES), axis=1)
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id``, ``fp`` and ``text_hash`` of every row; null texts count as empty."""
    def scan(batches: Iterator[tuple[list, list]]) -> Iterator[list[tuple]]:
        for ids, texts in batches:
            yield [(i, text_fingerprint(t, shingle_words), _text_hash(t)) for i, t in zip(ids, texts)]

    return scan_texts(docs, scan, "fp long, text_hash long", id_col, text_col)


def _text_hash(text: str | None) -> int:
    """What ``F.xxhash64`` gives for ``coalesce(text, '')``."""
    value = xxhash.xxh64_intdigest((text or "").encode("utf-8", "surrogatepass"), SEED)
    return value - (1 << 64) if value >> 63 else value


def postings(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(key, fp): each fingerprint under every choice of the bytes that a linked pair must share."""
    def key(number: int, positions: tuple[int, ...]) -> Column:
        mask = sum(0xFF << 8 * p for p in positions)
        return F.xxhash64(F.lit(number), F.col("fp").bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask)))

    choices = combinations(range(BYTES), BYTES - max_bits)
    return distinct.select(F.explode(F.array(*[key(*c) for c in enumerate(choices)])).alias("key"), "fp")


def close_pairs(keys: np.ndarray, fps: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of fingerprints with one key at most ``max_bits`` apart; ``keys`` come sorted.

    Compares each entry with the next one, then the one after, and so on, for
    all keys at once, until no two entries that far apart have the same key.
    """
    left, lag = np.arange(len(keys)), 1
    while len(left := left[left + lag < len(keys)]):
        left = left[keys[left] == keys[left + lag]]
        a, b = fps[left], fps[left + lag]
        near = np.bitwise_count((a ^ b).view(np.uint64)) <= max_bits
        if near.any():
            yield a[near], b[near]
        lag += 1


def links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges (a, b) that join all fingerprints within ``max_bits`` of each other into the same components."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, np.ndarray]] = []
        found: list[tuple[np.ndarray, np.ndarray]] = []
        count = 0
        for batch in batches:
            keys, fps = (batch.column(i).to_numpy() for i in range(2))
            if not len(keys):
                continue
            # The last key may go on in the next batch.
            cut = np.searchsorted(keys, keys[-1])
            waiting.append((keys[:cut], fps[:cut]))
            if cut:
                for pair in close_pairs(*map(np.concatenate, zip(*waiting)), max_bits):
                    found.append(pair)
                    count += len(pair[0])
                    if count > LINKS_AT_ONCE:
                        found = [spanning_forest(*map(np.concatenate, zip(*found)))]
                        count = 0
                waiting = []
            waiting.append((keys[cut:], fps[cut:]))
        if waiting:
            found.extend(close_pairs(*map(np.concatenate, zip(*waiting)), max_bits))
        if found:
            a, b = spanning_forest(*map(np.concatenate, zip(*found)))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    partitions = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    indexed = postings(distinct, max_bits).repartition(partitions, "key").sortWithinPartitions("key")
    return indexed.mapInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``fp``, ``text_hash`` and ``component_id``, the smallest id reachable over links.

    Texts without words share fingerprint zero and link like any other.  Null
    ids take part but never name a group that has another id.  Repeated rows
    stay; an empty table gives an empty result.
    """
    rows = stored(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = rows.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = components(links(distinct.select("fp"), max_bits))
    named = distinct.join(roots, distinct["fp"] == roots["node"], "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root"))
    # Most fingerprints stand alone: only the linked ones need their group's smallest id.
    groups = roots.select("root").distinct().join(named, "root").groupBy("root").agg(
        F.min("first_id").alias("smallest"))
    component = named.join(groups, "root", "left").select(
        F.col("fp").alias("group_fp"), F.coalesce("smallest", "first_id").alias("component_id"),
        F.col("root").alias("group_root"))
    return rows.join(component, rows["fp"] == component["group_fp"]).drop("group_fp")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group: that of its smallest id (null ids last)."""
    groups = near_duplicate_groups(docs, shingle_words, max_bits, id_col, text_col)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    keys = stored(groups.groupBy("group_root").agg(F.min(order).alias("first"))
                  .select(F.col("first.doc_id").alias("kept_id"), F.col("first.text_hash").alias("kept_hash")), "kept")
    copies = groups.groupBy("doc_id", "text_hash").count().where("count > 1")
    repeated = stored(copies.join(keys, F.col("doc_id").eqNullSafe(F.col("kept_id"))
                                  & (F.col("text_hash") == F.col("kept_hash")), "left_semi")
                      .select(F.col("doc_id").alias("kept_id"), F.col("text_hash").alias("kept_hash")), "kept-repeated")

    def same(keys: DataFrame) -> Column:
        return F.col("row")[id_col].eqNullSafe(keys["kept_id"]) & (
            F.xxhash64(F.coalesce(F.col("row")[text_col], F.lit(""))) == keys["kept_hash"])

    rows = docs.select(F.struct("*").alias("row"))
    kept = rows.join(keys, same(keys), "left_semi")
    if not repeated.isEmpty():
        # The same id and text in several rows: any one of them stays.
        once = (rows.join(repeated, same(repeated)).groupBy("kept_id", "kept_hash")
                .agg(F.first("row").alias("row")).select("row"))
        kept = kept.join(repeated, same(repeated), "left_anti").unionByName(once)
    return kept.select("row.*")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, data_dir, DOCUMENTS))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
