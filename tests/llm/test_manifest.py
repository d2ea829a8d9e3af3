"""The Merkle manifest against plain Python."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from tillscope.llm import manifest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, leaf string, series int"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_hash(row):
    values = (row["doc_id"], row["source"], row["lang"], row["n_chars"], row["text"])
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """Root of the nodes and, for each, the siblings before and after on every level."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        higher, groups = [], []
        for start in range(0, len(nodes), 8):
            run = nodes[start:start + 8]
            for k, below in enumerate(members[start:start + 8]):
                for i in below:
                    paths[i].append(("".join(run[:k]), "".join(run[k + 1:])))
            higher.append(h(*run))
            groups.append([i for below in members[start:start + 8] for i in below])
        nodes, members = higher, groups
    return nodes[0], paths


def expected_manifest(rows):
    """(doc_id, leaf, subroot, root, proof, folded root, verified) of every row, sorted."""
    first = (lambda v: (v is not None, v if v is not None else 0))
    series = {}
    for row in rows:
        series.setdefault(row["lang"], []).append((first(row["doc_id"]), row_hash(row), row))
    order = sorted(series, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for lang in order:
        series[lang].sort(key=lambda leaf: leaf[:2])
        trees[lang] = climb([leaf[1] for leaf in series[lang]])
    root, tops = climb([trees[lang][0] for lang in order])
    result = []
    for lang, top in zip(order, tops):
        for (_, leaf, row), path in zip(series[lang], trees[lang][1]):
            steps, found = path + top, leaf
            if row["doc_id"] is not None and zlib.crc32(str(row["doc_id"]).encode()) % 3 == 0 and row["text"] is not None:
                lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in row["text"])
                found = row_hash({**row, "text": lowered})
            for before, after in steps:
                found = h(before, found, after)
            result.append((str(row["doc_id"]), leaf, trees[lang][0], root, h(*(a + b for a, b in steps)), found, found == root))
    return sorted(result)


@pytest.mark.parametrize("size", [1, 9, 700])
def test_manifest_matches_plain_python(spark, tmp_path, size):
    odd = [None, "", "Größe", "ÀB", "Lower And UPPER", "x" * 5000]
    rows = [{"doc_id": i if i % 50 != 7 else None, "text": odd[i % 6], "lang": None if i % 40 == 3 else "de" if i % 30 == 5 else "en",
             "source": None if i % 4 == 0 else "web", "n_chars": len(odd[i % 6] or ""), "leaf": "x", "series": 1}
            for i in range(size)]
    rows += rows[:2]
    spark.createDataFrame([tuple(r.values()) for r in rows], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    found = manifest.document_manifest(spark, str(tmp_path)).collect()
    assert sorted((str(r[0]), *r[1:]) for r in found) == expected_manifest(rows)


def test_empty_table_has_no_entries(spark):
    nothing = spark.createDataFrame([], COLUMNS)
    assert manifest.merkle_manifest(nothing, F.col("lang"), F.sha2(F.col("text").cast("binary"), 256), ["doc_id"]).count() == 0


def test_numbers_follow_the_order_within_each_series(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 10 == 0, "few").otherwise("many").alias("series"), (-F.col("id")).alias("key"))
    numbered = manifest.in_series(rows, ["key"]).collect()
    for name, size in (("few", 500), ("many", 4500)):
        keys = [r.key for r in sorted((r for r in numbered if r.series == name), key=lambda r: r.place)]
        assert keys == sorted(keys) and len(keys) == size
        assert {r.size for r in numbered if r.series == name} == {size}
