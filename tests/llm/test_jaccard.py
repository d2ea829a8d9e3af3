"""The similarity join against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tillscope.llm import jaccard

COLUMNS = "doc_id long, text string, lang string, node long, key int"


def word_sets(texts):
    for text in texts:
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate({c: " " for c in range(9, 14)}).split(" ")
        words = [w for w in words if w]
        size = min(4, len(words))
        yield {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()


def expected_groups(rows):
    """(doc_id, n_shingles, component_id) of every (doc_id, text), sorted."""
    sets = list(word_sets(text for _, text in rows))
    group = list(range(len(sets)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and group[a] != group[b] and 100 * len(x & y) >= 85 * len(x | y):
                group = [group[b] if g == group[a] else g for g in group]
    smallest = {}
    for (doc_id, _), g in zip(rows, group):
        if doc_id is not None:
            smallest[g] = min(doc_id, smallest.get(g, doc_id))
    return sorted((str(doc_id), len(s), str(smallest.get(g) if s else doc_id)) for (doc_id, _), s, g in zip(rows, sets, group))


def edited(words, edits, draw):
    """Words with some replaced, so that copies lie on both sides of the limit."""
    words = list(words)
    for place in draw.sample(range(len(words)), edits):
        words[place] = f"edit{draw.randrange(10 ** 6)}"
    return " ".join(words)


def odd_and_similar_texts():
    draw = random.Random(11)
    texts = [None, "", " \t ", "one", "ONE", "one two", "a b c d", "a b c d e", "a b c d e f", "same " * 500, "x" * 5000]
    for size in (12, 45, 130, 400):
        words = [f"w{draw.randrange(10 ** 6)}" for _ in range(size)]
        texts += [edited(words, edits, draw) for edits in range(0, size // 10) for _ in range(3)]
        texts.append(" ".join(words[:size * 9 // 10]))
        # These share most of their words, yet each has a part of its own.
        texts += [" ".join(words[:size * 4 // 5] + [f"own{k}x{i}" for i in range(size // 5)]) for k in range(6)]
    return texts


@pytest.mark.parametrize("region", [jaccard.REGION_SHINGLES, 1000, 200])
def test_components_match_all_pairs(spark, tmp_path, monkeypatch, region):
    monkeypatch.setattr(jaccard, "REGION_SHINGLES", region)
    texts = odd_and_similar_texts()
    rows = [(i if i % 37 != 3 else None, text) for i, text in enumerate(texts)] + [(0, None), (20, texts[20])]
    spark.createDataFrame([(i, t, "en", 5, 7) for i, t in rows], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    found = jaccard.document_similarity(spark, str(tmp_path)).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in found) == expected_groups(rows)


def test_shingles_do_not_depend_on_blanks_case_or_place():
    word = "w" * 200_000
    assert np.array_equal(jaccard.shingle_set(f"a B {word} c d e"), jaccard.shingle_set(f"  A\t\nb {word.upper()}\r c\vD\f e "))
    text = " ".join(str(i) for i in range(30_000))
    assert len(jaccard.shingle_set(text)) == 29_997
    assert {*jaccard.shingle_set("29990 29991 29992 29993").tolist()} < {*jaccard.shingle_set(text).tolist()}
    assert not {*jaccard.shingle_set("a b").tolist()} & {*jaccard.shingle_set("a b", 1).tolist()}


def test_empty_table_has_no_groups(spark):
    assert jaccard.similar_documents(spark.createDataFrame([], COLUMNS)).count() == 0
