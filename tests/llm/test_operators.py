"""Corpus operators on small made-up rows, against brute force or exact round trips."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillscope.llm import (
    language, licences, mixing, neighbours, packing, quality, repeats, sharding, simhash, toxicity,
)
from tillscope.llm.vocabularies import BYTE_VOCABULARY

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row string, key long"
SYLLABLES = {"en": "the th ing er on an wh sh ly", "de": "der sch ung keit ein ver pf tz ä"}


def prose(seed: int, words: int, lang: str = "en") -> str:
    """Invented words made of syllables."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES[lang].split(), k=3)) for _ in range(words))


def table(spark, texts):
    """Documents with null ids and sources, and columns whose names the operators use themselves."""
    rows = [(i if i != 3 else None, t, "en" if i % 2 else "de", None if i % 5 == 0 else "web", len(t or ""), "x", 7)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def odd_texts():
    shared = prose(99, 120)
    return [None, "", " \n\t ", "one", "12 34", prose(1, 400), prose(1, 400), prose(2, 300, "de"),
            prose(3, 50) + shared + prose(4, 60), prose(5, 30) + shared, "aaaa " * 900, "é" * 700,
            prose(6, 20_000), prose(7, 90).replace("the", "ä")]


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, odd_texts())


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def brute_cut(texts, window=repeats.BYTES.window):
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + window] for t in texts for i in range(len(t) - window + 1))
    kept = []
    for t in texts:
        covered = bytearray(len(t))
        for i in range(len(t) - window + 1):
            if seen[t[i:i + window]] > 1:
                covered[i:i + window] = b"\1" * window
        kept.append(bytes(b for b, c in zip(t, covered) if not c))
    return kept


def test_repeated_passages_match_brute_force(docs, no_docs):
    texts = odd_texts()
    got = Counter((r.n_bytes, r.kept_sha256, bytes(r.kept)) for r in repeats.without_repeats(docs).collect())
    expected = Counter((len((t or "").encode()), hashlib.sha256(k).hexdigest(), k) for t, k in zip(texts, brute_cut(texts)))
    assert got == expected
    assert repeats.without_repeats(no_docs).count() == 0


def test_passages_that_differ_in_one_byte_are_no_repeats(spark):
    same = prose(8, 200)[:repeats.BYTES.window - 1]
    texts = [same + chr(c) for c in range(33, 127)]
    assert all(not r.spans and bytes(r.kept).decode() in texts for r in repeats.without_repeats(table(spark, texts)).collect())


def brute_cut_words(texts, window=repeats.WORDS.window):
    """Texts without the words of every window of words that starts twice."""
    found = [list(re.finditer(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]
    seen = Counter(tuple(w[0] for w in words[i:i + window]) for words in found for i in range(len(words) - window + 1))
    kept = []
    for text, words in zip(texts, found):
        gone = {k for i in range(len(words) - window + 1) if seen[tuple(w[0] for w in words[i:i + window])] > 1
                for k in range(i, i + window)}
        ends = [w.start() for w in words[1:]] + [len(text or "")]
        lead = (text or "")[:words[0].start()] if words else text or ""
        kept.append(lead + "".join(text[w.start():end] for k, (w, end) in enumerate(zip(words, ends)) if k not in gone))
    return kept


def test_repeated_passages_of_fifty_words_match_brute_force(spark):
    short = " ".join(f"w{i}" for i in range(52))
    texts = [*odd_texts(), *(f"{prose(60 + i, 30)}\n{short} {prose(70 + i, 9 * i)}" for i in range(5)), f"x {short[:-4]}", short[4:],
             " ".join(["again"] * 400), " ".join(f"v{i}" for i in range(49)), " ".join(f"v{i}" for i in range(49))]
    rows = repeats.without_repeats(table(spark, texts), measure=repeats.WORDS).collect()
    assert Counter(bytes(r.kept).decode() for r in rows) == Counter(brute_cut_words(texts))


def test_planted_passages_of_fifty_to_seventy_words_are_found(spark):
    passages = [prose(200 + i, 50 + i) for i in range(21)]
    texts = [f"{prose(300 + i, 40)} {passages[i % 21]} {prose(400 + i, 40)}" for i in range(63)]
    cut = repeats.cut_repeats(table(spark, texts), measure=repeats.WORDS).collect()
    assert len(cut) == 63
    assert not any(passage in row.text for passage in passages for row in cut)


def test_cut_documents_keep_their_columns(docs):
    cut = repeats.cut_repeats(docs)
    assert cut.columns == docs.columns
    assert {r.text for r in cut.collect()} >= {"", "one", prose(6, 20_000)}


def test_near_duplicate_groups_match_brute_force(spark, no_docs):
    texts = [*odd_texts(), *(prose(50, 300) + f" end{i}" for i in range(6))]
    rows = simhash.near_duplicate_groups(table(spark, texts)).collect()
    prints = [simhash.text_fingerprint(t) & (2 ** 64 - 1) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(prints):
            group[a] = min(group[b] for b, y in enumerate(prints) if (x ^ y).bit_count() <= simhash.MAX_BITS)
    smallest = defaultdict(list)
    for i, g in enumerate(group):
        smallest[g].append(i if i != 3 else None)
    expected = {i: min((x for x in smallest[g] if x is not None), default=None) for i, g in enumerate(group) if i != 3}
    assert {r.doc_id: r.component_id for r in rows if r.doc_id is not None} == expected
    assert simhash.near_duplicate_groups(no_docs).count() == 0
    assert simhash.drop_near_duplicates(table(spark, texts)).count() == len(smallest)


def test_packed_pieces_give_back_every_text(spark, no_docs):
    texts = [*odd_texts(), "a<|endoftext|>b"]
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces = packing.pack_documents(table(spark, texts), os.path.join(folder, BYTE_VOCABULARY)).collect()
    sequences = defaultdict(list)
    by_doc = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
        by_doc[p.doc_id].append((p.start, p.ids))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= packing.CAPACITY
    for i, text in enumerate(texts):
        ids = [x for _, part in sorted(by_doc[i if i != 3 else None]) for x in part]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
    assert packing.pack_documents(no_docs, os.path.join(folder, BYTE_VOCABULARY)).count() == 0


def test_differencing_balances_windows():
    windows = packing.fitting_windows([8, 7, 6, 5, 4], capacity=16)
    assert sorted(i for w in windows for i in w) == [0, 1, 2, 3, 4]
    assert max(sum([8, 7, 6, 5, 4][i] for i in w) for w in windows) <= 16


def test_shards_fit_their_limit(docs, no_docs):
    rows = sharding.assign_shards(docs, limit=20_000).collect()
    sizes, counts = Counter(), Counter()
    for r in rows:
        sizes[r.shard] += r.n_bytes
        counts[r.shard] += 1
    assert len(rows) == len(odd_texts())
    assert all(size <= 20_000 or counts[shard] == 1 for shard, size in sizes.items())
    assert all(a == b or not b.startswith(a) for a in sizes for b in sizes)
    assert sharding.assign_shards(no_docs).count() == 0


def test_mixing_reaches_given_shares(spark, no_docs):
    rows = [(i, "word " * 40, "en" if i % 4 else "de", "web" if i % 3 else None, 200, "x", 1) for i in range(4000)]
    docs = spark.createDataFrame(rows, DOCS)
    drawn = mixing.mixed(docs, {"lang": {"en": 0.7, "de": 0.3}}).where("sampled").collect()
    share = sum(r.row.lang == "de" for r in drawn) / len(drawn)
    assert abs(share - 0.3) < 0.03
    assert mixing.mix_sources(docs).columns == docs.columns
    assert mixing.mixed(no_docs).count() == 0


def test_mixing_reaches_large_shifts_and_reports_impossible_ones(spark, no_docs):
    # The German texts come from one source only, so its smoothed share stands in the way of theirs.
    rows = [(i, "word " * 40, "en" if i % 10 else "de", "web" if i % 10 else "books", 200, "x", 1) for i in range(8000)]
    docs = spark.createDataFrame(rows, DOCS)
    drawn = mixing.mixed(docs, {"lang": {"en": 0.5, "de": 0.5}}).where("sampled").collect()
    assert abs(sum(r.row.lang == "de" for r in drawn) / len(drawn) - 0.5) < 0.05
    for impossible in ({"lang": {"en": 0.5, "de": 0.5}, "source": {"web": 0.9, "books": 0.1}},
                       {"lang": {"en": 0.5, "fr": 0.5}}):
        with pytest.raises(ValueError, match="target shares"):
            mixing.mixed(docs, impossible)
    assert mixing.mixed(no_docs, {"lang": {"en": 0.5, "de": 0.5}}).count() == 0


def test_quality_measures_match_plain_python(docs, no_docs):
    rows = {r.doc_id: r for r in quality.quality_verdicts(docs).collect()}
    for i, text in enumerate(odd_texts()):
        words = [w for w in (text or "").translate({c: " " for c in range(9, 14)}).split(" ") if w]
        windows = [tuple(words[j:j + 8]) for j in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {k for j, w in enumerate(windows) if often[w] > 1 for k in range(j, j + 8)}
        row = rows[i if i != 3 else None]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    assert quality.quality_verdicts(no_docs).count() == 0


def test_licence_sentences_are_recognised(spark, no_docs):
    docs = table(spark, [None, "", "No licence here.", "Intro.\n\nReleased under the MIT License.",
                         "Licensed under the Apache License, Version 2.0."])
    assert {(r.doc_id, r.licence) for r in licences.find_licences(docs).collect()} == {(None, "MIT"), (4, "Apache-2.0")}
    assert licences.find_licences(no_docs).count() == 0


MIT = """MIT License

Copyright (c) 2020 Example Authors

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
BSD_2 = """Copyright (c) 2020, Example Authors
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""
BSD_3 = BSD_2 + """

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"."""
GPL_3 = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version
3 of the License, or (at your option) any later version.

This program is distributed in the hope that it will be useful."""
GPL_2 = """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version."""


@pytest.mark.parametrize("mark", ["", " * ", "# ", "// ", "-- ", ";; ", "; "])
def test_full_licence_texts_are_recognised(mark):
    known = {licences.normalised(s): name for s, name in licences.SENTENCES.items()}
    longest = 2 * max(map(len, licences.SENTENCES))
    for licence, text in {"MIT": MIT, "BSD-2-Clause": BSD_2, "BSD-2-Clause ": BSD_2.replace("1.", "*").replace("2. ", "* "),
                          "BSD-3-Clause": BSD_3, "BSD-3-Clause ": BSD_3.replace("copyright holder nor", "University nor"),
                          "GPL-3.0-or-later": GPL_3, "GPL-2.0-or-later": GPL_2}.items():
        lines = "\n".join((mark + line).rstrip() for line in text.split("\n"))
        lines = f"/*\n{lines}\n */\nint main;" if mark == " * " else lines
        found = licences.match_rules(licences.known_sentences(lines, known, longest), licences.RULES)
        assert [mention[0] for mention in found] == [licence.strip()], lines


def test_neighbours_are_nearly_those_of_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(1500, 12))
    vectors[100:140] = vectors[7]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(9000, None, "x"), (9001, [0.0] * 12, "x"), (9002, [float("nan")] * 12, "x"), (9003, [None] * 12, "x")]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, leaf string")
    found = defaultdict(dict)
    for r in neighbours.nearest_neighbours(frame, frame.where("vec_id % 20 = 0")).collect():
        found[r.query_id][r.rank] = (r.vec_id, r.score)
    assert set(found) == set(range(0, 1500, 20))
    hits = 0
    for query, near in found.items():
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        true = np.lexsort((np.arange(len(vectors)), distance))[:10]
        hits += len(set(true.tolist()) & {v for v, _ in near.values()})
        assert sorted(near) == list(range(1, 11))
    assert hits / (10 * len(found)) >= 0.9
    assert [v for _, (v, _) in sorted(found[120].items())] == [7, *range(100, 109)]
    assert neighbours.nearest_neighbours(frame.limit(0), frame.limit(0)).count() == 0


def test_languages_are_told_apart(spark, no_docs):
    texts = [(i, prose(i, 40, "en" if i % 2 else "de"), "en" if i % 2 else "de") for i in range(120)]
    known = spark.createDataFrame([*texts, (500, None, "en"), (501, "x", None)], "doc_id long, text string, lang string")
    model = language.learn_languages(known)
    new = [prose(1000 + i, 30, "en" if i % 2 else "de") for i in range(40)]
    rows = {r.doc_id: r for r in language.predicted_languages(table(spark, new), model).collect()}
    assert sum(r.lang_pred == ("en" if i % 2 else "de") for i, r in rows.items() if i is not None) >= 38
    odd = language.predicted_languages(table(spark, [None, "", "12 34"]), model).collect()
    assert [(r.lang_pred, r.score) for r in odd] == [("und", 0.0)] * 3
    assert language.drop_unreadable(table(spark, [None, "12", new[0]]), model).count() == 1
    nothing = language.learn_languages(no_docs)
    assert language.drop_unreadable(table(spark, new), nothing).count() == 40


def test_languages_are_learned_from_whole_texts(spark):
    # What tells these texts apart comes after tens of thousands of equal characters.
    start = "0123456789 " * 4000
    texts = [(i, start + prose(i, 4000, "en" if i % 2 else "de"), "en" if i % 2 else "de") for i in range(24)]
    model = language.learn_languages(spark.createDataFrame(texts, "doc_id long, text string, lang string"))
    assert [model.predict(prose(90 + i, 200, "en" if i % 2 else "de"))[0] for i in range(6)] == ["de", "en"] * 3


def labelled(spark, toxic, clean):
    rows = [(1, i, text) for i, text in enumerate(toxic)] + [(0, i, text) for i, text in enumerate(clean)]
    return spark.createDataFrame(rows, "toxic int, place long, text string")


@pytest.mark.parametrize("words_before", [40, 6000])
def test_toxic_wording_is_recognised(spark, no_docs, words_before):
    # Made-up insults stand for toxic wording; in long texts they come after some 40,000 characters.
    clean = [prose(i, 80) for i in range(160)]
    toxic = [prose(500 + i, 40) + f" {['blorgface', 'snarkwit'][i % 2]} " + prose(900 + i, 40) for i in range(80)]
    long = [prose(2000 + i, words_before) + " " + text for i, text in enumerate(toxic[:60])]
    model = toxicity.learn_toxicity(labelled(spark, long, clean[:120]))
    assert b"blorgface" in model.toxic and b"snarkwit" in model.toxic
    if words_before == 40:
        scores = [r.score for r in toxicity.toxicity_scores(table(spark, [*toxic[60:], *clean[120:]]), model).collect()]
        assert np.mean(scores[:20]) > np.mean(scores[20:]) + 0.3
    empty = toxicity.toxicity_scores(table(spark, [None, ""]), model).collect()
    assert all(0 <= r.score < 0.5 for r in empty)
    assert toxicity.toxicity_scores(no_docs, toxicity.learn_toxicity(labelled(spark, [], []))).count() == 0


def test_held_out_labels_teach_nothing(spark, tmp_path):
    """One document in five is held out: changing its label changes no score."""
    texts = [prose(i, 60) + (" blorgface" if i % 3 == 0 else "") for i in range(150)]
    table(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    results = []
    for flipped in (0, 1):
        folder = tmp_path / str(flipped)
        folder.mkdir()
        (folder / "documents.parquet").symlink_to(tmp_path / "documents.parquet")
        rows = [(i, int(i % 3 == 0) ^ (flipped and zlib.crc32(str(i).encode()) % 5 == 0)) for i in range(150)]
        spark.createDataFrame(rows, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
        results.append(sorted(map(str, toxicity.document_toxicity(spark, str(folder)).collect())))
    assert results[0] == results[1]
    assert sum("held_out=True" in row for row in results[0]) == sum(
        zlib.crc32(str(i).encode()) % 5 == 0 for i in range(150) if i != 3)
