"""Tokenizer alignment against plain Python, and the fast byte-level encoder against the library it stands for."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tillscope.llm import alignment
from tillscope.llm.vocabularies import BYTE_VOCABULARY, byte_vocabulary

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, row string, links int"
ODD_TEXTS = [None, "", " ", "one", "The cat sat on the mat, unhappily.", "The cat sat on the mat, unhappily.", "naïve ▁ mark",
             "tab\tand  blanks \n\n", "日本語のテキスト 🙂🙂", "a<|endoftext|>b </s>", "don't I'LL 12345", "x" * 3000, "\u0000\u0001", "é" * 500]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_alignment(rows):
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, digest) of every (doc_id, text), sorted."""
    byte_side = Tokenizer.from_file(tokenizer_file(BYTE_VOCABULARY))
    byte_side.encode_special_tokens = True
    letters = {chr(b) if chr(b).isprintable() and b not in (32, 173) and (b < 127 or b > 160) else None: b for b in range(256)}
    hidden = [b for b in range(256) if b not in letters.values() or letters.get(chr(b)) != b]
    letters |= {chr(256 + i): b for i, b in enumerate(hidden)}
    piece_side = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(alignment.PIECE_VOCABULARY))
    documents, holders = [], Counter()
    for doc_id, text in rows:
        groups, links = [], Counter()
        if text:
            a = [(i, bytes(letters[c] for c in byte_side.id_to_token(i)))
                 for i in byte_side.encode(" " + text, add_special_tokens=False).ids]
            b = [(i, bytes([int(piece_side.id_to_piece(i)[1:-1], 16)]) if piece_side.is_byte(i)
                  else piece_side.id_to_piece(i).replace("▁", " ").encode()) for i in piece_side.encode(text)]
            if b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode():
                owner = [defaultdict(list), defaultdict(list)]
                ends = []
                for side, tokens in enumerate((a, b)):
                    at, stops = 0, set()
                    for n, (i, t) in enumerate(tokens):
                        for byte in range(at, at + len(t)):
                            owner[side][byte] = (n, i)
                        at += len(t)
                        stops.add(at)
                    ends.append(stops)
                links.update(i_j for i_j in ((x[1], y[1]) for x, y in {(owner[0][k], owner[1][k]) for k in owner[0]}))
                start = 0
                for end in sorted(ends[0] & ends[1]):
                    groups.append([list(dict.fromkeys(owner[side][k] for k in range(start, end))) for side in (0, 1)])
                    start = end
                holders.update(links.keys())
                documents.append((doc_id, len(a), len(b), groups, links))
                continue
        documents.append((doc_id, 0, 0, groups, links))
    best = defaultdict(int)
    for (i, _), n in holders.items():
        best[i] = max(best[i], n)
    return sorted((str(doc_id), n_a, n_b, len(groups), sum(links.values()),
                   sum(k for pair, k in links.items() if holders[pair] == best[pair[0]]),
                   sum(k * holders[pair] for pair, k in links.items()),
                   hashlib.sha256(";".join("|".join(",".join(str(i) for _, i in side) for side in group)
                                           for group in groups).encode()).hexdigest() if groups else "")
                  for doc_id, n_a, n_b, groups, links in documents)


@pytest.mark.parametrize("sent", [alignment.SENT_PAIRS, 0])
def test_alignment_matches_plain_python(spark, tmp_path, monkeypatch, sent):
    monkeypatch.setattr(alignment, "SENT_PAIRS", sent)
    monkeypatch.setattr(alignment, "CHARS_AT_ONCE", 60)
    rows = [(i if i != 4 else None, text) for i, text in enumerate(ODD_TEXTS)]
    spark.createDataFrame([(i, t, "en", None, 1, "x", 7) for i, t in rows], COLUMNS).coalesce(2).write.parquet(
        f"{tmp_path}/documents.parquet")
    found = alignment.document_alignment(spark, str(tmp_path)).collect()
    assert sorted((str(r[0]), *r[1:]) for r in found) == expected_alignment(rows)


def test_empty_table_has_no_alignments(spark):
    nothing = spark.createDataFrame([], COLUMNS)
    paths = tokenizer_file(BYTE_VOCABULARY), tokenizer_file(alignment.PIECE_VOCABULARY)
    assert alignment.aligned_tokenizers(nothing, *paths).count() == 0


@pytest.mark.parametrize("marks", [True, False])
def test_byte_vocabulary_gives_the_ids_of_its_file(marks):
    path = tokenizer_file(BYTE_VOCABULARY)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = not marks
    for text in [*filter(None, ODD_TEXTS), " " * 300_000 + "a", "ab" * 50_000, "\r\n   x"]:
        assert byte_vocabulary(path).ids(text, marks).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
