"""Alignment of two tokenizers over a corpus.

Both tokenizers cut the same bytes.  Tokens whose bytes overlap belong together;
a group ends where tokens of both end.  Groups are found by pointer jumping:
every token points to the token furthest to the right that it overlaps, and
following pointers twice as far each time brings all tokens of a group to its
last one.  All texts of a batch are aligned at once.

How often two ids are linked is counted over the whole corpus, one count for each
document that links them, and brought back to every document.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillscope.llm.texts import DOCUMENTS, stored
from tillscope.llm.vocabularies import BYTE_VOCABULARY, ByteVocabulary, byte_vocabulary
from tillscope.sources.tables import read_table

PIECE_VOCABULARY = "piece_bpe_32k.model"
# Texts are aligned together up to this many characters.
CHARS_AT_ONCE = 1_000_000
# A table of linked ids with at most so many rows (24 bytes each) is sent to every task.
SENT_PAIRS = 4_000_000

COLUMNS = ("n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "links array<struct<pair: long, times: long>>")


class PieceVocabulary:
    """A sentence-piece model and the bytes that each of its pieces stands for."""

    def __init__(self, path: str) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.token_bytes = [self._bytes(number) for number in range(self.model.get_piece_size())]

    def _bytes(self, number: int) -> bytes:
        piece = self.model.id_to_piece(number)
        return bytes([int(piece[1:-1], 16)]) if self.model.is_byte(number) else piece.replace("▁", " ").encode()

    def ids(self, texts: Sequence[str]) -> list[list[int]]:
        return self.model.encode(list(texts), num_threads=1)


@cache
def piece_vocabulary(path: str) -> PieceVocabulary:
    """The vocabulary of a model file, loaded once per process."""
    return PieceVocabulary(path)


@dataclass(frozen=True)
class Side:
    """One tokenizer's tokens of several texts in a row, with the byte offset where each ends."""

    ids: np.ndarray
    ends: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, ids: Sequence[Sequence[int]], sizes: np.ndarray) -> Side:
        flat = np.concatenate([np.asarray(i, dtype=np.int64) for i in ids]) if len(ids) else np.zeros(0, np.int64)
        return cls(flat, np.cumsum(sizes[flat]), np.repeat(np.arange(len(ids)), [len(i) for i in ids]))


def group_numbers(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token of both sides, from where their tokens end (both end at the same byte)."""
    own = len(ends_a) + np.arange(len(ends_b))
    over = np.searchsorted(ends_a, ends_b)
    # Of two tokens that end together, the second side's is the furthest.
    pointer = np.concatenate([len(ends_a) + np.searchsorted(ends_b, ends_a),
                              np.where(ends_a[over] > ends_b, over, own) if len(own) else own])
    while not np.array_equal(further := pointer[pointer], pointer):
        pointer = further
    last = pointer[len(ends_a):] == own
    number = np.cumsum(last) - last
    group = number[pointer - len(ends_a)]
    return group[:len(ends_a)], group[len(ends_a):]


def id_texts(count: int, closing: str) -> np.ndarray:
    """Every id as text, followed by a comma or, at an odd place, by the closing mark."""
    return np.array([f"{number}{mark}" for number in range(count) for mark in (",", closing)], dtype=object)


@dataclass(frozen=True)
class Aligner:
    """Aligns whole texts; loaded once per process."""

    byte_side: ByteVocabulary
    piece_side: PieceVocabulary
    sizes: tuple[np.ndarray, np.ndarray]
    names: tuple[np.ndarray, np.ndarray]

    def align(self, texts: Sequence[str | None]) -> list[pa.Array]:
        """The columns of ``COLUMNS`` for some texts.

        Null and empty texts have no tokens, nor have texts that the tokens of one side don't spell.
        """
        wanted = [i for i, text in enumerate(texts) if text]
        ids = zip(wanted, (self.byte_side.ids(" " + texts[i], marks=False) for i in wanted),
                  self.piece_side.ids([texts[i] for i in wanted]))
        spelt = [(i, a, b) for i, a, b in ids if all(
            b"".join(map(side.token_bytes.__getitem__, own)) == (" " + texts[i]).encode("utf-8", "surrogatepass")
            for side, own in ((self.byte_side, a.tolist()), (self.piece_side, b)))]
        a, b = (Side.of([row[k] for row in spelt], size) for k, size in zip((1, 2), self.sizes))
        group_a, group_b = group_numbers(a.ends, b.ends)

        first = np.searchsorted(b.ends, np.concatenate([[0], a.ends[:-1]]) if len(a.ends) else a.ends, side="right")
        times = np.searchsorted(b.ends, a.ends) - first + 1
        linked_a = np.repeat(np.arange(len(a.ids)), times)
        linked_b = np.arange(len(linked_a)) - np.repeat(np.cumsum(times) - times - first, times)
        pairs = len(self.sizes[0]) * len(self.sizes[1])
        links, repeats = np.unique(a.text[linked_a] * pairs + a.ids[linked_a] * len(self.sizes[1]) + b.ids[linked_b],
                                   return_counts=True)

        place = np.array([row[0] for row in spelt], dtype=np.int64)

        def per_text(values: np.ndarray) -> np.ndarray:
            counts = np.zeros(len(texts), dtype=np.int64)
            counts[place] = values
            return counts

        n_a, n_b, n_links, n_pairs = (np.bincount(owner, minlength=len(spelt)) for owner in (
            a.text, b.text, a.text[linked_a], links // pairs))
        last_b = np.cumsum(n_b) - 1
        n_groups = np.diff(group_b[last_b] + 1, prepend=0) if len(spelt) else n_b
        digests = [""] * len(texts)
        for row, code in zip(spelt, self.group_texts(a, b, group_a, group_b, n_a + n_b)):
            digests[row[0]] = hashlib.sha256(code.encode()).hexdigest()
        offsets = np.concatenate([[0], np.cumsum(per_text(n_pairs))]).astype(np.int32)
        listed = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(
            [pa.array(links % pairs), pa.array(repeats.astype(np.int64))], names=["pair", "times"]))
        return [*(pa.array(per_text(n)) for n in (n_a, n_b, n_groups, n_links)), pa.array(digests), listed]

    def group_texts(self, a: Side, b: Side, group_a: np.ndarray, group_b: np.ndarray, sizes: np.ndarray) -> Iterator[str]:
        """``a1,a2|b1;a3|b2,b3`` for every text: the ids of its groups in order."""
        ordered = np.empty(len(a.ids) + len(b.ids), dtype=object)
        groups = int(group_b[-1]) + 1 if len(group_b) else 0
        until_a, until_b = (np.cumsum(np.bincount(group, minlength=groups)) for group in (group_a, group_b))
        for side, group, names, shift in ((a, group_a, self.names[0], np.concatenate([[0], until_b])[group_a]),
                                          (b, group_b, self.names[1], until_a[group_b])):
            closes = np.diff(group, append=-1) != 0
            ordered[np.arange(len(group)) + shift] = names[2 * side.ids + closes]
        end = 0
        for size in sizes.tolist():
            end += size
            yield "".join(ordered[end - size:end].tolist())[:-1]


@cache
def aligner(byte_path: str, piece_path: str) -> Aligner:
    sides = byte_vocabulary(byte_path), piece_vocabulary(piece_path)
    return Aligner(*sides, tuple(np.array([len(t) for t in side.token_bytes]) for side in sides),
                   tuple(id_texts(len(side.token_bytes), mark) for side, mark in zip(sides, "|;")))


def chunks(texts: Sequence[str | None]) -> Iterator[tuple[int, int]]:
    """Ranges of texts with at most ``CHARS_AT_ONCE`` characters, or one longer text."""
    start, chars = 0, 0
    for i, text in enumerate(texts):
        if i > start and chars + len(text or "") > CHARS_AT_ONCE:
            yield start, i
            start, chars = i, 0
        chars += len(text or "")
    if start < len(texts):
        yield start, len(texts)


def alignments(docs: DataFrame, byte_path: str, piece_path: str, text_col: str = "text") -> DataFrame:
    """``row`` (all columns but the text) and ``COLUMNS`` of every row.

    ``links`` are the id pairs that overlap in the text, as number ``a * size of b + b``, and how often they do.
    """
    rows = docs.select(F.struct(*[c for c in docs.columns if c != text_col]).alias("row"),
                       F.col(text_col).cast("string").alias("text"))
    schema = StructType([rows.schema["row"], *StructType.fromDDL(COLUMNS).fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = aligner(byte_path, piece_path)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for start, end in chunks(texts):
                columns = [batch.column("row").slice(start, end - start), *model.align(texts[start:end])]
                yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return rows.mapInArrow(run, schema)


def linked_pairs(links: DataFrame, size_b: int) -> DataFrame:
    """(pair, n, best): how many rows link two ids, and whether no other partner of the first id has more."""
    counts = links.groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    partner = Window.partitionBy(F.expr(f"pair div {size_b}"))
    return counts.withColumn("best", F.col("n") == F.max("n").over(partner))


def aligned_tokenizers(docs: DataFrame, byte_path: str, piece_path: str, text_col: str = "text") -> DataFrame:
    """``alignments`` with ``n_best`` and ``count_sum``, which weigh each row's links by the corpus-wide counts.

    ``n_best`` counts the links to a first id's most common partner, ties
    included; ``count_sum`` adds up the counts of all links.  Texts without tokens
    have zeros; repeated rows count each time; an empty table gives an empty result.
    """
    size_b = len(piece_vocabulary(piece_path).token_bytes)
    found = stored(alignments(docs, byte_path, piece_path, text_col)
                   .withColumn("key", F.monotonically_increasing_id()), "alignments")
    links = found.select("key", F.inline("links"))
    counts = stored(linked_pairs(links, size_b), "linked-ids")
    if counts.count() <= SENT_PAIRS:
        counts = F.broadcast(counts)
    sums = links.join(counts, "pair").groupBy("key").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(F.lit(0))).alias("n_best"),
        F.sum(F.col("times") * F.col("n")).alias("count_sum"))
    return found.join(sums, "key", "left").drop("key").fillna(0, ["n_best", "count_sum"])


def document_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the two vocabularies of ``tokenizer_dir`` (by default $TOKENIZER_DIR) cut every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    found = aligned_tokenizers(read_table(spark, data_dir, DOCUMENTS), os.path.join(folder, BYTE_VOCABULARY),
                               os.path.join(folder, PIECE_VOCABULARY))
    return found.select("row.doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
