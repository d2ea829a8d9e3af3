"""Toxicity scores by compression distance.

Two zstandard dictionaries are put together from labelled texts, one of ordinary
texts and one with the wording that sets toxic ones apart in front.  A window of text that compresses better with the toxic
one is suspect; the distances of all windows of a text, weighed by calibrated
thresholds, give its score.  Learning uses a bounded sample of labelled texts.
Learning and scoring read texts whole, inside Spark's tasks; only wording, counts
and distances reach the driver.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm.texts import DOCUMENTS, scan_texts, stored
from tillscope.sources.tables import read_table

LABELS = "labels"
HELD_OUT_OF = 5

# Labelled texts that are learned from, at most.
TOXIC_TEXTS = 2000
ORDINARY_TEXTS = 6000
# Parts of them: each is measured with dictionaries of the others to calibrate the thresholds.
PARTS = 4

WINDOW_BYTES = 48
LEVEL = 6
# Size of the ordinary dictionary and the number of texts that it quotes: many, so that every language and subject has its part.
ORDINARY_BYTES = 8000
QUOTED_TEXTS = 160
# Wording counts as toxic when it begins a word in this share of the toxic texts
# (and in this many of them), and is this many times as common there as in ordinary ones.
LEAST_SHARE = 0.02
LEAST_TEXTS = 5
LEAST_RATIO = 8.0
PIECE_BYTES = range(5, 14)
CLOSE_DISTANCE = 3
CLEAR_DISTANCE = 4

_WINDOWS = re.compile(rb"(?s).{1,%d}(?:\s|\Z)|.{%d}" % (WINDOW_BYTES, WINDOW_BYTES))
_EDGES = b".,!?;:()\"'"


def word_beginnings(text: str) -> set[bytes]:
    """The beginnings of a text's words, each with the blank before it."""
    words = {word.strip(_EDGES) for word in text.lower().encode("utf-8", "surrogatepass").split()}
    return {b" " + word[:size - 1] for word in words for size in PIECE_BYTES if len(word) >= size - 1}


def toxic_wording(learned: DataFrame, toxic: int, ordinary: int) -> list[bytes]:
    """Word beginnings that set toxic texts apart, the most telling first.

    Each task counts the texts that hold a beginning; Spark adds them up and keeps the telling ones.
    """
    def count(batches: Iterator[tuple[list, list]]) -> Iterator[list[tuple]]:
        for kinds, texts in batches:
            found = Counter((kind, piece) for kind, text in zip(kinds, texts) for piece in word_beginnings(text))
            yield [(kind, piece, n) for (kind, piece), n in found.items()]

    pieces = scan_texts(learned, count, "piece binary, n long", "toxic").withColumnRenamed("doc_id", "toxic")
    inside, outside = (F.coalesce(F.sum(F.when(F.col("toxic") == kind, F.col("n"))), F.lit(0)) for kind in (1, 0))
    share, usual = F.col("inside") / max(1, toxic), (F.col("outside") + 0.5) / max(1, ordinary)
    telling = pieces.groupBy("piece").agg(inside.alias("inside"), outside.alias("outside")).where(
        (F.col("inside") >= LEAST_TEXTS) & (share >= LEAST_SHARE) & (share > LEAST_RATIO * usual))
    weight = {bytes(row.piece): row.weight for row in telling.select(
        "piece", F.round(F.col("inside") * F.log(share / usual), 6).alias("weight")).collect()}
    kept: list[bytes] = []
    for piece in sorted(weight, key=lambda p: (-weight[p], -len(p), p)):
        # A beginning of wording that is kept already adds nothing.
        if not any(other.startswith(piece) for other in kept):
            kept.append(piece)
    return kept


def quotations(ordinary: DataFrame) -> bytes:
    """Windows from all over a few texts, for the ordinary dictionary."""
    def quote(batches: Iterator[tuple[list, list]]) -> Iterator[list[tuple]]:
        for places, texts in batches:
            rows = []
            for place, text in zip(places, texts):
                windows = windows_of(text)
                wanted = min(len(windows), -(-ORDINARY_BYTES // (QUOTED_TEXTS * WINDOW_BYTES)))
                rows.append((place, b"".join(windows[i * len(windows) // wanted] for i in range(wanted))))
            yield rows

    chosen = ordinary.orderBy("place", "text").limit(QUOTED_TEXTS)
    quoted = scan_texts(chosen, quote, "quoted binary", "place").collect()
    return b" ".join(bytes(row.quoted) for row in sorted(quoted)).rjust(8, b" ")


@dataclass(frozen=True)
class ToxicityModel:
    """Both dictionaries and the calibration of the distances; small enough to ship with a task."""

    ordinary: bytes
    toxic: bytes
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def score(self, measures: np.ndarray) -> np.ndarray:
        logits = self.weights[0] + ((measures - self.centre) / self.scale) @ self.weights[1:]
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False,
                                    write_checksum=False, write_dict_id=False)


def windows_of(text: str | None) -> list[bytes]:
    return [m[0] for m in _WINDOWS.finditer((text or "").lower().encode("utf-8", "surrogatepass"))]


def distance_measures(text: str | None, ordinary: zstandard.ZstdCompressor,
                      toxic: zstandard.ZstdCompressor) -> tuple[float, ...]:
    """How much better a text's windows compress with the toxic dictionary: peak, sum, mean, near and clear hits."""
    usual, tainted = ordinary.compress, toxic.compress
    gains = np.array([len(usual(b" " + window)) - len(tainted(b" " + window)) for window in windows_of(text)] or [0])
    root = len(gains) ** 0.5
    return (float(gains.max()), float(min(gains.sum(), 60)), float(gains.mean()),
            float((gains >= CLOSE_DISTANCE).sum() / root), float((gains >= CLEAR_DISTANCE).sum() / root),
            float(np.sort(gains)[-3:].mean()), float(np.log(len(gains))))


def measured(texts: DataFrame, contents: tuple[bytes, bytes], id_col: str, text_col: str = "text") -> DataFrame:
    """``doc_id`` and the distance measures of every row, with compressors made once a task."""
    def scan(batches: Iterator[tuple[list, list]]) -> Iterator[list[tuple]]:
        pair = [compressor(content) for content in contents]
        for ids, texts in batches:
            yield [(doc_id, distance_measures(text, *pair)) for doc_id, text in zip(ids, texts)]

    return scan_texts(texts, scan, "measures array<double>", id_col, text_col)


def dictionaries(learned: DataFrame) -> tuple[bytes, bytes]:
    """The ordinary and the toxic dictionary.

    The toxic one is the ordinary one with the toxic wording in front, so ordinary windows compress alike with both.
    """
    counts = {row.toxic: row["count"] for row in learned.groupBy("toxic").count().collect()}
    wording = b"".join(reversed(toxic_wording(learned, counts.get(1, 0), counts.get(0, 0))))
    usual = quotations(learned.where("toxic = 0"))
    return b" " * len(wording) + usual, wording + usual


def learn_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Dictionaries from all rows (toxic, place, text), and thresholds calibrated on them by logistic regression.

    For the calibration, no text is measured with a dictionary that it went into.
    Without texts of both kinds every text scores the share of toxic ones.
    """
    labelled = stored(labelled, "labelled-texts")
    part, rows = F.pmod("place", F.lit(PARTS)), []
    for number in range(PARTS):
        others = dictionaries(labelled.where(part != number))
        rows += [(row.doc_id, *row.measures) for row in measured(labelled.where(part == number), others, "toxic").collect()]
    contents = dictionaries(labelled)
    size = len(distance_measures("", *map(compressor, contents)))
    table = np.array(sorted(rows), dtype=float).reshape(len(rows), size + 1)
    truth, measures = table[:, 0], table[:, 1:]
    centre, scale, weights = np.zeros(size), np.ones(size), np.zeros(size + 1)
    if 0 < truth.sum() < len(truth):
        centre, scale = measures.mean(axis=0), measures.std(axis=0) + 1e-9
        inputs = np.column_stack([np.ones(len(rows)), (measures - centre) / scale])
        for _ in range(30):
            chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
            curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 0.01 * np.eye(size + 1)
            weights = weights + np.linalg.solve(curve, inputs.T @ (truth - chance) - 0.01 * weights)
    else:
        known = (truth.sum() + 0.5) / (len(truth) + 1)
        weights[0] = np.log(known / (1 - known))
    return ToxicityModel(*contents, centre, scale, weights)


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(toxic, place, text): a bounded number of non-empty whole texts of each kind, drawn by the hash of their id."""
    labels = labels.where(F.col("doc_id").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    labels = labels.withColumn("place", F.xxhash64("doc_id"))
    toxic, ordinary = (labels.where(F.col("toxic") == kind).orderBy("place").limit(most)
                       for kind, most in ((1, TOXIC_TEXTS), (0, ORDINARY_TEXTS)))
    texts = docs.where(F.length("text") > 0).select("doc_id", "text").join(F.broadcast(toxic.unionByName(ordinary)), "doc_id")
    # Of several texts under one id, one is learned from.
    return texts.groupBy("doc_id", "toxic", "place").agg(F.min("text").alias("text")).select("toxic", "place", "text")


def toxicity_scores(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` of every row, from its text alone.

    Null texts count as empty, which score low; repeated rows score alike; an
    empty table gives an empty result.
    """
    def scan(batches: Iterator[tuple[list, list]]) -> Iterator[list[tuple]]:
        pair = compressor(model.ordinary), compressor(model.toxic)
        for ids, texts in batches:
            if ids:
                scores = model.score(np.array([distance_measures(text, *pair) for text in texts]))
                yield list(zip(ids, scores.tolist()))

    return scan_texts(docs, scan, "score double", id_col, text_col)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT_OF
    labels = read_table(spark, data_dir, LABELS).where(remainder != 0)
    model = learn_toxicity(labelled_texts(docs, labels))
    return toxicity_scores(docs, model).select(
        "doc_id", F.coalesce(remainder == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
