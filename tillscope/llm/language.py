"""Language identification by sparse logistic regression on character n-grams.

Texts become TF-IDF vectors of hashed runs of one to three characters.  Document
frequencies are counted over all labelled texts; the weights are learned on a
bounded sample with the follow-the-regularised-leader rule and elastic-net
penalties, which leaves most of them at zero; a temperature fitted on texts kept
apart makes the scores read as probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from tillscope.llm.texts import DOCUMENTS, scan_texts
from tillscope.sources.tables import read_table

UNDETERMINED = "und"
HELD_OUT_OF, HELD_OUT = 4, 2

FEATURES = 1 << 15
# Labelled texts to learn the weights from, at most, for each language.
TEXTS_PER_LANGUAGE = 1000
EPOCHS = 3
# Learning rate (alpha, beta) and penalties of the follow-the-regularised-leader updates.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.01
# Characters that are turned into n-grams at a time.
CHARS_AT_ONCE = 1 << 20
# A text whose best language is less likely than this counts as unreadable when filtering.
LEAST_SCORE = 0.5

_SPREAD = np.uint32(0x9E3779B1)
_SHIFT = np.uint32(32 - 15)


def ngram_codes(text: str) -> Iterator[np.ndarray]:
    """Feature numbers of all runs of one to three characters of a lower-cased text."""
    for start in range(0, len(text), CHARS_AT_ONCE):
        part = text[max(0, start - 2):start + CHARS_AT_ONCE].lower()
        one = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), dtype="<u4") + np.uint32(1)
        two = one[:-1] * np.uint32(0x01000193) + one[1:]
        three = two[:-1] * np.uint32(0x01000193) + one[2:]
        for codes in (one, two, three):
            yield ((codes ^ (codes >> np.uint32(15))) * _SPREAD) >> _SHIFT


def term_counts(text: str) -> np.ndarray:
    counts = np.zeros(FEATURES, dtype=np.int64)
    for codes in ngram_codes(text):
        counts += np.bincount(codes, minlength=FEATURES)
    return counts


def weighted(counts: np.ndarray, terms: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF values of the features that occur in a text, scaled to length one."""
    values = (1 + np.log(counts)) * idf[terms]
    return values / max(np.sqrt(values @ values), 1e-12)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def chances(self, text: str) -> np.ndarray:
        counts = term_counts(text)
        terms = np.flatnonzero(counts)
        return softmax(weighted(counts[terms], terms, self.idf) @ self.weights[terms] / self.temperature)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; undetermined for a text without letters."""
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0
        chances = self.chances(text)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def fit_language_model(texts: Sequence[tuple[np.ndarray, np.ndarray, str]], idf: np.ndarray, seed: int = 8) -> LanguageModel:
    """Learn from (features, their counts, language) of texts: four fifths for the weights, the rest for the temperature."""
    languages = tuple(sorted({language for _, _, language in texts}))
    number = {language: i for i, language in enumerate(languages)}
    rows = [(terms, weighted(counts, terms, idf), number[language]) for terms, counts, language in texts]
    kept_apart = rows[::5] if len(rows) >= 10 else []
    learned = [row for i, row in enumerate(rows) if i % 5] if kept_apart else rows
    z = np.zeros((FEATURES, len(languages)))
    squares = np.zeros_like(z)

    def current(terms: np.ndarray | slice) -> np.ndarray:
        lead = z[terms]
        shrunk = np.sign(lead) * np.maximum(np.abs(lead) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(squares[terms])) / ALPHA + L2)

    order = np.random.default_rng(seed)
    for _ in range(EPOCHS):
        for i in order.permutation(len(learned)):
            terms, values, truth = learned[i]
            weights = current(terms)
            error = softmax(values @ weights)
            error[truth] -= 1
            gradient = values[:, None] * error
            grown = squares[terms] + gradient ** 2
            z[terms] += gradient - (np.sqrt(grown) - np.sqrt(squares[terms])) / ALPHA * weights
            squares[terms] = grown
    weights = current(slice(None))
    return LanguageModel(languages, idf, weights, fitted_temperature(kept_apart, weights))


def fitted_temperature(rows: Sequence[tuple[np.ndarray, np.ndarray, int]], weights: np.ndarray) -> float:
    """The temperature under which the true languages of ``rows`` are likeliest."""
    if not rows:
        return 1.0
    logits = np.array([values @ weights[terms] for terms, values, _ in rows])
    truth = np.array([row[2] for row in rows])
    grid = np.geomspace(0.05, 5, 60)
    loss = [-np.log(softmax(logits / t)[np.arange(len(rows)), truth] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def inverse_document_frequencies(labelled: DataFrame) -> np.ndarray:
    """IDF of every feature over all rows: each task counts its texts, Spark adds the counts up."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, found = np.zeros(FEATURES + 1, dtype=np.int64), np.zeros(FEATURES, dtype=bool)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                found[:] = False
                for codes in ngram_codes(text or ""):
                    found[codes] = True
                seen[:-1] += found
                seen[-1] += 1
        terms = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(seen[terms])], names=["term", "n"])

    counts = labelled.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    total = np.zeros(FEATURES + 1)
    for term, n in counts.collect():
        total[term] = n
    return np.log((1 + total[-1]) / (1 + total[:-1])) + 1


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """A model from all rows of (doc_id, text, lang); null texts and languages teach nothing.

    The weights are learned on the texts of each language that come first by the hash of their id.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    place = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (labelled.select("doc_id", "lang").withColumn("place", F.row_number().over(place))
              .where(F.col("place") <= TEXTS_PER_LANGUAGE).select("doc_id", "lang").distinct())
    sample = labelled.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"])
    rows = counted_features(sample).dropDuplicates(["doc_id", "lang"]).orderBy("doc_id", "lang").collect()
    texts = [(np.frombuffer(row.terms, "<u2").astype(np.int64), np.frombuffer(row.counts, "<u4"), row.lang) for row in rows]
    return fit_language_model(texts, inverse_document_frequencies(labelled))


def counted_features(texts: DataFrame) -> DataFrame:
    """The features of whole texts and how often each occurs, as bytes: what the driver learns from."""
    kept = [c for c in texts.columns if c != "text"]
    schema = StructType([*texts.select(kept).schema, *StructType.fromDDL("terms binary, counts binary").fields])
    arrow = to_arrow_schema(schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [term_counts(text) for text in batch.column("text").to_pylist()]
            terms = [np.flatnonzero(counts) for counts in found]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, kept),
                 pa.array([t.astype("<u2").tobytes() for t in terms], pa.binary()),
                 pa.array([counts[t].astype("<u4").tobytes() for counts, t in zip(found, terms)], pa.binary())],
                schema=arrow)

    return texts.mapInArrow(count, schema)


def predicted_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row, from its whole text alone.

    A null text or one without letters is undetermined, with score 0; repeated
    rows are judged alike; an empty table gives an empty result.
    """
    def scan(batches: Iterator[tuple[list, list]]) -> Iterator[list[tuple]]:
        for ids, texts in batches:
            yield [(doc_id, *model.predict(text)) for doc_id, text in zip(ids, texts)]

    return scan_texts(docs, scan, "lang_pred string, score double", id_col, text_col)


def drop_unreadable(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text has no letter or no language that is likelier than not.

    A model that knows no language drops nothing.
    """
    least = LEAST_SCORE if model.languages else 0.0

    def readable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.predict(text)[1] for text in batch.column(text_col).to_pylist()]
            yield batch.filter(pa.array(np.array(scores) >= least, type=pa.bool_()))

    return docs.mapInArrow(readable, docs.schema)


def taught(doc_id: Column) -> Column:
    """Whether a document may be learned from; the others are held out."""
    return F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_OF != HELD_OUT


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    learned = taught(F.col("doc_id"))
    return predicted_languages(docs, learn_languages(docs.where(learned))).select(
        "doc_id", F.coalesce(~learned, F.lit(False)).alias("held_out"), "lang_pred", "score")
