"""From raw documents to training sequences: the stages of the corpus pipeline, in order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm import language, mixing, packing, repeats, simhash
from tillscope.llm.texts import DOCUMENTS, stored
from tillscope.sources.tables import read_table


def readable(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents in a language that the labelled ones among them teach to recognise.

    Null texts and texts without letters go; without labelled documents every row stays.
    """
    return language.drop_unreadable(docs, language.learn_languages(docs.where(language.taught(F.col("doc_id")))))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group.

    Texts without words are one group, null ones among them; of repeated rows one stays.
    """
    return simhash.drop_near_duplicates(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages of fifty words or more that occur more than once, wherever they do.

    Documents with nothing left go; null and empty texts stay.
    """
    return repeats.cut_repeats(docs, measure=repeats.WORDS).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A sample whose tokens follow the target shares of sources, languages and topics.

    A null source or language is a value of its own; repeated rows are drawn each for itself.
    """
    return mixing.mix_sources(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences: one row per piece of a document; a null or empty text is one closing token."""
    return packing.packed_pieces(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", readable),
    ("near_duplicates", one_of_each),
    ("repeated_passages", without_repeats),
    ("mixing", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents; each stage's result is stored before the next one reads it."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, data_dir)
