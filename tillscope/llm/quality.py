"""Rule-based quality filter for documents.

A table of thresholds is compiled into one Spark projection over word, symbol,
stop-word and line measures of each text.  Everything stays in built-in column
functions and inside the row, so no text is shuffled, however long or frequent.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm.texts import DOCUMENTS, words_of
from tillscope.sources.tables import read_table

WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
SYMBOLS = "#*$%&|<>"

# Frequent function words of the corpus languages (English, German, French, Spanish).
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "with", "are", "this", "be", "was", "on", "at",
    "der", "die", "das", "und", "ist", "nicht", "ein", "eine", "für", "von", "mit", "auf", "den", "des", "als",
    "le", "la", "les", "et", "un", "une", "du", "que", "pour", "dans", "est", "par", "pas", "qui",
    "el", "los", "las", "y", "de", "en", "por", "con", "del", "se", "una", "no",
)


@dataclass(frozen=True)
class Rule:
    """A document passes when ``low <= measure <= high``; an open end is None."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None

    def passes(self) -> Column:
        value, ok = F.col(self.measure), F.lit(True)
        if self.low is not None:
            ok = ok & (value >= self.low)
        if self.high is not None:
            ok = ok & (value <= self.high)
        return ok


RULES = (
    Rule("word_length", "mean_word_chars", 2.0, 15.0),
    Rule("symbols", "symbols_per_word", None, 0.25),
    Rule("stop_words", "stop_word_ratio", 0.02, None),
    Rule("repeated_lines", "dup_line_ratio", None, 0.3),
)


def quality_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and ratios of every text, one row per input row.

    ``n_repeat_words`` counts the words inside eight-word windows that occur at
    least twice in the text.  Window hashes are compared first; only texts with
    a repeated one sort their windows to find which words those cover.
    A null or blank text has zero words and zero for every measure.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    stop_words = [*STOP_WORDS, *(w.capitalize() for w in STOP_WORDS)]

    base = docs.select(
        F.col(id_col).alias("doc_id"),
        words_of(F.col(text_col)).alias("words"),
        lines.alias("lines"),
        (F.length(text) - F.regexp_count(text, F.lit(r"[\x20\x09-\x0D]"))).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
    )
    counted = base.select(
        "doc_id", "word_chars", "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: w.isin(stop_words))).alias("n_stop_words"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("run1"),
    )
    # Hashes of runs of 2, 4 and 8 words, each from two of the runs before.  A text
    # without a repeated shorter run has no repeated window and skips the rest.
    for size in (1, 2, 4):
        repeats = F.size(F.array_distinct(f"run{size}")) < F.size(f"run{size}")
        counted = counted.withColumn(f"run{2 * size}", F.when(
            repeats & (F.size(f"run{size}") > size), _doubled(f"run{size}", size))).drop(f"run{size}")
    counted = counted.withColumnRenamed(f"run{WINDOW}", "windows")
    starts = _repeated_starts(counted)
    covered = F.transform("starts", lambda s, j: F.least(
        F.lit(WINDOW), F.coalesce(F.get("starts", j + 1) - s, F.lit(WINDOW))))
    n_words = F.greatest(F.col("n_words"), F.lit(1))
    return starts.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long")
        .alias("n_repeat_words"),
        (F.col("word_chars") / n_words).alias("mean_word_chars"),
        (F.col("n_symbols") / n_words).alias("symbols_per_word"),
        (F.col("n_stop_words") / n_words).alias("stop_word_ratio"),
        (F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1))).alias("dup_line_ratio"),
    )


def _doubled(runs: str, size: int) -> Column:
    """Hashes of the runs twice as long, from the hashes of runs of ``size`` words."""
    later = F.slice(runs, size + 1, F.size(runs) - size)
    return F.zip_with(F.slice(runs, 1, F.size(runs) - size), later, lambda a, b: F.xxhash64(a, b))


def _repeated_starts(windows: DataFrame) -> DataFrame:
    """Adds ``starts``: ordered positions of the windows that occur more than once (null: none)."""
    repeated = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = windows.withColumn("ordered", F.when(repeated, F.sort_array(
        F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))).drop("windows")

    def twin(entry: Column, at: Column) -> Column:
        before = F.when(at > 0, F.get("ordered", at - 1)["h"])
        return F.coalesce(before == entry["h"], F.lit(False)) | F.coalesce(
            F.get("ordered", at + 1)["h"] == entry["h"], F.lit(False))

    return ordered.withColumn(
        "starts", F.sort_array(F.transform(F.filter("ordered", twin), lambda e: e["i"]))).drop("ordered")


def quality_verdicts(docs: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Measures, the base check and the verdict of the rule table for every row.

    ``base_failed``: under 20 words, or over 30 % of the words in repeated
    windows.  ``kept``: the base check and every rule passed.  ``failed_rules``
    names the rules that did not.  Null ids stay null; repeated rows are judged
    one by one; an empty table gives an empty result.
    """
    measured = quality_measures(docs, id_col, text_col)
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    failed = F.array_compact(F.array(*[F.when(~r.passes(), F.lit(r.name)) for r in rules])) if rules \
        else F.array().cast("array<string>")
    passed = reduce(lambda a, b: a & b, [r.passes() for r in rules], F.lit(True))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & passed).alias("kept"),
        failed.alias("failed_rules"), "mean_word_chars", "symbols_per_word", "stop_word_ratio",
        "dup_line_ratio")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict of every document."""
    return quality_verdicts(read_table(spark, data_dir, DOCUMENTS))
