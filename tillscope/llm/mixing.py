"""Mixing sources to target shares by iterative proportional fitting.

Token weights are summed per (source, language, topic) cell and raked until
each margin has its target share; documents are then drawn with the calibrated
probability of their cell.  Only the small table of cells is iterated on, and
everything is built-in DataFrame work.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillscope.llm.texts import DOCUMENTS, stored
from tillscope.sources.tables import read_table

MARGINS = ("source", "lang", "topic")
# Target share of a margin's value: its share of the tokens to this power, made to sum to one.
SMOOTHING = 0.9
# Raking stops when every margin is this close to its target, or when a round of
# passes takes less than this part off the largest distance.
TOLERANCE = 1e-3
LEAST_GAIN = 0.01
PASSES_AT_ONCE = 4
MAX_PASSES = 400
CELLS_PER_TASK = 200_000
BYTES_PER_TOKEN = 4
SEED = 20


def text_topic(text: Column) -> Column:
    """A coarse topic from a text's make-up: tables, marked-up noise, or prose by length."""
    size = F.greatest(F.length(text), F.lit(1))
    return (F.when(text.isNull() | (F.length(text) == 0), "empty")
            .when(F.regexp_count(text, F.lit(r"\|")) / size > 0.02, "table")
            .when(F.regexp_count(text, F.lit(r"[#*$%&<>]")) / size > 0.02, "markup")
            .when(size < 1000, "snippet").when(size < 8000, "article").otherwise("long-form"))


def target_shares(cells: DataFrame, margin: str, targets: Mapping[str, float] | None) -> DataFrame:
    """Adds ``target_<margin>``: the given share of each value, or its smoothed share of the tokens.

    Given shares are scaled to sum to one; a value without one gets the smallest
    given share, or none if it has no tokens.
    """
    by_value = cells.groupBy(margin).agg(F.sum("tokens").alias("total"))
    if targets is None:
        share = F.pow(F.greatest(F.col("total"), F.lit(1e-9)), F.lit(SMOOTHING))
    else:
        share = F.when(F.col("total") > 0, float(min(targets.values()))).otherwise(0.0)
        for value, wanted in targets.items():
            share = F.when(F.col(margin) == value, float(wanted)).otherwise(share)
    shares = by_value.select(F.col(margin).alias("value"), share.alias("share"))
    whole = shares.agg(F.sum("share").alias("whole"))
    shares = shares.crossJoin(F.broadcast(whole)).select("value", (F.col("share") / F.col("whole")).alias(f"target_{margin}"))
    return cells.join(shares, cells[margin].eqNullSafe(shares["value"])).drop("value")


def raked_cells(cells: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None) -> DataFrame:
    """Cells (source, lang, topic, tokens) with ``probability``, the chance to draw each of their documents.

    A pass scales the weights to each margin in turn, those with given targets
    last.  Where the smoothed shares of the other margins stand in the way of
    given targets, the given ones alone are raked on.  Given targets that no
    weights can reach raise a ValueError; smoothed shares are met as nearly as
    the cells allow.  Probabilities are the adjustments divided by the largest
    one, so drawn tokens follow the targets and none is drawn twice.
    """
    targets = {margin: shares for margin, shares in (targets or {}).items() if shares}
    for margin in MARGINS:
        cells = target_shares(cells, margin, targets.get(margin))
    cells = stored(cells, "mix-cells")
    # A table that one task holds easily needs no shuffle in any pass.
    tasks = max(1, -(-cells.count() // CELLS_PER_TASK))
    cells = cells.coalesce(tasks)
    whole = cells.agg(F.sum("tokens").alias("whole"))
    cells = cells.crossJoin(F.broadcast(whole)).withColumn("share", F.col("tokens") / F.greatest("whole", F.lit(1e-9)))
    given = [margin for margin in MARGINS if margin in targets]
    raked = raked_to(cells.withColumn("weight", F.col("share")),
                     [*(margin for margin in MARGINS if margin not in targets), *given], tasks)
    if given:
        if margin_error(raked, given) > TOLERANCE:
            raked = raked_to(raked, given, tasks)
        report_missed(raked, targets)
    adjustment = F.when(F.col("share") > 0, F.col("weight") / F.col("share")).otherwise(F.lit(1.0))
    adjusted = raked.select(*MARGINS, "tokens", adjustment.alias("adjustment"))
    largest = adjusted.agg(F.max("adjustment").alias("largest"))
    return adjusted.crossJoin(F.broadcast(largest)).select(
        *MARGINS, "tokens", (F.col("adjustment") / F.col("largest")).alias("probability"))


def raked_to(raked: DataFrame, margins: Sequence[str], tasks: int) -> DataFrame:
    """Cells whose weights are scaled to the targets of ``margins`` until they are met or come no closer."""
    last = None
    for _ in range(0, MAX_PASSES, PASSES_AT_ONCE):
        for _ in range(PASSES_AT_ONCE):
            for margin in margins:
                reached = F.sum("weight").over(Window.partitionBy(margin))
                raked = raked.withColumn("weight", F.when(
                    reached > 0, F.col("weight") * F.col(f"target_{margin}") / reached).otherwise(F.lit(0.0)))
        raked = stored(raked, "mix-weights").coalesce(tasks)
        error = margin_error(raked, margins)
        if error <= TOLERANCE or last is not None and last - error <= LEAST_GAIN * last:
            break
        last = error
    return raked


def margin_error(cells: DataFrame, margins: Sequence[str] = MARGINS) -> float:
    """Largest distance of a margin's share from its target."""
    errors = None
    for margin in margins:
        off = cells.groupBy(margin).agg(
            F.abs(F.sum("weight") - F.first(f"target_{margin}")).alias("off")).agg(F.max("off").alias("off"))
        errors = off if errors is None else errors.unionByName(off)
    return errors.agg(F.max("off")).first()[0] or 0.0


def report_missed(cells: DataFrame, targets: Mapping[str, Mapping[str, float]]) -> None:
    """Raise a ValueError that names the given targets which the weights of ``cells`` miss."""
    if cells.agg(F.sum("tokens")).first()[0] in (None, 0):
        return
    missed = []
    for margin, shares in targets.items():
        reached = {row[0]: (row[1], row[2]) for row in cells.where(F.col(margin).isin(list(shares))).groupBy(margin).agg(
            F.sum("weight"), F.first(f"target_{margin}")).collect()}
        for value, wanted in shares.items():
            share, target = reached.get(value, (0.0, wanted))
            if abs(share - target) > 10 * TOLERANCE:
                missed.append(f"{margin} {value!r}: {share:.3f} instead of {target:.3f}")
    if missed:
        raise ValueError("No mix of these documents has the target shares; nearest: " + "; ".join(missed))


def mixed(docs: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None, text_col: str = "text",
          seed: int = SEED) -> DataFrame:
    """``row`` (all columns of ``docs``), the margins, ``n_tokens``, ``probability`` and ``sampled`` of every row.

    Null sources and languages are values of their own; empty texts have no
    tokens and are drawn like the rest of their cell.  Repeated rows are drawn
    one by one; an empty table gives an empty result.  ``docs`` should be a
    stored table, so that a lost task draws the same numbers again.
    """
    rows = docs.select(
        F.struct("*").alias("row"), F.rand(seed).alias("draw"),
        F.col("source").alias("source"), F.col("lang").alias("lang"), text_topic(F.col(text_col)).alias("topic"),
        F.ceil(F.coalesce(F.octet_length(F.col(text_col)), F.lit(0)) / BYTES_PER_TOKEN).alias("n_tokens"))
    cells = raked_cells(rows.groupBy(*MARGINS).agg(F.sum("n_tokens").cast("double").alias("tokens")), targets)
    cells = cells.select("probability", *[F.col(m).alias(f"cell_{m}") for m in MARGINS])
    same = [rows[m].eqNullSafe(cells[f"cell_{m}"]) for m in MARGINS]
    return rows.join(cells, same).select(
        "row", *MARGINS, "n_tokens", "probability", (F.col("draw") < F.col("probability")).alias("sampled"))


def mix_sources(docs: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None,
                text_col: str = "text", seed: int = SEED) -> DataFrame:
    """The drawn rows of ``docs``."""
    return mixed(docs, targets, text_col, seed).where("sampled").select("row.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's cell, its calibrated probability and whether it is drawn."""
    return mixed(read_table(spark, data_dir, DOCUMENTS)).select(
        "row.doc_id", *MARGINS, "n_tokens", "probability", "sampled")
