"""Removal of passages that occur more than once in the corpus.

A passage is measured in bytes or in words.  A unit goes when a window of the
measure's length covers it that also starts anywhere else.  Windows are sorted out
by refinement, many at a time at first and one by one only where repeated passages
begin and end:

1. Each window is filed under an anchor, the position in it where a few units
   hash lowest.  Equal windows have equal anchors in equal places.
2. Neighbouring windows with one anchor form a run.  Its core, the units that all
   windows so far from the anchor share, must occur again if any of them does;
   when the whole run occurs again, so does each of its windows.
3. Runs that neither rule settles are cut into shorter ones, in the end into
   single windows, where both rules are one.

Every step is a count by key with partial sums, so a passage that fills a large
part of the corpus is no heavier for any task than others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillscope.llm.texts import DOCUMENTS, stored
from tillscope.sources.tables import read_table


@dataclass(frozen=True)
class Measure:
    """How long a repeated passage must be, and the steps by which its windows are told apart.

    ``spreads`` says how far from each other the windows of a run may start, refinement
    by refinement; the first is also the number of positions that can be an anchor.
    ``stretch`` is the longest power of two in a window, ``anchor`` the units of an anchor.
    """

    window: int
    spreads: tuple[int, ...]
    stretch: int
    anchor: int
    words: bool = False

    @property
    def least_bytes(self) -> int:
        """Shorter texts hold no window."""
        return 2 * self.window - 1 if self.words else self.window


BYTES = Measure(400, (273, 16, 1), 256, 16)
WORDS = Measure(50, (35, 4, 1), 32, 4, words=True)
# Window starts that are looked at together.
STARTS_AT_ONCE = 1 << 20

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_OFFSET = np.uint64(0xC2B2AE3D27D4EB4F)
_HIGH = np.uint64(0xFFFFFFFF00000000)
_LOW = np.uint64(0xFFFFFFFF)
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LETTERS = np.random.default_rng(9).integers(0, 1 << 64, size=256, dtype=np.uint64)
# Letters that are hashed at a time.
LETTERS_AT_ONCE = 1 << 20

SPAN = "struct<start: int, end: int>"
RUNS = "key long, start int, last int, core long, context long"


def mixed(value: np.ndarray) -> np.ndarray:
    """Hashes of 64-bit values; different values have different hashes."""
    value = value ^ (value >> np.uint64(32))
    value *= _OFFSET
    return value ^ (value >> np.uint64(29))


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of stretches from the hashes of two parts that cover them."""
    return mixed((left * _FACTOR) ^ (right + _OFFSET))


@dataclass(frozen=True)
class Block:
    """Windows that start at ``first`` and after: their hashes and anchors, and the hashes of shorter stretches."""

    measure: Measure
    first: int
    windows: np.ndarray
    anchors: np.ndarray
    stretches: dict[int, np.ndarray]

    def cores(self, at: np.ndarray, spread: int) -> np.ndarray:
        """Hashes of what windows share that start at ``at`` or up to ``spread - 1`` bytes before."""
        size = self.measure.window - spread + 1
        if size in self.stretches:
            return self.stretches[size][at]
        half = self.stretches[self.measure.stretch]
        return joined(half[at], half[at + size - self.measure.stretch])


def blocks(data: np.ndarray, measure: Measure) -> Iterator[Block]:
    """The windows of an array of bytes or word codes, a bounded number at a time."""
    for first in range(0, len(data) - measure.window + 1, STARTS_AT_ONCE):
        part = np.ascontiguousarray(data[first:first + STARTS_AT_ONCE + measure.window - 1])
        count = len(part) - measure.window + 1
        value, size, stretches = part, 1, {}
        if not measure.words:
            value, size = np.ndarray((len(part) - 7,), np.uint64, part, 0, (1,)), 8
            value = mixed(value * _FACTOR)
        while size < measure.stretch:
            value = joined(value[:-size], value[size:])
            size *= 2
            stretches[size] = value
        windows = joined(value[:count], value[measure.window - size:][:count])
        anchors = measure.spreads[0]
        places = count + anchors - 1
        lowest, size = (stretches[measure.anchor][:places] & _HIGH) | np.arange(places, dtype=np.uint64), 1
        while 2 * size <= anchors:
            lowest = np.minimum(lowest[:-size], lowest[size:])
            size *= 2
        lowest = np.minimum(lowest[:count], lowest[anchors - size:][:count])
        yield Block(measure, first, windows, (lowest & _LOW).astype(np.int64), stretches)


def text_runs(data: np.ndarray, begins: np.ndarray, stops: np.ndarray, measure: Measure,
              spread: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(range number, start, last, core, context) of the runs of all windows that start in the ranges.

    Ranges (``begins`` to before ``stops``) are in order and apart.
    """
    for block in blocks(data, measure):
        count = len(block.windows)
        distance = block.anchors - np.arange(count)
        changes = np.diff(block.anchors) != 0
        if spread < measure.spreads[0]:
            changes |= np.diff(distance // spread) != 0
        edges = np.concatenate([[0, count], np.flatnonzero(changes) + 1, begins - block.first, stops - block.first])
        edges = np.unique(edges[(edges >= 0) & (edges <= count)])
        start, last = edges[:-1], edges[1:] - 1
        number = np.searchsorted(begins, start + block.first, side="right") - 1
        inside = (number >= 0) & (last + block.first < stops[number])
        number, start, last = number[inside], start[inside], last[inside]
        core = block.cores(start + distance[start] % spread, spread)
        yield (number, start + block.first, last + block.first, core.view(np.int64),
               joined(block.windows[start], block.windows[last]).view(np.int64))


def bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The adjoining bytes of a string or binary column without nulls, and where each value begins."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def word_places(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the words of adjoining texts begin and end, and how many words lie before each text's start and the end."""
    letter = ~_BLANK[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    begins = np.flatnonzero(letter & (edge[:-1] | ~np.concatenate([[False], letter[:-1]])))
    ends = np.flatnonzero(letter & (edge[1:] | ~np.concatenate([letter[1:], [False]]))) + 1
    return begins, ends, np.searchsorted(begins, offsets)


def word_codes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word."""
    sizes, codes, start = ends - begins, np.zeros(len(begins), dtype=np.uint64), 0
    total = np.cumsum(sizes)
    powers = np.full(int(sizes.max(initial=1)), _FACTOR)
    np.multiply.accumulate(powers, out=powers)
    while start < len(sizes):
        before = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, before + LETTERS_AT_ONCE, side="right")))
        size = sizes[start:stop]
        first = np.cumsum(size) - size
        place = np.arange(int(size.sum())) - np.repeat(first, size)
        letters = _LETTERS[data[np.repeat(begins[start:stop], size) + place]] ^ place.astype(np.uint64)
        codes[start:stop] = np.add.reduceat(letters * powers[place], first)
        start = stop
    return joined(codes, sizes.astype(np.uint64))


def units_of(column: pa.Array, measure: Measure) -> tuple[np.ndarray, np.ndarray]:
    """The adjoining bytes or word codes of a column of texts, and where each text begins."""
    data, offsets = bytes_of(column)
    if not measure.words:
        return data, offsets
    begins, ends, words = word_places(data, offsets)
    return word_codes(data, begins, ends), words


def runs_of(texts: DataFrame, measure: Measure, spread: int) -> DataFrame:
    """The runs of every text of (key, text), or only those in its ``open`` ranges if it has that column."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(0).to_numpy()
            data, offsets = units_of(batch.column(1), measure)
            text = np.arange(len(keys))
            begins, stops = offsets[:-1], offsets[1:] - measure.window + 1
            if batch.num_columns > 2:
                text, start, last = listed_ranges(batch.column(2))
                order = np.lexsort((start, text))
                text, begins, stops = text[order], (offsets[text] + start)[order], (offsets[text] + last + 1)[order]
            whole = stops > begins
            text, begins, stops = text[whole], begins[whole], stops[whole]
            if not len(text):
                continue
            for number, start, last, core, context in text_runs(data, begins, stops, measure, spread):
                owner = text[number]
                columns = keys[owner], start - offsets[owner], last - offsets[owner], core, context
                kinds = pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64()
                yield pa.RecordBatch.from_arrays([pa.array(v, kind) for v, kind in zip(columns, kinds)],
                                                 names=["key", "start", "last", "core", "context"])

    return texts.mapInArrow(find, RUNS)


def listed_ranges(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, start, last) of all ranges in a column of lists; nulls hold none."""
    rows = np.repeat(np.arange(len(column)), column.value_lengths().fill_null(0).to_numpy())
    fields = column.flatten()
    return rows, *(fields.field(i).to_numpy().astype(np.int64) for i in range(2))


def settled(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(key, start, last) of the runs that occur again, and of those to be refined.

    Of equal runs that occur again one is refined as well when another run shares
    their core only: their windows may be what that run's windows repeat.  Equal
    runs are counted before they meet, so a core that fills a large part of the
    corpus is one row for each way it goes on.
    """
    runs = stored(runs, "runs")
    contexts = stored(runs.groupBy("core", "context").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "start", "last")).alias("first")), "contexts")
    several = contexts.where("n > 1")
    again = runs.join(several.select("core", "context"), ["core", "context"], "left_semi").select("key", "start", "last")
    # A core needs refining when it goes on in several ways.
    cores = contexts.groupBy("core").agg(F.count(F.lit(1)).alias("ways"), F.min("n").alias("fewest")).where(
        "ways > 1 and fewest = 1").select("core")
    return again, contexts.join(cores, "core", "left_semi").select("first.*")


def by_key(ranges: DataFrame, name: str) -> DataFrame:
    return ranges.groupBy("key").agg(F.collect_set(F.struct("start", "last")).alias(name))


def covered_spans(start: np.ndarray, last: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximal (start, end) of the units covered by the windows from each ``start`` to its ``last``."""
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate(last[order] + window) if len(order) else last
    new = np.flatnonzero(start[1:] > end[:-1]) + 1
    return start[np.r_[0, new]] if len(order) else start, end[np.r_[new - 1, len(end) - 1]] if len(order) else end


RESULT = f"n_bytes long, spans array<{SPAN}>, kept_sha256 string, kept binary"


def finished(rows: DataFrame, measure: Measure, with_text: bool) -> DataFrame:
    """``RESULT`` and all columns but the text for rows of (text, again, open, ...); ``again`` are known repeats.

    A row with open runs has no result yet and keeps its text instead.
    """
    others = [field for field in rows.schema if field.name != "text"]
    result = StructType([*others, *StructType.fromDDL(f"text binary, {RESULT}").fields])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(result)
        for batch in batches:
            if not batch.num_rows:
                continue
            texts = batch.column("text")
            is_open = batch.column("open").value_lengths().fill_null(0).to_numpy() > 0
            data, offsets = bytes_of(texts)
            word_begins, _, words = word_places(data, offsets) if measure.words else (None, None, None)
            text, start, last = listed_ranges(batch.column("again"))
            ranges = np.searchsorted(text, np.arange(batch.num_rows + 1))
            columns = []
            for i in range(batch.num_rows):
                own, mine = data[offsets[i]:offsets[i + 1]], slice(ranges[i], ranges[i + 1])
                if is_open[i]:
                    columns.append((len(own), None, None, None))
                    continue
                begins, ends = covered_spans(start[mine], last[mine], measure.window)
                if measure.words:
                    # A span ends where the next word begins.
                    places = np.append(word_begins[words[i]:words[i + 1]] - offsets[i], len(own))
                    begins, ends = places[begins], places[ends]
                kept = b"".join(own[a:b].tobytes() for a, b in zip(np.r_[0, ends], np.r_[begins, len(own)]))
                columns.append((len(own), [{"start": a, "end": b} for a, b in zip(begins.tolist(), ends.tolist())],
                                hashlib.sha256(kept).hexdigest(), kept if with_text else None))
            kept_texts = pc.if_else(pa.array(is_open), texts, pa.scalar(None, texts.type))
            arrays = [*(batch.column(field.name) for field in others), kept_texts,
                      *(pa.array(values, field.type) for values, field in zip(zip(*columns), list(schema)[-4:]))]
            yield pa.RecordBatch.from_arrays([a.cast(f.type) for a, f in zip(arrays, schema)], schema=schema)

    return rows.mapInArrow(finish, result)


def without_repeats(docs: DataFrame, with_text: bool = True, id_col: str = "doc_id",
                    text_col: str = "text", measure: Measure = BYTES) -> DataFrame:
    """``row`` (all columns but the text), ``n_bytes``, ``spans``, ``kept_sha256`` and ``kept`` of every row.

    ``spans`` are the removed byte ranges of the UTF-8 text, ``kept`` what remains
    (left out unless ``with_text``).  Null texts are empty.  Copies of a text,
    repeated rows among them, remove each other once they are as long as a window;
    shorter texts stay whole.  An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.struct(*[c for c in docs.columns if c != text_col]).alias("row"), text.alias("text"),
                       F.xxhash64(id_col, text_col).alias("key"))
    again, open_runs = settled(runs_of(
        rows.where(F.octet_length("text") >= measure.least_bytes).select("key", "text"), measure, measure.spreads[0]))
    ranges = again.withColumn("open", F.lit(False)).unionByName(open_runs.withColumn("open", F.lit(True)))
    ranges = ranges.groupBy("key").agg(*[
        F.collect_set(F.when(F.col("open") == is_open, F.struct("start", "last"))).alias(name)
        for name, is_open in (("again", False), ("open", True))])
    judged = stored(finished(rows.join(ranges, "key", "left"), measure, with_text), "judged")

    rest = judged.where(F.col("text").isNotNull()).select("key", "row", "text", "again", "open")
    texts, later = rest.select("key", "text", "open"), None
    for spread in measure.spreads[1:]:
        again, open_runs = settled(runs_of(texts, measure, spread))
        later = again if later is None else later.unionByName(again)
        texts = rest.select("key", "text").join(by_key(open_runs, "open"), "key")
    more = F.concat("again", F.coalesce("later", F.array()))
    rest = rest.drop("open").join(by_key(later, "later"), "key", "left").select(
        "key", "row", "text", more.alias("again"), F.array().cast("array<int>").alias("open"))
    columns = ["row", "n_bytes", "spans", "kept_sha256", "kept"]
    return judged.where(F.col("text").isNull()).select(columns).unionByName(
        finished(rest, measure, with_text).select(columns))


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", measure: Measure = BYTES) -> DataFrame:
    """``docs`` with the repeated passages cut out of its texts; rows with nothing left go.

    A character that loses a part of its bytes goes as a whole, and so do
    replacement characters in a text that is cut.  Null and empty texts become
    or stay empty.
    """
    cut = without_repeats(docs, True, id_col, text_col, measure)
    text = F.when(F.size("spans") == 0, F.col("kept").cast("string")).otherwise(
        F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit("")))
    return cut.where((F.col("n_bytes") == 0) | (F.octet_length("kept") > 0)).select(
        *[text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is removed from every document for occurring twice, and the digest of what stays."""
    cut = without_repeats(read_table(spark, data_dir, DOCUMENTS), with_text=False)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cut.select("row.doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                      "kept_sha256")
