"""Packing documents into token sequences of nearly equal length.

Every task tokenizes its documents and packs them as they stream by: runs that
fill a window become a sequence at once; the remainders gather in groups of
about ``WINDOWS`` windows, and each group is dealt to its windows by
Karmarkar-Karp differencing.  No shuffle is needed and memory is bounded by one
group, whatever the size of the table or of a source.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tillscope.llm.texts import DOCUMENTS, scan_texts
from tillscope.llm.vocabularies import BYTE_VOCABULARY, byte_vocabulary
from tillscope.sources.tables import read_table

CAPACITY = 1024
# Windows of one differencing group, the free room left in each (so that nearly
# equal windows also fit), and the longest piece of a remainder.
WINDOWS = 128
SLACK = 2
LONGEST_PIECE = 256
END_ID = 0

PIECES = ("start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "ids array<int>")
ROWS_AT_ONCE = 4096


def token_ids(text: str | None, path: str) -> np.ndarray:
    """The ids of a whole text and the closing id (that alone for a null or empty text)."""
    return np.append(byte_vocabulary(path).ids(text or ""), END_ID).astype("<u4")


def balanced_windows(sizes: Sequence[int], windows: int) -> list[list[int]]:
    """Deal item numbers to windows with nearly equal sums (multiway differencing).

    Each item starts as a partition of its own.  The two partitions with the
    widest spread are merged over and over, the fullest window of one with the
    emptiest of the other, so that opposing imbalances cancel.
    """
    heap = []
    for item, size in enumerate(sizes):
        sums = np.zeros(windows, dtype=np.int64)
        sums[0] = size
        heap.append((-size, item, sums, [(item,), *[()] * (windows - 1)]))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, order, sums, items = heapq.heappop(heap)
        _, _, other_sums, other_items = heap[0]
        sums = sums + other_sums[::-1]
        items = [a + b for a, b in zip(items, reversed(other_items))]
        ranked = np.argsort(-sums, kind="stable")
        sums = sums[ranked]
        heapq.heapreplace(heap, (int(sums[-1] - sums[0]), order, sums, [items[i] for i in ranked]))
    return [list(window) for window in heap[0][3]] if heap else []


def fitting_windows(sizes: Sequence[int], capacity: int = CAPACITY) -> list[list[int]]:
    """Balanced windows that all fit: one more window whenever the fullest exceeds the capacity."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        dealt = balanced_windows(sizes, windows)
        if all(sum(sizes[i] for i in window) <= capacity for window in dealt):
            return [window for window in dealt if window]
        windows += 1


class _Packer:
    """Packs one task's documents; a piece is (doc_id, start, ids, doc_tokens)."""

    def __init__(self, first_sequence: int, capacity: int) -> None:
        self.sequence, self.capacity = first_sequence, capacity
        self.waiting: list[tuple] = []
        self.tokens = 0
        self.room = WINDOWS * (capacity - SLACK)

    def add(self, doc_id, ids: np.ndarray) -> Iterator[tuple]:
        full = len(ids) - len(ids) % self.capacity
        for start in range(0, full, self.capacity):
            yield from self._sequence([(doc_id, start, ids[start:start + self.capacity], len(ids))])
        start = full
        while start < len(ids):
            size = min(LONGEST_PIECE, len(ids) - start, self.room - self.tokens)
            self.waiting.append((doc_id, start, ids[start:start + size].copy(), len(ids)))
            self.tokens += size
            start += size
            if self.tokens == self.room:
                yield from self._deal()

    def finish(self) -> Iterator[tuple]:
        """The last group: windows as full as before, and what is over in one shorter sequence."""
        keep = self.tokens // (self.capacity - SLACK) * (self.capacity - SLACK)
        rest, self.waiting, left = self.waiting, [], keep
        last = []
        for doc_id, start, ids, total in rest:
            if left:
                self.waiting.append((doc_id, start, ids[:left], total))
            if len(ids) > left:
                last.append((doc_id, start + left, ids[left:], total))
            left = max(0, left - len(ids))
        yield from self._deal()
        if last:
            yield from self._sequence(last)

    def _deal(self) -> Iterator[tuple]:
        if self.waiting:
            for window in fitting_windows([len(piece[2]) for piece in self.waiting], self.capacity):
                yield from self._sequence([self.waiting[i] for i in sorted(window)])
        self.waiting, self.tokens = [], 0

    def _sequence(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, total in pieces:
            yield doc_id, start, len(ids), zlib.crc32(ids.tobytes()), total, self.sequence, offset, ids
            offset += len(ids)
        self.sequence += 1


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per piece of a document: where it comes from, where it goes, and its token ids.

    The pieces of a document are disjoint and cover all its ids, which end with
    id 0.  Null and empty texts are that one id.  Repeated rows are packed each
    time; null ids stay null; an empty table gives no pieces.  ``docs`` should
    be a stored table: sequence numbers hold the number of the input partition.
    """
    def pack(batches: Iterator[tuple[list, list]]) -> Iterator[list[tuple]]:
        packer = _Packer(TaskContext.get().partitionId() << 36, capacity)
        rows: list[tuple] = []
        for ids, texts in batches:
            for doc_id, text in zip(ids, texts):
                rows.extend(packer.add(doc_id, token_ids(text, vocabulary)))
                if len(rows) >= ROWS_AT_ONCE:
                    yield rows
                    rows = []
        yield [*rows, *packer.finish()]

    return scan_texts(docs, pack, PIECES, id_col, text_col)


def packed_pieces(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Where every piece lies, without its ids."""
    return pack_documents(docs, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY)).drop("ids")


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return packed_pieces(read_table(spark, data_dir, DOCUMENTS))
