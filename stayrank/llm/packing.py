"""Packing documents into training sequences by bounded-space best fit.

Each task keeps a fixed number of open sequences.  The free space of every open
one is a bit of one large integer, so the fullest sequence that still takes a
piece is found by a shift and the lowest set bit.  When too many are open, the
fullest closes first: it is the one that could take the least.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrank.llm.encoding import text_encoder

OPEN_SEQUENCES = 8192
#: Ids gathered before they are placed, longest piece first.
_PLACED_AT_ONCE = 4_000_000


class BestFit:
    """Places pieces online into sequences of ``capacity`` with at most ``limit`` of them open."""

    def __init__(self, capacity: int, limit: int = OPEN_SEQUENCES) -> None:
        self.capacity, self.limit = capacity, limit
        self.free: list[list[int]] = [[] for _ in range(capacity + 1)]  # open sequences by free space
        self.sizes = 0  # bit n: some open sequence has n free
        self.open = self.started = 0

    def _take(self, space: int) -> int:
        held = self.free[space]
        sequence = held.pop()
        if not held:
            self.sizes ^= 1 << space
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence for a piece and the piece's offset there."""
        fitting = self.sizes >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.capacity, self.started
            self.started += 1
        left = space - length
        fullest = (self.sizes & -self.sizes).bit_length() - 1
        if left and self.open == self.limit and fullest < left:
            self._take(fullest)
        if left and self.open < self.limit:
            self.free[left].append(sequence)
            self.sizes |= 1 << left
            self.open += 1
        return sequence, self.capacity - space


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, words: bool = True,
                   open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """(doc_id, piece, start, length, ids, sequence_id, offset) of every piece of ``docs`` (doc_id, text).

    A document is its ids and ``end_id``; only longer ones than ``capacity``
    are cut, into pieces of that size and a rest.  ``ids`` holds 32-bit
    little-endian integers; a sequence is filled without gaps from offset 0.
    Each task packs its own rows, which leaves a few part-filled sequences per
    task.  A null text counts as empty and gives one piece of length 1;
    repeated rows are packed each; an empty table gives an empty result.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, fit = text_encoder(tokenizer, words), BestFit(capacity, open_sequences)
        base, end = TaskContext.get().partitionId() << 40, np.array([end_id], "<u4").tobytes()
        pieces: list[tuple] = []
        held = 0
        for batch in batches:
            for number, text in zip(batch.column(0), batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                pieces += [(number, at // capacity, at, ids[4 * at:4 * (at + capacity)])
                           for at in range(0, len(ids) // 4, capacity)]
                held += len(ids) // 4
                if held >= _PLACED_AT_ONCE:
                    yield _placed(pieces, fit, base)
                    pieces, held = [], 0
        if pieces:
            yield _placed(pieces, fit, base)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        pack, f"doc_id {kind}, piece int, start long, length long, ids binary, sequence_id long, offset long")


def _placed(pieces: list[tuple], fit: BestFit, base: int) -> pa.RecordBatch:
    pieces.sort(key=lambda p: -len(p[3]))
    places = [fit.place(len(p[3]) // 4) for p in pieces]
    number, piece, start, ids = zip(*pieces)
    return pa.RecordBatch.from_arrays([
        pa.array([n.as_py() for n in number], number[0].type), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
        pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()),
        pa.array([base + s for s, _ in places], pa.int64()), pa.array([o for _, o in places], pa.int64())],
        names=["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"])
