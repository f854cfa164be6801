"""Exact repeats of long word runs across and within documents, found by fixed-block anchors.

Every document is cut into non-overlapping reference blocks of half a window.
A window that occurs twice covers a whole reference block of its first text,
so probing the blocks with every rolling run of that length finds a place
inside each repeat.  Hits are extended to whole windows, whose union gives the
maximal repeated runs.

Documents are dealt into groups of bounded size.  A group sends each distinct
run hash once, so a passage shared by many documents adds one entry per group
and no pairs are formed.  The hashes of a group travel as sorted arrays, cut
by their leading bits; run hashes take 4 bytes each and only choose which
windows are looked at, windows are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrank.llm.arrays import (binary_column, from_binary, text_buffers, whole_groups, window_hashes,
                                 word_hashes, word_spans)
from stayrank.llm.rows import other_columns

#: Text per group; a task needs about fifteen times as much memory.
GROUP_BYTES = 8 << 20


class _Group:
    """The texts of one group in document order, with their words hashed."""

    def __init__(self, table: pa.Table, window: int) -> None:
        self.table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.window = window
        self.data, self.offsets = text_buffers(self.table.column("text"))
        self.starts, self.ends, self.first = word_spans(self.data, self.offsets)
        self.words = word_hashes(self.data, self.starts, self.ends)
        counts = np.diff(self.first)
        self.doc = np.repeat(np.arange(len(counts)), counts)
        self.place = np.arange(len(self.words)) - self.first[:-1][self.doc]
        self.left = counts[self.doc] - self.place  # words from here to the end of the text

    def runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every run of half a window, and which of them are reference blocks."""
        half = self.window // 2
        hashes = window_hashes(self.words, half)
        fits = (self.left >= half)[:len(hashes)] & ((self.place + self.left) >= self.window)[:len(hashes)]
        return hashes, np.where(fits, self.place[:len(hashes)] % half == 0, -1)

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of all whole windows."""
        hashes = window_hashes(self.words, self.window)
        at = np.flatnonzero(self.left[:len(hashes)] >= self.window)
        return at, hashes[at]


def _short(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The leading ``bits`` that name a slot, and the 32 bits after them."""
    return hashes >> np.uint64(32 - bits)


def _slots(sorted_keys: np.ndarray, shift: int, bits: int) -> np.ndarray:
    return np.searchsorted(sorted_keys >> np.uint64(shift), np.arange((1 << bits) + 1, dtype=np.uint64))


def _rows(part: int, columns: list[tuple[np.ndarray, np.ndarray]], names: list[str]) -> pa.Table:
    """One row per slot that has entries; a column is (values, cuts by slot)."""
    filled = np.flatnonzero(sum(np.diff(cuts) for _, cuts in columns))
    table = pa.table([pa.array(np.arange(len(columns[0][1]) - 1, dtype=np.int32)),
                      pa.array(np.full(len(columns[0][1]) - 1, part, np.int32)),
                      *(binary_column(values, cuts) for values, cuts in columns)], names=["slot", "part", *names])
    return table.take(pa.array(filled))


def _entries(table: pa.Table, columns: dict[str, type]) -> tuple[np.ndarray, ...]:
    """(slot, part, values...) of packed rows, one element per entry."""
    values = [from_binary(table.column(name), kind) for name, kind in columns.items()]
    return (np.repeat(table.column("slot").to_numpy(), values[0][1]),
            np.repeat(table.column("part").to_numpy(), values[0][1]), *(v for v, _ in values))


def _by_part(part: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(part, kind="stable")
    parts, at = np.unique(part[order], return_index=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(parts.astype(np.int32)), binary_column(keys[order], np.append(at, len(order)))], names=["part", "keys"])


def _send_runs(window: int, bits: int) -> Callable[[pa.Table], pa.Table]:
    def send(table: pa.Table) -> pa.Table:
        hashes, block = _Group(table, window).runs()
        index = np.unique(_short(hashes[block == 1], bits))
        probes = np.setdiff1d(_short(hashes[block == 0], bits), index)
        return _rows(table.column("part")[0].as_py(), [
            (keys.astype(np.uint32), _slots(keys, 32, bits)) for keys in (index, probes)], ["blocks", "probes"])
    return send


def _shared_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The reference blocks whose run also occurs in another group, sent back to their group."""
    for table in whole_groups(batches):
        slot, part, blocks = _entries(table, {"blocks": np.uint32})
        other, _, probes = _entries(table, {"probes": np.uint32})
        blocks = slot.astype(np.uint64) << np.uint64(32) | blocks
        keys = np.sort(np.concatenate((blocks, other.astype(np.uint64) << np.uint64(32) | probes)))
        shared = np.unique(keys[1:][keys[1:] == keys[:-1]])
        hit = np.isin(blocks, shared)
        yield _by_part(part[hit], blocks[hit])


def _send_windows(window: int, bits: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def send(table: pa.Table, shared: pa.Table) -> pa.Table:
        none = np.zeros(0, np.uint64), np.zeros((1 << bits) + 1, np.int64)
        if not table.num_rows or not shared.num_rows:
            return _rows(0, [none, none], ["windows", "docs"])
        group, half = _Group(table, window), window // 2
        hashes, block = group.runs()
        keys = np.unique(from_binary(shared.column("keys"), np.uint64)[0])
        hit = np.zeros(len(group.words) + window, bool)
        own = np.flatnonzero(block == 1)
        hit[own] = np.isin(_short(hashes[own], bits), keys)
        # A window repeats elsewhere only if every reference block inside it does.
        at, found = group.windows()
        place = group.place[at] % half
        held = hit[at + (half - place) % half] & ((place != 0) | hit[at + half])
        at, found = at[held], found[held]
        windows, first = np.unique(found, return_index=True)
        docs = group.table.column("doc_id").to_numpy()[group.doc[at[first]]]
        cuts = _slots(windows, 64 - bits, bits)
        return _rows(table.column("part")[0].as_py(), [(windows, cuts), (docs, cuts)], ["windows", "docs"])
    return send


def _known_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows that a smaller document of another group holds, sent to each group that has them."""
    for table in whole_groups(batches):
        _, part, windows, docs = _entries(table, {"windows": np.uint64, "docs": np.int64})
        order = np.lexsort((docs, windows))
        windows, docs, part = windows[order], docs[order], part[order]
        first = np.flatnonzero(np.append(True, windows[1:] != windows[:-1])) if len(windows) else np.zeros(0, int)
        lowest = np.repeat(docs[first], np.diff(np.append(first, len(windows))))
        later = docs > lowest
        yield _by_part(part[later], windows[later])


def _cut_repeats(window: int, layout: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def cut(table: pa.Table, known: pa.Table) -> pa.Table:
        group = _Group(table, window)
        at, found = group.windows()
        _, first = np.unique(found, return_index=True)
        later = np.ones(len(at), bool)
        later[first] = False
        if known.num_rows:
            later |= np.isin(found, from_binary(known.column("keys"), np.uint64)[0])
        edges = np.zeros(len(group.words) + window + 1, np.int64)
        edges[at[later]] += 1
        edges[at[later] + window] -= 1
        removed = np.cumsum(edges)[:len(group.words)] > 0
        n_removed = np.add.reduceat(np.append(removed, False), group.first[:-1]) * (np.diff(group.first) > 0)
        texts = [_kept_text(group, doc, removed, bool(n_removed[doc]), layout) for doc in range(table.num_rows)]
        return pa.table([group.table.column("rest"), pa.array(np.diff(group.first)), pa.array(n_removed.astype(np.int64)),
                         pa.array(texts, pa.string())], names=["row", "n_words", "n_removed", "text"])
    return cut


def _kept_text(group: _Group, doc: int, removed: np.ndarray, changed: bool, layout: bool) -> bytes | None:
    text = group.data[group.offsets[doc]:group.offsets[doc + 1]].tobytes()
    words = slice(group.first[doc], group.first[doc + 1])
    if layout:
        if not changed:
            return text if group.table.column("text")[doc].is_valid else None
        # Each kept word brings the white space before it.
        ends = group.ends[words] - group.offsets[doc]
        before = np.append(0, ends[:-1])
        kept = ~removed[words]
        return b"".join(text[a:b] for a, b in zip(before[kept].tolist(), ends[kept].tolist())).lstrip()
    kept = text.split()
    return b" ".join(w for w, gone in zip(kept, removed[words].tolist()) if not gone) if changed else b" ".join(kept)


def remove_repeats(docs: DataFrame, window: int = 20, layout: bool = True, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """(row, n_words, n_removed, text) for every row of ``docs`` (doc_id integer, text).

    Removes each word covered by a run of ``window`` words (an even number)
    that also starts earlier: in a document of smaller ``doc_id``, or earlier
    in the same one.  ``row`` holds all columns but ``text``.  With ``layout``
    the kept text keeps its white space, otherwise words are joined by single
    spaces.  A null text has no words (and stays null with ``layout``); of
    repeated rows the first keeps its text; an empty table gives an empty result.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = size // group_bytes + 1
    bits = max(1, min(18, int(groups).bit_length()))
    number = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    base = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(groups)).cast("int").alias("part"), number.alias("doc_id"),
                       F.col("text").cast("binary").alias("text"), other_columns(docs).alias("rest"))

    def exchanged(sent: DataFrame, answer: Callable) -> DataFrame:
        return sent.repartition("slot").sortWithinPartitions("slot").mapInArrow(answer, "part int, keys binary")

    runs = base.groupBy("part").applyInArrow(_send_runs(window, bits), "slot int, part int, blocks binary, probes binary")
    shared = exchanged(runs, _shared_blocks)
    windows = base.groupBy("part").cogroup(shared.groupBy("part")).applyInArrow(
        _send_windows(window, bits), "slot int, part int, windows binary, docs binary")
    known = exchanged(windows, _known_windows)
    row = base.schema["rest"].dataType.simpleString()
    return base.groupBy("part").cogroup(known.groupBy("part")).applyInArrow(
        _cut_repeats(window, layout), f"row {row}, n_words long, n_removed long, text string")
