"""Array helpers for text inside tasks: word positions, word and window hashes, whole groups of rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Odd multipliers of the rolling hashes over bytes and over words.
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xC2B2AE3D27D4EB4F
_BYTES_AT_ONCE = 1 << 20


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted batches re-cut so that no run of equal values in the first column is split."""
    rest: pa.Table | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table])
        first = table.column(0)
        last = first[-1]
        if first[0] == last:
            rest = table
            continue
        cut = pc.index(first, last).as_py()
        yield table.slice(0, cut)
        rest = table.slice(cut)
    if rest is not None:
        yield rest


def text_buffers(texts: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a binary column; null counts as empty."""
    array = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    array = pc.fill_null(array, b"").cast(pa.large_binary())
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    if not len(array):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[array.offset:array.offset + len(array) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and each text's first word (plus the total)."""
    inside = ~_IS_SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[:-1][np.diff(offsets) > 0]  # a word never runs on into the next text
    begins[edges] = inside[edges]
    ends[edges[1:] - 1] = inside[edges[1:] - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    up = down = np.zeros(0, np.uint64)
    while at < len(starts):
        upto = max(at + 1, int(np.searchsorted(ends, starts[at] + _BYTES_AT_ONCE, "right")))
        low, high = starts[at], ends[upto - 1]
        if high - low > len(up):
            up = _powers(_BYTE_BASE, high - low)
            down = _powers(pow(_BYTE_BASE, -1, 1 << 64), high - low)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum((data[low:high].astype(np.uint64) + np.uint64(1)) * up[:high - low], out=sums[1:])
        s, e = starts[at:upto] - low, ends[at:upto] - low
        out[at:upto] = _mixed((sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64))
        at = upto
    return out


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` hashed words, by its first word."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _powers(_WORD_BASE, len(words)), out=sums[1:])
    down = _powers(pow(_WORD_BASE, -1, 1 << 64), len(words) - length + 1)
    return _mixed((sums[length:] - sums[:-length]) * down)


def binary_column(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """``values`` cut at ``cuts`` into one binary cell per piece."""
    offsets = (cuts * values.itemsize).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [
        None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


def from_binary(cells: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The joined values of binary cells, and how many each cell holds."""
    data, offsets = text_buffers(cells)
    return data.view(kind) if data.flags.aligned else data.copy().view(kind), np.diff(offsets) // np.dtype(kind).itemsize
