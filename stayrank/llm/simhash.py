"""Near duplicates by SimHash fingerprints and covering bit masks.

A fingerprint holds, per bit, the majority over the hashes of a text's word
shingles.  To find all fingerprints within a bit distance r without comparing
all of them, every bit position gets a random vector of r + 1 bits, and every
non-zero vector v of r + 1 bits gives one mask: the positions whose vector has
an odd overlap with v.  Any r positions leave some v orthogonal to all of
their vectors, so two fingerprints that differ in at most r bits agree under
at least one of the 2^(r+1) - 1 masks.  No pair within the radius is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrank.llm.arrays import whole_groups
from stayrank.llm.buckets import comparison_cells
from stayrank.llm.components import connected_components
from stayrank.session import ensure_checkpointing

#: Rows compared with one another at once; larger buckets are compared in blocks of this size.
BLOCK = 2048


def text_fingerprint(text: bytes | None, shingle_words: int, seed: int = 42) -> int:
    """Majority bits of the XXH64 hashes of a text's word shingles; 0 without words."""
    words = (text or b"").lower().split()  # both touch ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, seed)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-shingle_words]))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], seed) for s, e in
                       zip(starts.tolist(), (ends[shingle_words - 1:] - 1).tolist())], dtype="<u8")
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 255 * 64):  # 255 rows fit a byte counter
        bits = np.unpackbits(hashes[i:i + 255 * 64].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        for j in range(0, len(bits), 255):
            counts += bits[j:j + 255].sum(axis=0, dtype=np.uint8)
    majority = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(majority.view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, fingerprint long): one row per row of ``docs`` (doc_id, text)."""
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([text_fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(fill, f"doc_id {kind}, fingerprint long")


def covering_masks(radius: int, seed: int = 7) -> list[int]:
    """The masks (signed 64-bit) under one of which any two values within ``radius`` bits agree."""
    vectors = np.random.default_rng(seed).integers(0, 2 ** (radius + 1), 64)
    masks = []
    for v in range(1, 2 ** (radius + 1)):
        odd = [bin(int(x) & v).count("1") % 2 for x in vectors]
        mask = sum(1 << i for i, bit in enumerate(odd) if bit)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def near_links(values: DataFrame, radius: int) -> DataFrame:
    """Edges (a, b) that connect all ``values`` (node, fingerprint) within ``radius`` bits.

    ``fingerprint`` must be distinct.  Inside one bucket only the edges of a
    spanning forest are returned, not all pairs.  A bucket of more than
    ``BLOCK`` rows is cut into blocks by a hash, and each two blocks meet in a
    cell of their own, so no task holds a whole large bucket.
    """
    masks = F.array(*[F.lit(m) for m in covering_masks(radius)])
    keyed = values.select("node", "fingerprint", F.posexplode(masks).alias("mask_no", "mask")).select(
        "mask_no", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("masked"), "node", "fingerprint")
    cells = comparison_cells(keyed, ["mask_no", "masked"], "fingerprint", BLOCK).select("cell", "node", "fingerprint")
    sorted_cells = cells.repartition("cell").sortWithinPartitions("cell")
    kind = values.schema["node"].dataType.simpleString()

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches):
            cell, node, value = (c.to_numpy() for c in group.columns)
            a, b = _forest(cell, value.view(np.uint64), radius)
            yield pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b])], names=["a", "b"])

    return sorted_cells.mapInArrow(link, f"a {kind}, b {kind}").distinct()


def _forest(group: np.ndarray, value: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked pairs within runs of ``group``; large runs give a spanning forest."""
    starts = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
    lengths = np.diff(np.append(starts, len(group)))
    left, right = [], []
    small = np.repeat(lengths <= 8, lengths)
    for step in range(1, 8):
        at = np.flatnonzero(small[:-step] & (group[:-step] == group[step:])) if step < len(group) else []
        if not len(at):
            break
        at = at[np.bitwise_count(value[at] ^ value[at + step]) <= radius]
        left.append(at)
        right.append(at + step)
    for start, length in zip(starts[lengths > 8], lengths[lengths > 8]):
        a, b = _spanning(value[start:start + length], radius)
        left.append(a + start)
        right.append(b + start)
    return (np.concatenate(left), np.concatenate(right)) if left else (np.zeros(0, int), np.zeros(0, int))


def _spanning(value: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A breadth-first forest of the graph of ``value`` at ``radius`` bits."""
    left, right, free = [], [], np.arange(len(value))
    while len(free):
        frontier, free = free[:1], free[1:]
        while len(frontier) and len(free):
            node, frontier = frontier[0], frontier[1:]
            near = np.bitwise_count(value[free] ^ value[node]) <= radius
            reached, free = free[near], free[~near]
            left.append(np.full(len(reached), node))
            right.append(reached)
            frontier = np.concatenate((frontier, reached))
    return (np.concatenate(left), np.concatenate(right)) if left else (np.zeros(0, int), np.zeros(0, int))


def simhash_groups(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    ``fingerprint`` is shown as 16 hex digits; ``component_id`` is the smallest
    ``doc_id`` reachable over links of at most ``radius`` differing bits.
    Equal fingerprints are compared once, through their smallest ``doc_id``.
    A null or blank text has fingerprint zero and is linked like any other;
    repeated rows stay and share their component; other columns are ignored.
    """
    ensure_checkpointing(docs.sparkSession)
    marked = fingerprints(docs, shingle_words).checkpoint()
    values = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).checkpoint()
    groups = connected_components(near_links(values, radius))
    labels = values.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marked.join(labels, "fingerprint").select("doc_id", _hex(F.col("fingerprint")), "component_id")


def _hex(value: Column) -> Column:
    return F.lower(F.lpad(F.hex(value), 16, "0")).alias("fingerprint")
