"""Near-duplicate embeddings by p-stable hashing and exact cosine checks.

Vectors are scaled to length 1, where cosine and Euclidean distance agree.  In
each of several tables a vector's bucket is named by a few random projections,
shifted and cut into steps; close vectors tend to fall in the same steps.  All
vectors of a bucket are then compared exactly.  The numbers of projections and
tables follow from the number of vectors, so that buckets keep their size and
the chance to miss a pair right at the threshold stays below ``MISSED``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrank.llm.arrays import whole_groups
from stayrank.llm.buckets import comparison_cells
from stayrank.llm.components import connected_components
from stayrank.session import ensure_checkpointing

MISSED = 0.01
#: Unrelated vectors that may share a vector's bucket in one table.
STRANGERS = 60
#: Vectors compared at once in a large bucket.
BLOCK = 768


def _same_step(distance: float, step: float) -> float:
    """Chance that two points at ``distance`` fall into the same step of a random projection."""
    r = step / distance
    return math.erf(r / math.sqrt(2)) - math.sqrt(2 / math.pi) / r * (1 - math.exp(-r * r / 2))


def table_plan(vectors: int, threshold: float) -> tuple[int, int, float]:
    """Projections per table, tables and step width for so many vectors."""
    near = math.sqrt(2 - 2 * threshold)
    step = 4 * near
    stranger = _same_step(math.sqrt(2), step)
    projections = max(1, math.ceil(math.log(max(vectors, 1) / STRANGERS) / -math.log(stranger))) if vectors > STRANGERS else 1
    tables = math.ceil(math.log(MISSED) / math.log(1 - _same_step(near, step) ** projections))
    return projections, tables, step


def _unit_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _valid_vectors(kind: type):
    """Vectors as bytes of ``kind``; null where one can't be compared."""
    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = []
            for values in batch.column(1):
                vector = np.array(values.as_py() or [], kind)  # a null component becomes NaN
                usable = len(vector) and np.isfinite(vector).all() and vector.any()
                cells.append((vector + kind(0)).tobytes() if usable else None)  # -0 becomes 0
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cells, pa.binary())], names=["vec_id", "vector"])
    return checked


class _Buckets:
    """Names the bucket of each vector in each table; the same in every task."""

    def __init__(self, kind: type, projections: int, tables: int, step: float, seed: int):
        self.kind, self.projections, self.tables, self.step, self.seed = kind, projections, tables, step, seed
        self.drawn: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def unit(self, cells: list[bytes]) -> np.ndarray:
        """Vectors of one length, scaled to length 1 in double precision."""
        rows = np.frombuffer(b"".join(cells), self.kind).reshape(len(cells), -1).astype(np.float64)
        return _unit_rows(rows / np.abs(rows).max(axis=1, keepdims=True))

    def keys(self, unit: np.ndarray, tables: int) -> np.ndarray:
        """Bucket names in the first ``tables`` tables, a row per vector."""
        size = unit.shape[1]
        if size not in self.drawn:
            rng = np.random.default_rng([self.seed, size])
            count = self.tables * self.projections
            self.drawn[size] = rng.normal(size=(size, count)), rng.uniform(0, self.step, count)
        directions, shifts = (d[..., :tables * self.projections] for d in self.drawn[size])
        steps = np.floor((unit @ directions + shifts) / self.step).astype(np.int64)
        return (steps.reshape(len(unit), tables, self.projections) * _ODD[:self.projections]).sum(axis=2) ^ size

    def hash_rows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.binary_length(batch.column("vector")).to_numpy()
            for length in np.unique(lengths):  # only vectors of one length are comparable
                part = pa.Table.from_batches([batch]).filter(pa.array(lengths == length))
                keys = self.keys(self.unit(part.column("vector").to_pylist()), self.tables)
                offsets = np.arange(len(keys) + 1, dtype=np.int32) * self.tables
                yield pa.RecordBatch.from_arrays([part.column("node").combine_chunks(), pa.ListArray.from_arrays(
                    offsets, pa.array(keys.ravel()))], names=["node", "keys"])


_ODD = np.random.default_rng(11).integers(1, 1 << 62, 64) | 1


def _compared(buckets: _Buckets, threshold: float):
    """Per cell: rows (a, b, links); b set for edges that connect, links summed per a otherwise."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches):
            cell = group.column("cell").to_numpy()
            cuts = np.append(np.flatnonzero(np.append(True, cell[1:] != cell[:-1])), len(cell))
            for first, last in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                if last - first > 1 and (found := _cell_links(group.slice(first, last - first), buckets, threshold)):
                    yield found
    return compare


def _cell_links(rows: pa.Table, buckets: _Buckets, threshold: float) -> pa.RecordBatch | None:
    vectors = rows.column("vector").to_pylist()
    if len({len(v) for v in vectors}) > 1:
        return None
    unit = buckets.unit(vectors)
    block, table = rows.column("block").to_numpy(), rows.column("table_no")[0].as_py()
    close = np.triu(unit @ unit.T >= threshold, 1)
    if rows.column("mixed")[0].as_py():
        close &= block[:, None] != block
    a, b = np.nonzero(close)
    if not len(a):
        return None
    if table:  # a pair counts in the first table where it meets
        close_rows, place = np.unique(np.concatenate((a, b)), return_inverse=True)
        keys = buckets.keys(unit[close_rows], table)
        left, right = place[:len(a)], place[len(a):]
        new = np.concatenate([(keys[left[i:i + 50_000]] != keys[right[i:i + 50_000]]).all(axis=1) for i in range(0, len(a), 50_000)])
        a, b = a[new], b[new]
    node, size = rows.column("node").to_numpy(), rows.column("size").to_numpy()
    links = np.bincount(a, size[b], len(node)) + np.bincount(b, size[a], len(node))
    root = _roots(a, b, len(node))
    linked, moved = np.flatnonzero(links), np.flatnonzero(root != np.arange(len(node)))
    return pa.RecordBatch.from_arrays([
        pa.array(np.concatenate((node[linked], node[moved]))),
        pa.array(np.concatenate((node[linked], node[root[moved]]))),
        pa.array(np.concatenate((links[linked], np.zeros(len(moved)))).astype(np.int64))], names=["a", "b", "links"])


def _roots(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """The smallest position reachable from each of ``count`` positions over the pairs (a, b)."""
    root = np.arange(count)
    while True:
        low = np.minimum(root[a], root[b])
        if (low == root[a]).all() and (low == root[b]).all():
            return root
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9, seed: int = 5) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every vector of ``vectors`` (vec_id integer, embedding).

    Two vectors are linked when their cosine in double precision reaches
    ``threshold``; ``n_links`` counts a vector's links, ``component_id`` is the
    smallest ``vec_id`` reachable over them, and ``kept`` marks that vector.
    Equal vectors are compared once and counted as often as they occur, and no
    list of pairs is made.  A vector that is null, zero, or has null or
    non-finite components links with nothing, nor do vectors of different
    length; exactly repeated rows count once; an empty table gives an empty
    result.
    """
    ensure_checkpointing(vectors.sparkSession)
    narrow = vectors.schema["embedding"].dataType.simpleString() == "array<float>"
    kind = np.float32 if narrow else np.float64
    ids = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>" if narrow else "array<double>"))
    rows = ids.mapInArrow(_valid_vectors(kind), "vec_id long, vector binary").distinct().checkpoint()
    classes = rows.filter("vector is not null").groupBy("vector").agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("size")).checkpoint()
    buckets = _Buckets(kind, *table_plan(classes.count(), threshold), seed)
    # Cells are formed from bucket names alone; only vectors with company are sent to them.
    keyed = classes.select("node", "vector").mapInArrow(buckets.hash_rows, "node long, keys array<long>").select(
        "node", F.posexplode("keys").alias("table_no", "key"))
    cells = comparison_cells(keyed, ["table_no", "key"], "node", BLOCK).select("cell", "node", "table_no", "block", "mixed")
    met = cells.join(classes, "node").repartition("cell").sortWithinPartitions("cell")
    found = met.select("cell", "node", "size", "vector", "table_no", "block", "mixed").mapInArrow(
        _compared(buckets, threshold), "a long, b long, links long").checkpoint()
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("a", "b"))
    labels = classes.join(links, "node", "left").join(groups, "node", "left").select(
        "vector", (F.col("size") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    joined = rows.join(labels, "vector", "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
