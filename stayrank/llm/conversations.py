"""The trie of shared conversation beginnings, built from sorted shards.

Conversations that begin with the same turns can share one prompt prefix.
Every distinct beginning is a node.  Conversations are range-partitioned by
their turns, so those below a node lie side by side and only nodes on the path
of a range's border (a splitter) reach into a second shard.  The trie of these
paths, the skeleton, is small and sent to every task.  A shard finishes all
other nodes by itself and adds what it knows of a skeleton node as one partial
row; a grouped sum completes those.

A turn is compared by a 128-bit hash of role and text with the text's length,
in 22 bytes, so the texts themselves are hashed where they are read and never
shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrank.operators.common import broadcast_if_small
from stayrank.session import ensure_checkpointing

HASH_BYTES = 16
LENGTH_BYTES = 6
TURN_BYTES = HASH_BYTES + LENGTH_BYTES
#: Ids of ended conversations that travel in one row to the task that hashes them.
IDS_PER_ROW = 50_000
#: Turns a shard holds, about; its nodes fit easily in a task.
TURNS_PER_SHARD = 1_000_000

_NODES = ("node int, depth long, conv_id long, parent_node int, parent_conv_id long, n_convs long, n_children long, "
          "n_leaves long, saved_bytes long, ends_sha256 string, part long, ends string")
_ARROW = pa.schema([
    ("node", pa.int32()), ("depth", pa.int64()), ("conv_id", pa.int64()), ("parent_node", pa.int32()),
    ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
    ("saved_bytes", pa.int64()), ("ends_sha256", pa.string()), ("part", pa.int64()), ("ends", pa.string())])


def turn_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path): every conversation with the keys of its turns in order, 22 bytes each."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    name = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    key = F.concat(name, F.lpad(F.hex(F.octet_length(text).cast("long")), 2 * LENGTH_BYTES, "0"))
    keyed = turns.select("conv_id", F.struct("turn", key.alias("key")).alias("at"))
    if conversations is not None:
        keyed = keyed.unionByName(conversations.select("conv_id", F.lit(None).cast(keyed.schema["at"].dataType).alias("at")))
    ordered = keyed.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("at")).alias("turns"))
    return ordered.select("conv_id", F.unhex(F.array_join("turns.key", "")).alias("path"))


def _shared_turns(a: bytes, b: bytes, known: int = 0) -> int:
    """How many turns two paths have in common at their start."""
    depth, most = known, min(len(a), len(b)) // TURN_BYTES
    if a[:most * TURN_BYTES] == b[:most * TURN_BYTES]:
        return most
    while a[depth * TURN_BYTES:(depth + 1) * TURN_BYTES] == b[depth * TURN_BYTES:(depth + 1) * TURN_BYTES]:
        depth += 1
    return depth


class Border(NamedTuple):
    """A skeleton node: its number, and the first and last shard it reaches into."""

    node: int
    first: int
    last: int


def skeleton(shards: list[tuple[int, bytes, bytes]]) -> dict[tuple[int, bytes], Border]:
    """The trie of the paths that both sides of a border between shards share.

    ``shards``: number, first and last path of every shard that has rows, in
    order.  Keys are the parent's number and the turn; the root is number 0
    under (-1, b"") and always belongs to the skeleton.
    """
    trie = {(-1, b""): Border(0, shards[0][0], shards[-1][0])}
    for (before, _, low), (after, high, _) in zip(shards, shards[1:]):
        parent = 0
        for depth in range(_shared_turns(low, high)):
            place = (parent, low[depth * TURN_BYTES:(depth + 1) * TURN_BYTES])
            border = trie.get(place, Border(len(trie), before, after))
            trie[place] = border._replace(last=after)
            parent = border.node
    return trie


class _Open:
    """A node whose conversations are being read."""

    __slots__ = ("border", "size", "conv_id", "convs", "children", "leaves", "saved", "inner", "below", "ends", "ids", "part")

    def __init__(self, border: Border | None, size: int):
        self.border, self.size = border, size
        self.conv_id, self.convs, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.inner = False  # whether any conversation goes on from here
        self.below: list[list] = []  # rows of finished children that lack the parent's name
        self.ends, self.ids, self.part = None, [], 0

    def count(self, conv_id: int, convs: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.convs += convs


class Shard:
    """Reads the conversations of one shard in order and yields rows of its nodes.

    A row with ``node`` is what this shard adds to a skeleton node, or a run of
    the ids that end there.  Rows of a subtree wait until its top is finished,
    as they name their parent by its smallest conversation.
    """

    def __init__(self, number: int, trie: dict[tuple[int, bytes], Border]):
        self.number, self.trie = number, trie
        self.path = b""
        self.open = [_Open(trie[(-1, b"")], 0)]
        self.waiting: list[list] = []
        self.done: list[list] = []

    def add(self, conv_id: int, path: bytes) -> None:
        depth = _shared_turns(self.path, path)
        while len(self.open) > depth + 1:
            self._close()
        for at in range(depth * TURN_BYTES, len(path), TURN_BYTES):
            turn, parent = path[at:at + TURN_BYTES], self.open[-1]
            border = self.trie.get((parent.border.node, turn)) if parent.border else None
            parent.inner = True
            parent.children += border is None or border.first == self.number
            self.open.append(_Open(border, int.from_bytes(turn[HASH_BYTES:], "big")))
        self.path = path
        node = self.open[-1]
        node.count(conv_id, 1)
        node.ids.append(str(conv_id))
        if len(node.ids) >= IDS_PER_ROW:
            self._flush_ids(node)

    def _flush_ids(self, node: _Open) -> None:
        if not node.ids:
            return
        if node.border:
            row = [None] * len(_ARROW)
            row[0], row[10], row[11] = node.border.node, (self.number << 32) + node.part, ",".join(node.ids)
            self.done.append(row)
        else:
            node.ends = node.ends or hashlib.sha256()
            node.ends.update((("," if node.part else "") + ",".join(node.ids)).encode())
        node.part, node.ids = node.part + 1, []

    def _close(self) -> None:
        node = self.open.pop()
        self._flush_ids(node)
        border = node.border
        # Conversations that end at a node come before those that go on, so the last shard sees whether any does.
        node.leaves += not node.inner and (border is None or border.last == self.number)
        # Each conversation but one saves the turn; the one is left out by the first shard only.
        node.saved += node.size * (node.convs - (border is None or border.first == self.number))
        row = [border and border.node, len(self.open), node.conv_id, None, None, node.convs, node.children,
               node.leaves, node.saved, None if border else (node.ends or hashlib.sha256()).hexdigest(), None, None]
        for child in node.below:
            child[4] = node.conv_id
        self.waiting.append(row)
        parent = self.open[-1] if self.open else None
        if parent:
            parent.count(node.conv_id, node.convs)
            parent.leaves += node.leaves
            parent.saved += node.saved
        if parent and not parent.border:
            parent.below.append(row)
        else:
            row[3] = parent and parent.border.node
            self.done += self.waiting
            self.waiting = []

    def finish(self) -> None:
        while self.open:
            self._close()

    def take(self) -> pa.RecordBatch:
        rows, self.done = self.done, []
        columns = zip(*rows) if rows else [[]] * len(_ARROW)
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, _ARROW.types)], schema=_ARROW)


def _hash_endings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, ends_sha256) from runs of ids that arrive in order."""
    last, state = None, None
    for batch in batches:
        found = []
        for node, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if node != last:
                found += [] if last is None else [(last, state.hexdigest())]
                last, state = node, hashlib.sha256(ids.encode())
            else:
                state.update(("," + ids).encode())
        if found:
            yield pa.RecordBatch.from_pylist([{"node": n, "ends_sha256": d} for n, d in found], _ENDINGS)
    if last is not None:
        yield pa.RecordBatch.from_pylist([{"node": last, "ends_sha256": state.hexdigest()}], _ENDINGS)


_ENDINGS = pa.schema([("node", pa.int32()), ("ends_sha256", pa.string())])
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None,
                      turns_per_shard: int = TURNS_PER_SHARD, max_broadcast: int = 200_000) -> DataFrame:
    """One row per distinct conversation beginning of ``turns`` (conv_id long, turn, role, text).

    ``conv_id`` is the smallest conversation that begins so and ``depth`` the
    number of turns; ``parent_conv_id`` names the node one turn shorter.
    ``n_convs`` conversations begin so, ``n_children`` nodes are one turn
    longer, ``n_leaves`` nodes at or below this one go no further.
    ``saved_bytes`` is the text that need not be processed again at or below
    the node when every beginning is processed once.  ``ends_sha256`` is the
    digest of the ids, ascending and comma-joined, of the conversations that
    end here.

    Turns are ordered by ``turn``, null first; equal numbers by content.  Null
    role and text count as empty, rows without ``conv_id`` are ignored,
    repeated rows are turns of their own, other columns are ignored.
    ``conversations`` (conv_id) adds those that have no turn; they end at the
    root.  Without any conversation the result is empty.

    A conversation must fit in a task with 22 bytes a turn.  Copies of one
    conversation are spread over shards like all others.
    """
    spark = turns.sparkSession
    ensure_checkpointing(spark)
    # Kept, as drawing the splitters reads the paths once more.
    paths = turn_paths(turns, conversations).checkpoint()
    size = paths.agg(F.sum(F.octet_length("path") + TURN_BYTES)).first()[0] or 0
    wanted = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // (turns_per_shard * TURN_BYTES)))
    shards = paths.repartitionByRange(wanted, "path", "conv_id").sortWithinPartitions("path", "conv_id").select(
        F.spark_partition_id().alias("shard"), "conv_id", "path").checkpoint()
    borders = shards.groupBy("shard").agg(F.min("path"), F.max("path")).orderBy("shard").collect()
    if not borders:
        return spark.createDataFrame([], ", ".join(f"{c} {'string' if c == 'ends_sha256' else 'long'}" for c in COLUMNS))
    trie = spark.sparkContext.broadcast(skeleton([(n, bytes(low), bytes(high)) for n, low, high in borders]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for batch in batches:
            numbers, ids, found = (c.to_pylist() for c in batch.columns)
            shard = shard or Shard(numbers[0], trie.value)
            for conv_id, path in zip(ids, found):
                shard.add(conv_id, path)
                if len(shard.done) >= 10_000:
                    yield shard.take()
        if shard:
            shard.finish()
            yield shard.take()

    nodes = shards.mapInArrow(read, _NODES).checkpoint()
    partial = nodes.filter("node is not null and ends is null").groupBy("node").agg(
        F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.max("parent_node").alias("parent_node"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")])
    runs = nodes.filter("ends is not null").repartition("node").sortWithinPartitions("node", "part")
    endings = runs.select("node", "ends").mapInArrow(_hash_endings, "node int, ends_sha256 string")
    border_nodes = partial.join(endings, "node", "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))).withColumn(
        "parent_conv_id", F.lit(None).cast("long"))
    parents = broadcast_if_small(partial.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("parent")), max_broadcast)
    columns = [c for c in border_nodes.columns if c != "node"]
    whole = nodes.filter("node is null").select(*columns).unionByName(border_nodes.select(*columns))
    return whole.join(parents, "parent_node", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "parent").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_bytes", "ends_sha256")
