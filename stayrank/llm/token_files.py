"""Token files that can be read one document at a time.

A file is a row of independent zstandard frames, one per document in ascending
``doc_id`` order, each the document's ids as little-endian unsigned integers of
16 or 32 bits.  A skippable frame with the document numbers follows, and last
the seek table of the zstandard seekable format: compressed and plain size and
a checksum (low half of XXH64) of every frame.  A reader fetches the end of the
file, then only the frames it wants; any zstandard tool can still unpack it all.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayrank.llm.encoding import text_encoder

_SKIPPABLE = 0x184D2A50  # document numbers and id width
_SEEK_TABLE = 0x184D2A5E
_SEEKABLE = 0x8F92EAB1
_WITH_CHECKSUMS = 0x80
_NO_NUMBER = -(1 << 63)  # stands for a null doc_id
_BATCH_BYTES = 16 << 20


class DamagedFrame(ValueError):
    """A frame's content does not match its checksum."""


def write_file(stream: pa.NativeFile, documents: Iterable[tuple[int | None, np.ndarray]], width: int) -> tuple[int, int]:
    """Write (doc_id, ids) pairs; ``width`` is 2 or 4 bytes an id.  Returns the numbers of documents and ids."""
    pack = zstandard.ZstdCompressor(level=3)
    numbers, entries, total = [], [], 0
    for number, ids in documents:
        plain = ids.astype(f"<u{width}").tobytes()
        frame = pack.compress(plain)
        stream.write(frame)
        numbers.append(_NO_NUMBER if number is None else number)
        entries.append((len(frame), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))
        total += len(ids)
    packed = struct.pack("<B", width) + pack.compress(np.array(numbers, "<i8").tobytes())
    stream.write(struct.pack("<II", _SKIPPABLE, len(packed)) + packed)
    entries.append((8 + len(packed), 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF))
    table = np.array(entries, "<u4").tobytes()
    stream.write(struct.pack("<II", _SEEK_TABLE, len(table) + 9) + table + struct.pack("<IBI", len(entries), _WITH_CHECKSUMS, _SEEKABLE))
    return len(numbers), total


class TokenFile:
    """Random access to one file: ``doc_ids``, ``lengths`` and the ids of any document."""

    def __init__(self, stream: pa.NativeFile) -> None:
        self.stream, size = stream, stream.size()
        stream.seek(size - 9)
        frames, _, magic = struct.unpack("<IBI", stream.read(9))
        if magic != _SEEKABLE:
            raise ValueError("not a token file")
        stream.seek(size - 9 - 12 * frames)
        table = np.frombuffer(stream.read(12 * frames), "<u4").reshape(-1, 3).astype(np.int64)
        self.starts = np.concatenate(([0], np.cumsum(table[:, 0])))
        self.checksums = table[:-1, 2]
        stream.seek(int(self.starts[-2]) + 8)
        packed = stream.read(int(table[-1, 0]) - 8)
        self.width = packed[0]
        self.unpack = zstandard.ZstdDecompressor()
        self.doc_ids = np.frombuffer(self.unpack.decompress(packed[1:]), "<i8") if frames > 1 else np.zeros(0, "<i8")
        self.lengths = table[:-1, 1] // self.width

    def ids(self, first: int, last: int | None = None) -> list[np.ndarray]:
        """The ids of the documents at places ``first`` to ``last`` (exclusive), fetched in one read."""
        last = first + 1 if last is None else last
        self.stream.seek(int(self.starts[first]))
        data = memoryview(self.stream.read(int(self.starts[last] - self.starts[first])))
        out = []
        for at in range(first, last):
            frame = data[self.starts[at] - self.starts[first]:self.starts[at + 1] - self.starts[first]]
            plain = self.unpack.decompress(frame)
            if xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != self.checksums[at]:
                raise DamagedFrame(f"document {self.doc_ids[at]}")
            out.append(np.frombuffer(plain, f"<u{self.width}"))
        return out

    def find(self, doc_id: int) -> list[np.ndarray]:
        """The ids of every document numbered ``doc_id``."""
        first, last = np.searchsorted(self.doc_ids, [doc_id, doc_id + 1])
        return self.ids(int(first), int(last)) if last > first else []


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int, words: bool = False) -> None:
    """Encode every text of ``docs`` (doc_id integer, text), append ``end_id`` and write it under ``folder``.

    ``tokenizer`` is a file of the tokenizers library that every executor can
    read; ``words`` says that it drops white space.  ``folder`` must be new and
    reachable by all executors; files are written under a name of their own
    and moved into place, so a repeated task leaves one whole file.  A null
    text counts as empty, a null ``doc_id`` comes first, repeated rows are
    written each; other columns are ignored.  An empty table gives no file.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer, words)
        width = 2 if encoder.whole.get_vocab_size() <= 1 << 16 > end_id else 4
        end = np.array([end_id], "<u4")
        batches = (b for b in batches if b.num_rows)
        first = next(batches, None)
        if first is None:
            return

        def encoded() -> Iterator[tuple[int | None, np.ndarray]]:
            for batch in _chain(first, batches):
                for number, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    yield number, np.concatenate((np.frombuffer(encoder.encode(text.as_py()), "<u4"), end))

        store, root = fs.FileSystem.from_uri(folder)
        part = TaskContext.get().partitionId()
        name, draft = f"part-{part:06d}.tokens", f"{root}/_draft-{uuid.uuid4().hex}"
        with store.open_output_stream(draft) as stream:
            documents, tokens = write_file(stream, encoded(), width)
        store.move(draft, f"{root}/{name}")
        yield pa.RecordBatch.from_pylist([{"part": part, "name": name, "documents": documents, "tokens": tokens}])

    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).repartitionByRange(
        "doc_id").sortWithinPartitions("doc_id")
    written = ordered.mapInArrow(write, "part long, name string, documents long, tokens long")
    written.write.parquet(f"{folder}/_files")


def _chain(first: pa.RecordBatch, rest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from rest


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document under ``folder``.

    ``start`` counts the ids of all documents before it; ``ids`` holds 32-bit
    little-endian integers.
    """
    files = spark.read.parquet(f"{folder}/_files")
    # One row per file, so the running sum over all of them stays small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("name", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for row in (r for b in batches for r in b.to_pylist()):
            with store.open_input_file(f"{root}/{row['name']}") as stream:
                file = TokenFile(stream)
                starts = row["start"] + np.concatenate(([0], np.cumsum(file.lengths)))
                first = 0
                while first < len(file.doc_ids):
                    last = max(first + 1, int(np.searchsorted(starts, starts[first] + _BATCH_BYTES // 4)) - 1)
                    ids = [i.astype("<u4").tobytes() for i in file.ids(first, last)]
                    numbers = file.doc_ids[first:last]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(numbers, mask=numbers == _NO_NUMBER), pa.array(starts[first:last]),
                        pa.array(file.lengths[first:last]), pa.array(ids, pa.binary())],
                        names=["doc_id", "start", "n_tokens", "ids"])
                    first = last

    count = max(1, files.count())
    return files.repartition(count).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
