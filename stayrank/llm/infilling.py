"""Fill-in-the-middle training texts as rearranged pieces of the original.

A document is held as a piece table: descriptors (buffer, start, end) over two
buffers that never change, its own UTF-8 text and the sentinel marks.  Cutting
splits a descriptor, an arrangement orders the parts between marks, and the
inverse order brings the text back.  Text is copied only where a result is
written out; digests read the described bytes in place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The marks that precede prefix, suffix and middle.
MARKS = (b"<P>", b"<S>", b"<M>")
#: Order of the parts (0 prefix, 1 suffix, 2 middle) behind each mark, by form.
#: ``spm`` puts the suffix first, so that the middle follows the prefix it continues.
ORDERS = {"psm": (0, 1, 2), "spm": (1, 0, 2)}


class Piece(NamedTuple):
    """Bytes ``start`` to ``end`` of ``buffer``."""

    buffer: memoryview
    start: int
    end: int

    def split(self, at: int) -> tuple[Piece, Piece]:
        return Piece(self.buffer, self.start, self.start + at), Piece(self.buffer, self.start + at, self.end)

    def view(self) -> memoryview:
        return self.buffer[self.start:self.end]


_SENTINELS = memoryview(b"".join(MARKS))
_MARK = [Piece(_SENTINELS, 3 * i, 3 * i + 3) for i in range(3)]


def arranged(text: memoryview, form: str, cuts: tuple[int, int]) -> list[Piece]:
    """The pieces of the rearranged text; ``cuts`` are the byte places that end prefix and middle."""
    whole = Piece(text, 0, len(text))
    if form == "plain":
        return [whole]
    before, suffix = whole.split(cuts[1])
    prefix, middle = before.split(cuts[0])
    parts = (prefix, suffix, middle)
    return [piece for part in ORDERS[form] for piece in (_MARK[part], parts[part])]


def original(output: bytes, form: str) -> list[Piece]:
    """The pieces of ``output`` that make up the original text, in its order.

    A text that holds a mark is always ``plain``, so each mark occurs once.
    """
    whole = Piece(memoryview(output), 0, len(output))
    if form == "plain":
        return [whole]
    places = [output.index(MARKS[part]) for part in ORDERS[form]]
    ends = [*places[1:], len(output)]
    parts = {part: Piece(whole.buffer, at + 3, end) for part, at, end in zip(ORDERS[form], places, ends)}
    return [parts[0], parts[2], parts[1]]


def digest(pieces: list[Piece]) -> str:
    """SHA-256 of the described text, read piece by piece."""
    state = hashlib.sha256()
    for piece in pieces:
        state.update(piece.view())
    return state.hexdigest()


def _numbers(doc_id: object, seed: int) -> list[int]:
    """Four numbers below 2^32 that only the document's id and the seed decide."""
    name = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(name[i:i + 4], "big") for i in range(0, 16, 4)]


def plan(doc_id: object, text: bytes, seed: int, plain_percent: int, spm_percent: int) -> tuple[int, str, tuple, tuple]:
    """(characters, form, character cuts, byte cuts) of one document."""
    starts = (np.frombuffer(text, np.uint8) & 0xC0) != 0x80
    n = int(np.count_nonzero(starts))
    first, second, share, kind = _numbers(doc_id, seed)
    if not text or any(mark in text for mark in MARKS) or share % 100 >= 100 - plain_percent:
        return n, "plain", (0, 0), (0, 0)
    cuts = tuple(sorted((first % (n + 1), second % (n + 1))))
    if n == len(text):
        places = cuts
    else:
        at = np.flatnonzero(starts)
        places = tuple(int(at[c]) if c < n else len(text) for c in cuts)
    return n, "spm" if kind % 100 < spm_percent else "psm", cuts, places


_FIELDS = "n long, form string, prefix_chars long, middle_chars long"


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20,
                   write_text: bool = True) -> DataFrame:
    """Rearrange every row of ``docs`` (doc_id, text) for fill-in-the-middle training.

    Returns ``doc_id``, ``n`` (code points), ``form`` (plain, psm or spm) and
    the lengths of prefix and middle, null where plain.  With ``write_text``
    also ``output``, the rearranged text; without it ``output_sha256`` and
    ``restored_sha256``, the digest of the text rebuilt from output and form.

    The id and the seed alone decide cuts and form, so repeated rows give
    equal results.  ``plain_percent`` of the documents stay as they are, as do
    empty texts (null counts as empty) and those that hold a mark;
    ``spm_percent`` of the others put the suffix first.  Long texts are
    handled whole, other columns are ignored, an empty table gives an empty
    result.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    extra = "output binary" if write_text else "output_sha256 string, restored_sha256 string"

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or b""
                n, form, cuts, places = plan(doc_id, text, seed, plain_percent, spm_percent)
                lengths = (None, None) if form == "plain" else (cuts[0], cuts[1] - cuts[0])
                pieces = arranged(memoryview(text), form, places)
                output = b"".join(piece.view() for piece in pieces)
                made = (output,) if write_text else (digest(pieces), digest(original(output, form)))
                rows.append((n, form, *lengths, *made))
            columns = zip(*rows) if rows else [[]] * (5 if write_text else 6)
            types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), *([pa.binary()] if write_text else [pa.string()] * 2)]
            names = ["n", "form", "prefix_chars", "middle_chars", *(x.split()[0] for x in extra.split(", "))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))], names=["doc_id", *names])

    found = docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(arrange, f"doc_id {kind}, {_FIELDS}, {extra}")
    return found.withColumn("output", F.col("output").cast("string")) if write_text else found


def restore_texts(rearranged: DataFrame) -> DataFrame:
    """(doc_id, text): the original texts of ``fill_in_middle`` rows, from ``output`` and ``form`` alone."""
    kind = rearranged.schema["doc_id"].dataType.simpleString()

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [b"".join(piece.view() for piece in original(output, form))
                     for output, form in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary())], names=["doc_id", "text"])

    return rearranged.select("doc_id", F.col("output").cast("binary"), "form").mapInArrow(
        restore, f"doc_id {kind}, text binary").withColumn("text", F.col("text").cast("string"))
