"""SentencePiece encoding and decoding with numpy, many words at a time.

Words of equal length advance together, one character a step.  Every substring
that ends at the step is hashed from prefix sums and looked up among the sorted
hashes of all pieces; of the pieces that fit, the best is kept with a pointer
back to where it starts, for all words at once.

The models read here merge pieces pair by pair (BPE).  Their result is the one
split in which no two neighbours would have merged across their border before
the merges that made them; so a piece fits only if it may follow the last piece
of the best split before it.  That makes the search exact.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
#: Words remembered per process, about 200 bytes each; then the memory starts anew.
REMEMBERED = 300_000
_BASE = 0x9E3779B97F4A7C15
_START, _UNREACHED, _UNKNOWN = -1, -2, -3
_NEVER = 1 << 40
_WORDS_AT_ONCE = 20_000
_TEXTS_AT_ONCE = 200
_TABLE_BITS = 20
_TOP = np.uint64(64 - _TABLE_BITS)


def _hash(chars: np.ndarray) -> np.uint64:
    total = 0
    for char in chars.tolist():
        total = (total * _BASE + char + 1) % (1 << 64)
    return np.uint64(total)


class PieceModel:
    """Encodes and decodes as the library does with the same model file."""

    def __init__(self, path: str) -> None:
        library = SentencePieceProcessor(model_file=path)
        size = library.vocab_size()
        names = [library.id_to_piece(i) for i in range(size)]
        special = [library.is_control(i) or library.is_unknown(i) or library.is_unused(i) for i in range(size)]
        is_byte = [library.is_byte(i) for i in range(size)]
        self.byte_ids = np.array([i for i in range(size) if is_byte[i]], "<u4")
        self.texts = [b"" if special[i] else bytes([int(names[i][3:5], 16)]) if is_byte[i]
                      else names[i].replace(SPACE, " ").encode() for i in range(size)]
        scores = {names[i]: library.get_score(i) for i in range(size) if not special[i] and not is_byte[i]}
        if any(SPACE in name.lstrip(SPACE) for name in scores) or len(self.byte_ids) != 256:
            raise ValueError("the model needs pieces that hold no space after a letter, and all bytes")
        # When a piece is made: characters are there from the start, better scores merge earlier.
        order = {score: n for n, score in enumerate(sorted({s for p, s in scores.items() if len(p) > 1}, reverse=True))}
        self.made = np.full(size, -1, np.int64)
        self.left = self.right = np.full(size, -1, np.int64)
        self.right = self.left.copy()
        ids = {name: i for i, name in enumerate(names) if name in scores}
        for name, i in ids.items():
            if len(name) > 1:
                self.made[i] = order[scores[name]]
        joins, whole = {}, []
        for name, i in ids.items():
            for cut in range(1, len(name)):
                if name[:cut] in ids and name[cut:] in ids:
                    joins[ids[name[:cut]] << 32 | ids[name[cut:]]] = self.made[i]
            last = self._last_merge(name, ids)
            if last:
                whole.append((_hash(np.array([ord(c) for c in name])), i))
                self.left[i], self.right[i] = last
        self.join_keys = np.array(sorted(joins), np.int64)
        self.join_made = np.array([joins[k] for k in self.join_keys.tolist()], np.int64)
        whole.sort()
        self.keys = np.array([k for k, _ in whole], np.uint64)
        self.ids = np.array([i for _, i in whole], np.int64)
        self.chars = np.array(sorted(ord(name) for name in ids if len(name) == 1), np.uint32)
        self.longest = max(map(len, ids))
        # Two tables by the top bits of a hash: which ones occur among the pieces, and pairs judged before.
        self.occurs = np.zeros(1 << _TABLE_BITS, bool)
        self.occurs[self.keys >> _TOP] = True
        self.judged, self.verdict = np.full(1 << _TABLE_BITS, -1, np.int64), np.zeros(1 << _TABLE_BITS, bool)
        self.known: dict[str, bytes] = {}

    def _last_merge(self, name: str, ids: dict[str, int]) -> tuple[int, int] | None:
        """The two pieces whose merge makes ``name``, (-1, -1) for a character, None if merging never makes it."""
        parts, last = list(name), (-1, -1)
        while len(parts) > 1:
            merges = [(self.made[ids[a + b]], n) for n, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ids]
            if not merges or any(p not in ids for p in parts):
                return None
            _, n = min(merges)
            last = ids[parts[n]], ids[parts[n + 1]]
            parts[n:n + 2] = [parts[n] + parts[n + 1]]
        return last

    def _may_follow(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether piece ``b`` stays apart from the piece ``a`` before it."""
        pair = a << 32 | b
        place = pair.astype(np.uint64) * np.uint64(_BASE) >> _TOP
        apart = self.verdict[place]
        new = np.flatnonzero(self.judged[place] != pair)
        if len(new):
            apart[new] = self._judge(a[new], b[new])
            # Two pairs may want one place, so both tables are filled from the one that got it.
            self.judged[place[new]] = new
            won = new[self.judged[place[new]] == new]
            self.judged[place[won]], self.verdict[place[won]] = pair[won], apart[won]
        return apart

    def _judge(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        apart, at = np.ones(len(a), bool), np.flatnonzero((a >= 0) & (b >= 0))
        a, b, until = a[at], b[at], np.full(len(at), _NEVER)
        while len(at):
            key = a << 32 | b
            found = np.minimum(np.searchsorted(self.join_keys, key), len(self.join_keys) - 1)
            merged = (self.join_keys[found] == key) & (self.join_made[found] < until)
            apart[at[merged]] = False
            # Undo the later of the two merges; of equal ones the right one came last.
            on_left = self.made[a] > self.made[b]
            until = np.where(on_left, self.made[a], self.made[b] + 1)
            going = ~merged & ((self.made[a] >= 0) | (self.made[b] >= 0))
            a, b = np.where(on_left, self.right[a], a), np.where(on_left, b, self.left[b])
            at, a, b, until = at[going], a[going], b[going], until[going]
        return apart

    def split_words(self, words: list[str]) -> list[bytes]:
        """The ids of words of one length, as 32-bit little-endian integers."""
        length, count = len(words[0]), len(words)
        chars = np.frombuffer("".join(words).replace(" ", SPACE).encode("utf-32-le"), "<u4").reshape(count, length)
        sums = np.zeros((count, length + 1), np.uint64)
        for i in range(length):
            sums[:, i + 1] = sums[:, i] * np.uint64(_BASE) + chars[:, i] + np.uint64(1)
        powers = np.array([pow(_BASE, n, 1 << 64) for n in range(self.longest + 1)], np.uint64)
        last = np.full((count, length + 1), _UNREACHED, np.int64)
        back = np.ones((count, length + 1), np.int64)
        last[:, 0] = _START
        for end in range(1, length + 1):
            starts = np.arange(max(0, end - self.longest), end)
            keys = sums[:, end, None] - sums[:, starts] * powers[end - starts]
            row, column = np.nonzero(self.occurs[keys >> _TOP] & (last[:, starts] != _UNREACHED))
            key = keys[row, column]
            found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            same = self.keys[found] == key
            row, piece, start = row[same], self.ids[found[same]], starts[column[same]]
            fits = self._may_follow(last[row, start], piece)
            row, piece, start = row[fits], piece[fits], start[fits]
            best = np.full(count, -1)
            np.maximum.at(best, row, end - start)
            kept = best[row] == end - start
            last[row[kept], end], back[row[kept], end] = piece[kept], (end - start)[kept]
            none = np.flatnonzero(best < 0)
            if len(none):
                char = chars[none, end - 1]
                place = np.minimum(np.searchsorted(self.chars, char), len(self.chars) - 1)
                last[none, end] = np.where(self.chars[place] == char, _UNREACHED, _UNKNOWN)
        steps, at = [], np.full(count, length)
        while at.any():
            steps.append(np.where(at > 0, last[np.arange(count), at], _START))
            at = np.where(at > 0, at - back[np.arange(count), at], 0)
        ids = np.stack(steps[::-1], axis=1)
        used = ids != _START
        cuts = np.append(0, np.cumsum(used.sum(axis=1))) * 4
        joined = ids[used].astype("<u4").tobytes()
        out = [joined[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
        for row in np.flatnonzero((ids == _UNKNOWN).any(axis=1)).tolist():
            out[row] = self._with_bytes(words[row], ids[row])
        return out

    def _with_bytes(self, word: str, ids: np.ndarray) -> bytes:
        out, at = [], 0
        for i in ids[ids != _START].tolist():
            if i == _UNKNOWN:
                out.append(self.byte_ids[list(word[at].encode())].tobytes())
                at += 1
            else:
                out.append(np.uint32(i).tobytes())
                at += len(self.texts[i].decode())
        return b"".join(out)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of whole texts; null and empty ones have none."""
        split = [self._words(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = defaultdict(list)
        for word in set().union(*split).difference(self.known):
            new[len(word)].append(word)
        for words in new.values():
            for i in range(0, len(words), _WORDS_AT_ONCE):
                self.known.update(zip(words[i:i + _WORDS_AT_ONCE], self.split_words(words[i:i + _WORDS_AT_ONCE])))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    @staticmethod
    def _words(text: str | None) -> list[str]:
        """Cut before every space that follows something else; no piece crosses there."""
        if not text:
            return []
        words = [" " + w for w in text.replace(SPACE, " ").split(" ")]
        if " " not in words:
            return words
        joined, spaces = [], ""
        for word in words:
            if word == " ":
                spaces += word
            else:
                joined.append(spaces + word)
                spaces = ""
        return joined + [spaces] if spaces else joined

    def decode(self, ids: bytes) -> str:
        """The text of 32-bit little-endian ids; bytes that are no UTF-8 become the replacement character."""
        text = b"".join(map(self.texts.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return text.decode(errors="replace").removeprefix(" ")


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    return PieceModel(path)


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """(doc_id, ids) for every row of ``docs`` (doc_id, text): 32-bit little-endian ids by the file ``model``.

    A null text has null ids, an empty one none; repeated rows are encoded
    alike; other columns are ignored; an empty table gives an empty result.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                part = batch.slice(at, _TEXTS_AT_ONCE)
                texts = part.column(1).to_pylist()
                ids = [None if t is None else i for t, i in zip(texts, piece_model(model).encode(texts))]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids binary")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """(doc_id, ids, text): the text behind the ids of every row of ``encoded`` (doc_id, ids)."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if i is None else piece_model(model).decode(i) for i in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, ids binary, text string")
