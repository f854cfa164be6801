"""Fast token ids for whole texts with a ``tokenizers`` file.

Texts repeat their words, so each is cut where the tokenizer always cuts too,
and the ids of a piece are looked up once and kept.  Frequent shapes of pieces
(letters with trailing punctuation) go straight to the tokenizer's model;
anything else is encoded by the whole tokenizer, and so is every text that
holds a token added to the vocabulary, such as an end marker.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Pieces remembered per process, about 200 bytes each; then the memory starts anew.
REMEMBERED = 600_000

_SIMPLE = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?#$%&*|]*)")
_RUNS = re.compile(rb"[\t-\r ]*[^\t-\r ]+|[\t-\r ]+")
#: First bytes of the white space beyond ASCII, which the tokenizers know too.
_WIDE_SPACE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2(?:\x80[\x80-\x8a\xa8\xa9\xaf]|\x81\x9f)|\xe3\x80\x80")


class _Known(dict):
    """Ids by piece; a new piece is encoded when it is first asked for."""

    def __init__(self, encode: Callable[[bytes], bytes]) -> None:
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: bytes) -> bytes:
        self[piece] = ids = self.encode(piece)
        return ids


class TextEncoder:
    """Encodes UTF-8 texts to little-endian 32-bit ids, without adding special tokens.

    ``words``: the tokenizer drops white space, so that words stand alone;
    otherwise a word's ids depend on the space before it.
    """

    def __init__(self, path: str, words: bool) -> None:
        self.whole = Tokenizer.from_file(path)
        # Tokens searched in the normalised text may be written in many ways: then any text can hold them.
        self.added = [b"" if token.normalized and self.whole.normalizer else token.content.encode()
                      for token in self.whole.get_added_tokens_decoder().values()]
        self.model, self.words, self.known = self.whole.model, words, _Known(self._keyed)
        split = self.whole.pre_tokenizer.pre_tokenize_str
        self.letters = {c: split(chr(c))[0][0] for c in range(0xC0, 0x100) if c not in (0xD7, 0xF7)}
        self.space, self.line = split("a b")[-1][0][:-1], self._whole("\n")

    def _piece(self, piece: bytes, before: str) -> bytes:
        """The ids of a piece that follows ``before``: a space, a line end or nothing."""
        text = piece.decode()
        simple = _SIMPLE.fullmatch(text)
        if not simple:
            return self._whole(before + text)
        letters, marks = simple.groups()
        if self.words:
            letters = letters.lower()
        if not letters.isascii():
            letters = letters.translate(self.letters)
        tokens = self.model.tokenize(self.space + letters if before == " " else letters)
        if marks:
            tokens += self.model.tokenize(marks)
        ids = struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])
        return self.line + ids if before == "\n" else ids

    def _whole(self, text: str) -> bytes:
        return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: bytes | None) -> bytes:
        """The ids of one text; null counts as empty."""
        if not text:
            return b""
        if any(token in text for token in self.added):
            return self._whole(text.decode())
        first = b""
        if self.words:
            pieces = text.split()
        elif not text.isascii() and _WIDE_SPACE.search(text):
            return self._whole(text.decode())
        else:
            # A piece starts with its line end, or follows a space.
            spaced = text.replace(b"\n", b" \n")
            if b"  " in spaced or b"\n " in spaced or any(c in text for c in (b"\t", b"\r", b"\v", b"\f")):
                return b"".join([self._whole(run.decode()) if run[:1].isspace() and (run[:1] != b" " or run[1:2].isspace())
                                 or len(run) < 2 else self._looked_up([run[1:]]) if run[:1] == b" " else
                                 self._piece(run, "") for run in _RUNS.findall(text)])
            head, *pieces = spaced.split(b" ")
            first = self._piece(head, "") if head else b""
        return first + self._looked_up(pieces)

    def _keyed(self, piece: bytes) -> bytes:
        if self.words:
            return self._piece(piece, "")
        return self._piece(piece[1:], "\n") if piece[:1] == b"\n" else self._piece(piece, " ")

    def _looked_up(self, pieces: list[bytes]) -> bytes:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        return b"".join(map(self.known.__getitem__, pieces))


@lru_cache(maxsize=2)
def text_encoder(path: str, words: bool) -> TextEncoder:
    """The encoder of this process for one tokenizer file."""
    return TextEncoder(path, words)
