"""The cached encoder, token files and packing against the tokenizer itself."""

from __future__ import annotations

import os
import random
import tempfile
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyarrow import fs
from tokenizers import Tokenizer

from stayrank.llm.encoding import text_encoder
from stayrank.llm.packing import BestFit, pack_documents
from stayrank.llm.token_files import DamagedFrame, TokenFile, read_token_files, write_token_files

BYTES = f"{os.environ.get('TOKENIZER_DIR')}/byte_bpe_50k.json"
WORDS = f"{os.environ.get('TOKENIZER_DIR')}/word_bpe_49k.json"
SCHEMA = "doc_id long, text string, ids string, start string"

TEXTS = [None, "", " ", "\n", "a  b", " a\n b \n", "Été déjà", "<|endoftext|> x", "a <|endoftext|> b", "x<|startoftext|>",
         "don't I'll a's 's 's", "a_b 12 3.4\t5", "\x1c a\x1cb", "ΣΑΣ İ ß ſ", "a.b,c\n\nNew paragraph\r\nwindows", "x́ é", "tab\tand wide space",
         "日本語 テキスト", "\U0001f600 smile", "trailing  ", "word " * 30_000, "x" * 3000]


@lru_cache
def tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def expected(path: str, text: str | None) -> list[int]:
    return tokenizer(path).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_cached_ids_equal_the_tokenizer(path):
    encoder = text_encoder(path, path == WORDS)
    rng = random.Random(2)
    parts = ["the", "Über", " ", "  ", "\n", ".", "'s", "12", "a-b", "\t", "!?", "ça", " ", "_", "#"]
    texts = TEXTS + ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 12))) for _ in range(5000)]
    for text in texts:
        ids = np.frombuffer(encoder.encode(None if text is None else text.encode()), "<u4").tolist()
        assert ids == expected(path, text), repr(text[:50])


def test_files_return_every_document_in_order(spark):
    rows = [(i * 5 - 20, t, "clash", "clash") for i, t in enumerate(TEXTS)] + [(0, "again", "", ""), (None, "no number", "", "")]
    random.Random(1).shuffle(rows)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tokens"
    write_token_files(spark.createDataFrame(rows, SCHEMA), BYTES, folder, end_id=2)
    got = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id is None for r in got].index(True) == 0
    numbers = [r.doc_id for r in got[1:]]
    assert numbers == sorted(r[0] for r in rows if r[0] is not None)
    texts = defaultdict(list)
    for number, text, *_ in rows:
        texts[number].append(expected(BYTES, text) + [2])
    at = 0
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == at and r.n_tokens == len(ids) and ids in texts[r.doc_id]
        at += len(ids)


def test_one_document_is_read_alone_and_damage_is_noticed(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tokens"
    rows = [(i, f"document number {i} " * (i + 1), "", "") for i in range(40)]
    write_token_files(spark.createDataFrame(rows, SCHEMA).coalesce(1), BYTES, folder, end_id=2)
    names = sorted(n for n in os.listdir(folder) if n.endswith(".tokens"))
    found = []
    for name in names:
        with fs.LocalFileSystem().open_input_file(f"{folder}/{name}") as stream:
            found += TokenFile(stream).find(17)
    assert [f.tolist() for f in found] == [expected(BYTES, rows[17][1]) + [2]]
    data = bytearray(open(f"{folder}/{names[0]}", "rb").read())
    whole = b"".join(zstandard.ZstdDecompressor().stream_reader(bytes(data), read_across_frames=True).readall() for _ in [0])
    assert len(whole) == 2 * TokenFile(pa.PythonFile(pa.BufferReader(bytes(data)), "r")).lengths.sum()
    file = TokenFile(pa.BufferReader(bytes(data)))
    file.checksums = file.checksums + 1
    with pytest.raises(DamagedFrame):
        file.ids(0)


def test_an_empty_table_gives_no_documents(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tokens"
    write_token_files(spark.createDataFrame([], SCHEMA), BYTES, folder, end_id=2)
    assert read_token_files(spark, folder).count() == 0
    assert pack_documents(spark.createDataFrame([], SCHEMA), WORDS).count() == 0


def test_best_fit_takes_the_fullest_and_closes_the_fullest():
    fit = BestFit(10, limit=2)
    assert [fit.place(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6)]
    assert [fit.place(n) for n in (6, 7, 8, 3, 4)] == [(2, 0), (3, 0), (4, 0), (3, 7), (2, 6)]


def test_packed_sequences_hold_every_id_without_gaps(spark):
    rng = random.Random(9)
    texts = TEXTS + [" ".join(rng.choice(["alpha", "beta", "gamma"]) for _ in range(rng.randrange(900))) for _ in range(300)]
    rows = [(i, t, "", "") for i, t in enumerate(texts)] + [(0, None, "", "")]
    got = pack_documents(spark.createDataFrame(rows, SCHEMA).coalesce(2), WORDS, capacity=512).collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for r in got:
        assert r.length == len(r.ids) // 4
        by_document[r.doc_id].append((r.piece, r.start, r.ids))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for number, text, *_ in rows[1:-1]:
        pieces = sorted(by_document[number])
        assert [(p, s) for p, s, _ in pieces] == [(i, 512 * i) for i in range(len(pieces))]
        assert np.frombuffer(b"".join(i for *_, i in pieces), "<u4").tolist() == expected(WORDS, text) + [0]
    assert len(by_document[0]) == 2
    for places in by_sequence.values():
        places.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:])) and places[0][0] == 0 and sum(places[-1]) <= 512
    total = sum(r.length for r in got)
    assert len(by_sequence) <= 1.05 * total / 512 + 4
