"""SentencePiece ids against the library, and the way back."""

from __future__ import annotations

import os
import random

import numpy as np
from sentencepiece import SentencePieceProcessor

from stayrank.llm.pieces import decode_pieces, encode_pieces, piece_model

MODEL = f"{os.environ.get('TOKENIZER_DIR')}/piece_bpe_32k.model"
SCHEMA = "doc_id long, text string, ids string"
TEXTS = [None, "", " ", "    ", "a  b   c    ", " a\n b \n", "été", "日本語 テキスト \U0001f642", "aaaaaaaaaaaaaaa", "======== ==",
         "\t\tif (x) {\n    y\n}", "12345678", "x" * 3000, "the word " * 20_000]


def test_ids_equal_the_library():
    library, own = SentencePieceProcessor(model_file=MODEL), piece_model(MODEL)
    rng = random.Random(1)
    texts = TEXTS + ["".join(rng.choice("aabbeestinghor.  \né") for _ in range(rng.randrange(60))) for _ in range(4000)]
    for text, ids in zip(texts, own.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text or ""), repr((text or "")[:60])


def test_tables_come_back_unchanged(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "clash")]
    got = decode_pieces(encode_pieces(spark.createDataFrame(rows, SCHEMA), MODEL), MODEL).collect()
    assert sorted((r.doc_id, r.text or "", r.ids is None) for r in got) == sorted((i, t or "", t is None) for i, t, _ in rows)
    assert encode_pieces(spark.createDataFrame([], SCHEMA), MODEL).count() == 0
