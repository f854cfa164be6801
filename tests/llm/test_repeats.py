"""Removal of repeated word runs against a plain search over all windows."""

from __future__ import annotations

import random
import re

import pytest

from stayrank.llm.repeats import remove_repeats

SCHEMA = "doc_id long, text string, part string, n_words string"


def plain_removal(rows: list[tuple], window: int) -> dict[int, list[bool]]:
    seen: set[tuple] = set()
    marks = {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            run = tuple(words[i:i + window])
            if run in seen:
                gone[i:i + window] = [True] * window
            seen.add(run)
        marks[doc_id] = gone
    return marks


def invented_rows(rng: random.Random) -> list[tuple]:
    def words(n: int) -> list[str]:
        return [f"{rng.choice('abcdé')}{rng.randrange(3000)}" for _ in range(n)]

    shared = [words(n) for n in (19, 20, 21, 35, 60, 200)]
    texts = [None, "", " \n ", "short text", "same " * 100, " ".join(words(20_000))]
    for _ in range(120):
        body = words(rng.randrange(0, 120))
        for passage in rng.sample(shared, rng.randrange(0, 3)):
            at = rng.randrange(len(body) + 1)
            body[at:at] = passage
        texts.append(rng.choice(["  ", "\n", "\t"]).join(body))
    texts += [texts[8], texts[9], texts[9]]
    rng.shuffle(texts)
    return [(i * 7 - 50, t, "clash", "clash") for i, t in enumerate(texts)]


@pytest.mark.parametrize("group_bytes", [3_000, 1 << 20])
def test_removed_words_match_a_search_over_all_windows(spark, group_bytes):
    rows = invented_rows(random.Random(8))
    got = remove_repeats(spark.createDataFrame(rows, SCHEMA), 20, layout=False, group_bytes=group_bytes).collect()
    marks, texts = plain_removal(rows, 20), {r[0]: r[1] for r in rows}
    assert len(got) == len(rows)
    for r in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.row.doc_id] or "")
        gone = marks[r.row.doc_id]
        assert (r.n_words, r.n_removed) == (len(words), sum(gone))
        assert r.text == " ".join(w for w, g in zip(words, gone) if not g)
        assert r.row.part == "clash"


def test_layout_is_kept_where_nothing_is_removed(spark):
    passage = " ".join(f"p{i}" for i in range(25))
    rows = [(1, f"a\n\tb  {passage}\nc", "", ""), (2, f"x\n\n{passage}\ny  z ", "", ""), (3, None, "", ""), (4, f"{passage} end", "", "")]
    got = {r.row.doc_id: r.text for r in remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: rows[0][1], 2: "x\ny  z", 3: None, 4: "end"}


def test_repeated_rows_and_empty_table(spark):
    text = " ".join(f"w{i}" for i in range(30))
    got = remove_repeats(spark.createDataFrame([(1, text, "", "")] * 3 + [(None, text, "", "")], SCHEMA)).collect()
    assert sorted((r.row.doc_id is None, r.n_removed) for r in got) == [(False, 30)] * 3 + [(True, 0)]
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
