"""Quality rules against plain Python counts, and removal of shared lines."""

from __future__ import annotations

import random
import re

from stayrank.llm.line_frequency import filter_documents, quality_verdicts

SCHEMA = "doc_id long, text string, source string, row_key string, n_chars long"


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows: dict[tuple, list[int]] = {}
    for i in range(len(words) - 2):
        windows.setdefault(tuple(words[i:i + 3]), []).append(i)
    inside = {p + k for at in windows.values() if len(at) > 1 for p in at for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    repeated = len(lines) - len(set(lines))
    failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), repeated, len(inside), failed)


def test_counts_match_plain_python(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\t ", "a", "a b", "a b c", "a a a a a", "x y z x y z", "é é è\x0bß\r\n<b>| #$%",
             "same line\nsame line\n same line\n\nsame line", "w " * 30_000, "\U0001f600 b " * 40]
    texts += [" ".join(rng.choice("abcdefghijkl") for _ in range(rng.randint(40, 300))) for _ in range(30)]
    texts += ["\n".join(" ".join(str(rng.random()) for _ in range(12)) for _ in range(6)) for _ in range(5)]
    frame = spark.createDataFrame([(i, t, None, "own", 1) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
           for r in quality_verdicts(frame).collect()}
    assert got == {i: plain_counts(t) for i, t in enumerate(texts)}


def _body(rng: random.Random, lines: int = 8) -> str:
    return "\n".join(" ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(12)) for _ in range(lines))


def test_shared_lines_go_and_depleted_documents_are_rejected(spark):
    rng = random.Random(6)
    menu = "Home | About |  Contact"
    notice = "\n".join(f"Shared notice number {i} " + "long " * i for i in range(2, 22))
    rows = [(i, f"{menu.upper() if i % 2 else menu}\n{_body(rng)}", "a", "x", 0) for i in range(30)]
    rows += [(100 + i, f"{notice}\n{_body(rng, 1)} {'tail ' * (20 + i)}", "a", "x", 0) for i in range(30)]
    rows += [(200 + i, f"{menu}\n{_body(rng)}", "b", "x", 0) for i in range(3)]
    copy = _body(rng)
    rows += [(300 + i, copy, "a", "x", 0) for i in range(40)]
    rows += [rows[0]] * 2
    frame = spark.createDataFrame(rows, SCHEMA)
    kept = filter_documents(frame).collect()
    by_id = {r.doc_id: r for r in kept}
    assert sorted({r.doc_id for r in kept}) == [*range(30), 200, 201, 202, *range(300, 340)]
    assert sum(r.doc_id == 0 for r in kept) == 3
    assert by_id[1].text == rows[1][1].split("\n", 1)[1] and by_id[1].n_chars == len(by_id[1].text)
    assert by_id[200].text.startswith(menu)  # not shared widely within its own host
    assert by_id[300].text == copy  # copies of one text count once
    assert kept[0].__fields__ == ["doc_id", "text", "source", "row_key", "n_chars"]


def test_a_notice_longer_than_any_other_line_is_found(spark):
    rng = random.Random(7)
    notice, menu = "We value your privacy and store " + "cookies " * 60, "Home | About"
    rows = [(i, f"{notice}\n{menu}\n{_body(rng, 12)}", "a", "x", 0) for i in range(30)]
    rows += [(100 + i, f"{notice}\n{menu}\n{_body(rng, 3)}", "a", "x", 0) for i in range(30)]
    article = _body(rng, 12)
    rows += [(200 + i, f"{article}\nread {i} times", "a", "x", 0) for i in range(40)]
    kept = {r.doc_id: r.text for r in filter_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert sorted(kept) == [*range(30), *range(200, 240)]
    assert all(kept[i] == rows[i][1].split("\n", 2)[2] for i in range(30))
    assert all(kept[200 + i] == rows[60 + i][1] for i in range(40))  # near copies count once


def test_the_limit_follows_the_size_of_the_host(spark):
    rng = random.Random(8)
    rows = [(i, f"{'and.' if i < 28 else 'Home | About'}\n{_body(rng, 5)}", "a", "x", 0) for i in range(70)]
    rows += [(i, None, "a", "x", 0) for i in range(70, 10_000)]
    kept = {r.doc_id: r.text for r in filter_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(kept[i] == rows[i][1] for i in range(28))
    assert all(kept[i] == rows[i][1].split("\n", 1)[1] for i in range(28, 70))


def test_empty_table(spark):
    assert quality_verdicts(spark.createDataFrame([], SCHEMA)).count() == 0
    assert filter_documents(spark.createDataFrame([], SCHEMA)).count() == 0
