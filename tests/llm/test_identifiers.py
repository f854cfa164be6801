"""Identifiers: plain ones against the patterns as written, disguised ones mapped back to the source.

All addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import random
import re
import sys

import pyarrow as pa
import pyarrow.compute as pc

from stayrank.llm import identifiers
from stayrank.llm.identifiers import disguised_spans, find_identifiers, mask_identifiers, normalised, plain_spans

SCHEMA = "doc_id long, text string, row string, spans int, n_chars long"


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def searched(text: str) -> list[tuple[int, int, int]]:
    out = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
            if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[ -]", "", m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            out.append((m.start(), 2, m.end()))
    out += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
            if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return sorted(out)


def test_plain_spans_match_the_patterns():
    rng = random.Random(4)
    parts = ["a", "b.c", "@", ".", "-", " ", "+", "1", "22", "255", "256", "4111111111111111", "(0)", "x@y.zz", "é",
             "10.0.0.1", "+49 30 ", "..", "@@", "\n", "001"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(1, 14)))
        assert plain_spans(text) == searched(text), text


def test_long_runs_take_linear_time():
    for text in ("a" * 300_000 + "@", "1" * 300_000, "1." * 150_000, "a@" * 150_000, "+1" + " " * 300_000, "1 " * 150_000):
        plain_spans(text)


def test_disguised_identifiers_map_back_to_the_source():
    cases = {
        "write to jane at example dot com today": "jane at example dot com",
        "write to jane.doe [at] example [dot] org.": "jane.doe [at] example [dot] org",
        "jane (at) mail.example.com": "jane (at) mail.example.com",
        "mаil me: jаne@exаmple.com ok": "jаne@exаmple.com",  # Cyrillic letters inside
        "card four one one one one one one one one one one one one one one one end":
            "four one one one one one one one one one one one one one one one",
        "host １９２.１６８.０.１ up": "１９２.１６８.０.１",
        "call plus four nine three zero one two three four five six now": "plus four nine three zero one two three four five six",
        "ip one nine two dot one six eight dot one zero dot two five five": "one nine two dot one six eight dot one zero dot two five five",
        "4111​1111​1111​1111": "4111​1111​1111​1111",
    }
    for text, expected in cases.items():
        spans = disguised_spans(text, plain_spans(text))
        assert expected in [text[s:e] for s, _, e in spans], (text, [text[s:e] for s, _, e in spans])
    for text in ("meet me at example.com", "look at the dot in one two three", "un deux trois", "he was at home. Then dot",
                 "Наш дом 12 стоит", "eins zwei drei vier"):
        assert disguised_spans(text, []) == []


def test_every_text_that_normalising_changes_is_normalised():
    chars = [chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000]
    rng = random.Random(8)
    parts = ["one", "Two", "fünf", "sıx", "ſeven", "SİX", "plus", "dot", "at", "[at]", "( . )", "a", "jane", "com", "192", ".", ",",
             "-", " ", " ", " ", "\x0b", "\x1c", "\x85", "\u00a0", "\u2026", "\u2019", "é", "_"]
    texts = chars + ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 12))) for _ in range(50_000)]
    opened = pc.match_substring_regex(pa.array(texts), identifiers._DISGUISE).to_pylist()
    assert [t for t, o in zip(texts, opened) if not o and normalised(t)[0] != t] == []


def test_disguises_in_otherwise_latin_texts_are_found():
    cases = {"call +49\u00a0171\u00a02345679 now": "+49\u00a0171\u00a02345679", "card 4111\u00a01111\u00a01111\u00a01111": None,
             "host 192.168.one.one up": "192.168.one.one"}
    for (text, expected), spans in zip(cases.items(), identifiers._all_spans(pa.array(list(cases)))):
        assert [text[s:e] for s, _, e, _ in spans] == [expected or text[5:]]


def test_spoken_addresses_may_have_any_registered_ending():
    for ending in "se pl ca au us jp ru be br dk no ie dev ai in museum com".split():
        text = f"write to anna at firma dot {ending}, please"
        assert [text[s:e] for s, _, e in disguised_spans(text, [])] == [f"anna at firma dot {ending}"]
    for text in ("look at the dot in the middle", "they point at a dot no one sees", "she was at home dot dot dot", "at noon dot then"):
        assert disguised_spans(text, []) == []


def test_spans_and_masks_of_a_table(spark):
    texts = [None, "", "nothing", "x a@b.cc y 10.0.0.1", "jane at example dot com, and é a@b.cc", "a@b.cc" * 2, "word " * 30_000]
    rows = [(i, t, "r", 1, 0) for i, t in enumerate(texts)] + [(3, texts[3], "r", 1, 0)]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = find_identifiers(frame).collect()
    assert len(found) == len(rows)
    for r in found:
        text = texts[r.row.doc_id] or ""
        assert [(s.start, s.kind, s.end) for s in r.spans if s.plain] == searched(text)
    masked = {r.doc_id: r for r in mask_identifiers(frame).collect()}
    assert masked[3].text == "x <email> y <ip>" and masked[3].n_chars == 16 and masked[3].spans == 1
    assert masked[4].text == "<email>, and é <email>"
    assert masked[0].text is None and masked[6].text == texts[6]
    assert find_identifiers(spark.createDataFrame([], SCHEMA)).count() == 0
