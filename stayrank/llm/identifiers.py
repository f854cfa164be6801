"""Personal identifiers in text, plain and disguised, with their place in the source.

Plain e-mail addresses, IP addresses, card and phone numbers are matched on
the text as it is.  Disguised ones are found on a normalised copy: a chain of
transducers folds look-alike characters, spelled-out digits and written-out
"at" and "dot", and keeps for every character of the copy the stretch of the
source it stands for.  A match on the copy is then mapped back, so spans always
refer to the original text.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrank.llm.endings import REGISTERED
from stayrank.llm.rows import other_columns, with_text

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

#: Letters that look like a basic Latin one: of other scripts, and those that match i or s where case is ignored.
LOOK_ALIKES = dict(zip(
    "аесорхуіјѕһԁԛԝԍАВЕКМНОРСТХУІЈЅαοενικρτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧİıſ",
    "aecopxyijshdqwgABEKMHOPCTXYIJSaoevikptuxABEZHIKMNOPTYXIis"))

#: Last parts of host names that are taken as such after any bare "at ... dot".
ENDINGS = "com org net edu gov info biz io co de fr es eu uk ch at it nl example test"
#: Many other registered endings are common words; after "at" and one of these, "dot" is a plain noun.
ARTICLES = "a an the this that each every any another"

#: Words for the digits 0 to 9 in English, German, French and Spanish.
DIGIT_WORDS = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGIT_OF = {word: str(n) for line in DIGIT_WORDS for n, word in enumerate(line.split())}
_ANY_DIGIT = "(?:" + "|".join(sorted(_DIGIT_OF, key=len, reverse=True)) + ")"

_SPELLED = re.compile(rf"(?i)(?<!\w)(?:plus[\s-]+)?{_ANY_DIGIT}(?:[\s,-]{{1,3}}{_ANY_DIGIT})*(?!\w)")
_SAID_DOT = r"(?:\s+dot\s+|\s*[\[({<]\s*dot\s*[\])}>]\s*)"
# "Dot dot" is a pause, although "dot" is registered.
_REGISTERED = "|".join(ending for ending in REGISTERED.split() if ending != "dot")
_HOST = rf"(?:[a-z0-9-]+{_SAID_DOT})+"
# A bare "at" needs a spoken "dot" and a registered ending after it, or plain sentences would match.
_AT = re.compile(r"(?i)\s*[\[({<]\s*(?:at|@)\s*[\])}>]\s*|\s+at\s+"
                 rf"(?={_HOST}(?:{'|'.join(ENDINGS.split())})(?![\w-])"
                 rf"|(?!(?:{'|'.join(ARTICLES.split())}){_SAID_DOT}){_HOST}(?:{_REGISTERED})(?![\w-]))")
_DOT = re.compile(r"(?i)\s*[\[({<]\s*(?:dot|\.)\s*[\])}>]\s*|(?<=\w)\s+dot\s+(?=\w)")

# Texts that a transducer could change, by a linear-time search over whole columns.  It knows fewer
# kinds of white space and no look-around, so it opens for some texts more than needed, never for fewer.
_GAP = r"[\t-\r\x1C-\x20]"
_DISGUISE = "|".join((
    r"[^\x00-\x7F\x{C0}-\x{24F}\x{2018}-\x{201F}]|[\x{130}\x{131}\x{17F}]",  # quotation marks stay as they are
    rf"(?i:[\[({{<]{_GAP}*(?:at|@|dot|\.){_GAP}*[\])}}>]|{_GAP}dot{_GAP}",
    rf"\bplus(?:{_GAP}|-)+{_ANY_DIGIT}\b|\.{_ANY_DIGIT}\b|\b{_ANY_DIGIT}\.",
    rf"\b{_ANY_DIGIT}(?:{_GAP}|[,-])+{_ANY_DIGIT}(?:{_GAP}|[,-])+{_ANY_DIGIT}\b)"))
_PLAIN = "@|[0-9][0-9 .()-]{5}"


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1)
        last = at + 1
        if domain and start < at:
            last = domain.end()
            yield start, last
        at = text.find("@", last)


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of every identifier written plainly, in order."""
    found = [(s, 0, e) for s, e in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
              if all(len(part := p.lstrip("0")) < 4 and int(part or 0) <= 255 for p in m.groups())]
    for m in _CARD.finditer(text):
        if len(m[0]) >= 12 and 12 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(found)


def _folded(char: str) -> str:
    if char in LOOK_ALIKES:
        return LOOK_ALIKES[char]
    kind = unicodedata.category(char)
    if kind == "Cf":  # soft hyphens and zero-width characters
        return ""
    if kind == "Pd":
        return "-"
    if kind == "Zs":
        return " "
    if kind == "Nd":
        return str(unicodedata.digit(char))
    plain = unicodedata.normalize("NFKC", char)
    return plain if plain.isascii() else char


def _digits(match: re.Match) -> str:
    words = re.split(r"[\s,-]+", match[0].lower())
    if len(words) < 3 and words[0] != "plus":
        # Numbers of an address may be one digit long; lone words stay unless a dot touches them.
        around = match.string[max(0, match.start() - 1):match.start()] + match.string[match.end():match.end() + 1]
        if "." not in around:
            return match[0]
    return "".join("+" if w == "plus" else _DIGIT_OF[w] for w in words)


#: The transducers, in order: what to look for and what to write for it.
TRANSDUCERS: tuple[tuple[re.Pattern, Callable[[re.Match], str]], ...] = (
    (re.compile(r"[^\x00-\x7f\xc0-ɏ]|[İıſ]"), lambda m: _folded(m[0])),
    (_AT, lambda m: "@"),
    (_DOT, lambda m: "."),
    (_SPELLED, _digits),
)


def normalised(text: str) -> tuple[str, list[int], list[int]]:
    """The text after all transducers, and where each of its characters starts and ends in the source."""
    starts, ends = list(range(len(text))), list(range(1, len(text) + 1))
    for pattern, write in TRANSDUCERS:
        pieces, new_starts, new_ends, last = [], [], [], 0
        for match in pattern.finditer(text):
            a, b = match.span()
            written = write(match)
            if written == match[0]:
                continue
            pieces += (text[last:a], written)
            new_starts += starts[last:a] + [starts[a]] * len(written)
            new_ends += ends[last:a] + [ends[b - 1]] * len(written)
            last = b
        if last:
            text = "".join(pieces) + text[last:]
            starts, ends = new_starts + starts[last:], new_ends + ends[last:]
    return text, starts, ends


def disguised_spans(text: str, plain: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Identifiers found only on the normalised text, as spans of the source that touch no plain one."""
    copy, starts, ends = normalised(text)
    if copy == text:
        return []
    found = []
    for start, kind, end in plain_spans(copy):
        span = starts[start], kind, ends[end - 1]
        if not any(span[0] < e and s < span[2] for s, _, e in plain):
            found.append(span)
    return found


def _flags(texts: pa.Array, pattern: str) -> list[bool]:
    return pc.fill_null(pc.match_substring_regex(texts, pattern), False).to_pylist()


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("plain", pa.bool_())]))
SPANS_TYPE = "array<struct<start:int,kind:int,end:int,plain:boolean>>"


def _all_spans(texts: pa.Array) -> list[list[tuple]]:
    out = []
    for i, (plain, disguise) in enumerate(zip(_flags(texts, _PLAIN), _flags(texts, _DISGUISE))):
        text = texts[i].as_py() if plain or disguise else ""
        spans = plain_spans(text) if plain else []
        hidden = disguised_spans(text, spans) if disguise else []
        out.append(sorted([(*s, True) for s in spans] + [(*s, False) for s in hidden]))
    return out


def find_identifiers(docs: DataFrame) -> DataFrame:
    """(row, spans) for every row of ``docs`` (text and any other columns, kept in ``row``).

    ``spans`` is sorted by start, then kind (its number in ``KINDS``); offsets
    count code points and ``end`` is exclusive; ``plain`` is false for
    disguised identifiers.  Null and empty texts have no spans; repeated rows
    are treated alike; an empty table gives an empty result.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[dict(zip(("start", "kind", "end", "plain"), s)) for s in spans] for spans in _all_spans(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, _SPANS)], names=["row", "spans"])

    base = docs.select(other_columns(docs).alias("row"), "text")
    return base.mapInArrow(find, f"row {base.schema['row'].dataType.simpleString()}, spans {SPANS_TYPE}")


def mask_identifiers(docs: DataFrame) -> DataFrame:
    """``docs`` with every identifier replaced by its kind in angle brackets; rows and columns stay."""
    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for i, spans in enumerate(_all_spans(batch.column(1))):
                if not spans:
                    continue
                pieces, last = [], 0
                for start, kind, end, _ in spans:
                    if start >= last:
                        pieces += (texts[i][last:start], f"<{KINDS[kind]}>")
                    last = max(last, end)
                texts[i] = "".join(pieces) + texts[i][last:]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["row", "text"])

    base = docs.select(other_columns(docs).alias("row"), "text")
    return with_text(base.mapInArrow(mask, f"row {base.schema['row'].dataType.simpleString()}, text string"), docs)
