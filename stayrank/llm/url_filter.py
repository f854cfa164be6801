"""URL filter: a few written rules, then a list of blocked hosts held as a cascade of Bloom filters.

A Bloom filter never misses a listed key but lets some others through.  The
keys that a corpus can ask for are known beforehand: its hosts.  So the second
level holds those that the first lets through by mistake, the third the listed
ones that the second lets through, and so on until no mistake is left.  The
first level that does not know a host decides, and the answer is exact for
every host of the corpus.  The cascade takes about ten bits a listed host and
travels with the query as one value, so pages are judged where they are read:
no join, no shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrank.session import ensure_checkpointing

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: 64-bit words in a piece of a filter; one group gathers a piece.
PIECE = 1024
#: Above this size the cascade is not sent to the tasks; the listed hosts are joined instead.
MAX_BYTES = 64 << 20


class Rule(NamedTuple):
    """``verdict`` (allow or block) for ``host``, its subdomains, and paths that start with ``path``."""

    host: str
    path: str
    verdict: str


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty where ``url`` is null or has no ``://``."""
    pattern = "(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, part), F.lit("")) for part in (1, 2))
    return F.translate(host, UPPER, UPPER.lower()), path


def domains(host: Column) -> Column:
    """``host`` and all its parent domains."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


@dataclass
class Level:
    """One Bloom filter of the cascade: ``hashes`` bits a key among ``bits``, from piece ``offset`` on."""

    number: int
    hashes: int
    bits: int
    offset: int

    @property
    def pieces(self) -> int:
        return -(-self.bits // (64 * PIECE))

    def places(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(self.number), F.lit(i)), F.lit(self.bits)) for i in range(self.hashes)]

    def filled(self, keys: DataFrame) -> DataFrame:
        """(piece, words) of the filter that holds ``keys``."""
        at = F.col("at")
        words = keys.select(F.explode(F.array(*self.places(F.col("key")))).alias("at")).groupBy(
            F.floor(at / 64).alias("id")).agg(F.bit_or(F.expr("shiftleft(1L, cast(at % 64 as int))")).alias("word"))
        # Words without a bit are filled in, so that a word is found by its place.
        every = keys.sparkSession.range(self.pieces * PIECE).join(words, "id", "left")
        return every.groupBy((F.floor(F.col("id") / PIECE) + self.offset).alias("piece")).agg(
            F.sort_array(F.collect_list(F.struct("id", F.coalesce("word", F.lit(0)).alias("word"))))["word"].alias("words"))

    def holds(self, key: Column, pieces: Column) -> Column:
        def bit(at: Column) -> Column:
            words = F.get(pieces, (F.floor(at / (64 * PIECE)) + self.offset).cast("int"))
            return F.getbit(F.get(words, (F.floor(at / 64) % PIECE).cast("int")), (at % 64).cast("int")) == 1

        return reduce(lambda a, b: a & b, map(bit, self.places(key)))


@dataclass
class Cascade:
    """Exact membership for the keys it was built over."""

    levels: list[Level]
    filters: DataFrame | None = None

    def listed(self, key: Column) -> Column:
        if not self.levels:
            return F.lit(False)
        pieces = self.filters.select(F.sort_array(F.collect_list(F.struct("piece", "words")))["words"]).scalar()
        # Odd levels hold listed keys and even ones others; the last one makes no mistake.
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(self.levels):
            answer = F.when(level.holds(key, pieces), answer).otherwise(F.lit(level.number % 2 == 0))
        return answer


def build_cascade(keys: DataFrame, max_bytes: int = MAX_BYTES) -> Cascade | None:
    """A cascade over all ``keys`` (key, listed), each once; None if it would take more than ``max_bytes``."""
    ensure_checkpointing(keys.sparkSession)
    inside, outside = keys.filter("listed").select("key"), keys.filter("not listed").select("key")
    count, others = inside.count(), outside.count()
    levels, filters = [], None
    while count:
        # The first filter lets about as many others through as there are listed keys, each further one half.
        hashes = 1 if levels else max(1, round(math.log2(max(others, 1) / count)))
        if not levels and (hashes + 4) * count / math.log(2) > 8 * max_bytes:
            return None
        offset = levels[-1].offset + levels[-1].pieces if levels else 0
        level = Level(len(levels) + 1, hashes, max(64, math.ceil(hashes * count / math.log(2))), offset)
        filled = level.filled(inside).checkpoint()
        alone = filled.select(F.sort_array(F.collect_list(F.struct("piece", "words")))["words"]).scalar()
        mistaken = outside.filter(Level(level.number, hashes, level.bits, 0).holds(F.col("key"), alone)).checkpoint()
        levels.append(level)
        filters = filled if filters is None else filters.unionByName(filled)
        inside, outside, count = mistaken, inside, mistaken.count()
    return Cascade(levels, filters)


def _by_rule(host: Column, path: Column, rules: list[Rule], value) -> Column:
    """``value`` of the longest rule that fits, null if none does."""
    def fits(rule: Rule) -> Column:
        return ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)

    ordered = sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host)))
    return reduce(lambda rest, rule: F.when(fits(rule), F.lit(value(rule))).otherwise(rest), ordered, F.lit(None).cast("string"))


def hosts_named(pages: DataFrame, words: list[str]) -> DataFrame:
    """(host): hosts of ``pages`` (url) whose name has one of ``words`` between dots and hyphens."""
    hosts = pages.select(url_parts(F.col("url"))[0].alias("host")).distinct()
    return hosts.filter(F.arrays_overlap(F.split("host", "[.-]"), F.array(*map(F.lit, words))))


def judge_urls(pages: DataFrame, rules: list[Rule], blocked: DataFrame, max_bytes: int = MAX_BYTES) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url).

    The longest rule that fits decides; ``rule`` is its host and path, or null.
    Where none fits, the verdict is ``block`` for the hosts in ``blocked``
    (host) and their subdomains and ``allow`` for all others.

    A url that is null or has no ``://`` has an empty host and is allowed.
    Repeated rows get equal verdicts, null and repeated hosts in ``blocked``
    change nothing, other columns are ignored, an empty table gives an empty
    result.
    """
    host, path = url_parts(F.col("url"))
    parted = pages.select("page_id", host.alias("host"), path.alias("path"))
    names = blocked.filter("host <> ''").select(F.col("host").alias("domain")).distinct()
    hosts = parted.select(F.col("host").alias("key")).distinct()
    listed = hosts.select("key", F.explode(domains(F.col("key"))).alias("domain")).join(names, "domain").select(
        "key", F.lit(True).alias("listed")).distinct()
    ensure_checkpointing(pages.sparkSession)
    keys = hosts.join(listed, "key", "left").fillna(False, ["listed"]).checkpoint()
    cascade = build_cascade(keys, max_bytes)
    if cascade:
        found = cascade.listed(F.col("host"))
    else:
        parted = parted.join(keys.withColumnRenamed("key", "host"), "host")
        found = F.col("listed")
    rule, verdict = (_by_rule(F.col("host"), F.col("path"), rules, value)
                     for value in (lambda r: r.host + r.path, lambda r: r.verdict))
    return parted.select(
        "page_id", "host", "path", rule.alias("rule"),
        F.coalesce(verdict, F.when(found, F.lit("block")).otherwise(F.lit("allow"))).alias("verdict"))
