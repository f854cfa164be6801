"""Url verdicts against plain Python, and exact answers of the cascade for every host."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from stayrank.llm.url_filter import Rule, build_cascade, hosts_named, judge_urls

SCHEMA = "page_id long, url string, host string, verdict int"
RULES = [Rule("org", "/", "allow"), Rule("shop.org", "/es/", "block"), Rule("shop.org", "/es/ok", "allow"), Rule("com", "", "block")]


def judged(url: str | None, blocked: set[str]) -> tuple:
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fitting = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    if fitting:
        best = max(fitting, key=lambda r: len(r.host + r.path))
        return host, path, best.host + best.path, best.verdict
    labels = host.split(".")
    listed = any(".".join(labels[i:]) in blocked for i in range(len(labels)))
    return host, path, None, "block" if listed else "allow"


def invented() -> tuple[list[tuple], list[str]]:
    rng = random.Random(13)
    names = ["".join(rng.choice("abc") for _ in range(4)) for _ in range(60)]
    urls = [f"http{rng.choice(['', 's'])}://{rng.choice(['', 'www.', 'M.'])}{rng.choice(names)}.{rng.choice(['net', 'org', 'com', 'io'])}"
            f"{rng.choice(['', '/', '/es/x', '?a=/b', '#c', '/p?q#r'])}" for _ in range(3000)]
    odd = [None, "", "no scheme", "://", "http://", "http:///path", "http://SHOP.org/es/ok1", "http://shop.org/es/", "a://b://c/d",
           "http://Éa.net", "http://x.net/" + "long/" * 50_000, "http://" + "a." * 300 + "net", "http://xorg/"]
    blocked = [f"{name}.net" for name in names[:20]] + ["io.net", "a.net"]
    return [(i, url, "clash", 1) for i, url in enumerate(urls + odd)] + [(0, urls[0], None, None)], blocked


@pytest.mark.parametrize("max_bytes", [1 << 20, 1])
def test_verdicts_equal_plain_python(spark, max_bytes):
    rows, blocked = invented()
    listing = spark.createDataFrame([(b,) for b in [*blocked, blocked[0], None, ""]], "host string")
    got = judge_urls(spark.createDataFrame(rows, SCHEMA), RULES, listing, max_bytes)
    assert got.columns == ["page_id", "host", "path", "rule", "verdict"]
    found = sorted(tuple(r) for r in got.select("page_id", F.to_json(F.struct("host", "path", "rule", "verdict"))).collect())
    want = spark.createDataFrame([(i, *judged(url, set(blocked))) for i, url, _, _ in rows],
                                 "page_id long, host string, path string, rule string, verdict string")
    assert found == sorted(tuple(r) for r in want.select("page_id", F.to_json(F.struct("host", "path", "rule", "verdict"))).collect())


@pytest.mark.parametrize("listed", [0, 1, 50, 5000, 19_999, 20_000])
def test_cascade_is_exact_for_its_keys(spark, listed):
    keys = spark.range(20_000).select(F.concat(F.lit("host"), "id").alias("key"), (F.col("id") < listed).alias("listed"))
    cascade = build_cascade(keys)
    assert keys.filter(cascade.listed(F.col("key")) != F.col("listed")).count() == 0
    if listed == 50:
        assert len(cascade.levels) > 1 and sum(level.bits for level in cascade.levels) < 1500


def test_no_pages_and_no_listing(spark):
    rows, _ = invented()
    pages, nothing = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([], "host string")
    assert judge_urls(pages.limit(0), RULES, nothing).count() == 0
    assert judge_urls(pages, [], nothing).filter("rule is not null or verdict <> 'allow'").count() == 0


def test_hosts_named_looks_at_whole_words(spark):
    pages = spark.createDataFrame([("http://big-bets.com/a",), ("http://BETS.org",), ("http://alphabets.com",), (None,)], "url string")
    assert {r.host for r in hosts_named(pages, ["bets"]).collect()} == {"big-bets.com", "bets.org"}
