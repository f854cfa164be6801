"""SimHash grouping against a brute-force comparison of all fingerprints."""

from __future__ import annotations

import random

import xxhash

from stayrank.llm.components import connected_components
from stayrank.llm.simhash import BLOCK, covering_masks, near_links, simhash_groups

SCHEMA = "doc_id long, text string, fingerprint string"


def plain_fingerprint(text: str | None) -> int:
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = [w for w in lowered.replace("\t", " ").replace("\n", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(ids: list[int], linked) -> dict[int, int]:
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if linked(a, b) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


def test_groups_match_brute_force(spark):
    rng = random.Random(1)
    base = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 4) for _ in range(400)) for _ in range(12)]
    texts = list(base)
    for t in base[:6]:  # near copies that differ in a word or two
        for _ in range(4):
            words = t.split()
            for _ in range(rng.randint(1, 3)):
                words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    texts += [base[0], base[0].upper(), None, "", " \t\n", "one", "one two three", "É é", "x" * 50_000]
    rows = [(i * 3, t, "clash") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in simhash_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    expected = plain_components(list(prints), lambda a, b: bin(prints[a] ^ prints[b]).count("1") <= 4)
    assert {i: r.component_id for i, r in got.items()} == expected
    assert len(set(expected.values())) < len(texts) - 10


def test_repeated_rows_and_empty_table(spark):
    rows = [(1, "same text here again", None)] * 3
    assert [r.component_id for r in simhash_groups(spark.createDataFrame(rows, SCHEMA)).collect()] == [1] * 3
    assert simhash_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_masks_cover_every_pair_within_the_radius():
    rng = random.Random(2)
    masks = covering_masks(4)
    for _ in range(500):
        flipped = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(m & flipped == 0 for m in masks)


def test_a_bucket_larger_than_a_block_loses_no_link(spark):
    # A chain of values in which each differs from the next by 4 bits and from all others by more,
    # among many that share their upper half.
    rng = random.Random(3)
    values = {rng.getrandbits(22) for _ in range(BLOCK + 500)}
    values = sorted(values)
    frame = spark.createDataFrame(list(enumerate(values)), "node long, fingerprint long")
    got = {r.node: r.component for r in connected_components(near_links(frame, 2)).collect()}
    neighbours = {v: i for i, v in enumerate(values)}
    label = list(range(len(values)))

    def root(i: int) -> int:
        while label[i] != i:
            i = label[i]
        return i

    flips = [1 << a | 1 << b for a in range(22) for b in range(a, 22)]
    for v, i in neighbours.items():
        for f in flips:
            if (j := neighbours.get(v ^ f)) is not None:
                a, b = root(i), root(j)
                label[max(a, b)] = min(a, b)
    assert {i: got.get(i, i) for i in range(len(values))} == {i: root(i) for i in range(len(values))}


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {i: 0 for i in range(201)} | {500: 500, 501: 500}
