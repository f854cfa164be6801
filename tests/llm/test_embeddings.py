"""Linked vectors against the cosine of all pairs."""

from __future__ import annotations

import numpy as np

from stayrank.llm.embeddings import BLOCK, near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, vector string, node string"


def all_pairs(rows: list[tuple], threshold: float) -> dict[int, tuple]:
    usable = [(i, np.array(v, np.float32).astype(float)) for i, v, *_ in rows if v and None not in v
              and np.isfinite(v).all() and np.any(v)]
    result = {i: (0, i) for i, *_ in rows}
    ids = np.array([i for i, _ in usable])
    unit = np.array([v / np.linalg.norm(v) for _, v in usable])
    close = unit @ unit.T >= threshold
    np.fill_diagonal(close, False)
    label = ids.copy()
    while True:
        low = np.minimum(label, np.where(close, label, np.iinfo(np.int64).max).min(axis=1))
        if (low == label).all():
            break
        label = low
    return result | {int(i): (int(n), int(c)) for i, n, c in zip(ids, close.sum(axis=1), label)}


def test_links_and_components_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(300, 24))
    vectors = list(rng.normal(size=(500, 24))) + [c + rng.normal(size=24) * 0.2 for c in centres for _ in range(3)]
    hot = rng.normal(size=24)  # a group larger than a block, partly of equal vectors
    vectors += [hot + rng.normal(size=24) * 0.05 for _ in range(BLOCK + 200)] + [hot] * 300 + [hot * 3]
    rows = [(int(i) * 2, np.float32(v).tolist(), "x", "y") for i, v in zip(rng.permutation(len(vectors)), vectors)]
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] * 24, [1.0, 2.0], [2.0, 4.0]]
    rows += [(100_001 + i, v, None, None) for i, v in enumerate(odd[:6])]
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(spark.createDataFrame(rows + rows[:5], SCHEMA)).collect()}
    expected = all_pairs(rows, 0.9)
    assert got.keys() == expected.keys()
    found, total = sum(n for n, _ in got.values()), sum(n for n, _ in expected.values())
    assert 0.98 * total <= found <= total
    assert all(got[i][0] <= expected[i][0] for i in got)
    assert np.mean([got[i][1] == expected[i][1] for i in got]) > 0.99


def test_other_lengths_and_empty_table(spark):
    rows = [(1, [1.0, 2.0], "", ""), (2, [2.0, 4.0], "", ""), (3, [1.0, 2.0, 0.0], "", "")]
    got = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id, r.kept) for r in got) == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
