"""Visibility and appeal against the equations that define them."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from stayrank.operators.visibility import position_bias_model

LOGS = "logging_id long, id long, rank_on_page int, action_name string"


def test_solves_the_equations_of_positions_and_hotels(spark):
    rng = random.Random(5)  # clicks made up for the test; lower positions are seen less
    rows = []
    for n in range(4000):
        hotel, position = rng.choice([1, 1, 1, 2, 3, 4, 5, 6]), rng.randint(1, 8)
        taken = position < 8 and rng.random() < hotel / 8 / position
        rows.append((n, hotel, position, rng.choice([" Click", "BOOK "]) if taken else "search"))
    rows += [(5000, 9, 3, "search"), (5001, 9, None, "click"), (5002, 1, 2, "share"), (5003, 1, 2, None)] + rows[:500]
    got = position_bias_model(spark.createDataFrame(rows, LOGS)).collect()
    visible = {r.id: r.value for r in got if r.kind == "position"}
    appeal = {r.id: r.value for r in got if r.kind == "hotel"}
    shown = {(n, hotel, position, name.strip().lower() != "search") for n, hotel, position, name in rows
             if position and name and name != "share"}
    counts = Counter((hotel, position) for _, hotel, position, _ in shown)
    of_hotel, of_position = defaultdict(int), defaultdict(int)
    for _, hotel, position, taken in shown:
        of_hotel[hotel] += taken
        of_position[position] += taken
    rate = sum(of_hotel.values()) / len(shown)
    for p, v in visible.items():
        assert of_position[p] == pytest.approx(sum(n * v * appeal[h] for (h, q), n in counts.items() if q == p), abs=1e-7)
    for h, a in appeal.items():
        assert of_hotel[h] + rate == pytest.approx(a + sum(n * a * visible[q] for (g, q), n in counts.items() if g == h))
    assert visible[8] == 0 and appeal[6] > appeal[1]
    assert sum(r.showings for r in got if r.kind == "hotel") == len(shown)


def test_logs_without_clicks_or_rows(spark):
    one = spark.createDataFrame([(1, 7, 2, "search")], LOGS)
    assert {tuple(r) for r in position_bias_model(one).collect()} == {("position", 2, 1, 0, 0.0), ("hotel", 7, 1, 0, 0.0)}
    assert position_bias_model(one.limit(0)).count() == 0
