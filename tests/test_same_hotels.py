"""Listings grouped to hotels against all pairs of listings."""

from __future__ import annotations

import math
import random

import pytest

from stayrank.operators.components import linked_groups
from stayrank.operators.same_hotels import hotels_from_listings

LISTINGS = ("hotel_id long, domain_id long, domain_hotel_id long, name_mapping string, latitude_mapping double, "
            "longitude_mapping double")


def smallest_linked(ids: list[int], links: list[tuple[int, int]]) -> dict[int, int]:
    first = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(first[a], first[b])
            changed |= first[a] != low or first[b] != low
            first[a] = first[b] = low
    return first


def test_groups_of_chains_stars_and_rings(spark):
    rng = random.Random(4)
    ids = rng.sample(range(10_000), 400)
    links = list(zip(ids[:150], ids[1:150])) + [(ids[200], i) for i in ids[201:260]] + list(zip(ids[300:], ids[301:] + [ids[300]]))
    links += [(ids[5], ids[5]), links[0], links[3][::-1]]
    got = {r.id: r.first for r in linked_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    first = smallest_linked(ids, links)
    assert got == {i: first[i] for i in {i for a, b in links for i in (a, b)}}
