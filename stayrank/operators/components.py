"""Groups of rows that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrank.session import ensure_checkpointing


def linked_groups(links: DataFrame) -> DataFrame:
    """(id, first): every id in ``links`` (a, b) with the smallest id it is linked to through any number of others.

    Every id points to the smallest id known for it.  A turn offers each link's
    ends the smaller of their two targets, passes an offer on to the target
    itself, and then lets every id jump to the target of its target; so the way
    to the smallest id halves with each turn.  Only joins and partial minima
    run: neither a group nor the links are held in one place.
    """
    ensure_checkpointing(links.sparkSession)
    links = links.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    ids = links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    state = ids.select("id", F.col("id").alias("first")).checkpoint()
    while True:
        of_a, of_b = (state.select(F.col("id").alias(end), F.col("first").alias(f"first_{end}")) for end in "ab")
        apart = links.join(of_a, "a").join(of_b, "b").filter("first_a <> first_b").select(
            "a", "b", "first_a", "first_b", F.least("first_a", "first_b").alias("first")).checkpoint()
        if apart.isEmpty():
            return state
        offers = apart.select(F.explode(F.array("a", "b", "first_a", "first_b")).alias("id"), "first")
        lowered = state.unionByName(offers).groupBy("id").agg(F.min("first").alias("first")).checkpoint()
        target = lowered.select(F.col("id").alias("first"), F.col("first").alias("next"))
        state = lowered.join(target, "first").select("id", F.col("next").alias("first")).checkpoint()
