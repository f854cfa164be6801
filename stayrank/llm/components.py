"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrank.session import ensure_checkpointing


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b: comparable ids).

    A component is named by its smallest node.  Alternates two rewrites that
    hang neighbours below the smallest node seen, one towards larger and one
    towards smaller ids, until the edges form stars; the number of passes
    grows with the logarithm of a component's size.  Only joins and partial
    aggregates run, so neither a component nor the edge list is ever held in
    one place.  Each pass is cut by a reliable checkpoint.  Self-links and
    nulls are ignored; an empty edge list gives an empty result.
    """
    ensure_checkpointing(edges.sparkSession)
    links = (edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .filter("a > b").distinct().checkpoint())
    state = _state(links)
    while state[0]:
        links = _to_smaller(_to_larger(links)).checkpoint()
        before, state = state, _state(links)
        if state == before:
            break
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(links.select("b", "b").distinct())


def _state(links: DataFrame) -> tuple:
    # Two order-free sums tell whether a pass changed the edge set.
    return tuple(links.agg(
        F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")),
        F.bit_xor(F.xxhash64("b", "a"))).first())


def _to_larger(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of its neighbourhood."""
    both = links.union(links.select("b", "a"))
    lowest = both.groupBy("a").agg(F.min("b").alias("low"))
    lowest = lowest.select("a", F.least("a", "low").alias("low"))
    return (both.join(lowest, "a").filter("b > a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())


def _to_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(lowest, "a").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(lowest.select("a", "low")).distinct()
