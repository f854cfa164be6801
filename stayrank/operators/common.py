"""Small building blocks used across the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per ``keys``: the first in ``order``.

    ``row_number() == 1`` is planned as a group limit that runs before the
    shuffle as well as after it, so a key with many rows sends at most one
    row per map task across the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def top_n_per_group(df: DataFrame, keys: list[str], order: list[Column], n: int, rank_col: str = "_rn") -> DataFrame:
    """At most ``n`` rows per ``keys`` in ``order``, numbered from 1 in ``rank_col``.

    Like ``keep_first`` this runs as a group limit before the shuffle, as
    long as ``n`` is within ``spark.sql.optimizer.windowGroupLimitThreshold``
    (1000 by default); the library's uses are 10 or fewer per group.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has no more than ``max_rows`` rows.

    Stops reading once ``max_rows + 1`` rows are found, so the check costs
    little even when the frame turns out to be large.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is proven small.

    Otherwise the frame is returned unchanged and the planner chooses a
    shuffle join (with adaptive skew splitting) from runtime statistics.
    """
    return F.broadcast(df) if has_at_most(df, max_rows) else df
