"""How visible result positions are and how appealing hotels are, told apart from clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayrank.functions.actions import folded_action
from stayrank.operators.common import broadcast_if_small
from stayrank.session import ensure_checkpointing


def position_bias_model(logs: DataFrame, tolerance: float = 1e-11) -> DataFrame:
    """Visibility of every position and appeal of every hotel: (kind, id, showings, taken, value).

    A showing is a search, click or booking of a hotel at a position; it is taken
    if it is a click or booking.  The chance of that is modelled as visibility
    times appeal.  Each hotel gets one more showing at visibility 1, taken at the
    overall rate, which keeps rarely shown hotels near the mean and makes the
    solution unique.

    Alternates between the appeals that fit the visibilities and the reverse,
    until no visibility moves by more than ``tolerance`` of itself.  After each
    turn the appeals are brought to their known mean, the overall rate; without
    that the common scale of the two sides would settle slowly.  A turn reads
    one row per hotel and position, however large the log is.  Repeated events
    count once; rows without a position take no part; an empty log gives an
    empty result, and a log without any taken showing only zeros.
    """
    ensure_checkpointing(logs.sparkSession)
    action = folded_action(F.col("action_name"))
    shown = logs.filter(action.isNotNull() & F.col("rank_on_page").isNotNull()).select(
        "logging_id", "id", "rank_on_page", (action != "search").cast("long").alias("taken")).distinct()
    cells = shown.groupBy("id", F.col("rank_on_page").cast("long").alias("position")).agg(
        F.count(F.lit(1)).alias("showings"), F.sum("taken").alias("taken")).checkpoint()

    def totals(key: str) -> DataFrame:
        return cells.groupBy(key).agg(F.sum("showings").alias("showings"), F.sum("taken").alias("taken"))

    hotels, positions = totals("id"), totals("position").checkpoint()
    showings, taken = positions.agg(F.sum("showings"), F.sum("taken")).first()
    if not taken:
        return _rows(positions, "position", F.lit(0.0)).unionByName(_rows(hotels, "id", F.lit(0.0)))
    rate, count = taken / showings, hotels.count()

    of_hotel = Window.partitionBy("id")
    fitted = cells.withColumn("hotel_taken", F.sum("taken").over(of_hotel)).drop("taken").checkpoint()
    visible, moved = positions.withColumn("value", F.when(F.col("taken") > 0, 1.0).otherwise(0.0)), 1.0
    while moved > tolerance:
        current = broadcast_if_small(visible.select("position", "value"), 100_000)
        expected = F.sum(F.col("showings") * F.col("value")).over(of_hotel)
        sums = fitted.join(current, "position").withColumn("appeal", (F.col("hotel_taken") + rate) / (1 + expected)).groupBy(
            "position").agg(F.sum(F.col("showings") * F.col("appeal")).alias("appeals"))
        turn = visible.join(sums, "position").checkpoint()
        # What the hotels' equations leave for the sum of all appeals, against what it must be.
        scale = rate * count / (taken + rate * count - turn.agg(F.sum(F.col("value") * F.col("appeals"))).first()[0])
        new = F.col("taken") / (F.col("appeals") * scale)
        moved = turn.filter("taken > 0").agg(F.max(F.abs(new / F.col("value") - 1))).first()[0]
        visible = turn.withColumn("value", new).drop("appeals")

    expected = F.sum(F.col("showings") * F.col("value"))
    seen = cells.join(visible.select("position", "value"), "position").groupBy("id").agg(
        expected.alias("expected"), F.sum("showings").alias("showings"), F.sum("taken").alias("taken"))
    return _rows(visible, "position", F.col("value")).unionByName(
        _rows(seen, "id", (F.col("taken") + rate) / (1 + F.col("expected"))))


def _rows(df: DataFrame, key: str, value) -> DataFrame:
    kind = "hotel" if key == "id" else key
    return df.select(F.lit(kind).alias("kind"), F.col(key).alias("id"), "showings", "taken", value.alias("value"))
