"""Item-based recommendation from sessions, and the search keys users typed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrank.functions.actions import folded_action
from stayrank.operators.common import top_n_per_group


def _chosen(mapped_logs: DataFrame) -> DataFrame:
    """Log rows on which a hotel was clicked or booked."""
    return mapped_logs.filter(folded_action(F.col("action_name")).isin("click", "book"))


def similar_hotels(mapped_logs: DataFrame, size: int = 10) -> DataFrame:
    """The ``size`` hotels that share most sessions with each hotel, against all sessions of either.

    Pairs arise within a session only, so their number follows the length of
    sessions; the counts combine before they are shuffled.
    """
    visits = _chosen(mapped_logs).filter(F.col("session_id").isNotNull()).select("session_id", "id").distinct()
    sessions = visits.groupBy("id").agg(F.count(F.lit(1)).alias("sessions"))
    other = visits.select("session_id", F.col("id").alias("similar_id"))
    once = visits.join(other, "session_id").filter("id < similar_id").groupBy("id", "similar_id").agg(
        F.count(F.lit(1)).alias("common_sessions"))
    pairs = once.unionByName(once.select(
        F.col("similar_id").alias("id"), F.col("id").alias("similar_id"), "common_sessions"))
    both = pairs.join(sessions, "id").join(
        sessions.select(F.col("id").alias("similar_id"), F.col("sessions").alias("other_sessions")), "similar_id")
    common = F.col("common_sessions")
    scored = both.withColumn("similarity", common / (F.col("sessions") + F.col("other_sessions") - common))
    ranked = top_n_per_group(scored, ["id"], [F.col("similarity").desc(), F.col("similar_id").asc()], size, "position")
    return ranked.select("id", F.col("position").cast("int").alias("position"), "similar_id", "common_sessions", "similarity")


def recommend_hotels(mapped_logs: DataFrame, similar: DataFrame, size: int = 10) -> DataFrame:
    """Up to ``size`` hotels for each signed-in user: those most similar to any hotel they clicked or booked."""
    history = _chosen(mapped_logs).filter(F.col("user_id").isNotNull()).select("user_id", "id").distinct()
    candidates = history.join(similar.select("id", "similar_id", "similarity"), "id").groupBy(
        "user_id", F.col("similar_id").alias("hotel")).agg(
        F.max(F.struct("similarity", (-F.col("id")).alias("minus_id"))).alias("best"))
    new = candidates.join(history.withColumnRenamed("id", "hotel"), ["user_id", "hotel"], "left_anti").select(
        "user_id", F.col("hotel").alias("id"), (-F.col("best.minus_id")).alias("because_id"),
        F.col("best.similarity").alias("score"))
    ranked = top_n_per_group(new, ["user_id"], [F.col("score").desc(), F.col("id").asc()], size, "position")
    return ranked.select("user_id", F.col("position").cast("int").alias("position"), "id", "because_id", "score")


def search_keys_from_log(requests: DataFrame) -> DataFrame:
    """Every search key exactly as typed, with its requests and sessions; repeated deliveries count once."""
    typed = requests.filter(F.col("search_key").isNotNull()).select("id", "session_id", "search_key").distinct()
    # Per session first, so that a key of a third of all requests is spread over many tasks.
    per_session = typed.groupBy("search_key", "session_id").agg(F.count(F.lit(1)).alias("requests"))
    return per_session.groupBy("search_key").agg(
        F.sum("requests").alias("requests"), F.count(F.lit(1)).alias("sessions"))
