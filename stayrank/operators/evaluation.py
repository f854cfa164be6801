"""How well scores order hotels by their bookings.

A rank correlation needs the place of every value among all others.  Equal
values are counted first; the distinct ones are dealt to ranges in order, so a
place is the number of rows in earlier ranges plus a running sum inside its
own.  No task ever sees all values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayrank.config import DEFAULT, RankConfig
from stayrank.operators.common import broadcast_if_small
from stayrank.session import ensure_checkpointing

SCORES = ("final_score", "final_review_score", "price_score", "service_score", "service_per_price_score")


def mean_ranks(df: DataFrame, group: str, value: str, times: str) -> DataFrame:
    """(group, value, rank) per distinct value; equal values share the mean of their ranks, which start at 1.

    A row of ``df`` stands for as many values as its column ``times`` says.
    """
    ensure_checkpointing(df.sparkSession)
    counts = df.groupBy(group, value).agg(F.sum(times).alias("rows"))
    # Kept, as the ranges must be the same for both passes.
    dealt = counts.repartitionByRange(group, value).withColumn("part", F.spark_partition_id()).checkpoint()

    def before(*keys: str, order: str):
        """Rows of earlier values (or ranges) with the same keys."""
        window = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("rows").over(window), F.lit(0))

    # One row per range and group.
    offsets = dealt.groupBy(group, "part").agg(F.sum("rows").alias("rows")).select(
        group, "part", before(group, order="part").alias("offset"))
    return dealt.withColumn("inside", before(group, "part", order=value)).join(F.broadcast(offsets), [group, "part"]).select(
        group, value, (F.col("offset") + F.col("inside") + (F.col("rows") + 1) / 2).alias("rank"))


def evaluate_ranking(scores: DataFrame, funnel: DataFrame, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Per score: hotels that have it, and its Spearman correlation with the hotel's bookings.

    ``scores`` has one row per ranked hotel (id and the five scores),
    ``funnel`` its actions (id, books); hotels without actions have no
    booking.  Scores are compared to 9 decimals.  The correlation is null for
    fewer than two hotels or where one side is constant.
    """
    named = F.inline(F.array(*[F.struct(F.lit(c).alias("score_name"), F.round(c, 9).alias("score")) for c in SCORES]))
    rows = scores.join(funnel.select("id", "books"), "id", "left").select(
        F.coalesce("books", F.lit(0)).alias("bookings"), named).filter("score is not null")
    pairs = rows.groupBy("score_name", "score", "bookings").agg(F.count(F.lit(1)).alias("hotels")).checkpoint()
    by_score = mean_ranks(pairs, "score_name", "score", "hotels").withColumnRenamed("rank", "x")
    # Most hotels share a few numbers of bookings, so this side is small and the other need not be shuffled by it.
    by_books = broadcast_if_small(mean_ranks(pairs, "score_name", "bookings", "hotels").withColumnRenamed("rank", "y"), cfg.broadcast_max_rows)
    totals = F.broadcast(pairs.groupBy("score_name").agg(((F.sum("hotels") + 1) / 2).alias("middle")))
    ranked = pairs.join(by_score, ["score_name", "score"]).join(by_books, ["score_name", "bookings"]).join(totals, "score_name")
    x, y, n = F.col("x") - F.col("middle"), F.col("y") - F.col("middle"), F.col("hotels")
    sums = ranked.groupBy("score_name").agg(
        F.sum("hotels").alias("hotels"), F.sum(n * x * y).alias("xy"), F.sum(n * x * x).alias("xx"), F.sum(n * y * y).alias("yy"))
    found = F.try_divide("xy", F.sqrt("xx") * F.sqrt("yy"))
    names = scores.sparkSession.createDataFrame([(c,) for c in SCORES], "score_name string")
    # Rounding may carry a perfect order just past one; greatest and least would skip a null.
    return names.join(F.broadcast(sums), "score_name", "left").select(
        "score_name", F.coalesce("hotels", F.lit(0)).alias("hotels"),
        F.when(found.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), found))).alias("correlation"))
