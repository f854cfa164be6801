"""What searches lead to: the clicks and bookings that follow each request."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayrank.functions.actions import folded_action


def search_outcomes(requests: DataFrame, logs: DataFrame) -> DataFrame:
    """Requests, clicks, bookings and booked requests per endpoint and search key, as typed.

    A click or booking belongs to the latest request of its session that is not
    later than itself, the one with the larger id among equal times.  Repeated
    deliveries count once; actions before the first request of their session
    count nowhere.

    Sessions are cut into hours, so that a session of a third of all rows is
    spread over many tasks.  Each hour takes over the last request of the hours
    before it; that step handles one row per session and hour.
    """
    asked = requests.select("id", "session_id", "endpoint", "search_key", "created_at").distinct()
    acted = logs.withColumn("action", folded_action(F.col("action_name"))).filter(
        F.col("action").isin("click", "book")).select("id", "session_id", "created_at", "action").distinct()

    request = F.struct("created_at", "id", "endpoint", "search_key")
    line = asked.select("session_id", "created_at", request.alias("request"), F.lit(None).cast("string").alias("action")).unionByName(
        acted.select("session_id", "created_at", "action"), allowMissingColumns=True).filter(
        F.col("session_id").isNotNull() & F.col("created_at").isNotNull()).withColumn("hour", F.date_trunc("hour", "created_at"))

    until = Window.partitionBy("session_id", "hour").orderBy("created_at").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("session_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = line.groupBy("session_id", "hour").agg(F.max("request").alias("last")).withColumn(
        "carried", F.max("last").over(earlier)).drop("last")
    led = line.withColumn("within", F.max("request").over(until)).filter(F.col("action").isNotNull()).join(
        carried, ["session_id", "hour"]).select("action", F.coalesce("within", "carried").alias("request"))

    count = {name: F.count(F.when(F.col("action") == action, 1)) for name, action in (("clicks", "click"), ("books", "book"))}
    followed = led.filter(F.col("request").isNotNull()).groupBy("request").agg(*[c.alias(name) for name, c in count.items()])
    none = F.lit(0).cast("long")
    rows = asked.select("endpoint", "search_key", F.lit(1).alias("requests"), none.alias("clicks"), none.alias("books"),
                        none.alias("booked_requests")).unionByName(
        followed.select("request.endpoint", "request.search_key", none.alias("requests"), "clicks", "books",
                        (F.col("books") > 0).cast("long").alias("booked_requests")))
    return rows.groupBy("endpoint", "search_key").agg(
        *[F.sum(name).alias(name) for name in ("requests", "clicks", "books", "booked_requests")])
