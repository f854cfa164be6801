"""What micro-batches leave behind: each batch publishes its own rows, or merges its sums, once.

Events are only ever added, so a stop at any step loses nothing: the batch runs
again under its number and its latest published version counts.  Sums are merged
into one row per key; the table remembers the batch it was merged from last, so
a batch that runs again after its merge changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayrank.functions.time import utc_date
from stayrank.sources.sinks import IncompleteTable, merge_table, read_markers, read_table, write_table


def publish_batch(rows: DataFrame, root: str, table: str, batch_id: int) -> None:
    """Store what batch ``batch_id`` adds to ``table``."""
    write_table(rows, root, f"{table}-{batch_id}", "stream")


def read_batches(spark: SparkSession, root: str, table: str, schema: T.StructType | str,
                 before: int | None = None) -> DataFrame:
    """All rows that batches (those numbered below ``before``) added to ``table``."""
    folders = []
    for name, marker in read_markers(spark, root).items():
        stem, _, number = name.rpartition("-")
        if stem == table and (before is None or int(number) < before):
            folders.append(f"{root}/{marker['folder']}")
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def publish_new_events(batch: DataFrame, root: str, batch_id: int) -> None:
    """Store the events of a batch that no earlier one has, each once.

    Deliveries of an event are identical, so they share its day and only
    stored events of the days in the batch are read.  An event may arrive any
    time late.
    """
    spark = batch.sparkSession
    # Micro-batches start without adaptive execution; these are ordinary batch joins.
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    arrived = batch.dropDuplicates(["id"]).withColumn("day", utc_date(F.col("created_at")))
    days = [r["day"] for r in batch.select(utc_date(F.col("created_at")).alias("day")).distinct().collect()]
    stored = read_batches(spark, root, "events", arrived.schema, before=batch_id).filter(F.col("day").isin(days))
    fresh = arrived.join(stored.select("day", "id"), ["day", "id"], "left_anti").select(*arrived.columns)
    publish_batch(fresh.sortWithinPartitions("day"), root, "events", batch_id)


def read_batch(spark: SparkSession, root: str, table: str, batch_id: int) -> DataFrame:
    """The rows that one batch added to ``table``."""
    return spark.read.parquet(f"{root}/{read_markers(spark, root)[f'{table}-{batch_id}']['folder']}")


def merge_sums(sums: DataFrame, root: str, table: str, key: list[str], batch_id: int) -> None:
    """Add what batch ``batch_id`` contributes to the sums that ``table`` holds by ``key``."""
    names = [c for c in sums.columns if c not in key]
    merge_table(sums, root, table, f"batch-{batch_id}", key,
                lambda rows: rows.groupBy(*key).agg(*[F.sum(c).alias(c) for c in names]))


def read_sums(spark: SparkSession, root: str, table: str, schema: str) -> DataFrame:
    """The merged sums; empty before the first batch with rows."""
    try:
        return read_table(spark, root, table)
    except IncompleteTable:
        return spark.createDataFrame([], schema)
