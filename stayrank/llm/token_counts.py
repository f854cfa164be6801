"""Token totals kept up to date from batches of changes.

Totals by source, language and tokenizer version are sums, so a change only
needs its difference: an insert adds, a delete subtracts, and a revised count
subtracts the old value and adds the new one.  A batch is stored as its summed
differences and takes effect with a commit record written after them.  A batch
that was stopped or sent twice therefore counts once.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrank.llm.encoding import text_encoder

KEYS = ("source", "lang", "tokenizer")
_COUNT = "struct<source:string,lang:string,tokenizer:string,tokens:bigint>"
_COMMITS = "batch_id string, attempt string"


def count_tokens(docs: DataFrame, path: str, version: str, words: bool = False) -> DataFrame:
    """(doc_id, source, lang, tokenizer, tokens) for every row of ``docs`` by a ``tokenizers`` file.

    ``version`` names the tokenizer in the totals.  A null text has 0 tokens.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(path, words)
        for batch in batches:
            tokens = [len(encoder.encode(text.as_py())) // 4 for text in batch.column(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(tokens, pa.int64())],
                                             names=["doc_id", "source", "lang", "tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.select("doc_id", "source", "lang", F.col("text").cast("binary")).mapInArrow(
        count, f"doc_id {kind}, source string, lang string, tokens long")
    return counted.select("doc_id", "source", "lang", F.lit(version).alias("tokenizer"), "tokens")


def counted() -> Column:
    """The columns of ``count_tokens`` as one value, for ``before`` or ``after`` of a change."""
    return F.struct(*KEYS, "tokens").cast(_COUNT)


def _committed(spark: SparkSession, folder: str) -> DataFrame:
    try:
        commits = spark.read.schema(_COMMITS).parquet(f"{folder}/commits")
    except AnalysisException:  # nothing was committed yet
        return spark.createDataFrame([], _COMMITS)
    return commits.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))


def apply_changes(changes: DataFrame, folder: str, batch_id: str) -> bool:
    """Add one batch of changes to the totals under ``folder``; false if it was committed before.

    ``changes`` has ``before`` and ``after``, each as ``counted`` makes them:
    only ``after`` for an insert, only ``before`` for a delete, both for a
    revised count.  A row with neither changes nothing.
    """
    spark = changes.sparkSession
    if _committed(spark, folder).filter(F.col("batch_id") == batch_id).head(1):
        return False
    attempt = uuid.uuid4().hex
    signed = changes.select(F.explode(F.array(
        F.struct(F.lit(-1).alias("sign"), F.col("before").alias("count")),
        F.struct(F.lit(1).alias("sign"), F.col("after").alias("count")))).alias("part")).filter("part.count is not null")
    deltas = signed.select("part.count.*", "part.sign").groupBy(*KEYS).agg(
        F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.coalesce("tokens", F.lit(0))).alias("tokens"))
    deltas.withColumn("batch_id", F.lit(batch_id)).withColumn("attempt", F.lit(attempt)).write.mode("append").parquet(
        f"{folder}/deltas")
    spark.createDataFrame([(batch_id, attempt)], _COMMITS).coalesce(1).write.mode("append").parquet(f"{folder}/commits")
    return True


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """(source, lang, tokenizer, documents, tokens) over all committed batches; empty groups are left out."""
    commits = _committed(spark, folder)
    deltas = spark.read.parquet(f"{folder}/deltas").join(commits, ["batch_id", "attempt"])
    totals = deltas.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return totals.filter("documents != 0 or tokens != 0")
