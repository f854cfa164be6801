"""Comparing all rows of a hash bucket without holding a large bucket in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def comparison_cells(keyed: DataFrame, bucket: list[str], spread: str, block: int) -> DataFrame:
    """Rows of ``keyed`` dealt into cells so that every two rows of a bucket meet in a cell.

    A bucket is named by the columns ``bucket``; single rows are left out.
    One of more than ``block`` rows is cut into blocks by a hash of ``spread``,
    and any two blocks share a cell, so a cell holds about two blocks at most.
    Adds ``cell``, the row's ``block`` and ``mixed``: true where a cell serves
    to compare two different blocks only.
    """
    sizes = keyed.groupBy(*bucket).agg(F.count(F.lit(1)).alias("_rows")).filter("_rows > 1")
    joined = keyed.join(sizes, bucket).withColumn("_blocks", F.ceil(F.col("_rows") / block).cast("int"))
    own = joined.withColumn("block", F.pmod(F.xxhash64(spread), F.col("_blocks")).cast("int"))
    met = own.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    cell = F.xxhash64(*bucket, F.least("block", "_other"), F.greatest("block", "_other"))
    return (met.withColumn("cell", cell).withColumn("mixed", F.col("block") != F.col("_other"))
            .drop("_rows", "_blocks", "_other"))
