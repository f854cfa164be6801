"""Which names contain which keys, for whole tables of both.

Every name is indexed by its runs of up to three characters.  A shorter key is
a run itself; a longer one is looked up by its rarest run only, and the full
test then decides.  The index grows with the length of the names, and only
names that share that run with the key are ever tested.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN = 3


def _runs(col: str, size: int) -> Column:
    """All distinct runs of ``size`` characters; none if the text is shorter."""
    starts = F.sequence(F.lit(1), F.length(col) - (size - 1))
    runs = F.transform(starts, lambda i: F.substring(F.col(col), i, F.lit(size)))
    return F.when(F.length(col) >= size, F.array_distinct(runs)).otherwise(F.array().cast("array<string>"))


def names_containing(names: DataFrame, keys: DataFrame) -> DataFrame:
    """(key, name): every pair of ``keys`` (key) and ``names`` (name) where the name contains the key.

    The test is exact.  Every name contains the empty key; nulls match nothing;
    repeated keys and names count once.
    """
    known = names.filter("name is not null").select("name").distinct()
    asked = keys.filter("key is not null").select("key").distinct()
    index = known.select("name", F.explode(F.concat(F.array(F.lit("")), *[_runs("name", n) for n in range(1, RUN + 1)])).alias("run"))
    short = asked.filter(F.length("key") < RUN).select("key", F.col("key").alias("run"))
    frequency = index.groupBy("run").agg(F.count(F.lit(1)).alias("names"))
    runs = asked.filter(F.length("key") >= RUN).select("key", F.explode(_runs("key", RUN)).alias("run"))
    rarest = runs.join(frequency, "run", "left").groupBy("key").agg(
        F.min(F.struct(F.coalesce("names", F.lit(0)).alias("names"), "run"))["run"].alias("run"))
    return short.unionByName(rarest).join(index, "run").filter(F.col("name").contains(F.col("key"))).select("key", "name")
