"""Source readers: Parquet by default, delimited text or JDBC at the edge.

Parquet sources are read with the declared schema, so column pruning and
filter pushdown reach the scan.  Text and JDBC sources arrive untyped or
loosely typed; they are projected onto the declared schema with
``try_cast`` so that a value that does not parse becomes null instead of
failing the build.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayrank.sources.schemas import SOURCE_SCHEMAS


class SourceError(ValueError):
    """A source table is missing or its schema differs from the declared one."""


def source_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def lenient_cast(col: Column, dtype: T.DataType) -> Column:
    """Cast to ``dtype``, giving null where the value does not parse.

    Integral targets go through double as a second chance, so text such as
    ``'4.0'`` still becomes 4, while long ids keep full precision.
    """
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return F.coalesce(col.try_cast(dtype), col.try_cast("double").try_cast(dtype))
    return col.try_cast(dtype)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: declared columns only, declared types."""
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SourceError(f"missing columns {missing}")
    cols = []
    for f in schema.fields:
        if df.schema[f.name].dataType == f.dataType:
            cols.append(F.col(f.name))
        else:
            cols.append(lenient_cast(F.col(f.name), f.dataType).alias(f.name))
    return df.select(*cols)


def read_source(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read source ``name`` under ``root`` with its declared schema."""
    schema = SOURCE_SCHEMAS[name]
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(source_path(root, name))
    path = f"{root.rstrip('/')}/{name}.{fmt}"
    raw = spark.read.format(fmt).option("header", "true").load(path)
    return conform(raw, schema)


def read_jdbc_source(
    spark: SparkSession,
    name: str,
    url: str,
    table: str,
    properties: dict,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a source from a database table in parallel ranges of a numeric key.

    Connection settings come only from the caller.  Without a partition
    column the table is read by one task, which does not scale.
    """
    if partition_column is not None:
        raw = spark.read.jdbc(
            url, table, column=partition_column, lowerBound=lower_bound,
            upperBound=upper_bound, numPartitions=num_partitions, properties=properties,
        )
    else:
        raw = spark.read.jdbc(url, table, properties=properties)
    return conform(raw, SOURCE_SCHEMAS[name])


def read_sources(spark: SparkSession, root: str, names=None) -> dict[str, DataFrame]:
    return {n: read_source(spark, root, n) for n in (names or SOURCE_SCHEMAS)}


def check_sources(spark: SparkSession, root: str, names=None) -> None:
    """Fail when a source is missing or its stored schema differs.

    Only file footers are read.  Every declared column must be present with
    the declared type (timestamps may be stored with or without zone).
    """
    problems = []
    for name in SOURCE_SCHEMAS if names is None else names:
        try:
            stored = spark.read.parquet(source_path(root, name)).schema
        except Exception as exc:  # missing path or unreadable footer
            problems.append(f"{name}: cannot read ({type(exc).__name__})")
            continue
        stored_types = {f.name: f.dataType for f in stored.fields}
        for f in SOURCE_SCHEMAS[name].fields:
            got = stored_types.get(f.name)
            if got is None:
                problems.append(f"{name}.{f.name}: missing")
            elif got != f.dataType and not (
                isinstance(f.dataType, T.TimestampType) and isinstance(got, T.TimestampNTZType)
            ):
                problems.append(f"{name}.{f.name}: {got.simpleString()} != {f.dataType.simpleString()}")
    if problems:
        raise SourceError("; ".join(problems))
