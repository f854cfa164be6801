"""Writing build tables: a folder per write, published by a marker.

A write goes to a new folder and counts only once its marker, added after the
data, names that folder.  A failed rebuild therefore leaves the earlier
version readable and complete, readers see published versions only, and a
rerun of the same build skips the tables it had completed.  A version may add
to earlier folders instead of replacing them, and a merge writes only the parts
whose keys it touches.  Several tables can be published at once, by markers in
one file.  Earlier versions stay until the owner of the
folder removes them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayrank.session import ensure_checkpointing

MARKER_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("build_id", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("folder", T.StringType()),
    T.StructField("published_at", T.LongType()),
    T.StructField("earlier", T.ArrayType(T.StringType())),
])


class IncompleteTable(RuntimeError):
    pass


def _marker_folder(root: str) -> str:
    return f"{root.rstrip('/')}/_complete"


def prepare_markers(spark: SparkSession, root: str) -> None:
    """Create the (empty) marker folder of ``root`` so that reading it never fails.

    Call once, before tables of ``root`` are written concurrently.
    """
    spark.createDataFrame([], MARKER_SCHEMA).write.mode("append").json(f"{_marker_folder(root)}/_created")


def read_markers(spark: SparkSession, root: str, build_id: str | None = None) -> dict[str, dict]:
    """The latest marker of every table under ``root``, by table name; of one build if given."""
    try:
        markers = spark.read.schema(MARKER_SCHEMA).option("recursiveFileLookup", "true").json(
            _marker_folder(root))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    if build_id is not None:
        markers = markers.filter(F.col("build_id") == build_id)
    return {r["table_name"]: r.asDict() for r in sorted(markers.collect(), key=lambda r: r["published_at"])}


def write_table(df: DataFrame, root: str, name: str, build_id: str,
                partition_by: list[str] | None = None) -> int:
    """Write ``df`` as the new version of table ``name`` under ``root`` and publish it."""
    spark = df.sparkSession
    folder = f"{name}/{uuid.uuid4().hex}"
    written = Observation(f"rows_{name}")
    writer = df.observe(written, F.count(F.lit(1)).alias("rows")).write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root.rstrip('/')}/{folder}")
    rows = written.get["rows"]
    publish(spark, root, name, [{"table_name": name, "build_id": build_id, "row_count": rows, "folder": folder}])
    return rows


def publish(spark: SparkSession, root: str, label: str, markers: list[dict]) -> None:
    """Make the versions that ``markers`` describe visible together: one file holds them all."""
    now = time.time_ns()
    rows = [(m["table_name"], m["build_id"], m["row_count"], m["folder"], now, m.get("earlier")) for m in markers]
    spark.createDataFrame(rows, MARKER_SCHEMA).coalesce(1).write.mode("append").json(f"{_marker_folder(root)}/{label}")


def read_table(spark: SparkSession, root: str, name: str, build_id: str | None = None) -> DataFrame:
    """The latest published version of a table; with ``build_id`` the one of that build."""
    marker = read_markers(spark, root, build_id).get(name)
    if marker is None:
        raise IncompleteTable(f"{name} is not complete" + (f" for build {build_id}" if build_id else ""))
    return read_version(spark, root, marker)


def read_version(spark: SparkSession, root: str, marker: dict) -> DataFrame:
    """The version of a table that ``marker`` describes, with the earlier parts it adds to."""
    return _read_folders(spark, root, _folders(marker))


def _folders(marker: dict) -> list[str]:
    return [*(marker["earlier"] or []), marker["folder"]]


def _read_folders(spark: SparkSession, root: str, folders: list[str]) -> DataFrame:
    return spark.read.parquet(*[f"{root.rstrip('/')}/{f}" for f in folders])


def merge_table(changes: DataFrame, root: str, name: str, build_id: str, key: list[str],
                combine: Callable[[DataFrame], DataFrame] | None = None, parts: int = 64) -> None:
    """Bring table ``name`` up to date with ``changes`` by ``key`` (never null) and publish the result.

    Without ``combine`` a changed row replaces the stored row of its key; with
    it, ``combine`` makes one row per key from stored and changed rows together,
    for example by adding up sums.  A new key adds a row.

    The table lies in ``parts`` folders by a hash of the key, and only those
    that a change falls into are read and written again.  Readers see the old
    version or the new one, and a merge whose ``build_id`` is the published
    one's is done already and changes nothing.  The first merge fixes
    ``parts``; a table written otherwise can't be merged into.
    """
    spark = changes.sparkSession
    marker = read_markers(spark, root).get(name)
    if marker and marker["build_id"] == build_id:
        return
    ensure_checkpointing(spark)
    stored = {int(f.rpartition("=")[2]): f for f in _folders(marker)} if marker else {}
    part = F.pmod(F.xxhash64(*key), F.lit(parts)).cast("int")
    changed = (changes if combine else dedup_by_key(changes, key)).checkpoint()
    touched = [r[0] for r in changed.select(part).distinct().collect()]  # ``parts`` numbers at most
    if not touched:
        return
    merged, old = changed, [stored[n] for n in touched if n in stored]
    if old:
        kept = _read_folders(spark, root, old)
        merged = (kept if combine else kept.join(changed.select(*key), key, "left_anti")).unionByName(changed)
    if combine:
        merged = combine(merged)
    folder = f"{name}/{uuid.uuid4().hex}"
    merged.withColumn("part", part).repartition("part").write.partitionBy("part").parquet(f"{root.rstrip('/')}/{folder}")
    *earlier, last = (stored | {n: f"{folder}/part={n}" for n in touched}).values()
    publish(spark, root, name, [{"table_name": name, "build_id": build_id, "row_count": None, "folder": last, "earlier": earlier}])


def write_json_lines(records: DataFrame, path: str) -> None:
    """Write (rank, json) records as JSON lines, in rank order across files."""
    records.repartitionByRange("rank").sortWithinPartitions("rank").select("json").write.mode(
        "overwrite").text(path)


def counts_frame(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    schema = "table_name string, row_count bigint"
    return spark.createDataFrame(counts, schema)


def dedup_by_key(df: DataFrame, key: list[str]) -> DataFrame:
    """One row per key (replace semantics of a keyed store); survivor fixed by all columns."""
    from stayrank.operators.common import keep_first

    order = [F.col(c).asc_nulls_last() for c in df.columns if c not in key
             and not isinstance(df.schema[c].dataType, (T.ArrayType, T.MapType))]
    return keep_first(df, key, order)
