"""Streaming reads of the raw sources with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayrank.sources.readers import source_path
from stayrank.sources.schemas import SOURCE_SCHEMAS


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int = 64) -> DataFrame:
    """Stream source ``name`` in arrival (file) order with its declared schema.

    A table stored as a folder of files is streamed from that folder.  A
    table stored as one file is streamed from its parent folder, filtered to
    that file's name, since a stream source must be a folder.
    """
    path = source_path(root, name)
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name]).option("maxFilesPerTrigger", max_files_per_trigger)
    files = spark.read.parquet(path).inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").split("/")[-1])
    if single_file:
        return reader.option("pathGlobFilter", path.rstrip("/").split("/")[-1]).parquet(root)
    return reader.parquet(path)
