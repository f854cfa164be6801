"""Tables as delimited text that keeps every value.

A record is one line, its fields are parted by tabs, and the first line names
the columns.  Inside a field, a backslash and a letter stand for what would
break the line, for null and for the empty text:

    \\s backslash   \\t tab   \\n line feed   \\r carriage return   \\N null   \\E empty text

A line is therefore always a whole record, and large files are read in parts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayrank.sources.readers import SourceError, lenient_cast

#: Backslash first, so that the backslashes of the other marks are not marked again.
MARKS = {"\\": "\\s", "\t": "\\t", "\n": "\\n", "\r": "\\r"}
NULL, EMPTY = "\\N", "\\E"
#: With the offset, a time is the same in every session time zone.
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"


def text_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.tsv"


def _field(col: Column, kind: T.DataType) -> Column:
    if not isinstance(kind, T.StringType):  # numbers and times hold nothing to mark
        text = F.date_format(col, TIME_FORMAT) if isinstance(kind, T.TimestampType) else col.cast("string")
        return F.coalesce(text, F.lit(NULL))
    marked = reduce(lambda c, m: F.replace(c, F.lit(m[0]), F.lit(m[1])), MARKS.items(), col)
    return F.when(col.isNull(), NULL).when(col == "", EMPTY).otherwise(marked)


def _value(field: Column, kind: T.DataType) -> Column:
    plain = reduce(lambda c, m: F.replace(c, F.lit(m[1]), F.lit(m[0])), reversed(MARKS.items()), field)
    # Every mark has a backslash, and few fields have one.
    text = F.when(~field.contains("\\"), field).when(field == NULL, None).when(field == EMPTY, "").otherwise(plain)
    return text if isinstance(kind, T.StringType) else lenient_cast(text, kind)


def _header(schema: T.StructType) -> str:
    return "\t".join(schema.names)


def write_text(df: DataFrame, path: str) -> None:
    """Write ``df`` (columns without nesting) as text files; the first one starts with the header."""
    header = df.sparkSession.createDataFrame([(_header(df.schema),)], "value string").coalesce(1)
    records = df.select(F.concat_ws("\t", *[_field(F.col(f.name), f.dataType) for f in df.schema]).alias("value"))
    header.unionByName(records).write.option("lineSep", "\n").text(path)


class TextTable:
    """A table in text form, one file or a folder of them.

    The header stands at the top of the first file or of every file.  Raises
    ``SourceError`` if the files are missing or have another header.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.schema = schema
        try:
            lines = spark.read.option("lineSep", "\n").text(path)
        except AnalysisException as error:
            raise SourceError(f"cannot read {path}") from error
        if lines.filter(F.col("value") == _header(schema)).isEmpty():
            raise SourceError(f"{path}: no header line {schema.names}")
        fields = F.split("value", "\t", -1)
        self.records = lines.filter(F.col("value") != _header(schema)).select("value", fields.alias("fields"))

    def rows(self) -> DataFrame:
        """The records as typed rows; a field that does not parse is null."""
        whole = self.records.filter(F.size("fields") == len(self.schema))
        return whole.select(*[_value(F.col("fields")[i], f.dataType).alias(f.name) for i, f in enumerate(self.schema)])

    def malformed(self) -> DataFrame:
        """(record): lines with too few or too many fields."""
        return self.records.filter(F.size("fields") != len(self.schema)).select(F.col("value").alias("record"))
