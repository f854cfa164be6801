"""Giving documents a new text without touching their other columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def other_columns(docs: DataFrame) -> Column:
    """All columns but ``text`` as one struct, so that no name in it can clash."""
    return F.struct(*[docs[f"`{c}`"] for c in docs.columns if c != "text"])


def with_text(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """``changed`` (text, row) in the columns of ``docs``; ``n_chars``, where there is one, follows the new text."""
    def column(name: str) -> Column:
        if name == "text":
            return F.col("text")
        if name == "n_chars":
            return F.length("text").cast(docs.schema[name].dataType).alias(name)
        return F.col(f"row.`{name}`").alias(name)

    return changed.select(*map(column, docs.columns))
