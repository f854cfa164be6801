"""Formatting of values for serving output."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_amount(col: Column) -> Column:
    """Integer text with comma grouping, rounded half-even (2.5 -> '2')."""
    return F.format_number(col, 0)


def text_or_empty(col: Column) -> Column:
    return F.coalesce(col.cast("string"), F.lit(""))


def offer_map(offer: Column) -> Column:
    """An offer struct (provider, price, url) as a text map; nulls become ''."""
    return F.create_map(
        F.lit("provider"), text_or_empty(offer["provider"]),
        F.lit("price"), text_or_empty(offer["price"]),
        F.lit("url"), text_or_empty(offer["url"]),
    )
