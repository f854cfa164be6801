"""Score formulas of the ranking."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def price_sigmoid(price: Column, cluster_mean: Column, base: float = 3.0) -> Column:
    """1 / (1 + base^(-price / cluster_mean)); null for a null price or a null or zero mean."""
    ratio = F.try_divide(price, F.when(cluster_mean != 0, cluster_mean))
    return 1.0 / (1.0 + F.pow(F.lit(base), -ratio))


def service_sigmoid(grades: list[Column], scale: float = 40.0) -> Column:
    """1 / (1 + e^(-S / scale)), S the sum of the grades with -1 (unknown) as 0.

    Any null grade makes the result null.
    """
    total = None
    for g in grades:
        term = F.when(g == -1, F.lit(0.0)).otherwise(g)
        total = term if total is None else total + term
    return 1.0 / (1.0 + F.exp(-total / scale))
