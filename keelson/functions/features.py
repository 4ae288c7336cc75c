"""Scalar feature expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_sqrt(value: Column, scale: int = 6) -> Column:
    """Square root rounded half away from zero to ``scale`` places.

    Negative input gives NaN and null gives null, as ``sqrt`` does; callers
    impute both afterwards.
    """
    return F.round(F.sqrt(value.cast("double")), scale)


def indicator(value: Column, level: str) -> Column:
    """1 when ``value`` equals ``level`` exactly (case and spaces matter), else 0."""
    return F.when(value == F.lit(level), F.lit(1)).otherwise(F.lit(0))
