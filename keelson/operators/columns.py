"""Column selection, removal and constant imputation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame


def select_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep only ``columns``, in the given order."""
    return df.select(*columns)


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Remove ``columns``; names that are not in ``df`` are ignored."""
    return df.drop(*columns)


def fill_missing(df: DataFrame, value: float, columns: Iterable[str]) -> DataFrame:
    """Replace null (and NaN in floating columns) by ``value`` in ``columns`` only."""
    return df.fillna(value, subset=list(columns))
