"""Repeatable previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def preview_rows(df: DataFrame, order_by: Sequence[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order.

    Planned as a top-k (each task keeps its best ``n`` rows), never a full sort.
    """
    return df.orderBy(*order_by).limit(n)
