"""Keyed enrichment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def enrich_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner equi-join on ``keys``; each key column appears once.

    SQL semantics: null keys match nothing, and a key held by ``n`` rows on
    the left and ``m`` on the right yields ``n * m`` rows. No join hint is
    given: Spark picks the strategy from statistics, and adaptive execution
    switches to a broadcast or splits skewed partitions at run time.
    """
    return left.join(right, list(keys), "inner")
