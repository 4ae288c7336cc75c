"""Broadcasting small derived tables behind an explicit size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_ROWS = 100_000


def bounded_broadcast(small: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """``small`` marked for a broadcast join when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. When the table is within
    the bound, those rows are what gets broadcast, so the table is computed
    once; beyond it, ``small`` is returned unchanged and Spark plans a
    shuffle join (or broadcasts at run time if it proves small after all).
    """
    rows = small.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return small
    return F.broadcast(small.sparkSession.createDataFrame(rows, small.schema))
