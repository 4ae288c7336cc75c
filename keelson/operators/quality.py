"""Data-quality checks run before modelling."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def column_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: column_name, n_rows, n_null, n_distinct (non-null values).

    Each column is profiled by its own narrow aggregate (Parquet reads only
    that column) and the one-row results are unioned. The exact distinct
    count pre-aggregates the column's values in each task before the
    shuffle, so frequent values cost nothing extra. NaN is a value, counted
    once, and not a null.
    """
    names = list(columns) if columns is not None else df.columns
    if not names:
        raise ValueError("no columns to profile")
    parts = []
    for name in names:
        c = F.col(f"`{name}`")
        parts.append(
            df.select(c).agg(
                F.lit(name).alias("column_name"),
                F.count(F.lit(1)).alias("n_rows"),
                F.count_if(c.isNull()).alias("n_null"),
                F.count_distinct(c).alias("n_distinct"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys held by two or more rows: key, n_rows and n_variants.

    ``n_variants`` is the number of distinct complete rows for the key (nulls
    equal nulls, NaN equals NaN), so 1 means exact copies only. Rows are
    first collapsed to distinct complete rows with their multiplicity, a
    shuffle keyed by the whole row, so one hot key is spread over many tasks;
    the second aggregation by key then starts from per-task partial counts.
    Null keys are not reported.
    """
    keyed = df.where(F.col(key).isNotNull())
    distinct_rows = keyed.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(
        F.count(F.lit(1)).alias("_copies")
    )
    per_key = distinct_rows.groupBy(key).agg(
        F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_variants")
    )
    return per_key.where(F.col("n_rows") >= 2)


def row_hashes(df: DataFrame) -> dict[str, Column]:
    """Two independent 64-bit hashes of the complete row; two nulls are equal, and so are NaNs and both zeros.

    ``xxhash64`` skips nulls, so each value comes with a flag that tells (null, 1) from (1, null). Arrays and
    structs, which can hold nulls inside, are hashed as JSON.
    """
    parts = []
    for field in df.schema:
        value = F.col(f"`{field.name}`")
        nested = isinstance(field.dataType, (T.ArrayType, T.StructType))
        parts += [F.to_json(F.struct(value)) if nested else value, value.isNull()]
    return {"_hash_a": F.xxhash64(*parts), "_hash_b": F.xxhash64(F.lit(1), *parts)}


def agreement(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows on which all rows of a key agree, one for each such key, and the keys of the others.

    Complete rows are compared, by a hash of 128 bits; two nulls are equal. Each task reduces a key to one row
    before the shuffle, so a key that holds most rows costs no more than any other. Columns that the
    caller doesn't select stay out of the shuffle. Rows with a null key are in neither result.
    """
    hashes = row_hashes(df)
    keys = df.where(F.col(key).isNotNull()).withColumns(hashes).groupBy(key).agg(
        *(F.min(F.col(f"`{c}`")).alias(c) for c in df.columns if c != key),  # where rows agree, their value
        *(F.min(h).alias(f"{h}_least") for h in hashes),
        *(F.max(h).alias(f"{h}_most") for h in hashes),
    )
    same = reduce(and_, (F.col(f"{h}_least") == F.col(f"{h}_most") for h in hashes))
    return keys.where(same).select(*(F.col(f"`{c}`") for c in df.columns)), keys.where(~same).select(key)
