"""Train/test splits.

``hash_split`` assigns each row by a keyed MD5 hash: reproducible across
runs, engines, scale and partitioning, and rows that share a key always fall
on the same side. ``random_split`` draws a seeded uniform number per row, as
``DataFrame.randomSplit`` does; membership then depends on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.splits import hash_in_train


def hash_side(key: Column, seed: int, fraction: float, names: tuple[str, str] = ("train", "test")) -> Column:
    """``names[0]`` for keys whose hash falls in the first ``fraction``, else ``names[1]``."""
    return F.when(hash_in_train(key, seed, fraction), F.lit(names[0])).otherwise(F.lit(names[1]))


def with_hash_side(
    df: DataFrame, key: str, seed: int, fraction: float, side_col: str = "side"
) -> DataFrame:
    """Add the hash-split side; rows with a null key are removed."""
    return df.where(F.col(key).isNotNull()).withColumn(side_col, hash_side(F.col(key), seed, fraction))


def hash_split(df: DataFrame, key: str, seed: int, fraction: float) -> tuple[DataFrame, DataFrame]:
    """(train, test) by keyed hash; rows with a null key are in neither."""
    in_train = hash_in_train(F.col(key), seed, fraction)
    keyed = df.where(F.col(key).isNotNull())
    return keyed.where(in_train), keyed.where(~in_train)


def with_random_side(
    df: DataFrame,
    weights: Sequence[float],
    seed: int,
    side_col: str = "side",
    names: tuple[str, str] = ("train", "test"),
) -> DataFrame:
    """Add a seeded random side with the given two weights, in one pass.

    Uses the same per-partition generator as ``randomSplit``; a rerun on the
    same input and partitioning gives the same sides.
    """
    if len(weights) != 2:
        raise ValueError("two weights are required")
    total = float(sum(weights))
    cut = float(weights[0]) / total
    draw = F.rand(seed)
    return df.withColumn(side_col, F.when(draw < F.lit(cut), F.lit(names[0])).otherwise(F.lit(names[1])))


def random_split(df: DataFrame, weights: Sequence[float], seed: int) -> list[DataFrame]:
    """``DataFrame.randomSplit`` with the given weights and seed."""
    return df.randomSplit(list(weights), seed)
