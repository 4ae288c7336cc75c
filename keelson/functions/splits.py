"""Deterministic, partition-independent train/test assignment by a keyed hash."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_fraction_threshold(fraction: float) -> str:
    """The 8-hex-digit threshold below which a key falls in the first part.

    For 0.7 this is ``"b3333333"``: floor(0.7 * 2**32) in lower-case hex.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"fraction must be in [0, 1], got {fraction}")
    if fraction >= 1.0:
        # "g" sorts after every hexadecimal digit, so every key is below it.
        return "g"
    return format(int(fraction * (1 << 32)), "08x")


def hash_in_train(key: Column, seed: int, fraction: float) -> Column:
    """True when ``md5('<seed>:' || key)`` starts below the fraction threshold.

    The same key always gets the same answer, at any scale or partitioning.
    Null keys give null.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.substring(digest, 1, 8) < F.lit(hash_fraction_threshold(fraction))
