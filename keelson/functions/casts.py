"""Text-to-number casts with explicit, engine-independent rules.

Spark's own casts accept forms such as ``" 5"``, ``"1e3"`` or ``"NaN"`` that a
strict CSV format rejects, and they differ from other engines on fractional
input to integer types. These casts accept only the textual forms below and
yield null for anything else, including values that overflow the target type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Accepted text forms: optional sign then digits for integers; optional sign,
# digits and an optional fraction (or a bare fraction) for decimals.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def strict_cast(raw: Column, dtype: T.DataType) -> Column:
    """Cast a string column to ``dtype`` under the strict rules; null when it fails."""
    if isinstance(dtype, T.StringType):
        return raw
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return F.when(raw.rlike(INTEGER_PATTERN), raw.try_cast(dtype))
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return F.when(raw.rlike(DECIMAL_PATTERN), raw.try_cast(dtype))
    return raw.try_cast(dtype)


def failed_cast(raw: Column, dtype: T.DataType) -> Column:
    """True when a non-null text value does not parse as ``dtype``."""
    if isinstance(dtype, T.StringType):
        return F.lit(False)
    return raw.isNotNull() & strict_cast(raw, dtype).isNull()
