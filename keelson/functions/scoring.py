"""Linear-model scoring expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def linear_margin(coefficients: Mapping[str, float], intercept: float) -> Column:
    """``sum(w_i * column_i) + intercept`` over the named feature columns."""
    margin = F.lit(float(intercept))
    for column, weight in coefficients.items():
        margin = margin + F.col(column).cast("double") * F.lit(float(weight))
    return margin


def sigmoid(margin: Column) -> Column:
    """Logistic function ``1 / (1 + exp(-margin))``."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
