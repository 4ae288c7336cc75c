"""Aggregate and ratio expressions used by the evaluation operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_where(condition: Column) -> Column:
    """Number of rows where ``condition`` is true; null conditions are not counted."""
    return F.count_if(condition)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, null when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def hard_auc(tp: Column, tn: Column, fp: Column, fn: Column) -> Column:
    """Area under the ROC curve of a 0/1 score: the mean of TPR and TNR.

    Null when either class is absent (no positives or no negatives).
    """
    tpr = safe_ratio(tp, tp + fn)
    tnr = safe_ratio(tn, tn + fp)
    return (tpr + tnr) / F.lit(2.0)
