"""One-pass evaluation of (label, prediction) pairs.

Every metric here is a single aggregate: Spark computes partial counts in
each task and merges them, so the cost is one scan whatever the number of
metrics, and grouping by model is insensitive to a model holding most rows.

Class 1.0 is the positive class. A row whose label or prediction is null is
counted in ``totalResults`` only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.metrics import count_where, hard_auc, safe_ratio

# The eight fields of the evaluation record, in order. ``truePositive`` keeps
# its historical name although it counts rows predicted 0.0 and right, that is
# the true negatives when 1.0 is positive; see ``confusion_counts`` for
# accurately named cells.
SUMMARY_FIELDS = (
    "totalResults",
    "correct",
    "wrong",
    "truePositive",
    "falseNegative",
    "falsePositive",
    "ratioWrong",
    "ratioCorrect",
)


def _base_counts(label: Column, prediction: Column, weight: Column | None = None) -> dict[str, Column]:
    y, p = label, prediction
    if weight is None:
        total, count = F.count(F.lit(1)), count_where
    else:
        total = F.coalesce(F.sum(weight), F.lit(0)).cast("long")

        def count(condition: Column) -> Column:
            return F.coalesce(F.sum(F.when(condition, weight)), F.lit(0)).cast("long")

    return {
        "totalResults": total,
        "correct": count(p == y),
        "wrong": count(p != y),
        "tp": count((y == 1.0) & (p == 1.0)),
        "tn": count((y == 0.0) & (p == 0.0)),
        "fp": count((y == 0.0) & (p == 1.0)),
        "fn": count((y == 1.0) & (p == 0.0)),
        "truePositive": count((p == 0.0) & (p == y)),
        "falseNegative": count((p == 0.0) & (p != y)),
        "falsePositive": count((p == 1.0) & (p != y)),
    }


def _aggregate(
    df: DataFrame,
    group_by: Sequence[str],
    label: str,
    prediction: str,
    wanted: Sequence[str],
    weight: str | None = None,
) -> DataFrame:
    counts = _base_counts(F.col(label), F.col(prediction), None if weight is None else F.col(weight))
    aggs = [counts[name].alias(name) for name in wanted]
    return df.groupBy(*group_by).agg(*aggs) if group_by else df.agg(*aggs)


def _derived(name: str) -> Column:
    c = F.col
    if name == "ratioWrong":
        return safe_ratio(c("wrong"), c("totalResults"))
    if name == "ratioCorrect":
        return safe_ratio(c("correct"), c("totalResults"))
    if name == "roc_auc":
        return hard_auc(c("tp"), c("tn"), c("fp"), c("fn"))
    return c(name)


def evaluate(
    df: DataFrame,
    outputs: Sequence[str],
    label: str = "label",
    prediction: str = "prediction",
    group_by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Any selection of metrics, computed in one aggregate.

    ``outputs`` may name the counts ``totalResults``, ``correct``, ``wrong``,
    ``tp``, ``tn``, ``fp``, ``fn``, ``truePositive``, ``falseNegative``,
    ``falsePositive`` and the derived ``ratioWrong``, ``ratioCorrect`` and
    ``roc_auc`` (hard-prediction AUC). With ``weight``, each input row
    stands for that many rows (a table of counts).
    """
    needs = {
        "ratioWrong": ("wrong", "totalResults"),
        "ratioCorrect": ("correct", "totalResults"),
        "roc_auc": ("tp", "tn", "fp", "fn"),
    }
    base: list[str] = []
    for name in outputs:
        for part in needs.get(name, (name,)):
            if part not in base:
                base.append(part)
    counts = _aggregate(df, group_by, label, prediction, base, weight)
    return counts.select(*group_by, *[_derived(name).alias(name) for name in outputs])


def prediction_counts(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """totalResults, correct and wrong."""
    return evaluate(df, ("totalResults", "correct", "wrong"), label, prediction)


def confusion_counts(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """tp, tn, fp and fn with class 1.0 as positive."""
    return evaluate(df, ("tp", "tn", "fp", "fn"), label, prediction)


def accuracy_ratios(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """ratioWrong and ratioCorrect over all rows; null on empty input."""
    return evaluate(df, ("ratioWrong", "ratioCorrect"), label, prediction)


def evaluation_summary(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """The eight-field evaluation record."""
    return evaluate(df, SUMMARY_FIELDS, label, prediction)


def summary_with_auc(
    df: DataFrame, label: str = "label", prediction: str = "prediction", weight: str | None = None
) -> DataFrame:
    """The evaluation record followed by the hard-prediction AUC, in one pass."""
    return evaluate(df, (*SUMMARY_FIELDS, "roc_auc"), label, prediction, weight=weight)


def hard_roc_auc(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """AUC with the 0/1 prediction as score: (TPR + TNR) / 2; null if a class is absent."""
    return evaluate(df, ("roc_auc",), label, prediction)


def evaluation_by_group(
    df: DataFrame,
    group_by: Sequence[str],
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """Per-group counts, confusion cells, accuracy and hard-prediction AUC."""
    outputs = ("totalResults", "correct", "wrong", "tp", "tn", "fp", "fn", "ratioCorrect", "roc_auc")
    return evaluate(df, outputs, label, prediction, group_by)


def filter_agreement(df: DataFrame, agree: bool, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows whose prediction equals (``agree``) or differs from the label.

    A null on either side fails both filters.
    """
    y, p = F.col(label), F.col(prediction)
    return df.where(p == y) if agree else df.where(p != y)


def filter_confusion_cell(
    df: DataFrame,
    predicted: float,
    agree: bool,
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """Rows of one confusion cell: prediction equals ``predicted`` and agrees or not."""
    y, p = F.col(label), F.col(prediction)
    agreement = (p == y) if agree else (p != y)
    return df.where((p == F.lit(float(predicted))) & agreement)
