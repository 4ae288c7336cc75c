"""One-pass evaluation metrics on hand-made (label, prediction) rows."""

from __future__ import annotations

import pytest

from keelson.operators.metrics import (
    accuracy_ratios,
    confusion_counts,
    evaluation_by_group,
    evaluation_summary,
    filter_agreement,
    filter_confusion_cell,
    hard_roc_auc,
    prediction_counts,
)

TEN = [(0.0, 0.0)] * 4 + [(0.0, 1.0)] + [(1.0, 0.0)] * 2 + [(1.0, 1.0)] * 3


def _df(spark, rows):
    return spark.createDataFrame(rows, "label double, prediction double")


def test_ten_rows(spark):
    df = _df(spark, TEN)
    assert confusion_counts(df).first().asDict() == {"tp": 3, "tn": 4, "fp": 1, "fn": 2}
    summary = evaluation_summary(df).first().asDict()
    assert summary == {
        "totalResults": 10, "correct": 7, "wrong": 3, "truePositive": 4, "falseNegative": 2,
        "falsePositive": 1, "ratioWrong": pytest.approx(0.3), "ratioCorrect": pytest.approx(0.7),
    }
    assert hard_roc_auc(df).first().roc_auc == pytest.approx(0.7)


def test_auc_differs_from_accuracy(spark):
    df = _df(spark, TEN + [(0.0, 0.0)] * 5)
    assert hard_roc_auc(df).first().roc_auc == pytest.approx(0.75)
    assert accuracy_ratios(df).first().ratioCorrect == pytest.approx(0.8)


def test_null_prediction_counts_in_total_only(spark):
    df = _df(spark, TEN + [(1.0, None), (None, 1.0)])
    assert prediction_counts(df).first().asDict() == {"totalResults": 12, "correct": 7, "wrong": 3}
    assert sum(confusion_counts(df).first()) == 10
    assert filter_agreement(df, True).count() + filter_agreement(df, False).count() == 10


def test_empty_input(spark):
    df = _df(spark, [])
    assert prediction_counts(df).first().asDict() == {"totalResults": 0, "correct": 0, "wrong": 0}
    assert accuracy_ratios(df).first().asDict() == {"ratioWrong": None, "ratioCorrect": None}
    assert hard_roc_auc(df).first().roc_auc is None


def test_one_class_auc_is_null(spark):
    assert hard_roc_auc(_df(spark, [(1.0, 1.0), (1.0, 0.0)])).first().roc_auc is None


def test_confusion_cell_filter(spark):
    df = _df(spark, TEN + [(None, 0.0)])
    assert filter_confusion_cell(df, 0.0, False).count() == 2
    assert filter_confusion_cell(df, 0.0, True).count() == 4
    assert filter_confusion_cell(df, 1.0, False).count() == 1


def test_grouped_evaluation(spark):
    rows = [("a", y, p) for y, p in TEN] + [("b", 1.0, 1.0)]
    df = spark.createDataFrame(rows, "model_id string, label double, prediction double")
    got = {r.model_id: r for r in evaluation_by_group(df, ["model_id"]).collect()}
    assert got["a"].roc_auc == pytest.approx(0.7) and got["a"].totalResults == 10
    assert got["b"].roc_auc is None and got["b"].ratioCorrect == 1.0
