"""Closed-form metrics agree with MLlib's evaluator when both classes are present."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from keelson.operators.auc import exact_roc_auc
from keelson.operators.metrics import hard_roc_auc


def _rows(seed: int, n: int):
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        y = 1.0 if rng.random() < 0.35 else 0.0
        score = round(rng.gauss(1.1 * y, 1.0), 3)
        out.append((y, float(score > 0.4), score))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_hard_auc_equals_mllib_on_hard_predictions(spark, seed):
    df = spark.createDataFrame(_rows(seed, 3000), "label double, prediction double, score double")
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="prediction", labelCol="label", metricName="areaUnderROC")
    assert hard_roc_auc(df).first().roc_auc == pytest.approx(evaluator.evaluate(df), abs=1e-12)


@pytest.mark.parametrize("seed", [3, 4])
def test_exact_auc_equals_mllib_without_binning(spark, seed):
    df = spark.createDataFrame(_rows(seed, 3000), "label double, prediction double, score double")
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0)
    ours = exact_roc_auc(df.selectExpr("'all' AS g", "*"), ["g"], "score", "label").first().roc_auc
    assert ours == pytest.approx(evaluator.evaluate(df), abs=1e-12)
