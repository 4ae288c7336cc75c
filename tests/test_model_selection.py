"""Laws of penalty tuning, model promotion, answered requests and feature drift."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from keelson.operators.scoring import LinearModel
from keelson.plans import model_selection as ms
from keelson.plans import pipeline
from keelson.plans.model_reports import supplied_model
from keelson.plans.presets import LOGISTIC_PARAMS, SVM_PRESET
from keelson.plans.scoring_requests import answer_requests, feature_drift, settled_requests
from keelson.plans.tables import read_table


@pytest.fixture(scope="module")
def prepared(spark, sf0001):
    return pipeline.prepare(read_table(spark, sf0001, "manifest"))


def test_a_model_without_coefficients_has_an_auc_of_one_half(prepared):
    strong, weak = ms.cross_validated(prepared, [replace(LOGISTIC_PARAMS, reg_param=5.0, elastic_net=1.0), replace(LOGISTIC_PARAMS, reg_param=0.003, elastic_net=0.0)])
    assert strong == 0.5 and weak > 0.7


def test_test_rows_do_not_influence_the_tuning(spark, prepared):
    flipped = prepared.frame.withColumn("label", F.when(F.col("side") == "test", 1 - F.col("label")).otherwise(F.col("label")))
    settings = [replace(LOGISTIC_PARAMS, reg_param=0.03, elastic_net=0.0)]
    assert ms.cross_validated(prepared, settings) == pytest.approx(ms.cross_validated(replace(prepared, frame=flipped), settings), abs=1e-9)


def test_tuning_selects_one_setting(spark, sf0001):
    rows = ms.tune_logistic(spark, sf0001).collect()
    (best,) = [r for r in rows if r.selected]
    assert len(rows) == 6 and best.mean_auc == max(r.mean_auc for r in rows)


def test_supplied_models_are_judged_by_their_weights_alone(spark, sf0001, prepared):
    model = supplied_model(spark, sf0001, "svm_v2")
    (alone,) = ms.held_out_metrics(prepared, [model]).collect()
    rows = {r.model_id: r for r in ms.retrain_and_promote(spark, sf0001).collect()}
    assert rows["svm_v2"][:4] == tuple(alone)
    assert len({r.test_rows for r in rows.values()}) == 1 and rows[ms.RETRAINED].roc_auc >= 0.65
    (best,) = [r for r in rows.values() if r.promoted]
    assert best.roc_auc == max(r.roc_auc for r in rows.values())


def test_previewed_predictions_are_the_first_ones(spark, sf0001, prepared):
    rows = ms.preview_predictions(spark, sf0001).collect()
    first = prepared.side(SVM_PRESET.score_on).orderBy("PassengerId", "label").limit(20).collect()
    assert [(r.PassengerId, r.label) for r in rows] == [(r.PassengerId, r.label) for r in first]


REQUEST = "request_id long, sent_at timestamp, PassengerId long, Pclass int, Sex string, Age int, SibSp int, Parch int, Embarked string"


@pytest.fixture(scope="module")
def requests(spark):
    """Made-up requests: resent ones, other spellings, a contradiction, a missing class, a null id of the passenger."""
    rows = [
        (1, "2026-03-01 10:00:00", 7, 3, "male", 30, 0, 0, "S"), (1, "2026-03-02 10:00:00", 7, 1, "f", 30, 0, 0, "S"), (1, "2026-03-02 10:00:00", 7, 1, " Female", 30, 0, 0, "s."),
        (2, "2026-03-01 10:00:00", 8, 1, "male", 30, 0, 0, "S"), (2, "2026-03-01 10:00:00", 8, 1, "male", 31, 0, 0, "S"),
        (3, "2026-03-01 23:59:59", None, 1, "male", -1, 0, 0, None), (4, "2026-03-01 10:00:00", 9, None, "male", 30, 0, 0, "S"),
    ]
    return spark.createDataFrame(rows, REQUEST.replace("timestamp", "string")).withColumn("sent_at", F.to_timestamp("sent_at"))


def test_each_request_is_answered_or_set_aside(spark, requests, scratch):
    reasons = {r.request_id: r.reason for r in settled_requests(requests).collect()}
    assert reasons == {1: None, 2: "contradictory versions", 3: None, 4: "missing value"}
    model = LinearModel("women", "logistic", (("Gender=female", 2.0),), -1.0, 0.4)
    for _ in range(2):
        answer_requests(requests, model, f"{scratch}/answers", f"{scratch}/refused", mode="overwrite")
    answers = {r.request_id: (str(r.day), r.PassengerId, r.prediction) for r in spark.read.parquet(f"{scratch}/answers").collect()}
    assert answers == {1: ("2026-03-02", 7, 1.0), 3: ("2026-03-01", None, 0.0)}
    assert sorted(r.request_id for r in spark.read.parquet(f"{scratch}/refused").collect()) == [2, 2, 4]


def test_a_days_figures_do_not_depend_on_other_days(requests):
    first = F.col("sent_at") < "2026-03-02"
    alone = {tuple(r) for r in feature_drift(requests.where(first)).collect()}
    assert len(alone) == 10 and alone <= {tuple(r) for r in feature_drift(requests).collect()}
    shares = {r.feature: r.null_share for r in feature_drift(requests.where(first)).collect()}
    assert shares["Embarked=C"] == shares["Embarked=Q"] == pytest.approx(0.2) and shares["sqr_fare"] == pytest.approx(0.2)
