"""Training laws for both presets on the passenger table: the regularised
objective, recomputed in NumPy, is no worse than the intercept-only model's;
the coefficient signs follow the gender signal; expression scoring agrees
with MLlib's own transform."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from keelson.operators.features import assemble_features
from keelson.operators.scoring import LinearModel, score_all_models, score_linear
from keelson.operators.training import as_linear_model, fit_linear_classifier
from keelson.plans import model_reports, pipeline
from keelson.plans.presets import LOGISTIC_PRESET, PASSENGER_FEATURES, SVM_PRESET
from keelson.plans.tables import read_table

SPEC = PASSENGER_FEATURES


@pytest.fixture(scope="module")
def prepared(spark, sf001):
    return pipeline.prepare(read_table(spark, sf001, "manifest"))


@pytest.fixture(scope="module")
def train_matrix(prepared):
    rows = prepared.side("train").select(*SPEC.feature_columns(), "label").collect()
    data = np.array([[float(v) for v in r] for r in rows])
    return data[:, :-1], data[:, -1]


def _std(x):
    return x.std(axis=0, ddof=1)


def svm_objective(w, b, x, y, reg):
    margin = x @ w + b
    signed = 2 * y - 1
    return np.mean(np.maximum(0.0, 1 - signed * margin)) + 0.5 * reg * np.sum((w * _std(x)) ** 2)


def logistic_objective(w, b, x, y, reg, alpha):
    m = x @ w + b
    loss = np.mean(np.logaddexp(0.0, m) - y * m)
    ws = w * _std(x)
    return loss + reg * (alpha * np.sum(np.abs(ws)) + (1 - alpha) / 2 * np.sum(ws**2))


def test_svm_preset_laws(prepared, train_matrix):
    x, y = train_matrix
    model = pipeline.train(prepared, SVM_PRESET)
    w = np.array([c for _, c in model.coefficients])
    fitted = svm_objective(w, model.intercept, x, y, SVM_PRESET.params.reg_param)
    intercept_only = min(svm_objective(np.zeros_like(w), b, x, y, 0.0) for b in np.linspace(-1, 1, 201))
    assert fitted <= intercept_only + 1e-9
    coef = dict(model.coefficients)
    assert coef["Gender=female"] > coef["Gender=male"]


def test_logistic_preset_laws(prepared, train_matrix):
    x, y = train_matrix
    model = pipeline.train(prepared, LOGISTIC_PRESET)
    w = np.array([c for _, c in model.coefficients])
    p = LOGISTIC_PRESET.params
    fitted = logistic_objective(w, model.intercept, x, y, p.reg_param, p.elastic_net)
    rate = y.mean()
    intercept_only = logistic_objective(np.zeros_like(w), np.log(rate / (1 - rate)), x, y, p.reg_param, p.elastic_net)
    assert fitted <= intercept_only + 1e-9
    assert any(c == 0.0 for c in w)
    coef = dict(model.coefficients)
    assert coef["Gender=female"] >= coef["Gender=male"]


@pytest.mark.parametrize("preset", [SVM_PRESET, LOGISTIC_PRESET], ids=["svm", "logistic"])
def test_expression_scoring_matches_transform(prepared, preset):
    train = assemble_features(prepared.side("train"), SPEC.feature_columns())
    fitted = fit_linear_classifier(train, preset.params)
    model = as_linear_model(fitted, SPEC.feature_terms(), preset.name, preset.params)
    rows = assemble_features(prepared.side("test"), SPEC.feature_columns())
    both = fitted.transform(
        rows.withColumns({"m": model.margin(SPEC.term_columns()), "p": model.prediction(SPEC.term_columns())})
    ).select("m", "p", vector_to_array("rawPrediction")[1].alias("m2"), F.col("prediction").alias("p2"))
    checked = both.collect()
    assert checked
    for r in checked:
        assert r.m == pytest.approx(r.m2, abs=1e-9)
        assert r.p == r.p2


def test_svm_training_predictions_are_consistent(spark, sf001):
    from keelson.plans.model_reports import svm_training_predictions

    df = svm_training_predictions(spark, sf001)
    assert df.where((F.col("margin") > 0) != (F.col("prediction") == 1.0)).count() == 0
    cells = df.agg(
        F.count_if((F.col("label") == 1) & (F.col("prediction") == 1)).alias("tp"),
        F.count_if(F.col("label") == 1).alias("pos"),
        F.count_if((F.col("label") == 0) & (F.col("prediction") == 0)).alias("tn"),
        F.count_if(F.col("label") == 0).alias("neg"),
    ).first()
    assert (cells.tp / cells.pos + cells.tn / cells.neg) / 2 >= 0.65


def test_logistic_probabilities_are_open_interval(spark, sf001):
    from keelson.plans.model_reports import logistic_test_predictions

    df = logistic_test_predictions(spark, sf001)
    bounds = df.agg(F.min("probability").alias("lo"), F.max("probability").alias("hi")).first()
    assert 0.0 < bounds.lo <= bounds.hi < 1.0
    assert df.where((F.col("probability") > 0.4) != (F.col("prediction") == 1.0)).count() == 0


def test_compare_presets_uses_the_same_test_rows(spark, sf001):
    from keelson.plans.model_reports import compare_presets

    rows = {r.model: r for r in compare_presets(spark, sf001).collect()}
    assert set(rows) == {"svm", "logistic"}
    assert rows["svm"].test_rows == rows["logistic"].test_rows > 0
    assert rows["svm"].roc_auc >= 0.65
    assert 0 <= rows["logistic"].n_nonzero_coefficients <= 10


def test_a_thousand_models_score_like_each_alone(spark):
    rng = np.random.default_rng(3)
    kinds = {"svm": 0.0, "logistic": 0.4}
    models = [
        LinearModel(f"m{k}", kind, (("x", float(rng.normal())), ("y", float(rng.normal()))), float(rng.normal()), kinds[kind])
        for k, kind in enumerate(list(kinds) * 500)
    ]
    df = spark.createDataFrame([(1, 0.5, 2.0), (2, -1.0, None)], "id long, x double, y double")
    found = {(r.id, r.model_id): (r.score, r.prediction) for r in score_all_models(df, models, {}, keep=["id"]).collect()}
    assert len(found) == 2000
    for m in (models[0], models[1], models[-1]):
        for r in score_linear(df, m, {}, score_col="score").collect():
            assert found[r.id, m.model_id] == (r.score, r.prediction)


@pytest.mark.parametrize("report", [model_reports.svm_training_report, model_reports.logistic_training_report], ids=lambda f: f.__name__)
def test_training_reports_list_every_term_and_the_intercept_last(spark, sf0001, report):
    found = report(spark, sf0001).collect()
    assert [r.term for r in found] == [*model_reports.TERMS, "intercept"] and len(found) == 11
    assert all(np.isfinite(r.coefficient) for r in found)
