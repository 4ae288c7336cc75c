"""Choosing models: regularization by cross-validation, and promotion of the best on held-out rows.

Each job takes the folder of tables, writes what it has chosen to the shared folder and returns
the comparison that the choice rests on.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.auc import exact_roc_auc
from keelson.operators.features import assemble_features, feature_table
from keelson.operators.metrics import evaluate, evaluation_summary
from keelson.operators.preview import preview_rows
from keelson.operators.scoring import LinearModel, load_linear_models, score_all_models, score_linear
from keelson.operators.training import LogisticParams, as_linear_model, coefficient_report, log_coefficients
from keelson.plans import pipeline
from keelson.plans.model_reports import SPEC, TERM_COLUMNS, TERMS, svm_training_predictions
from keelson.plans.presets import LABEL_COLUMN, LOGISTIC_PARAMS, LOGISTIC_THRESHOLD, SCORING_REQUIRED, SPLIT_SEED, SVM_PRESET, Preset
from keelson.plans.tables import read_table
from keelson.sources.storage import fresh_work_dir

log = logging.getLogger(__name__)

FOLDS, FITS_AT_ONCE = 4, 4
PENALTIES = tuple(replace(LOGISTIC_PARAMS, reg_param=r, elastic_net=e) for r in (0.003, 0.03, 0.3) for e in (0.0, 0.8))
RETRAINED = "retrained"


def hash_fold(key: Column, seed: int = SPLIT_SEED, folds: int = FOLDS) -> Column:
    """A fold from 0 for each key, from a digit of the split's hash that the split itself doesn't use."""
    digit = F.substring(F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string"))), 9, 1)
    return (F.conv(digit, 16, 10).cast("int") % folds).alias("fold")


def cross_validated(prepared: pipeline.Prepared, settings: Sequence[LogisticParams], folds: int = FOLDS) -> list[float]:
    """The mean held-out ROC AUC of each setting over hash folds of the training rows.

    The rows are cached once for all fits, a few of which run at a time. All models are then scored and
    judged together, each on the fold that it has not seen.
    """
    rows = assemble_features(prepared.side("train"), SPEC.feature_columns()).select("*", hash_fold(F.col(SPEC.key), folds=folds))
    rows = rows.select("features", "label", "fold", *SPEC.feature_columns()).persist(StorageLevel.MEMORY_AND_DISK)

    def fit(case: tuple[int, int]) -> LinearModel:
        params = settings[case[0]]
        fitted = params.estimator("features", "label").fit(rows.where(F.col("fold") != case[1]))
        return as_linear_model(fitted, TERMS, f"setting {case[0]}, fold {case[1]}", params)

    try:
        cases = [(s, fold) for s in range(len(settings)) for fold in range(folds)]
        with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
            models = dict(zip(cases, pool.map(fit, cases), strict=True))
        own = lambda s: F.coalesce(*(F.when(F.col("fold") == fold, models[s, fold].score(TERM_COLUMNS)) for fold in range(folds)))
        scored = rows.select("label", "fold", F.inline(F.array(*(F.struct(F.lit(s).alias("setting"), own(s).alias("score")) for s in range(len(settings))))))
        areas = exact_roc_auc(scored, ["setting", "fold"], "score", "label").groupBy("setting").agg(F.avg("roc_auc").alias("auc"))
        found = {row.setting: row.auc for row in areas.collect()}
        return [found.get(s) for s in range(len(settings))]
    finally:
        rows.unpersist()


def tune_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cross-validated AUC of each penalty, and which one is selected: the best, on a tie the strongest.

    The selected setting is fitted on all training rows. Its coefficients and its evaluation on the test rows
    are written to the shared folder.
    """
    prepared = pipeline.prepare(read_table(spark, tables_dir, "manifest"))
    areas = cross_validated(prepared, PENALTIES)
    best = max(range(len(areas)), key=lambda s: (areas[s] or 0.0, PENALTIES[s].reg_param, PENALTIES[s].elastic_net))
    model = pipeline.train(prepared, Preset("tuned_logistic", PENALTIES[best], "test"))
    out = fresh_work_dir(spark, "tuned")
    coefficient_report(spark, model).write.parquet(f"{out}/coefficients")
    evaluation_summary(pipeline.linear_model_scorer(model)(prepared.side("test"))).write.parquet(f"{out}/evaluation")
    log.info("penalty %s selected; model and evaluation in %s", PENALTIES[best], out)
    rows = [(p.reg_param, p.elastic_net, area, s == best) for s, (p, area) in enumerate(zip(PENALTIES, areas, strict=True))]
    return spark.createDataFrame(rows, "regParam double, elasticNetParam double, mean_auc double, selected boolean")


def held_out_metrics(prepared: pipeline.Prepared, models: Sequence[LinearModel]) -> DataFrame:
    """Test rows, accuracy and hard AUC of each model, all scored in one pass over the same test rows."""
    scored = score_all_models(prepared.side("test"), models, TERM_COLUMNS, keep=["label"])
    return evaluate(scored, ("totalResults", "ratioCorrect", "roc_auc"), group_by=["model_id"]).withColumnRenamed("totalResults", "test_rows")


def retrain_and_promote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default model, retrained, against every supplied one; the best is promoted.

    The highest hard AUC on the test rows wins; on a tie a supplied model beats the retrained one, then the
    smallest ``model_id`` wins. The promoted model's weights and its predictions for the passengers without a
    label are written to the shared folder.
    """
    manifest = read_table(spark, tables_dir, "manifest")
    prepared = pipeline.prepare(manifest)
    supplied = load_linear_models(read_table(spark, tables_dir, "model_weights"), TERMS, logistic_threshold=LOGISTIC_THRESHOLD)
    models = [*supplied, pipeline.train(prepared, SVM_PRESET, RETRAINED)]
    metrics = {row.model_id: row for row in held_out_metrics(prepared, models).collect()}
    area = lambda m: metrics[m.model_id].roc_auc if m.model_id in metrics else None
    best = min(models, key=lambda m: (area(m) is None, -(area(m) or 0.0), m.model_id == RETRAINED, m.model_id))
    log_coefficients(best)
    out = fresh_work_dir(spark, "promoted")
    coefficient_report(spark, best).write.parquet(f"{out}/weights")
    waiting = pipeline.eligible_rows(manifest, (SPEC.key, *SCORING_REQUIRED)).where(F.col(LABEL_COLUMN).isNull())
    score_linear(feature_table(waiting, SPEC), best, TERM_COLUMNS).select(SPEC.key, "margin", "prediction").write.parquet(f"{out}/predictions")
    log.info("%s promoted; weights and predictions in %s", best.model_id, out)
    rows = [(m.model_id, *((r.test_rows, r.ratioCorrect, r.roc_auc) if (r := metrics.get(m.model_id)) else (0, None, None)), m is best) for m in models]
    return spark.createDataFrame(rows, "model_id string, test_rows long, ratioCorrect double, roc_auc double, promoted boolean")


def preview_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 predictions of the default model next to their labels, in a repeatable order."""
    return preview_rows(svm_training_predictions(spark, tables_dir), ["PassengerId", "label", "margin"])
