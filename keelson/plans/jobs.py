"""End-to-end jobs from passenger CSV files to metrics or feature tables.

``classification_job`` reads CSV files with the declared schema (lines
with unparsable numbers dropped), keeps keyed rows with their cabin code
list parsed in place, hands them to a pluggable classifier and evaluates the
predictions. ``survival_job`` plugs in a model preset: it builds the ten
features, indexes the label, splits 70/30 by keyed hash, trains the preset,
scores the preset's side of the split and reports the evaluation record with
the hard-prediction AUC. Fitted coefficients and metrics go to the log.

The parsed rows are persisted (memory, spilling to disk) for the label fit,
the training and the scoring, so the CSV files are parsed once; lost blocks
are recomputed from the files. The one-row report is computed before the
cache is released.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from keelson.operators.codes import with_code_list
from keelson.operators.features import feature_table
from keelson.operators.metrics import summary_with_auc
from keelson.plans import pipeline
from keelson.plans.presets import LABEL_COLUMN, LOGISTIC_PRESET, PASSENGER_FEATURES, SVM_PRESET, Preset
from keelson.sources.passenger_csv import read_passenger_csv

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobResult:
    """Predictions (lazy) and the one-row evaluation record with AUC."""

    predictions: DataFrame
    metrics: DataFrame


# What the ten model features, the label and the split are made from.
MODEL_COLUMNS = ("PassengerId", "Survived", "Pclass", "Sex", "Age", "SibSp", "Parch", "Embarked")


def classification_job(
    spark: SparkSession, csv_path: str, classifier: pipeline.Classifier, columns: tuple[str, ...] = ()
) -> JobResult:
    """Read the CSV files, run any classifier and evaluate its predictions.

    The classifier receives the passenger rows with a key, with the cabin
    code list parsed in place (Char, CharRest, Cabins), and returns rows with
    ``label`` and ``prediction``. With ``columns``, it receives those columns of the files only,
    and no others are cached. The evaluation record and the hard-prediction
    AUC are computed in one pass and logged. Raises ``FileNotFoundError`` when
    ``csv_path`` does not exist.
    """
    raw = read_passenger_csv(spark, csv_path, on_malformed="drop")
    keyed = pipeline.eligible_rows(raw, ["PassengerId"])
    rows = (keyed.select(*columns) if columns else with_code_list(keyed)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        predicted = classifier(rows)
        report = summary_with_auc(predicted)
        (row,) = report.collect()
        log.info("roc_auc: %s", row["roc_auc"])
        log.info("evaluation: %s", row.asDict())
        return JobResult(predictions=predicted, metrics=spark.createDataFrame([row], report.schema))
    finally:
        rows.unpersist()


def survival_job(spark: SparkSession, csv_path: str, preset: Preset = SVM_PRESET) -> DataFrame:
    """Train and evaluate ``preset`` on the passenger CSV files at ``csv_path``."""
    return classification_job(spark, csv_path, pipeline.preset_classifier(preset), MODEL_COLUMNS).metrics


def survival_svm_job(spark: SparkSession, csv_path: str) -> DataFrame:
    """The default job: linear SVM preset, scored on its training rows."""
    return survival_job(spark, csv_path, SVM_PRESET)


def survival_logistic_job(spark: SparkSession, csv_path: str) -> DataFrame:
    """The job with the elastic-net logistic preset, scored on held-out rows at 0.4."""
    return survival_job(spark, csv_path, LOGISTIC_PRESET)


def csv_feature_table(spark: SparkSession, csv_path: str) -> DataFrame:
    """The model-ready feature table of the CSV files, keyed by PassengerId.

    Lines with unparsable numbers are dropped and rows without a key removed.
    """
    raw = read_passenger_csv(spark, csv_path, on_malformed="drop")
    keyed = pipeline.eligible_rows(raw, ["PassengerId"])
    return feature_table(keyed, PASSENGER_FEATURES, extra=[LABEL_COLUMN])


def write_csv_feature_table(spark: SparkSession, csv_path: str, output_path: str, mode: str = "errorifexists") -> str:
    """Write :func:`csv_feature_table` as Parquet in one pass over the files."""
    csv_feature_table(spark, csv_path).write.mode(mode).parquet(output_path)
    return output_path
