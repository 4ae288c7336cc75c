"""The classification pipeline: features, label, split, model, scores, metrics.

``prepare`` turns raw passenger rows into a narrow model frame (key, class
value, label index, the ten features and the split side). A *model* is any
callable from that frame to a frame with ``label`` and ``prediction``; the
trained presets, supplied coefficient sets and rule models all have this
shape, so one evaluation path serves them all.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.operators.features import FeatureSpec, assemble_features, feature_table
from keelson.operators.labels import LabelDictionary, with_label_index_from_counts
from keelson.operators.metrics import summary_with_auc
from keelson.operators.scoring import LinearModel, score_linear
from keelson.operators.split import hash_side
from keelson.operators.training import (
    as_linear_model,
    fit_linear_classifier,
    log_coefficients,
)
from keelson.plans.presets import (
    LABEL_COLUMN,
    PASSENGER_FEATURES,
    REQUIRED_COLUMNS,
    SPLIT_SEED,
    TRAIN_FRACTION,
    Preset,
)

Model = Callable[[DataFrame], DataFrame]


def eligible_rows(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Rows where every ``required`` column is non-null (a filter Spark pushes to the scan)."""
    condition = F.lit(True)
    for name in required:
        condition = condition & F.col(name).isNotNull()
    return df.where(condition)


@dataclass(frozen=True)
class Prepared:
    """A model frame and the label dictionary fitted for it."""

    frame: DataFrame
    dictionary: LabelDictionary
    spec: FeatureSpec

    def side(self, name: str) -> DataFrame:
        return self.frame.where(F.col("side") == F.lit(name))


def prepare(
    df: DataFrame,
    spec: FeatureSpec = PASSENGER_FEATURES,
    label_column: str = LABEL_COLUMN,
    required: Sequence[str] = REQUIRED_COLUMNS,
    seed: int = SPLIT_SEED,
    fraction: float = TRAIN_FRACTION,
    dictionary: LabelDictionary | None = None,
) -> Prepared:
    """Eligible rows with features, label index and hash-split side.

    The label dictionary is fitted on all eligible rows, before the split.
    """
    rows = eligible_rows(df, required)
    fitted = dictionary or LabelDictionary.fit(rows, label_column)
    frame = feature_table(rows, spec, extra=[label_column]).withColumns(
        {
            "label": fitted.index_column(F.col(label_column)),
            "side": hash_side(F.col(spec.key), seed, fraction),
        }
    )
    return Prepared(frame=frame, dictionary=fitted, spec=spec)


def train(prepared: Prepared, preset: Preset, model_id: str | None = None) -> LinearModel:
    """Fit the preset's estimator on the training side and log its coefficients."""
    spec = prepared.spec
    assembled = assemble_features(prepared.side("train"), spec.feature_columns())
    fitted = fit_linear_classifier(assembled, preset.params)
    model = as_linear_model(fitted, spec.feature_terms(), model_id or preset.name, preset.params)
    log_coefficients(model)
    return model


def train_presets(prepared: Prepared, presets: Sequence[Preset]) -> list[LinearModel]:
    """Fit several presets on the same training rows, assembled and persisted once."""
    spec = prepared.spec
    assembled = assemble_features(prepared.side("train"), spec.feature_columns())
    narrow = assembled.select("features", "label").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        models = []
        for preset in presets:
            fitted = fit_linear_classifier(narrow, preset.params)
            model = as_linear_model(fitted, spec.feature_terms(), preset.name, preset.params)
            log_coefficients(model)
            models.append(model)
        return models
    finally:
        narrow.unpersist()


def linear_model_scorer(model: LinearModel, spec: FeatureSpec = PASSENGER_FEATURES) -> Model:
    """A model callable that scores with known coefficients (adds margin, score, prediction)."""

    def score(frame: DataFrame) -> DataFrame:
        return score_linear(frame, model, spec.term_columns(), margin_col="margin", score_col="score")

    return score


def predictions(prepared: Prepared, model: Model, score_on: str) -> DataFrame:
    """The model's output on one side of the split (``"train"`` or ``"test"``)."""
    return model(prepared.side(score_on))


def evaluate_from_counts(
    df: DataFrame,
    evaluator: Callable[[DataFrame, str, "str | None"], DataFrame],
    score_on: str | None,
    spec: FeatureSpec = PASSENGER_FEATURES,
    label_column: str = LABEL_COLUMN,
    required: Sequence[str] = REQUIRED_COLUMNS,
    seed: int = SPLIT_SEED,
    fraction: float = TRAIN_FRACTION,
) -> DataFrame:
    """Evaluation record and hard AUC of a model whose predictions need no fitting.

    The eligible rows get their features and split side; ``evaluator`` (for
    example :func:`fixed_prediction`) turns them into a small table of counts
    in one scan and derives the label dictionary (fitted on all eligible
    rows, as :func:`prepare` does) and the metrics of the ``score_on`` side
    (every row when None) from that table.
    """
    rows = eligible_rows(df, required)
    features = feature_table(rows, spec, extra=[label_column]).withColumn(
        "side", hash_side(F.col(spec.key), seed, fraction)
    )
    return evaluator(features, label_column, score_on)


def fixed_prediction(model: LinearModel, spec: FeatureSpec = PASSENGER_FEATURES):
    """Counts-based evaluator of a linear model with known coefficients.

    Counts rows per (class value, side, prediction); every later step works
    on that table, whose size is bounded by the number of class values.
    """

    def evaluate_counts(features: DataFrame, label_column: str, score_on: str | None) -> DataFrame:
        cells = features.groupBy(
            label_column, "side", model.prediction(spec.term_columns()).alias("prediction")
        ).agg(F.count(F.lit(1)).alias("_n"))
        labelled = with_label_index_from_counts(cells, label_column, "_n")
        chosen = labelled if score_on is None else labelled.where(F.col("side") == F.lit(score_on))
        return summary_with_auc(chosen, weight="_n")

    return evaluate_counts


Classifier = Callable[[DataFrame], DataFrame]


def preset_classifier(preset: Preset, spec: FeatureSpec = PASSENGER_FEATURES) -> Classifier:
    """A classifier that prepares raw rows, trains ``preset`` on the training side
    and returns its predictions on the preset's side of the split."""

    def classify(rows: DataFrame) -> DataFrame:
        prepared = prepare(rows, spec)
        model = train(prepared, preset)
        return predictions(prepared, linear_model_scorer(model, spec), preset.score_on)

    return classify


def rule_classifier(
    rule: Callable[[LabelDictionary], "F.Column"],
    label_column: str = LABEL_COLUMN,
    required: Sequence[str] = ("PassengerId", LABEL_COLUMN),
) -> Classifier:
    """A classifier whose prediction is a fixed rule over the raw columns.

    ``rule`` receives the label dictionary fitted on the eligible rows and
    returns the prediction column (a label index).
    """

    def classify(rows: DataFrame) -> DataFrame:
        eligible = eligible_rows(rows, required)
        dictionary = LabelDictionary.fit(eligible, label_column)
        return eligible.withColumns(
            {"label": dictionary.index_column(F.col(label_column)), "prediction": rule(dictionary)}
        )

    return classify
