"""Scoring with linear models whose coefficients are known.

A :class:`LinearModel` turns into one arithmetic expression over the feature
columns, so scoring is a projection inside whole-stage code generation, with
no vector assembly and no UDF. Supplied models are read from a weights table
of (model_id, model_kind, term, weight) rows; only those few rows reach the
driver, and their number is checked first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.scoring import linear_margin, sigmoid

INTERCEPT_TERM = "intercept"


@dataclass(frozen=True)
class LinearModel:
    """A linear classifier: ``margin = sum(w * x) + b``.

    ``kind`` is ``"svm"`` (class 1.0 when the margin exceeds ``threshold``,
    default 0) or ``"logistic"`` (class 1.0 when the probability
    ``1 / (1 + exp(-margin))`` exceeds ``threshold``).
    """

    model_id: str
    kind: str
    coefficients: tuple[tuple[str, float], ...]
    intercept: float
    threshold: float

    def margin(self, term_columns: Mapping[str, str]) -> Column:
        weights = {term_columns.get(term, term): weight for term, weight in self.coefficients}
        return linear_margin(weights, self.intercept)

    def score(self, term_columns: Mapping[str, str]) -> Column:
        """The model's score: the margin for SVMs, the probability for logistic models."""
        margin = self.margin(term_columns)
        return sigmoid(margin) if self.kind == "logistic" else margin

    def prediction(self, term_columns: Mapping[str, str]) -> Column:
        return F.when(self.score(term_columns) > F.lit(self.threshold), F.lit(1.0)).otherwise(F.lit(0.0))

    def nonzero_coefficients(self) -> int:
        return sum(1 for _, weight in self.coefficients if weight != 0.0)


def default_threshold(kind: str, logistic_threshold: float) -> float:
    if kind == "logistic":
        return logistic_threshold
    if kind == "svm":
        return 0.0
    raise ValueError(f"unknown model kind {kind!r}")


def load_linear_models(
    weights: DataFrame,
    terms: Sequence[str],
    *,
    model_ids: Sequence[str] | None = None,
    logistic_threshold: float = 0.5,
    max_models: int = 10_000,
) -> list[LinearModel]:
    """Read linear models from a weights table, ordered by model id.

    A term missing for a model gets weight 0.0; an unknown term is an error.
    """
    table = weights
    if model_ids is not None:
        table = table.where(F.col("model_id").isin(list(model_ids)))
    n_rows_limit = max_models * (len(terms) + 1)
    rows = (
        table.select("model_id", "model_kind", "term", "weight")
        .limit(n_rows_limit + 1)
        .collect()
    )
    if len(rows) > n_rows_limit:
        raise ValueError(f"the weights table holds more than {max_models} models")
    grouped: dict[str, dict] = {}
    for row in rows:
        entry = grouped.setdefault(row["model_id"], {"kind": row["model_kind"], "w": {}})
        if row["term"] != INTERCEPT_TERM and row["term"] not in terms:
            raise ValueError(f"model {row['model_id']} has unknown term {row['term']!r}")
        entry["w"][row["term"]] = float(row["weight"])
    models = []
    for model_id in sorted(grouped):
        entry = grouped[model_id]
        models.append(
            LinearModel(
                model_id=model_id,
                kind=entry["kind"],
                coefficients=tuple((t, entry["w"].get(t, 0.0)) for t in terms),
                intercept=entry["w"].get(INTERCEPT_TERM, 0.0),
                threshold=default_threshold(entry["kind"], logistic_threshold),
            )
        )
    if model_ids is not None:
        missing = sorted(set(model_ids) - set(grouped))
        if missing:
            raise ValueError(f"models not found in the weights table: {missing}")
    return models


def score_linear(
    df: DataFrame,
    model: LinearModel,
    term_columns: Mapping[str, str],
    *,
    margin_col: str | None = "margin",
    score_col: str | None = None,
    prediction_col: str = "prediction",
) -> DataFrame:
    """Add the margin, optionally the score, and the predicted class."""
    columns: dict[str, Column] = {}
    if margin_col:
        columns[margin_col] = model.margin(term_columns)
    if score_col:
        columns[score_col] = model.score(term_columns)
    columns[prediction_col] = model.prediction(term_columns)
    return df.withColumns(columns)


def score_all_models(
    df: DataFrame,
    models: Sequence[LinearModel],
    term_columns: Mapping[str, str],
    keep: Sequence[str],
) -> DataFrame:
    """One row per input row and model: ``keep`` columns, model_id, score, prediction.

    The models are rows of literals that ``inline`` attaches to every input row,
    inside the same stage; their weights are columns then, so one margin
    expression serves any number of models.
    """
    if not models:
        raise ValueError("no models to score")
    terms = list(dict.fromkeys(term for m in models for term, _ in m.coefficients))
    names = ["_model_id", "_kind", "_threshold", "_intercept", *(f"_w{k}" for k in range(len(terms)))]
    rows = []
    for m in models:
        weights = dict(m.coefficients)
        values = [m.model_id, m.kind, float(m.threshold), float(m.intercept), *(float(weights.get(t, 0.0)) for t in terms)]
        rows.append(F.struct(*(F.lit(value).alias(name) for value, name in zip(values, names))))
    margin = F.col("_intercept")
    for k, term in enumerate(terms):
        margin = margin + F.col(term_columns.get(term, term)).cast("double") * F.col(f"_w{k}")
    score = F.when(F.col("_kind") == "logistic", sigmoid(margin)).otherwise(margin)
    scored = df.select("*", F.inline(F.array(*rows))).select(*keep, F.col("_model_id").alias("model_id"), score.alias("score"), "_threshold")
    prediction = F.when(F.col("score") > F.col("_threshold"), F.lit(1.0)).otherwise(F.lit(0.0))
    return scored.select(*keep, "model_id", "score", prediction.alias("prediction"))
