"""Training linear classifiers with MLlib and reporting their coefficients.

MLlib runs the optimisation distributed: each iteration is one pass over the
training rows with a tree aggregation of gradients, and only coefficients
travel to the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.classification import (
    LinearSVC,
    LinearSVCModel,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from keelson.operators.scoring import LinearModel

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SvmParams:
    """Linear SVM: hinge loss with an L2 penalty ``reg_param``."""

    max_iter: int = 100
    reg_param: float = 0.0
    tol: float = 1e-6
    standardization: bool = True
    fit_intercept: bool = True
    threshold: float = 0.0
    aggregation_depth: int = 2

    kind = "svm"

    def estimator(self, features: str, label: str) -> LinearSVC:
        return LinearSVC(
            featuresCol=features,
            labelCol=label,
            maxIter=self.max_iter,
            regParam=self.reg_param,
            tol=self.tol,
            standardization=self.standardization,
            fitIntercept=self.fit_intercept,
            threshold=self.threshold,
            aggregationDepth=self.aggregation_depth,
        )


@dataclass(frozen=True)
class LogisticParams:
    """Binary logistic regression with an elastic-net penalty.

    The penalty is ``reg_param * (elastic_net * L1 + (1 - elastic_net) / 2 * L2)``.
    """

    max_iter: int = 100
    reg_param: float = 0.0
    elastic_net: float = 0.0
    threshold: float = 0.5
    tol: float = 1e-6
    standardization: bool = True
    fit_intercept: bool = True
    aggregation_depth: int = 2

    kind = "logistic"

    def estimator(self, features: str, label: str) -> LogisticRegression:
        return LogisticRegression(
            featuresCol=features,
            labelCol=label,
            maxIter=self.max_iter,
            regParam=self.reg_param,
            elasticNetParam=self.elastic_net,
            threshold=self.threshold,
            tol=self.tol,
            standardization=self.standardization,
            fitIntercept=self.fit_intercept,
            aggregationDepth=self.aggregation_depth,
            family="binomial",
        )


def fit_linear_classifier(
    train: DataFrame,
    params: SvmParams | LogisticParams,
    features: str = "features",
    label: str = "label",
    partitions: int | None = None,
) -> LinearSVCModel | LogisticRegressionModel:
    """Fit the estimator on the assembled training rows.

    Unless the caller has persisted ``train``, only the feature vector and
    label are persisted for the iterations (memory, spilling to disk); lost
    blocks are recomputed from the lineage. That cache is released when the
    fit returns. ``partitions`` spreads those rows over that many tasks first;
    without it they stay as the input is partitioned.
    """
    if train.storageLevel != StorageLevel.NONE:
        return params.estimator(features, label).fit(train)
    narrow = train.select(features, label)
    narrow = (narrow.repartition(partitions) if partitions else narrow).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return params.estimator(features, label).fit(narrow)
    finally:
        narrow.unpersist()


def as_linear_model(
    model: LinearSVCModel | LogisticRegressionModel,
    terms: Sequence[str],
    model_id: str,
    params: SvmParams | LogisticParams,
) -> LinearModel:
    """The fitted coefficients as a :class:`LinearModel` for expression scoring."""
    weights = [float(w) for w in model.coefficients.toArray()]
    if len(weights) != len(terms):
        raise ValueError("coefficient count does not match the term list")
    return LinearModel(
        model_id=model_id,
        kind=params.kind,
        coefficients=tuple(zip(terms, weights)),
        intercept=float(model.intercept),
        threshold=params.threshold,
    )


def log_coefficients(model: LinearModel) -> None:
    """Write the fitted coefficients and intercept to the log."""
    log.info(
        "Model %s coefficients: %s intercept: %s",
        model.model_id,
        [w for _, w in model.coefficients],
        model.intercept,
    )


def coefficient_report(spark: SparkSession, model: LinearModel) -> DataFrame:
    """(term, coefficient) rows: every feature term, then ``intercept``."""
    schema = T.StructType(
        [T.StructField("term", T.StringType(), False), T.StructField("coefficient", T.DoubleType(), False)]
    )
    rows = [*model.coefficients, ("intercept", model.intercept)]
    return spark.createDataFrame(rows, schema)
