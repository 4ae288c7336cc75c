"""Calibration: which probability each model's raw scores stand for, learned from the scoring log."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.plans.tables import read_table
from keelson.sources.storage import stored


def calibrated(log: DataFrame) -> DataFrame:
    """``model_id``, ``raw_score``, ``n_rows`` and ``probability`` for every score that a model has given.

    Per model, ``probability`` is the function of the score that never falls and has the smallest squared
    distance from the labels. Rows without a label or score, and NaN scores, are left out. The log is first
    reduced to its distinct scores, so the fits (one per model, by MLlib) don't grow with repeated scores.
    """
    rows = log.where("label IS NOT NULL AND raw_score IS NOT NULL AND NOT isnan(raw_score)")
    scores = rows.groupBy("model_id", "raw_score").agg(F.count("*").alias("n_rows"), F.avg("label").alias("share"), F.count("*").cast("double").alias("weight"))
    scores = stored(scores, "scores")
    isotonic = IsotonicRegression(featuresCol="raw_score", labelCol="share", weightCol="weight", predictionCol="probability")
    parts = []
    for (model_id,) in scores.select("model_id").distinct().orderBy("model_id").collect():
        own = scores.where(F.col("model_id").eqNullSafe(F.lit(model_id)))
        parts.append(isotonic.fit(own).transform(own))
    found = reduce(DataFrame.union, parts) if parts else scores.withColumn("probability", F.col("share"))
    return found.select("model_id", "raw_score", "n_rows", "probability")


def calibrate_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability behind every raw score of every deployed model."""
    return calibrated(read_table(spark, tables_dir, "model_outputs"))
