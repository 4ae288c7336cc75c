"""Reports over the scoring log of deployed models.

The scoring log (table ``model_outputs``) holds one row per scoring event:
output_id, model_id, PassengerId, the true ``label``, the ``prediction``, the
continuous ``raw_score`` and two timestamps. Every report takes the folder of
tables and returns a lazy DataFrame. Repeated rows each count.

Each ``*_SQL`` constant states the same result in plain SQL over a view named
``model_outputs``; the tests run it in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.operators.auc import binned_roc_auc, exact_roc_auc
from keelson.functions.metrics import safe_ratio
from keelson.operators.broadcast import bounded_broadcast
from keelson.operators.metrics import (
    accuracy_ratios,
    evaluate,
    confusion_counts,
    evaluation_by_group,
    evaluation_summary,
    filter_agreement,
    filter_confusion_cell,
    hard_roc_auc,
    prediction_counts,
)
from keelson.operators.quality import column_profile, duplicate_keys
from keelson.plans.tables import read_table

LOG_TABLE = "model_outputs"
LOG_COLUMNS = (
    "output_id",
    "model_id",
    "PassengerId",
    "label",
    "prediction",
    "raw_score",
    "scored_at",
    "received_at",
)


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LOG_TABLE)


def correct_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored rows whose prediction equals the label (both non-null)."""
    return filter_agreement(_log(spark, tables_dir), agree=True)


def misclassified_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored rows whose prediction differs from the label (both non-null)."""
    return filter_agreement(_log(spark, tables_dir), agree=False)


def false_negative_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of one confusion cell: predicted 0.0 and wrong."""
    return filter_confusion_cell(_log(spark, tables_dir), predicted=0.0, agree=False)


def log_prediction_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """totalResults, correct and wrong over the whole log."""
    return prediction_counts(_log(spark, tables_dir))


def log_confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """tp, tn, fp, fn over the whole log, class 1.0 positive."""
    return confusion_counts(_log(spark, tables_dir))


def log_accuracy_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error rate and accuracy over the whole log."""
    return accuracy_ratios(_log(spark, tables_dir))


def log_evaluation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight-field evaluation record over the whole log, in one pass."""
    return evaluation_summary(_log(spark, tables_dir))


def log_hard_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC of the hard 0/1 predictions over the whole log."""
    return hard_roc_auc(_log(spark, tables_dir))


def score_auc_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC AUC of raw_score per model (all pairs, ties one half)."""
    return exact_roc_auc(_log(spark, tables_dir), ["model_id"], "raw_score", "label")


def binned_score_auc_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate ROC AUC of raw_score per model from at most 1,000 bins."""
    return binned_roc_auc(_log(spark, tables_dir), ["model_id"], "raw_score", "label", bins=1000)


def evaluation_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, confusion cells, accuracy and hard AUC per model, in one pass."""
    return evaluation_by_group(_log(spark, tables_dir), ["model_id"])


def scoring_log_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, nulls and distinct values of each scoring-log column, to validate a delivery."""
    return column_profile(_log(spark, tables_dir), LOG_COLUMNS)


def duplicate_output_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring events held by several rows: copies and re-sent versions per output_id."""
    return duplicate_keys(_log(spark, tables_dir), "output_id")


CALIBRATION_BINS = 10


def logistic_calibration(spark: SparkSession, tables_dir: str, bins: int = CALIBRATION_BINS) -> DataFrame:
    """Reliability table of the logistic models: per model and probability bin,
    the rows, the mean predicted probability and the observed share of label 1.0.

    Only models whose kind is ``logistic`` in the weights table are included
    (their raw_score is a probability); rows with a null label or score are
    left out. Bins have equal width over [0, 1]; a score of 1.0 falls in the
    last bin. The model list is small and broadcast after a size check.
    """
    kinds = read_table(spark, tables_dir, "model_weights").select("model_id", "model_kind").distinct()
    logistic = bounded_broadcast(kinds.where(F.col("model_kind") == "logistic").select("model_id"))
    scored = _log(spark, tables_dir).join(logistic, "model_id", "left_semi").where(
        F.col("label").isNotNull() & F.col("raw_score").isNotNull()
    )
    bin_index = F.least(F.floor(F.col("raw_score") * F.lit(bins)), F.lit(bins - 1)).cast("int")
    return scored.groupBy("model_id", bin_index.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("raw_score").alias("mean_score"),
        F.avg(F.when(F.col("label") == 1.0, 1.0).otherwise(0.0)).alias("observed_rate"),
    )


# Probability thresholds of the sweep: 0.1, 0.2, ..., 0.9.
SWEEP_THRESHOLDS = tuple(round(i / 10, 1) for i in range(1, 10))


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per logistic model and probability threshold t: the confusion cells of
    predicting 1.0 when raw_score > t, with precision, recall and accuracy.

    One aggregate counts every cell at every threshold (no row is
    duplicated); the thresholds are then unfolded into rows.
    """
    kinds = read_table(spark, tables_dir, "model_weights").select("model_id", "model_kind").distinct()
    logistic = bounded_broadcast(kinds.where(F.col("model_kind") == "logistic").select("model_id"))
    scored = _log(spark, tables_dir).join(logistic, "model_id", "left_semi").where(
        F.col("label").isNotNull() & F.col("raw_score").isNotNull()
    )
    y, score = F.col("label"), F.col("raw_score")
    aggs = []
    for i, t in enumerate(SWEEP_THRESHOLDS):
        above = score > F.lit(t)
        aggs += [
            F.count_if(above & (y == 1.0)).alias(f"tp{i}"),
            F.count_if(above & (y == 0.0)).alias(f"fp{i}"),
            F.count_if(~above & (y == 0.0)).alias(f"tn{i}"),
            F.count_if(~above & (y == 1.0)).alias(f"fn{i}"),
        ]
    wide = scored.groupBy("model_id").agg(*aggs)
    per_threshold = F.array(
        *[
            F.struct(
                F.lit(t).alias("threshold"),
                *[F.col(f"{cell}{i}").alias(cell) for cell in ("tp", "fp", "tn", "fn")],
            )
            for i, t in enumerate(SWEEP_THRESHOLDS)
        ]
    )
    cells = wide.select("model_id", F.inline(per_threshold))
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    return cells.select(
        "model_id",
        "threshold",
        "tp",
        "fp",
        "tn",
        "fn",
        safe_ratio(tp, tp + fp).alias("precision"),
        safe_ratio(tp, tp + fn).alias("recall"),
        safe_ratio(tp + tn, tp + fp + tn + fn).alias("accuracy"),
    )


def daily_model_quality(spark: SparkSession, tables_dir: str, baseline_days: int = 7) -> DataFrame:
    """Per model and UTC day: rows, accuracy and hard AUC, against the model's first week.

    Only rows with both a label and a prediction count, since the others can't be right or wrong.
    ``baseline_accuracy`` is the model's accuracy over its first
    ``baseline_days`` days in the log; ``below_baseline`` flags days whose
    accuracy is lower. The day table is small (models x days), so the
    baseline window over it is cheap; the log itself is read by one aggregate.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("scored_at") / F.lit(86400)).cast("int"))
    daily = evaluate(
        _log(spark, tables_dir).where("label IS NOT NULL AND prediction IS NOT NULL").withColumn("day", day),
        ("totalResults", "correct", "ratioCorrect", "roc_auc"),
        group_by=["model_id", "day"],
    )
    first_day = F.min("day").over(Window.partitionBy("model_id"))
    in_baseline = F.col("day") < F.date_add(first_day, baseline_days)
    per_model = Window.partitionBy("model_id")
    baseline = F.try_divide(
        F.sum(F.when(in_baseline, F.col("correct"))).over(per_model).cast("double"),
        F.sum(F.when(in_baseline, F.col("totalResults"))).over(per_model).cast("double"),
    )
    return daily.withColumn("baseline_accuracy", baseline).select(
        "model_id",
        "day",
        F.col("totalResults").alias("n"),
        F.col("ratioCorrect").alias("accuracy"),
        "roc_auc",
        "baseline_accuracy",
        (F.col("ratioCorrect") < F.col("baseline_accuracy")).alias("below_baseline"),
    )


def daily_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model and UTC day of scored_at: rows, and the shares of label 1.0 and
    prediction 1.0 among rows where each is known, to spot drift."""
    log = _log(spark, tables_dir)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("scored_at") / F.lit(86400)).cast("int"))
    y, p = F.col("label"), F.col("prediction")
    return log.groupBy("model_id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.when(y.isNotNull(), (y == 1.0).cast("double"))).alias("label_rate"),
        F.avg(F.when(p.isNotNull(), (p == 1.0).cast("double"))).alias("prediction_rate"),
    )


CORRECT_PREDICTIONS_SQL = """
SELECT * FROM model_outputs WHERE prediction = label
"""

MISCLASSIFIED_PREDICTIONS_SQL = """
SELECT * FROM model_outputs WHERE prediction <> label
"""

FALSE_NEGATIVE_PREDICTIONS_SQL = """
SELECT * FROM model_outputs
WHERE prediction = 0.0 AND label IS NOT NULL AND label <> prediction
"""

LOG_PREDICTION_COUNTS_SQL = """
SELECT count(*) AS totalResults,
       count(*) FILTER (WHERE prediction = label) AS correct,
       count(*) FILTER (WHERE prediction <> label) AS wrong
FROM model_outputs
"""

LOG_CONFUSION_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE label = 1.0 AND prediction = 1.0) AS tp,
       count(*) FILTER (WHERE label = 0.0 AND prediction = 0.0) AS tn,
       count(*) FILTER (WHERE label = 0.0 AND prediction = 1.0) AS fp,
       count(*) FILTER (WHERE label = 1.0 AND prediction = 0.0) AS fn
FROM model_outputs
"""

LOG_ACCURACY_RATIOS_SQL = """
SELECT CAST(count(*) FILTER (WHERE prediction <> label) AS DOUBLE) / NULLIF(count(*), 0) AS ratioWrong,
       CAST(count(*) FILTER (WHERE prediction = label) AS DOUBLE) / NULLIF(count(*), 0) AS ratioCorrect
FROM model_outputs
"""

LOG_EVALUATION_SUMMARY_SQL = """
SELECT count(*) AS totalResults,
       count(*) FILTER (WHERE prediction = label) AS correct,
       count(*) FILTER (WHERE prediction <> label) AS wrong,
       count(*) FILTER (WHERE prediction = 0.0 AND prediction = label) AS truePositive,
       count(*) FILTER (WHERE prediction = 0.0 AND prediction <> label) AS falseNegative,
       count(*) FILTER (WHERE prediction = 1.0 AND prediction <> label) AS falsePositive,
       CAST(count(*) FILTER (WHERE prediction <> label) AS DOUBLE) / NULLIF(count(*), 0) AS ratioWrong,
       CAST(count(*) FILTER (WHERE prediction = label) AS DOUBLE) / NULLIF(count(*), 0) AS ratioCorrect
FROM model_outputs
"""

_HARD_AUC_FROM_CELLS = """
(CAST(tp AS DOUBLE) / NULLIF(tp + fn, 0) + CAST(tn AS DOUBLE) / NULLIF(tn + fp, 0)) / 2.0
"""

LOG_HARD_ROC_AUC_SQL = f"""
WITH cells AS (
  SELECT count(*) FILTER (WHERE label = 1.0 AND prediction = 1.0) AS tp,
         count(*) FILTER (WHERE label = 0.0 AND prediction = 0.0) AS tn,
         count(*) FILTER (WHERE label = 0.0 AND prediction = 1.0) AS fp,
         count(*) FILTER (WHERE label = 1.0 AND prediction = 0.0) AS fn
  FROM model_outputs
)
SELECT {_HARD_AUC_FROM_CELLS} AS roc_auc FROM cells
"""

SCORE_AUC_BY_MODEL_SQL = """
WITH per_score AS (
  SELECT model_id, raw_score,
         CAST(count(*) FILTER (WHERE label = 1.0) AS DOUBLE) AS pos,
         CAST(count(*) FILTER (WHERE label = 0.0) AS DOUBLE) AS neg
  FROM model_outputs
  WHERE label IS NOT NULL AND raw_score IS NOT NULL
  GROUP BY model_id, raw_score
), running AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_id ORDER BY raw_score
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS below
  FROM per_score
)
SELECT model_id,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS roc_auc
FROM running
GROUP BY model_id
"""

EVALUATION_BY_MODEL_SQL = f"""
WITH counts AS (
  SELECT model_id,
         count(*) AS totalResults,
         count(*) FILTER (WHERE prediction = label) AS correct,
         count(*) FILTER (WHERE prediction <> label) AS wrong,
         count(*) FILTER (WHERE label = 1.0 AND prediction = 1.0) AS tp,
         count(*) FILTER (WHERE label = 0.0 AND prediction = 0.0) AS tn,
         count(*) FILTER (WHERE label = 0.0 AND prediction = 1.0) AS fp,
         count(*) FILTER (WHERE label = 1.0 AND prediction = 0.0) AS fn
  FROM model_outputs
  GROUP BY model_id
)
SELECT model_id, totalResults, correct, wrong, tp, tn, fp, fn,
       CAST(correct AS DOUBLE) / NULLIF(totalResults, 0) AS ratioCorrect,
       {_HARD_AUC_FROM_CELLS} AS roc_auc
FROM counts
"""

SCORING_LOG_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, count(*) AS n_rows, "
    f"count(*) FILTER (WHERE \"{name}\" IS NULL) AS n_null, "
    f"count(DISTINCT \"{name}\") AS n_distinct FROM model_outputs"
    for name in LOG_COLUMNS
)

DUPLICATE_OUTPUT_IDS_SQL = f"""
WITH versions AS (
  SELECT {", ".join(LOG_COLUMNS)}, count(*) AS copies
  FROM model_outputs
  WHERE output_id IS NOT NULL
  GROUP BY {", ".join(LOG_COLUMNS)}
)
SELECT output_id, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_variants
FROM versions
GROUP BY output_id
HAVING sum(copies) >= 2
"""

LOGISTIC_CALIBRATION_SQL = f"""
SELECT model_id,
       CAST(least(floor(raw_score * {CALIBRATION_BINS}), {CALIBRATION_BINS - 1}) AS INTEGER) AS bin,
       count(*) AS n,
       avg(raw_score) AS mean_score,
       avg(CASE WHEN label = 1.0 THEN 1.0 ELSE 0.0 END) AS observed_rate
FROM model_outputs
WHERE label IS NOT NULL AND raw_score IS NOT NULL
  AND model_id IN (SELECT model_id FROM model_weights WHERE model_kind = 'logistic')
GROUP BY 1, 2
"""

DAILY_RATES_SQL = """
SELECT model_id, CAST(timezone('UTC', scored_at) AS DATE) AS day,
       count(*) AS n,
       avg(CASE WHEN label IS NOT NULL THEN CAST(label = 1.0 AS DOUBLE) END) AS label_rate,
       avg(CASE WHEN prediction IS NOT NULL THEN CAST(prediction = 1.0 AS DOUBLE) END) AS prediction_rate
FROM model_outputs
GROUP BY 1, 2
"""

THRESHOLD_SWEEP_SQL = """
WITH scored AS (
  SELECT model_id, label, raw_score FROM model_outputs
  WHERE label IS NOT NULL AND raw_score IS NOT NULL
    AND model_id IN (SELECT model_id FROM model_weights WHERE model_kind = 'logistic')
), cells AS (
  SELECT model_id, t.threshold,
         count(*) FILTER (WHERE raw_score > t.threshold AND label = 1.0) AS tp,
         count(*) FILTER (WHERE raw_score > t.threshold AND label = 0.0) AS fp,
         count(*) FILTER (WHERE raw_score <= t.threshold AND label = 0.0) AS tn,
         count(*) FILTER (WHERE raw_score <= t.threshold AND label = 1.0) AS fn
  FROM scored, (SELECT CAST(i AS DOUBLE) / 10 AS threshold FROM range(1, 10) r(i)) t
  GROUP BY model_id, t.threshold
)
SELECT model_id, threshold, tp, fp, tn, fn,
       CAST(tp AS DOUBLE) / NULLIF(tp + fp, 0) AS precision,
       CAST(tp AS DOUBLE) / NULLIF(tp + fn, 0) AS recall,
       CAST(tp + tn AS DOUBLE) / NULLIF(tp + fp + tn + fn, 0) AS accuracy
FROM cells
"""

DAILY_MODEL_QUALITY_SQL = """
WITH daily AS (
  SELECT model_id, CAST(timezone('UTC', scored_at) AS DATE) AS day,
         count(*) AS n,
         count(*) FILTER (WHERE prediction = label) AS correct,
         count(*) FILTER (WHERE label = 1.0 AND prediction = 1.0) AS tp,
         count(*) FILTER (WHERE label = 0.0 AND prediction = 0.0) AS tn,
         count(*) FILTER (WHERE label = 0.0 AND prediction = 1.0) AS fp,
         count(*) FILTER (WHERE label = 1.0 AND prediction = 0.0) AS fn
  FROM model_outputs
  WHERE label IS NOT NULL AND prediction IS NOT NULL
  GROUP BY 1, 2
), marked AS (
  SELECT *, day < min(day) OVER (PARTITION BY model_id) + INTERVAL 7 DAY AS in_baseline FROM daily
), with_baseline AS (
  SELECT *,
         CAST(sum(CASE WHEN in_baseline THEN correct END) OVER (PARTITION BY model_id) AS DOUBLE)
           / NULLIF(sum(CASE WHEN in_baseline THEN n END) OVER (PARTITION BY model_id), 0) AS baseline_accuracy
  FROM marked
)
SELECT model_id, day, n,
       CAST(correct AS DOUBLE) / NULLIF(n, 0) AS accuracy,
       (CAST(tp AS DOUBLE) / NULLIF(tp + fn, 0) + CAST(tn AS DOUBLE) / NULLIF(tn + fp, 0)) / 2.0 AS roc_auc,
       baseline_accuracy,
       CAST(correct AS DOUBLE) / NULLIF(n, 0) < baseline_accuracy AS below_baseline
FROM with_baseline
"""
