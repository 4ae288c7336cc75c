"""Jobs over the passengers sent in for scoring (table ``scoring_requests``).

The ``*_SQL`` constants state the same results over views named ``scoring_requests`` and
``model_weights``; the tests run them in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.features import indicator, rounded_sqrt
from keelson.functions.metrics import safe_ratio
from keelson.operators.features import FeatureSpec, feature_table
from keelson.operators.scoring import LinearModel
from keelson.plans.curation import standardized
from keelson.plans.model_reports import supplied_model
from keelson.plans.presets import PASSENGER_FEATURES, SCORING_REQUIRED
from keelson.plans.tables import read_table
from keelson.sources.storage import fresh_work_dir, stored

REQUEST_COLUMNS = ("PassengerId", "Pclass", "Sex", "Age", "SibSp", "Parch", "Embarked")


def feature_drift(requests: DataFrame, sent_at: str = "sent_at", spec: FeatureSpec = PASSENGER_FEATURES) -> DataFrame:
    """Mean and share of missing values of every model feature, per UTC day of ``sent_at``.

    Nothing is imputed: a feature is missing where its source is, and the square root also where its source is
    negative. All features of a day come from one aggregate over one scan.
    """
    features = {name: F.col(name) for name in spec.numeric}
    features[spec.sqrt_name] = rounded_sqrt(F.when(F.col(spec.sqrt_source) >= 0, F.col(spec.sqrt_source)))
    for kind in spec.indicators:
        for term, level in zip(kind.terms(), kind.levels, strict=True):
            features[term] = F.when(F.col(kind.source).isNotNull(), indicator(F.col(kind.source), level))
    figures = [F.struct(F.lit(name).alias("feature"), F.avg(value.cast("double")).alias("mean"), F.count(value).alias("known")) for name, value in features.items()]
    day = F.to_date(F.to_utc_timestamp(sent_at, F.current_timezone())).alias("day")
    days = requests.groupBy(day).agg(F.count("*").alias("n_rows"), F.array(*figures).alias("figures"))
    missing = safe_ratio(F.col("n_rows") - F.col("known"), F.col("n_rows"))
    return days.select("day", "n_rows", F.inline("figures")).select("day", "feature", "n_rows", "mean", missing.alias("null_share"))


def feature_drift_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per daily scoring batch, ten rows: the mean and null share of each feature."""
    return feature_drift(read_table(spark, tables_dir, "scoring_requests"))


def settled_requests(requests: DataFrame) -> DataFrame:
    """One row per request: its latest ``sent_at``, its standardized columns and why it can't be scored (``reason``).

    Of the rows with the latest ``sent_at`` all must agree, two nulls being equal; earlier rows are superseded.
    Each task reduces a request to a few rows before the shuffle.
    """
    row = F.struct(*REQUEST_COLUMNS)
    sent = standardized(requests).groupBy("request_id", "sent_at").agg(F.min(row).alias("least"), F.max(row).alias("most"))
    last = sent.groupBy("request_id").agg(F.max(F.struct("sent_at", "least", "most")).alias("last")).select("request_id", "last.*")
    required = F.greatest(*(F.col(f"least.{name}").isNull() for name in SCORING_REQUIRED))
    reason = F.when(~F.col("least").eqNullSafe(F.col("most")), "contradictory versions").when(required, "missing value")
    return last.select("request_id", "sent_at", "least.*", reason.alias("reason"))


def answer_requests(requests: DataFrame, model: LinearModel, answers_path: str, quarantine_path: str, mode: str = "errorifexists") -> None:
    """Write one answer per request that can be scored, and all rows of the others as sent, with the reason.

    With ``mode="overwrite"`` a repeated run replaces the answers of the earlier one.
    """
    settled = stored(settled_requests(requests), "requests")
    terms = PASSENGER_FEATURES.term_columns()
    day = F.to_date(F.to_utc_timestamp("sent_at", F.current_timezone())).alias("day")
    features = feature_table(settled.where("reason IS NULL"), PASSENGER_FEATURES, extra=["request_id", "sent_at"])
    answers = features.select("request_id", day, "PassengerId", model.score(terms).alias("probability"), model.prediction(terms).alias("prediction"))
    answers.write.mode(mode).parquet(answers_path)
    refused = settled.where("reason IS NOT NULL").select("request_id", "reason")
    requests.join(refused, "request_id").write.mode(mode).parquet(quarantine_path)


def answer_scoring_requests(spark: SparkSession, tables_dir: str, model_id: str = "logit_v1") -> DataFrame:
    """The answers of the deployed logistic model to all requests, written to the shared folder and read back."""
    out = fresh_work_dir(spark, "answers")
    answer_requests(read_table(spark, tables_dir, "scoring_requests"), supplied_model(spark, tables_dir, model_id), f"{out}/answers", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/answers")


_FEATURE_SOURCES = (
    ("Pclass", "Pclass"), ("Age", "Age"), ("SibSp", "SibSp"), ("Parch", "Parch"),
    ("sqr_fare", "CASE WHEN Age >= 0 THEN round(sqrt(CAST(Age AS DOUBLE)), 6) END"),
    *((f"{prefix}={level}", f"CASE WHEN {source} IS NOT NULL THEN CAST({source} = '{level}' AS INTEGER) END")
      for prefix, source, levels in (("Gender", "Sex", ("male", "female")), ("Embarked", "Embarked", "CSQ")) for level in levels),
)

FEATURE_DRIFT_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST(timezone('UTC', sent_at) AS DATE) AS day, '{name}' AS feature, count(*) AS n_rows, "
    f"avg(CAST({value} AS DOUBLE)) AS mean, 1.0 - CAST(count({value}) AS DOUBLE) / count(*) AS null_share "
    "FROM scoring_requests GROUP BY 1"
    for name, value in _FEATURE_SOURCES
)
