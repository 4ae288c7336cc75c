"""Scoring, training and evaluation reports over the passenger table and the
table of supplied model coefficients (``model_weights``).

Supplied models are turned into column expressions (see
:mod:`keelson.operators.scoring`), so scoring is a projection. Training uses
the MLlib presets of :mod:`keelson.plans.presets` on the hash split.

The ``*_SQL`` constants state results in plain SQL over views named
``manifest`` and ``model_weights``; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.operators.features import feature_table
from keelson.operators.labels import LabelDictionary
from keelson.operators.metrics import evaluate, summary_with_auc
from keelson.operators.scoring import LinearModel, load_linear_models, score_all_models
from keelson.operators.training import coefficient_report
from keelson.plans import pipeline
from keelson.plans.presets import (
    LABEL_COLUMN,
    LOGISTIC_PRESET,
    LOGISTIC_THRESHOLD,
    PASSENGER_FEATURES,
    SCORING_REQUIRED,
    SVM_PRESET,
    Preset,
)
from keelson.plans.tables import read_table

SPEC = PASSENGER_FEATURES
TERMS = SPEC.feature_terms()
TERM_COLUMNS = SPEC.term_columns()


def _manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "manifest")


def supplied_model(spark: SparkSession, tables_dir: str, model_id: str) -> LinearModel:
    """One model of the weights table (logistic threshold 0.4)."""
    weights = read_table(spark, tables_dir, "model_weights")
    (model,) = load_linear_models(
        weights, TERMS, model_ids=[model_id], logistic_threshold=LOGISTIC_THRESHOLD
    )
    return model


def _scorable(spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    rows = pipeline.eligible_rows(_manifest(spark, tables_dir), SCORING_REQUIRED)
    return feature_table(rows, SPEC, extra=list(extra))


def svm_scores(spark: SparkSession, tables_dir: str, model_id: str = "svm_v2") -> DataFrame:
    """Margin, raw prediction pair [-m, m] and class of a supplied SVM."""
    model = supplied_model(spark, tables_dir, model_id)
    margin = model.margin(TERM_COLUMNS)
    return _scorable(spark, tables_dir).select(
        "PassengerId",
        margin.alias("margin"),
        F.array(-margin, margin).alias("rawPrediction"),
        model.prediction(TERM_COLUMNS).alias("prediction"),
    )


def logistic_scoring(model: LinearModel):
    """A function from passenger rows to (PassengerId, margin, probability pair, prediction).

    Rows without Pclass, SibSp or Parch are not scored; other missing inputs
    are imputed by the feature rules. Works on batch and streaming frames.
    """

    def score(passengers: DataFrame) -> DataFrame:
        rows = pipeline.eligible_rows(passengers, SCORING_REQUIRED)
        probability = model.score(TERM_COLUMNS)
        return feature_table(rows, SPEC).select(
            "PassengerId",
            model.margin(TERM_COLUMNS).alias("margin"),
            F.array(F.lit(1.0) - probability, probability).alias("probability"),
            model.prediction(TERM_COLUMNS).alias("prediction"),
        )

    return score


def logistic_scores(spark: SparkSession, tables_dir: str, model_id: str = "logit_v1") -> DataFrame:
    """Margin, probability pair [1-p, p] and class (p > 0.4) of a supplied logistic model."""
    model = supplied_model(spark, tables_dir, model_id)
    return logistic_scoring(model)(_manifest(spark, tables_dir))


def model_coefficient_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per supplied model with its ten weights and intercept as columns."""
    weights = read_table(spark, tables_dir, "model_weights")
    terms = [*TERMS, "intercept"]
    wide = weights.groupBy("model_id", "model_kind").pivot("term", terms).agg(F.first("weight"))
    return wide.select(
        "model_id",
        "model_kind",
        *[F.col(f"`{term}`").alias(term.replace("=", "_")) for term in terms],
    )


def decoded_svm_predictions(spark: SparkSession, tables_dir: str, model_id: str = "svm_v2") -> DataFrame:
    """Supplied-SVM predictions translated back to Survived values."""
    dictionary = LabelDictionary.fit(_manifest(spark, tables_dir), LABEL_COLUMN)
    model = supplied_model(spark, tables_dir, model_id)
    prediction = model.prediction(TERM_COLUMNS)
    return _scorable(spark, tables_dir).select(
        "PassengerId",
        prediction.alias("prediction"),
        dictionary.decode_column(prediction).alias("predicted_survived"),
    )


def unlabelled_predictions(spark: SparkSession, tables_dir: str, model_id: str = "logit_v1") -> DataFrame:
    """Survival predictions for unlabelled passengers with a supplied logistic model."""
    manifest = _manifest(spark, tables_dir)
    dictionary = LabelDictionary.fit(manifest, LABEL_COLUMN)
    model = supplied_model(spark, tables_dir, model_id)
    rows = pipeline.eligible_rows(manifest, ("PassengerId", *SCORING_REQUIRED)).where(
        F.col(LABEL_COLUMN).isNull()
    )
    prediction = model.prediction(TERM_COLUMNS)
    return feature_table(rows, SPEC).select(
        "PassengerId",
        model.score(TERM_COLUMNS).alias("probability"),
        prediction.alias("prediction"),
        dictionary.decode_column(prediction).alias("predicted_survived"),
    )


def all_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scorable passenger row scored by every supplied model."""
    weights = read_table(spark, tables_dir, "model_weights")
    models = load_linear_models(weights, TERMS, logistic_threshold=LOGISTIC_THRESHOLD)
    return score_all_models(_scorable(spark, tables_dir), models, TERM_COLUMNS, keep=["PassengerId"])


EVALUATION_COLUMNS = (
    "totalResults",
    "correct",
    "wrong",
    "truePositive",
    "falseNegative",
    "falsePositive",
    "ratioWrong",
    "ratioCorrect",
    "roc_auc",
)


def _fixed_model_evaluation(spark: SparkSession, tables_dir: str, model_id: str, score_on: str) -> DataFrame:
    """One scan: label dictionary and metrics both come from a small table of counts."""
    model = supplied_model(spark, tables_dir, model_id)
    evaluated = pipeline.evaluate_from_counts(
        _manifest(spark, tables_dir), pipeline.fixed_prediction(model, SPEC), score_on
    )
    return evaluated.select(*EVALUATION_COLUMNS)


def svm_fixed_model_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The supplied SVM svm_v2 evaluated on training-split rows, as the SVM preset is."""
    return _fixed_model_evaluation(spark, tables_dir, "svm_v2", SVM_PRESET.score_on)


def logistic_fixed_model_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The supplied logistic model logit_v1 evaluated on test-split rows at threshold 0.4."""
    return _fixed_model_evaluation(spark, tables_dir, "logit_v1", LOGISTIC_PRESET.score_on)


def women_survive_rule(dictionary: LabelDictionary) -> F.Column:
    """Predict the label of Survived=1 for women and of Survived=0 otherwise."""
    survived, died = dictionary.index_of(1), dictionary.index_of(0)
    return F.when(F.col("Sex") == F.lit("female"), F.lit(survived)).otherwise(F.lit(died)).cast("double")


def rule_model_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics of a pluggable rule model (women survive) over all labelled rows."""
    classifier = pipeline.rule_classifier(women_survive_rule)
    return summary_with_auc(classifier(_manifest(spark, tables_dir))).select(*EVALUATION_COLUMNS)


def _trained(spark: SparkSession, tables_dir: str, preset: Preset) -> tuple[pipeline.Prepared, LinearModel]:
    prepared = pipeline.prepare(_manifest(spark, tables_dir))
    return prepared, pipeline.train(prepared, preset)


def svm_training_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients and intercept of the SVM preset fitted on the training split."""
    _, model = _trained(spark, tables_dir, SVM_PRESET)
    return coefficient_report(spark, model)


def logistic_training_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients and intercept of the logistic preset fitted on the training split."""
    _, model = _trained(spark, tables_dir, LOGISTIC_PRESET)
    return coefficient_report(spark, model)


def svm_training_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Margin and class of the SVM preset for each of its training rows."""
    prepared, model = _trained(spark, tables_dir, SVM_PRESET)
    scored = pipeline.predictions(prepared, pipeline.linear_model_scorer(model, SPEC), SVM_PRESET.score_on)
    return scored.select("PassengerId", "label", "margin", "prediction")


def logistic_test_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability and class (p > 0.4) of the logistic preset for each test row."""
    prepared, model = _trained(spark, tables_dir, LOGISTIC_PRESET)
    scored = pipeline.predictions(
        prepared, pipeline.linear_model_scorer(model, SPEC), LOGISTIC_PRESET.score_on
    )
    return scored.select("PassengerId", "label", F.col("score").alias("probability"), "prediction")


def compare_presets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both presets fitted on one training split and scored on the same test rows.

    The two models are scored in one projection and evaluated in one
    aggregate over the test rows.
    """
    prepared = pipeline.prepare(_manifest(spark, tables_dir))
    presets = (SVM_PRESET, LOGISTIC_PRESET)
    models = list(zip([p.name for p in presets], pipeline.train_presets(prepared, presets)))
    test = prepared.side("test")
    scored = test.withColumns(
        {f"_pred_{name}": model.prediction(TERM_COLUMNS) for name, model in models}
    )
    per_model = F.array(
        *[
            F.struct(
                F.lit(name).alias("model"),
                F.col(f"_pred_{name}").alias("prediction"),
                F.lit(model.nonzero_coefficients()).alias("n_nonzero_coefficients"),
            )
            for name, model in models
        ]
    )
    long = scored.select("label", F.inline(per_model))
    metrics = evaluate(long, ("totalResults", "ratioCorrect", "roc_auc"), group_by=["model", "n_nonzero_coefficients"])
    return metrics.select(
        "model",
        F.col("totalResults").alias("test_rows"),
        "ratioCorrect",
        "roc_auc",
        F.col("n_nonzero_coefficients").cast(T.IntegerType()).alias("n_nonzero_coefficients"),
    )


_SCORABLE_FEATURES = """
SELECT PassengerId,
       CAST(Pclass AS DOUBLE) AS Pclass, CAST(coalesce(Age, 0) AS DOUBLE) AS Age,
       CAST(SibSp AS DOUBLE) AS SibSp, CAST(Parch AS DOUBLE) AS Parch,
       CASE WHEN Age >= 0 THEN round(sqrt(CAST(Age AS DOUBLE)), 6) ELSE 0.0 END AS sqr_fare,
       CASE WHEN Sex = 'male' THEN 1.0 ELSE 0.0 END AS Gender_male,
       CASE WHEN Sex = 'female' THEN 1.0 ELSE 0.0 END AS Gender_female,
       CASE WHEN Embarked = 'C' THEN 1.0 ELSE 0.0 END AS Embarked_C,
       CASE WHEN Embarked = 'S' THEN 1.0 ELSE 0.0 END AS Embarked_S,
       CASE WHEN Embarked = 'Q' THEN 1.0 ELSE 0.0 END AS Embarked_Q
FROM manifest
WHERE Pclass IS NOT NULL AND SibSp IS NOT NULL AND Parch IS NOT NULL
"""


def _margin_sql(model_id: str) -> str:
    """Margin of one supplied model for every scorable row (columns PassengerId, margin)."""
    return f"""
WITH w AS (
  SELECT term, weight FROM model_weights WHERE model_id = '{model_id}'
), f AS ({_SCORABLE_FEATURES})
SELECT p.PassengerId,
       p.Pclass * (SELECT weight FROM w WHERE term = 'Pclass')
     + p.Age * (SELECT weight FROM w WHERE term = 'Age')
     + p.SibSp * (SELECT weight FROM w WHERE term = 'SibSp')
     + p.Parch * (SELECT weight FROM w WHERE term = 'Parch')
     + p.sqr_fare * (SELECT weight FROM w WHERE term = 'sqr_fare')
     + p.Gender_male * (SELECT weight FROM w WHERE term = 'Gender=male')
     + p.Gender_female * (SELECT weight FROM w WHERE term = 'Gender=female')
     + p.Embarked_C * (SELECT weight FROM w WHERE term = 'Embarked=C')
     + p.Embarked_S * (SELECT weight FROM w WHERE term = 'Embarked=S')
     + p.Embarked_Q * (SELECT weight FROM w WHERE term = 'Embarked=Q')
     + (SELECT weight FROM w WHERE term = 'intercept') AS margin
FROM f p
"""


SVM_SCORES_SQL = f"""
SELECT PassengerId, margin, [-margin, margin] AS rawPrediction,
       CASE WHEN margin > 0 THEN 1.0 ELSE 0.0 END AS prediction
FROM ({_margin_sql('svm_v2')})
"""

LOGISTIC_SCORES_SQL = f"""
SELECT PassengerId, margin, [1.0 - p, p] AS probability,
       CASE WHEN p > 0.4 THEN 1.0 ELSE 0.0 END AS prediction
FROM (SELECT PassengerId, margin, 1.0 / (1.0 + exp(-margin)) AS p FROM ({_margin_sql('logit_v1')}))
"""

MODEL_COEFFICIENT_TABLE_SQL = """
SELECT model_id, any_value(model_kind) AS model_kind,
       max(weight) FILTER (WHERE term = 'Pclass') AS Pclass,
       max(weight) FILTER (WHERE term = 'Age') AS Age,
       max(weight) FILTER (WHERE term = 'SibSp') AS SibSp,
       max(weight) FILTER (WHERE term = 'Parch') AS Parch,
       max(weight) FILTER (WHERE term = 'sqr_fare') AS sqr_fare,
       max(weight) FILTER (WHERE term = 'Gender=male') AS Gender_male,
       max(weight) FILTER (WHERE term = 'Gender=female') AS Gender_female,
       max(weight) FILTER (WHERE term = 'Embarked=C') AS Embarked_C,
       max(weight) FILTER (WHERE term = 'Embarked=S') AS Embarked_S,
       max(weight) FILTER (WHERE term = 'Embarked=Q') AS Embarked_Q,
       max(weight) FILTER (WHERE term = 'intercept') AS intercept
FROM model_weights
GROUP BY model_id
"""

_LABEL_DICTIONARY = """
SELECT Survived,
       CAST(row_number() OVER (ORDER BY n DESC, CAST(Survived AS VARCHAR)) - 1 AS DOUBLE) AS label
FROM (SELECT Survived, count(*) AS n FROM manifest WHERE Survived IS NOT NULL GROUP BY Survived)
"""

DECODED_SVM_PREDICTIONS_SQL = f"""
SELECT s.PassengerId, s.prediction, d.Survived AS predicted_survived
FROM (SELECT PassengerId, CASE WHEN margin > 0 THEN 1.0 ELSE 0.0 END AS prediction
      FROM ({_margin_sql('svm_v2')})) s
LEFT JOIN ({_LABEL_DICTIONARY}) d ON d.label = s.prediction
"""

RULE_MODEL_EVALUATION_SQL = """
WITH rows AS (
  SELECT * FROM manifest WHERE PassengerId IS NOT NULL AND Survived IS NOT NULL
), dict AS (
  SELECT Survived,
         CAST(row_number() OVER (ORDER BY n DESC, CAST(Survived AS VARCHAR)) - 1 AS DOUBLE) AS label
  FROM (SELECT Survived, count(*) AS n FROM rows GROUP BY Survived)
), scored AS (
  SELECT d.label,
         CASE WHEN r.Sex = 'female' THEN (SELECT label FROM dict WHERE Survived = 1)
              ELSE (SELECT label FROM dict WHERE Survived = 0) END AS prediction
  FROM rows r JOIN dict d ON r.Survived = d.Survived
), counts AS (
  SELECT count(*) AS totalResults,
         count(*) FILTER (WHERE prediction = label) AS correct,
         count(*) FILTER (WHERE prediction <> label) AS wrong,
         count(*) FILTER (WHERE prediction = 0.0 AND prediction = label) AS truePositive,
         count(*) FILTER (WHERE prediction = 0.0 AND prediction <> label) AS falseNegative,
         count(*) FILTER (WHERE prediction = 1.0 AND prediction <> label) AS falsePositive,
         count(*) FILTER (WHERE label = 1.0 AND prediction = 1.0) AS tp,
         count(*) FILTER (WHERE label = 0.0 AND prediction = 0.0) AS tn,
         count(*) FILTER (WHERE label = 0.0 AND prediction = 1.0) AS fp,
         count(*) FILTER (WHERE label = 1.0 AND prediction = 0.0) AS fn
  FROM scored
)
SELECT totalResults, correct, wrong, truePositive, falseNegative, falsePositive,
       CAST(wrong AS DOUBLE) / NULLIF(totalResults, 0) AS ratioWrong,
       CAST(correct AS DOUBLE) / NULLIF(totalResults, 0) AS ratioCorrect,
       (CAST(tp AS DOUBLE) / NULLIF(tp + fn, 0) + CAST(tn AS DOUBLE) / NULLIF(tn + fp, 0)) / 2.0 AS roc_auc
FROM counts
"""


_SPLIT_SIDE = """CASE WHEN substr(md5('5043:' || CAST(PassengerId AS VARCHAR)), 1, 8) < 'b3333333'
            THEN 'train' ELSE 'test' END"""

_ELIGIBLE_FEATURES = f"""
SELECT PassengerId, Survived, {_SPLIT_SIDE} AS side,
       CAST(Pclass AS DOUBLE) AS Pclass, CAST(coalesce(Age, 0) AS DOUBLE) AS Age,
       CAST(SibSp AS DOUBLE) AS SibSp, CAST(Parch AS DOUBLE) AS Parch,
       CASE WHEN Age >= 0 THEN round(sqrt(CAST(Age AS DOUBLE)), 6) ELSE 0.0 END AS sqr_fare,
       CASE WHEN Sex = 'male' THEN 1.0 ELSE 0.0 END AS Gender_male,
       CASE WHEN Sex = 'female' THEN 1.0 ELSE 0.0 END AS Gender_female,
       CASE WHEN Embarked = 'C' THEN 1.0 ELSE 0.0 END AS Embarked_C,
       CASE WHEN Embarked = 'S' THEN 1.0 ELSE 0.0 END AS Embarked_S,
       CASE WHEN Embarked = 'Q' THEN 1.0 ELSE 0.0 END AS Embarked_Q
FROM manifest
WHERE PassengerId IS NOT NULL AND Survived IS NOT NULL AND Pclass IS NOT NULL
  AND SibSp IS NOT NULL AND Parch IS NOT NULL
"""


def _weighted_margin(model_id: str, alias: str = "f") -> str:
    """Margin of one supplied model over the feature columns of ``alias``."""
    terms = [
        ("Pclass", "Pclass"), ("Age", "Age"), ("SibSp", "SibSp"), ("Parch", "Parch"),
        ("sqr_fare", "sqr_fare"), ("Gender=male", "Gender_male"), ("Gender=female", "Gender_female"),
        ("Embarked=C", "Embarked_C"), ("Embarked=S", "Embarked_S"), ("Embarked=Q", "Embarked_Q"),
    ]
    parts = [
        f"{alias}.{column} * (SELECT weight FROM model_weights WHERE model_id = '{model_id}' AND term = '{term}')"
        for term, column in terms
    ]
    intercept = f"(SELECT weight FROM model_weights WHERE model_id = '{model_id}' AND term = 'intercept')"
    return " + ".join(parts) + f" + {intercept}"


def _fixed_evaluation_sql(model_id: str, side: str, logistic: bool) -> str:
    margin = _weighted_margin(model_id)
    predicted = (
        f"CASE WHEN 1.0 / (1.0 + exp(-({margin}))) > 0.4 THEN 1.0 ELSE 0.0 END"
        if logistic
        else f"CASE WHEN {margin} > 0 THEN 1.0 ELSE 0.0 END"
    )
    return f"""
WITH f AS ({_ELIGIBLE_FEATURES}),
dict AS (
  SELECT Survived,
         CAST(row_number() OVER (ORDER BY n DESC, CAST(Survived AS VARCHAR)) - 1 AS DOUBLE) AS label
  FROM (SELECT Survived, count(*) AS n FROM f GROUP BY Survived)
),
scored AS (
  SELECT d.label, {predicted} AS prediction
  FROM f JOIN dict d ON f.Survived = d.Survived
  WHERE f.side = '{side}'
),
counts AS (
  SELECT count(*) AS totalResults,
         count(*) FILTER (WHERE prediction = label) AS correct,
         count(*) FILTER (WHERE prediction <> label) AS wrong,
         count(*) FILTER (WHERE prediction = 0.0 AND prediction = label) AS truePositive,
         count(*) FILTER (WHERE prediction = 0.0 AND prediction <> label) AS falseNegative,
         count(*) FILTER (WHERE prediction = 1.0 AND prediction <> label) AS falsePositive,
         count(*) FILTER (WHERE label = 1.0 AND prediction = 1.0) AS tp,
         count(*) FILTER (WHERE label = 0.0 AND prediction = 0.0) AS tn,
         count(*) FILTER (WHERE label = 0.0 AND prediction = 1.0) AS fp,
         count(*) FILTER (WHERE label = 1.0 AND prediction = 0.0) AS fn
  FROM scored
)
SELECT totalResults, correct, wrong, truePositive, falseNegative, falsePositive,
       CAST(wrong AS DOUBLE) / NULLIF(totalResults, 0) AS ratioWrong,
       CAST(correct AS DOUBLE) / NULLIF(totalResults, 0) AS ratioCorrect,
       (CAST(tp AS DOUBLE) / NULLIF(tp + fn, 0) + CAST(tn AS DOUBLE) / NULLIF(tn + fp, 0)) / 2.0 AS roc_auc
FROM counts
"""


SVM_FIXED_MODEL_EVALUATION_SQL = _fixed_evaluation_sql("svm_v2", "train", logistic=False)

LOGISTIC_FIXED_MODEL_EVALUATION_SQL = _fixed_evaluation_sql("logit_v1", "test", logistic=True)

_UNLABELLED_FEATURES = """
SELECT PassengerId,
       CAST(Pclass AS DOUBLE) AS Pclass, CAST(coalesce(Age, 0) AS DOUBLE) AS Age,
       CAST(SibSp AS DOUBLE) AS SibSp, CAST(Parch AS DOUBLE) AS Parch,
       CASE WHEN Age >= 0 THEN round(sqrt(CAST(Age AS DOUBLE)), 6) ELSE 0.0 END AS sqr_fare,
       CASE WHEN Sex = 'male' THEN 1.0 ELSE 0.0 END AS Gender_male,
       CASE WHEN Sex = 'female' THEN 1.0 ELSE 0.0 END AS Gender_female,
       CASE WHEN Embarked = 'C' THEN 1.0 ELSE 0.0 END AS Embarked_C,
       CASE WHEN Embarked = 'S' THEN 1.0 ELSE 0.0 END AS Embarked_S,
       CASE WHEN Embarked = 'Q' THEN 1.0 ELSE 0.0 END AS Embarked_Q
FROM manifest
WHERE Survived IS NULL AND PassengerId IS NOT NULL
  AND Pclass IS NOT NULL AND SibSp IS NOT NULL AND Parch IS NOT NULL
"""

UNLABELLED_PREDICTIONS_SQL = f"""
WITH f AS ({_UNLABELLED_FEATURES}),
p AS (
  SELECT PassengerId, 1.0 / (1.0 + exp(-({_weighted_margin("logit_v1")}))) AS probability FROM f
), dict AS ({_LABEL_DICTIONARY})
SELECT p.PassengerId, p.probability,
       CASE WHEN p.probability > 0.4 THEN 1.0 ELSE 0.0 END AS prediction,
       d.Survived AS predicted_survived
FROM p LEFT JOIN dict d ON d.label = CASE WHEN p.probability > 0.4 THEN 1.0 ELSE 0.0 END
"""

ALL_MODEL_SCORES_SQL = """
WITH f AS (""" + _SCORABLE_FEATURES + """),
w AS (
  SELECT model_id, any_value(model_kind) AS kind,
         max(weight) FILTER (WHERE term = 'Pclass') AS Pclass,
         max(weight) FILTER (WHERE term = 'Age') AS Age,
         max(weight) FILTER (WHERE term = 'SibSp') AS SibSp,
         max(weight) FILTER (WHERE term = 'Parch') AS Parch,
         max(weight) FILTER (WHERE term = 'sqr_fare') AS sqr_fare,
         max(weight) FILTER (WHERE term = 'Gender=male') AS Gender_male,
         max(weight) FILTER (WHERE term = 'Gender=female') AS Gender_female,
         max(weight) FILTER (WHERE term = 'Embarked=C') AS Embarked_C,
         max(weight) FILTER (WHERE term = 'Embarked=S') AS Embarked_S,
         max(weight) FILTER (WHERE term = 'Embarked=Q') AS Embarked_Q,
         max(weight) FILTER (WHERE term = 'intercept') AS intercept
  FROM model_weights GROUP BY model_id
), m AS (
  SELECT f.PassengerId, w.model_id, w.kind,
         w.intercept + f.Pclass * w.Pclass + f.Age * w.Age + f.SibSp * w.SibSp + f.Parch * w.Parch
         + f.sqr_fare * w.sqr_fare + f.Gender_male * w.Gender_male + f.Gender_female * w.Gender_female
         + f.Embarked_C * w.Embarked_C + f.Embarked_S * w.Embarked_S + f.Embarked_Q * w.Embarked_Q AS margin
  FROM f CROSS JOIN w
)
SELECT PassengerId, model_id,
       CASE WHEN kind = 'logistic' THEN 1.0 / (1.0 + exp(-margin)) ELSE margin END AS score,
       CASE WHEN kind = 'logistic' THEN (CASE WHEN 1.0 / (1.0 + exp(-margin)) > 0.4 THEN 1.0 ELSE 0.0 END)
            ELSE (CASE WHEN margin > 0 THEN 1.0 ELSE 0.0 END) END AS prediction
FROM m
"""
