"""Whether further features would improve predictions for passengers that a model has not seen."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.features import rounded_sqrt
from keelson.operators.auc import exact_roc_auc
from keelson.operators.codes import with_code_list
from keelson.operators.features import assemble_features
from keelson.operators.scoring import LinearModel
from keelson.operators.training import LogisticParams, as_linear_model, fit_linear_classifier, log_coefficients
from keelson.plans import pipeline
from keelson.plans.curation import curated_passengers, with_companions, with_imputed_ages
from keelson.plans.presets import LABEL_COLUMN, PASSENGER_FEATURES
from keelson.sources.storage import stored

KEY = PASSENGER_FEATURES.key
PARAMS = LogisticParams(max_iter=1000, reg_param=0.003, elastic_net=0.0, tol=1e-9)
FITS_AT_ONCE = 3


def with_further_features(passengers: DataFrame) -> tuple[DataFrame, dict[str, dict[str, str]]]:
    """Eligible rows with all features, label and side; and each feature set as columns by model term.

    ``passengers`` has one row per PassengerId. Ages and travelling parties are worked out over all of them,
    eligible or not. Where nothing is known of a party's survival, the survival rate of the training rows stands in.
    """
    ages = with_imputed_ages(passengers).select(KEY, F.coalesce("Age", F.lit(0.0)).alias("known_age"))
    fare = F.when(F.col("Fare") > 0, F.sqrt("Fare")).otherwise(0.0)
    own = with_code_list(passengers).select(KEY, "Char", "Cabins", fare.alias("sqrt_of_fare"))
    rows = pipeline.prepare(passengers).frame
    for more in (own, ages, with_companions(passengers).drop("labelled_companions")):
        rows = rows.join(more, KEY)
    rows = stored(rows.withColumn("sqrt_of_age", rounded_sqrt(F.col("known_age"))), "features")

    seen = rows.where("side = 'train'").agg(F.avg((F.col(LABEL_COLUMN) == 1).cast("double")).alias("rate"), F.sort_array(F.collect_set("Char")).alias("decks")).first()
    decks = {f"Char={deck}": (f"deck_{k}", deck) for k, deck in enumerate(seen.decks)}
    rows = rows.fillna({"companion_survival": seen.rate or 0.0}).withColumns({c: (F.col("Char") == deck).cast("int") for c, deck in decks.values()})

    preset = PASSENGER_FEATURES.term_columns()
    changes = {
        "preset": {},
        "age": {"Age": "known_age", PASSENGER_FEATURES.sqrt_name: "sqrt_of_age"},
        "fare": {"sqrt(Fare)": "sqrt_of_fare"},
        "cabin": {"Cabins": "Cabins"} | {term: column for term, (column, _) in decks.items()},
        "party": {"companions": "companions", "companion_survival": "companion_survival"},
    }
    changes["all"] = {term: column for change in changes.values() for term, column in change.items()}
    return rows, {name: preset | change for name, change in changes.items()}


def value_of_features(passengers: DataFrame, params: LogisticParams = PARAMS) -> DataFrame:
    """Held-out AUC and log loss of a logistic model per feature set, all trained and judged on the same rows."""
    rows, sets = with_further_features(passengers)

    def fit(name: str) -> LinearModel:
        training = assemble_features(rows.where("side = 'train'"), sets[name].values())
        model = as_linear_model(fit_linear_classifier(training, params), list(sets[name]), name, params)
        log_coefficients(model)
        return model

    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        models = list(pool.map(fit, sets))
    scores = [F.struct(F.lit(m.model_id).alias("feature_set"), m.margin(sets[m.model_id]).alias("margin"), m.score(sets[m.model_id]).alias("probability")) for m in models]
    scored = stored(rows.where("side = 'test'").select("label", F.inline(F.array(*scores))), "scored")
    against = F.when(F.col("label") == 1, -F.col("margin")).otherwise(F.col("margin"))
    loss = F.greatest(against, F.lit(0.0)) + F.log1p(F.exp(-F.abs(against)))
    losses = scored.groupBy("feature_set").agg(F.count("*").alias("test_rows"), F.avg(loss).alias("log_loss"))
    areas = exact_roc_auc(scored, ["feature_set"], "probability", "label")
    return losses.join(areas, "feature_set", "left").select("feature_set", "test_rows", "roc_auc", "log_loss")


def compare_feature_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What known ages, fare, cabin and travelling party would each add to the default features, and all together."""
    return value_of_features(curated_passengers(spark, tables_dir, KEY, LABEL_COLUMN, "Pclass", "Name", "Sex", "Age", "SibSp", "Parch", "Ticket", "Fare", "Cabin", "Embarked"))
