"""Documented semantic choices: join multiplicity, null inputs to assembly,
which split side each preset scores, and the carried key."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from keelson.operators.enrich import enrich_join
from keelson.operators.features import assemble_features
from keelson.plans import model_reports as md
from keelson.plans.manifest_reports import hash_split_sides


def test_join_multiplies_duplicate_keys_and_drops_nulls(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (None, "d")], "k long, l string")
    right = spark.createDataFrame([(1, "x"), (2, "y"), (2, "z"), (None, "w")], "k long, r string")
    joined = enrich_join(left, right, ["k"])
    assert joined.columns == ["k", "l", "r"]
    counts = {r.k: r["count"] for r in joined.groupBy("k").count().collect()}
    assert counts == {1: 1, 2: 4}


def test_assembly_fails_on_null_input_by_default(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, 3.0)], "a double, b double")
    with pytest.raises(Exception):
        assemble_features(df, ["a", "b"]).collect()
    assert assemble_features(df, ["a", "b"], handle_invalid="skip").count() == 1


def test_presets_score_their_own_side(spark, sf001):
    sides = hash_split_sides(spark, sf001).distinct()
    svm = md.svm_training_predictions(spark, sf001).select("PassengerId").distinct()
    logistic = md.logistic_test_predictions(spark, sf001).select("PassengerId").distinct()
    svm_sides = {r.side for r in svm.join(sides, "PassengerId").select("side").distinct().collect()}
    logistic_sides = {r.side for r in logistic.join(sides, "PassengerId").select("side").distinct().collect()}
    assert svm_sides == {"train"} and logistic_sides == {"test"}


def test_rows_with_the_same_features_get_the_same_margin(spark, sf001):
    from keelson.plans import pipeline
    from keelson.plans.presets import PASSENGER_FEATURES, SVM_PRESET
    from keelson.plans.tables import read_table

    prepared = pipeline.prepare(read_table(spark, sf001, "manifest"))
    model = pipeline.train(prepared, SVM_PRESET)
    scored = pipeline.predictions(prepared, pipeline.linear_model_scorer(model), "train")
    per_vector = scored.groupBy(*PASSENGER_FEATURES.feature_columns()).agg(F.countDistinct("margin").alias("m"))
    assert per_vector.where("m > 1").count() == 0
    assert scored.where(F.col("PassengerId").isNull()).count() == 0


def test_utc_days_do_not_depend_on_the_session_time_zone(spark, sf001):
    from keelson.plans.scoring_log import daily_model_quality, daily_rates
    from keelson.plans.tables import read_table
    from keelson.streaming.evaluation import daily_evaluation

    def snapshot():
        log = read_table(spark, sf001, "model_outputs")
        return (
            sorted(map(tuple, daily_rates(spark, sf001).collect()), key=repr),
            sorted(map(tuple, daily_evaluation(log).collect()), key=repr),
            sorted(map(tuple, daily_model_quality(spark, sf001).collect()), key=repr),
        )

    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        in_utc = snapshot()
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        elsewhere = snapshot()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert in_utc == elsewhere


def test_unlabelled_rows_do_not_lower_daily_quality(spark, tmp_path):
    import datetime

    from keelson.plans.scoring_log import daily_model_quality

    day = datetime.datetime(2026, 3, 2, 12)
    rows = [(k, "svm_v1", k, y, 1.0, 0.5, day, day) for k, y in enumerate([1.0, 1.0, None, None])]
    schema = "output_id long, model_id string, PassengerId long, label double, prediction double, raw_score double, scored_at timestamp, received_at timestamp"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/model_outputs.parquet")
    found = daily_model_quality(spark, str(tmp_path)).first()
    assert (found.n, found.accuracy, found.below_baseline) == (2, 1.0, False)
