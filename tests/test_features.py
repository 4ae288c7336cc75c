"""Feature rules on hand-made rows: square root of Age, indicators,
imputation, code-list parsing and the feature vector order."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from keelson.operators.codes import parse_code_list
from keelson.operators.columns import drop_columns, fill_missing
from keelson.operators.features import assemble_features, feature_table, features_as_array, indicator_table
from keelson.plans.presets import PASSENGER_FEATURES
from keelson.schema import PASSENGER_SCHEMA

SPEC = PASSENGER_FEATURES

# Made-up passenger rows: (PassengerId, Age, Sex, Embarked, Cabin) varied, the rest fixed.
ROWS = [
    (1, 22, "male", "S", None),
    (2, 38, "female", "C", "C85"),
    (3, None, "female", "Q", "C23 C25 C27"),
    (5, -1, "Male", None, "F G73"),
    (None, 26, "female", "S", "D"),
    (7, 4, " female", "s", "C85 "),
    (8, 0, "f", "S.", "A1  A2"),
    (9, 30, None, "C ", " C85"),
    (10, 31, "male", "Q", " "),
]


@pytest.fixture()
def passengers(spark):
    data = [
        (pid, 1, 3, "N", sex, age, 0, 0, "T", float("nan") if pid == 10 else None if pid == 9 else 7.5, cabin, emb)
        for pid, age, sex, emb, cabin in ROWS
    ]
    return spark.createDataFrame(data, PASSENGER_SCHEMA)


def test_sqrt_of_age_imputed_and_rounded(passengers):
    got = {r.PassengerId: (r.Age, r.sqr_fare) for r in feature_table(passengers, SPEC).collect()}
    assert got[1] == (22, round(math.sqrt(22), 6)) == (22, 4.690416)
    assert got[2] == (38, 6.164414)
    assert got[3] == (0, 0.0)
    assert got[5] == (-1, 0.0)
    assert got[None] == (26, 5.09902)
    assert got[8] == (0, 0.0)


def test_indicators_are_exact_and_exclusive(passengers):
    rows = {r.PassengerId: r for r in indicator_table(passengers, SPEC).collect()}
    assert (rows[1].Gender_male, rows[1].Gender_female, rows[1].Embarked_S) == (1, 0, 1)
    assert (rows[5].Gender_male, rows[5].Gender_female) == (0, 0)
    assert (rows[7].Gender_female, rows[7].Embarked_S) == (0, 0)
    assert (rows[9].Gender_male, rows[9].Gender_female, rows[9].Embarked_C) == (0, 0, 0)
    for r in rows.values():
        assert r.Gender_male + r.Gender_female <= 1
        assert r.Embarked_C + r.Embarked_S + r.Embarked_Q <= 1


def test_fill_missing_touches_only_listed_columns(passengers):
    rows = {r.PassengerId: r for r in fill_missing(passengers, 0, ["Age", "Fare"]).collect()}
    assert rows[3].Age == 0 and rows[9].Fare == 0.0 and rows[10].Fare == 0.0
    assert rows[5].Embarked is None and rows[1].Cabin is None


def test_drop_columns_ignores_absent_names(passengers):
    assert drop_columns(passengers, SPEC.drop).columns == ["Survived", "Pclass", "Age", "SibSp", "Parch"]


@pytest.mark.parametrize(
    "cabin, expected",
    [
        (None, ("X", "-1", 0)),
        ("C85", ("C", "85", 1)),
        ("C23 C25 C27", ("C", "23", 3)),
        ("F G73", ("F", "", 2)),
        ("D", ("D", "", 1)),
        ("C85 ", ("C", "85", 1)),
        ("A1  A2", ("A", "1", 3)),
        (" C85", ("C", "85", 1)),
        (" ", ("X", "-1", 0)),
        ("", ("X", "-1", 0)),
    ],
)
def test_code_list_parsing(spark, cabin, expected):
    df = spark.createDataFrame([(1, cabin)], "PassengerId long, Cabin string")
    (row,) = parse_code_list(df).collect()
    assert (row.Char, row.CharRest, row.Cabins) == expected


def test_feature_vector_order_and_null_handling(passengers, spark):
    table = feature_table(passengers, SPEC)
    vectors = features_as_array(assemble_features(table, SPEC.feature_columns()).select("PassengerId", "features"))
    got = {r.PassengerId: r.features for r in vectors.collect()}
    assert got[2] == [3.0, 38.0, 0.0, 0.0, 6.164414, 0.0, 1.0, 1.0, 0.0, 0.0]
    assert SPEC.feature_terms() == [
        "Pclass", "Age", "SibSp", "Parch", "sqr_fare",
        "Gender=male", "Gender=female", "Embarked=C", "Embarked=S", "Embarked=Q",
    ]
    with_null = table.withColumn("Pclass", F.when(F.col("PassengerId") == 1, None).otherwise(F.col("Pclass")))
    skipped = assemble_features(with_null, SPEC.feature_columns(), handle_invalid="skip")
    assert skipped.count() == table.count() - 1
