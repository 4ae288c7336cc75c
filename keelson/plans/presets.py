"""The passenger-survival configuration of the generic operators.

Column names, vocabularies and hyperparameters of the survival workload are
kept here, and only here, so the operators stay schema-independent.
"""

from __future__ import annotations

from dataclasses import dataclass

from keelson.operators.features import FeatureSpec, Indicators
from keelson.operators.training import LogisticParams, SvmParams

# Features: four numeric columns, the rounded square root of Age (named
# sqr_fare), and indicators of Sex over (male, female) and of Embarked over
# (C, S, Q). Age and sqr_fare are imputed with 0.
PASSENGER_FEATURES = FeatureSpec(
    key="PassengerId",
    numeric=("Pclass", "Age", "SibSp", "Parch"),
    sqrt_source="Age",
    sqrt_name="sqr_fare",
    indicators=(
        Indicators(source="Sex", prefix="Gender", levels=("male", "female")),
        Indicators(source="Embarked", prefix="Embarked", levels=("C", "S", "Q")),
    ),
    impute=("Age", "sqr_fare"),
    impute_value=0.0,
    drop=(
        "PassengerId",
        "Fare",
        "Name",
        "Sex",
        "Ticket",
        "Cabin",
        "Embarked",
        "Cabins",
        "CharRest",
        "Char",
    ),
)

LABEL_COLUMN = "Survived"

# Columns that must be present for a row to be used for training or evaluation.
REQUIRED_COLUMNS = ("PassengerId", "Survived", "Pclass", "SibSp", "Parch")

# Columns that must be present for a row to be scored (the other inputs are imputed).
SCORING_REQUIRED = ("Pclass", "SibSp", "Parch")

SPLIT_SEED = 5043
TRAIN_FRACTION = 0.7

# The two model presets.
SVM_PARAMS = SvmParams(max_iter=10, reg_param=0.1)
LOGISTIC_PARAMS = LogisticParams(max_iter=10, reg_param=0.3, elastic_net=0.8, threshold=0.4)

# Threshold on the probability above which a logistic model predicts class 1.0.
LOGISTIC_THRESHOLD = 0.4


@dataclass(frozen=True)
class Preset:
    """A model preset: estimator settings and the split side it is scored on."""

    name: str
    params: SvmParams | LogisticParams
    score_on: str


# The SVM preset scores the rows it was trained on; the logistic preset
# scores held-out test rows.
SVM_PRESET = Preset(name="svm", params=SVM_PARAMS, score_on="train")
LOGISTIC_PRESET = Preset(name="logistic", params=LOGISTIC_PARAMS, score_on="test")
