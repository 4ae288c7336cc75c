"""The value of further features, against the same models solved in NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelson.plans.curation import companion_features, curate_manifest, impute_ages
from keelson.plans.feature_sets import compare_feature_sets, value_of_features


def solved(x, y, penalty=0.003):
    """Weights and intercept of least penalized log loss on standardized columns, by Newton's method."""
    scale = x.std(axis=0, ddof=1)
    x = np.column_stack([x[:, scale > 0] / scale[scale > 0], np.ones(len(x))])
    ridge = np.diag([penalty] * (x.shape[1] - 1) + [0.0])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) / len(x) + ridge, x.T @ (p - y) / len(x) + ridge @ w)
    out = np.zeros(len(scale))
    out[scale > 0] = w[:-1] / scale[scale > 0]
    return out, w[-1]


def expected(spark, tables):
    rows = curate_manifest(spark, tables).toPandas().set_index("PassengerId")
    ages = impute_ages(spark, tables).toPandas().set_index("PassengerId")["Age"]
    party = companion_features(spark, tables).toPandas().set_index("PassengerId")
    rows = rows.dropna(subset=["Survived", "Pclass", "SibSp", "Parch"])
    ids = spark.createDataFrame([(int(i),) for i in rows.index], "id long")
    train = {r.id for r in ids.where("substr(md5('5043:' || id), 1, 8) < 'b3333333'").collect()}
    train = np.array([i in train for i in rows.index])
    y = (rows["Survived"] != rows["Survived"].mode().min()).to_numpy(float)
    known = rows["Age"].astype(float).fillna(0)
    base = {c: rows[c].astype(float) for c in ("Pclass", "SibSp", "Parch")}
    base |= {v: (rows[c] == v).astype(float) for c, v in (("Sex", "male"), ("Sex", "female"), ("Embarked", "C"), ("Embarked", "S"), ("Embarked", "Q"))}
    cabin = rows["Cabin"].fillna("").str.strip(" ")
    deck = cabin.str[:1].replace("", "X")
    share = (rows["Survived"][train] == 1).mean()
    age = lambda a: {"Age": a, "root": np.sqrt(a).round(6)}
    more = {
        "age": age(ages.reindex(rows.index)),
        "fare": {"Fare": np.sqrt(rows["Fare"].astype(float).fillna(0).clip(0))},
        "cabin": {"Cabins": cabin.map(lambda c: len(c.split(" ")) if c else 0).astype(float)} | {f"deck {d}": (deck == d).astype(float) for d in deck.unique()},
        "party": {c: party[c].reindex(rows.index).astype(float).fillna(share) for c in ("companions", "companion_survival")},
    }
    more["all"] = {k: v for part in more.values() for k, v in part.items()}
    for name, change in {"preset": {}, **more}.items():
        x = np.column_stack(list((base | age(known) | change).values()))
        w, b = solved(x[train], y[train])
        p, of = 1 / (1 + np.exp(-(x[~train] @ w + b))), y[~train]
        gaps = np.sign((p[of == 1][:, None] - p[of == 0]).round(9))
        yield name, (len(of), (gaps.mean() + 1) / 2, -np.log(np.where(of == 1, p, 1 - p)).mean())


@pytest.fixture(scope="module")
def compared(spark, sf0001):
    return {r.feature_set: tuple(r)[1:] for r in compare_feature_sets(spark, sf0001).collect()}


def test_each_feature_set_equals_its_exact_solution(spark, sf0001, compared):
    wanted = dict(expected(spark, sf0001))
    assert compared.keys() == wanted.keys() and len(wanted) == 6
    for name, figures in wanted.items():
        assert compared[name] == pytest.approx(figures, rel=1e-3), name


def test_the_names_of_the_two_classes_do_not_matter(spark, sf0001, compared):
    flipped = curate_manifest(spark, sf0001).withColumn("Survived", 1 - F.col("Survived"))
    for row in value_of_features(flipped).collect():
        assert tuple(row)[1:] == pytest.approx(compared[row.feature_set], rel=1e-3), row.feature_set
