"""Exact and binned ROC AUC against an all-pairs count in Python."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keelson.operators.auc import _with_bucket, binned_roc_auc, exact_roc_auc


def pairwise_auc(rows):
    pos = [s for s, y in rows if y == 1.0]
    neg = [s for s, y in rows if y == 0.0]
    if not pos or not neg:
        return None
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def _frame(spark, rows):
    return spark.createDataFrame(rows, "g string, score double, label double")


def _rows(seed, n, groups=("a", "b", "c")):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        g = groups[i % len(groups)]
        y = 1.0 if rng.random() < 0.4 else 0.0
        s = round(rng.gauss(0.8 * y, 1.0), 2)
        out.append((g, s, y))
    return out


@pytest.mark.parametrize("per_bucket", [1, 7, 100_000])
def test_exact_auc_matches_all_pairs(spark, per_bucket):
    rows = _rows(1, 1500) + [("a", None, 1.0), ("b", 0.3, None), ("solo", 0.5, 1.0), ("solo", 0.7, 1.0)]
    got = {r.g: r.roc_auc for r in exact_roc_auc(_frame(spark, rows), ["g"], "score", "label", rows_per_bucket=per_bucket).collect()}
    for g in ("a", "b", "c"):
        want = pairwise_auc([(s, y) for gg, s, y in rows if gg == g and s is not None and y is not None])
        assert got[g] == pytest.approx(want, rel=1e-12)
    assert got["solo"] is None


def test_exact_auc_is_rank_invariant(spark):
    rows = _rows(2, 600)
    base = {r.g: r.roc_auc for r in exact_roc_auc(_frame(spark, rows), ["g"], "score", "label").collect()}
    squashed = [(g, float(np.tanh(s)) * 3 + 1, y) for g, s, y in rows]
    again = {r.g: r.roc_auc for r in exact_roc_auc(_frame(spark, squashed), ["g"], "score", "label", rows_per_bucket=5).collect()}
    assert again == pytest.approx(base, rel=1e-12)


def test_exact_auc_with_infinite_and_nan_scores(spark):
    rows = [("a", float("-inf"), 0.0), ("a", float("inf"), 1.0), ("a", float("nan"), 1.0), ("a", 0.0, 0.0), ("a", 0.0, 1.0)]
    (row,) = exact_roc_auc(_frame(spark, rows), ["g"], "score", "label", rows_per_bucket=1).collect()
    # NaN sorts above every number, as in Spark ordering.
    assert row.roc_auc == pytest.approx((2 + 2 + 1.5) / 6)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(-3, 3), st.sampled_from([0.0, 1.0])), min_size=1, max_size=40))
def test_exact_auc_property(spark, pairs):
    rows = [("g", float(s), y) for s, y in pairs]
    result = exact_roc_auc(_frame(spark, rows), ["g"], "score", "label", rows_per_bucket=2).collect()
    want = pairwise_auc([(s, y) for _, s, y in rows])
    assert (result[0].roc_auc is None) if want is None else result[0].roc_auc == pytest.approx(want)


def test_binned_auc_within_one_percent(spark):
    rows = _rows(3, 3000)
    exact = {r.g: r.roc_auc for r in exact_roc_auc(_frame(spark, rows), ["g"], "score", "label").collect()}
    binned = {r.g: r.roc_auc for r in binned_roc_auc(_frame(spark, rows), ["g"], "score", "label").collect()}
    for g, value in exact.items():
        assert abs(binned[g] - value) <= 0.01 * value


def test_binned_auc_null_for_one_class(spark):
    rows = [("a", 0.1, 1.0), ("a", 0.2, 1.0), ("b", 0.3, 0.0), ("b", 0.5, 1.0)]
    got = {r.g: r.roc_auc for r in binned_roc_auc(_frame(spark, rows), ["g"], "score", "label").collect()}
    assert got["a"] is None and got["b"] == 1.0


def test_binned_auc_on_scoring_log(spark, sf001):
    from keelson.plans.scoring_log import binned_score_auc_by_model, score_auc_by_model

    exact = {r.model_id: r.roc_auc for r in score_auc_by_model(spark, sf001).collect()}
    binned = {r.model_id: r.roc_auc for r in binned_score_auc_by_model(spark, sf001).collect()}
    assert exact.keys() == binned.keys()
    for model_id, value in exact.items():
        assert abs(binned[model_id] - value) <= 0.01 * value


def test_an_extreme_score_does_not_collapse_the_bins(spark):
    rows = _rows(5, 4000) + [("a", 1e9, 1.0), ("a", -1e9, 0.0)]
    exact = {r.g: r.roc_auc for r in exact_roc_auc(_frame(spark, rows), ["g"], "score", "label", rows_per_bucket=100).collect()}
    binned = {r.g: r.roc_auc for r in binned_roc_auc(_frame(spark, rows), ["g"], "score", "label").collect()}
    want = pairwise_auc([(s, y) for g, s, y in rows if g == "a"])
    assert exact["a"] == pytest.approx(want, rel=1e-12)
    assert abs(binned["a"] - want) <= 0.01 * want


@pytest.mark.parametrize("shape", ["log-normal", "two peaks", "ties", "rare positives below a tie"])
def test_uneven_scores_keep_the_bins_even(spark, shape):
    rng = np.random.default_rng(7)
    y = (rng.random(20_000) < 0.3).astype(float)
    scores = {
        "log-normal": np.exp(3 * (rng.normal(size=len(y)) + 0.5 * y)),
        "two peaks": rng.normal(size=len(y)) * 1e-4 + 1e-4 * y + 100.0 * (rng.random(len(y)) < 0.5),
        "ties": np.round(rng.normal(size=len(y)) + 0.5 * y),
        "rare positives below a tie": np.where(rng.random(len(y)) < 0.5, 1.0, rng.random(len(y)) * 2),
    }[shape]
    if shape.startswith("rare"):
        y = np.zeros(len(y))
        y[:20], scores[:20] = 1.0, 0.999
    order = np.sort(scores[y == 0])
    wins = np.searchsorted(order, scores[y == 1], "left") + np.searchsorted(order, scores[y == 1], "right")
    want = wins.sum() / 2 / len(order) / (y == 1).sum()
    df = _frame(spark, [("a", float(s), float(v)) for s, v in zip(scores, y)])
    assert exact_roc_auc(df, ["g"], "score", "label", rows_per_bucket=500).first().roc_auc == pytest.approx(want, rel=1e-9)
    assert binned_roc_auc(df, ["g"], "score", "label").first().roc_auc == pytest.approx(want, rel=0.01)
    distinct = _with_bucket(df, ["g"], "score", 39).groupBy("_b").agg(F.count_distinct("score").alias("n"))
    assert distinct.agg(F.max("n")).first()[0] <= 3 * 500
