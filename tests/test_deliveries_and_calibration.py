"""Merged deliveries and calibrated scores against plain-Python versions. Passengers and scores are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from keelson.plans.calibration import calibrate_scores, calibrated
from keelson.plans.curation import NO_KEY, curate_manifest
from keelson.plans.deliveries import MALFORMED, merge_csv_deliveries, merge_deliveries
from keelson.plans.tables import read_table
from keelson.schema import PASSENGER_HEADER, PASSENGER_SCHEMA

FILES = {
    "b.csv": [PASSENGER_HEADER, '1,0,3,"Late, Mr. A",m,40,0,0,T1,7.5,,S.', "5,,2,New,f,-1,0,0,T5,,,Q"],
    "a.csv": [PASSENGER_HEADER, "1,1,1,Early,male,30,0,0,T1,9,,C", "2,1,1,Bad,male,28.5,0,0,T2,9,,C", ",1,1,Keyless,male,30,0,0,T,9,,C", "", "3,,,,,,,,,,,"],
}


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(name, k, line) for name, file in FILES.items() for k, line in enumerate(file, 1)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string").repartition(3)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_the_last_good_line_replaces_the_whole_row(spark, lines):
    start = spark.createDataFrame([(k, 1, 1, "Old", "male", 20, 0, 0, "T", 1.0, None, "S") for k in (1, 2, 3, 4)], PASSENGER_SCHEMA)
    merged, aside = merge_deliveries(start, lines)
    found = {r.PassengerId: (r.Name, r.Sex, r.Age, r.Embarked) for r in merged.collect()}
    assert found == {1: ("Late, Mr. A", "male", 40, "S"), 2: ("Old", "male", 20, "S"), 3: (None,) * 4, 4: ("Old", "male", 20, "S"), 5: ("New", "female", None, "Q")}
    assert {(r.file_name, r.line_no): r.reason for r in aside.collect()} == {("a.csv", 3): MALFORMED, ("a.csv", 4): NO_KEY}
    assert _rows(merge_deliveries(merged, lines)[0]) == _rows(merged)
    first = merge_deliveries(start, lines.where("file_name = 'a.csv'"))[0]
    assert _rows(merge_deliveries(first, lines.where("file_name = 'b.csv'"))[0]) == _rows(merged)


def test_no_passenger_is_lost(spark, sf0001):
    merged, start = merge_csv_deliveries(spark, sf0001), curate_manifest(spark, sf0001)
    assert start.join(merged, "PassengerId", "left_anti").isEmpty()
    assert merged.select("PassengerId").distinct().count() == merged.count() > start.count()


def _pooled(points: list[tuple[float, float]]) -> dict[float, float]:
    """Pool neighbouring scores until their mean labels no longer fall."""
    pools: list[list] = []
    for score in sorted({s for s, _ in points}):
        labels = [label for s, label in points if s == score]
        pools.append([[score], sum(labels), len(labels)])
        while len(pools) > 1 and pools[-2][1] / pools[-2][2] >= pools[-1][1] / pools[-1][2]:
            scores, total, n = pools.pop()
            pools[-1] = [pools[-1][0] + scores, pools[-1][1] + total, pools[-1][2] + n]
    return {score: total / n for scores, total, n in pools for score in scores}


def test_probabilities_match_plain_pooling(spark, sf0001):
    log = read_table(spark, sf0001, "model_outputs").where("label IS NOT NULL AND raw_score IS NOT NULL AND NOT isnan(raw_score)")
    points: dict[str, list] = {}
    for r in log.collect():
        points.setdefault(r.model_id, []).append((r.raw_score, r.label))
    found = {(r.model_id, r.raw_score): r.probability for r in calibrate_scores(spark, sf0001).collect()}
    want = {(model, score): p for model, rows in points.items() for score, p in _pooled(rows).items()}
    assert found == pytest.approx(want)


def test_calibration_of_few_and_odd_rows(spark):
    rows = [("a", 1.0, 0.0), ("a", 2.0, 1.0), ("a", 3.0, 0.0), ("a", 4.0, 1.0), ("one", 5.0, 1.0), ("one", -5.0, 1.0), ("zero", 0.0, 0.0), ("zero", -0.0, 1.0), ("none", None, 1.0), ("nan", float("nan"), 1.0)]
    log = spark.createDataFrame(rows, "model_id string, raw_score double, label double")
    found = {(r.model_id, r.raw_score): (r.n_rows, r.probability) for r in calibrated(log).collect()}
    assert found == {("a", 1.0): (1, 0.0), ("a", 2.0): (1, 0.5), ("a", 3.0): (1, 0.5), ("a", 4.0): (1, 1.0), ("one", 5.0): (1, 1.0), ("one", -5.0): (1, 1.0), ("zero", 0.0): (2, 0.5)}
    assert calibrated(log.where(F.lit(False))).count() == 0
