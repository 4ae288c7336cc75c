"""Laws of the curated passenger table and of the features built on it. All passengers are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from keelson.operators.quality import agreement
from keelson.plans.curation import CONTRADICTION, NO_KEY, errors_by_segment, standardized, with_companions, with_imputed_ages, write_curated
from keelson.operators.split import with_hash_side
from keelson.plans.presets import SPLIT_SEED, TRAIN_FRACTION
from keelson.plans.scoring_log import evaluation_by_model
from keelson.plans.tables import read_table
from keelson.schema import PASSENGER_COLUMNS, PASSENGER_SCHEMA


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def curated(spark, data_root, request, tmp_path_factory):
    manifest = read_table(spark, f"{data_root}/{request.param}", "manifest")
    out = tmp_path_factory.mktemp("curated")
    write_curated(manifest, f"{out}/table", f"{out}/quarantine")
    return manifest, spark.read.parquet(f"{out}/table"), spark.read.parquet(f"{out}/quarantine")


def test_curating_again_changes_nothing(curated, scratch, spark):
    _, table, _ = curated
    write_curated(table, f"{scratch}/again", f"{scratch}/none")
    again = spark.read.parquet(f"{scratch}/again")
    assert again.exceptAll(table).isEmpty() and table.exceptAll(again).isEmpty()
    assert spark.read.parquet(f"{scratch}/none").isEmpty()


def test_each_passenger_is_either_curated_or_quarantined_as_delivered(curated):
    manifest, table, quarantine = curated
    assert table.join(quarantine, "PassengerId").isEmpty()
    assert table.select("PassengerId").distinct().count() == table.count()
    keys = table.select("PassengerId").union(quarantine.select("PassengerId")).where("PassengerId IS NOT NULL").distinct()
    assert keys.count() == manifest.where("PassengerId IS NOT NULL").select("PassengerId").distinct().count()
    assert quarantine.drop("reason").exceptAll(manifest).isEmpty()
    assert quarantine.where((F.col("reason") == NO_KEY) != F.col("PassengerId").isNull()).isEmpty()


def test_quarantine_takes_one_more_pass_over_the_deliveries(spark, scratch):
    deliveries = [(None, 1), (None, 1), (1, 1), (1, 1), (2, 0), (2, None), (2, 0), (3, None)]
    passes = spark.sparkContext.accumulator(0)

    def delivered(row):
        passes.add(1)
        return (row[0], row[1], *[None] * (len(PASSENGER_COLUMNS) - 2))

    manifest = spark.createDataFrame(spark.sparkContext.parallelize(deliveries, 2).map(delivered), PASSENGER_SCHEMA)
    write_curated(manifest, f"{scratch}/table", f"{scratch}/quarantine")
    assert passes.value == 3 * len(deliveries)  # the table, the contradictory keys and the quarantine
    assert {tuple(r)[:2] for r in spark.read.parquet(f"{scratch}/table").collect()} == {(1, 1), (3, None)}
    quarantine = spark.read.parquet(f"{scratch}/quarantine")
    assert quarantine.columns == [*PASSENGER_COLUMNS, "reason"]
    found = sorted(((r.PassengerId, r.Survived, r.reason) for r in quarantine.collect()), key=str)
    assert found == [(2, 0, CONTRADICTION), (2, 0, CONTRADICTION), (2, None, CONTRADICTION), (None, 1, NO_KEY), (None, 1, NO_KEY)]


def test_spellings_and_sentinels(spark):
    rows = [(1, " Female", -1, float("nan"), "s."), (2, "M", 0, 0.0, " C "), (3, "woman", None, None, "S.."), (4, "f ", 30, 1.5, "q")]
    found = standardized(spark.createDataFrame(rows, "PassengerId long, Sex string, Age int, Fare double, Embarked string")).orderBy("PassengerId")
    assert [tuple(r)[1:] for r in found.collect()] == [("female", None, None, "S"), ("male", 0, 0.0, "C"), (None, None, None, None), ("female", 30, 1.5, "Q")]


def test_agreement_treats_nulls_as_equal(spark):
    rows = [(1, None), (1, None), (2, "a"), (2, None), (3, "b"), (None, "c")]
    agreed, disputed = agreement(spark.createDataFrame(rows, "k long, v string"), "k")
    assert {tuple(r) for r in agreed.collect()} == {(1, None), (3, "b")} and [r.k for r in disputed.collect()] == [2]
    assert CONTRADICTION != NO_KEY


def test_agreement_compares_every_value_of_odd_rows(spark):
    versions = {
        1: [(None, 5, 0.0, ["a", None]), (5, None, 0.0, ["a", None])],
        2: [(1, 1, 0.0, [None, "a"]), (1, 1, 0.0, ["a", None])],
        3: [(1, 1, 0.0, []), (1, 1, 0.0, None)],
        4: [(1, 1, 0.0, None), (1, 1, -0.0, None)],
        5: [(None, None, float("nan"), [None]), (None, None, float("nan"), [None])],
        6: [(None, None, None, None)] * 3,
        7: [(1, 1, None, None), (1, 1, float("nan"), None)],
    }
    rows = spark.createDataFrame([(k, *v) for k, both in versions.items() for v in both], "k long, a int, b int, c double, d array<string>")
    agreed, disputed = agreement(rows, "k")
    assert sorted(r.k for r in agreed.collect()) == [4, 5, 6] and sorted(r.k for r in disputed.collect()) == [1, 2, 3, 7]
    assert agreed.schema == rows.schema
    assert [x.isEmpty() for x in agreement(rows.where("false"), "k")] == [True, True]


def test_agreement_groups_only_the_selected_columns(spark):
    rows = spark.createDataFrame([(1, "a", "text"), (1, "a", "other")], "k long, v string, unused string")
    agreed, disputed = agreement(rows, "k")
    for found in (agreed.select("k", "v"), disputed):
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert "unused" not in next(line for line in plan.splitlines() if "Aggregate" in line)
    assert agreed.isEmpty() and disputed.count() == 1


def test_agreement_shuffles_no_flags_beside_the_values(spark):
    agreed, _ = agreement(spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k long, v string"), "k")
    assert "valueSet" not in agreed._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in agreed.collect()} == {(1, "a"), (2, None)}


def _party(spark, survived: dict[int, int | None]):
    rows = [(k, "GROUP" if k < 40 else None if k == 40 else "PAIR", survived.get(k, k % 2)) for k in range(43)]
    return {r.PassengerId: tuple(r)[1:] for r in with_companions(spark.createDataFrame(rows, "PassengerId long, Ticket string, Survived int")).collect()}


def test_a_passengers_own_and_held_out_labels_reach_no_row(spark):
    before = _party(spark, {})
    assert before[0][0] == 39 and before[40] == (0, 0, None) and before[41][0] == 1
    sides = {r.PassengerId: r.side for r in with_hash_side(spark.range(40).toDF("PassengerId"), "PassengerId", SPLIT_SEED, TRAIN_FRACTION).collect()}
    for passenger in (next(k for k in sides if sides[k] == side) for side in ("train", "test")):
        after = _party(spark, {passenger: 1 - passenger % 2})
        assert after[passenger] == before[passenger]
        assert (after == before) == (sides[passenger] == "test")


def test_imputed_ages_fall_back_from_class_to_title_to_all(spark):
    rows = [(1, "A, Mr. X", 1, 20), (2, "B, Mr. X", 1, 31), (3, "C, Mr. X", 1, None), (4, "D, Mr. X", 2, None), (5, "E, Dr. X", 1, None), (6, "nobody", 3, None)]
    found = {r.PassengerId: (r.title, r.Age, r.imputed) for r in with_imputed_ages(spark.createDataFrame(rows, "PassengerId long, Name string, Pclass int, Age int")).collect()}
    assert found == {1: ("Mr", 20.0, False), 2: ("Mr", 31.0, False), 3: ("Mr", 25.5, True), 4: ("Mr", 25.5, True), 5: ("Dr", 25.5, True), 6: (None, 25.5, True)}


def test_segments_add_up_to_the_whole_log(spark, curated, sf0001):
    _, table, _ = curated
    log = read_table(spark, sf0001, "model_outputs")
    sums = errors_by_segment(log, table).groupBy("model_id").agg(*(F.sum(c).alias(c) for c in ("totalResults", "correct", "wrong")))
    whole = evaluation_by_model(spark, sf0001).select(sums.columns)
    assert {tuple(r) for r in sums.collect()} == {tuple(r) for r in whole.collect()}
    assert set(table.columns) == set(PASSENGER_COLUMNS)
