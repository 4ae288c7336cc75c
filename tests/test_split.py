"""Hash and random splits: reproducibility, completeness and partition independence."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from keelson.functions.splits import hash_fraction_threshold
from keelson.operators.split import hash_split, with_hash_side, with_random_side


def test_threshold_for_seventy_percent():
    assert hash_fraction_threshold(0.7) == "b3333333"
    assert hash_fraction_threshold(0.0) == "00000000"


def test_hash_side_matches_md5_and_ignores_partitioning(spark):
    df = spark.range(0, 3000).withColumnRenamed("id", "k")
    one = {r.k: r.side for r in with_hash_side(df.repartition(1), "k", 5043, 0.7).collect()}
    many = {r.k: r.side for r in with_hash_side(df.repartition(7), "k", 5043, 0.7).collect()}
    assert one == many
    for k in (0, 1, 2, 99, 2999):
        digest = hashlib.md5(f"5043:{k}".encode()).hexdigest()[:8]
        assert one[k] == ("train" if digest < "b3333333" else "test")
    share = sum(1 for s in one.values() if s == "train") / len(one)
    assert 0.65 < share < 0.75


def test_hash_split_is_disjoint_and_complete(spark):
    df = spark.range(0, 1000).withColumnRenamed("id", "k").union(spark.createDataFrame([(None,)], "k long"))
    train, test = hash_split(df, "k", 5043, 0.7)
    a = {r.k for r in train.collect()}
    b = {r.k for r in test.collect()}
    assert not a & b and a | b == set(range(1000))


def test_random_side_is_repeatable(spark):
    df = spark.range(0, 20000, numPartitions=4)
    first = with_random_side(df, [0.7, 0.3], 5043).collect()
    second = with_random_side(df, [0.7, 0.3], 5043).collect()
    assert first == second
    share = sum(1 for r in first if r.side == "train") / len(first)
    assert abs(share - 0.7) < 0.01
    assert len({r.id for r in first}) == 20000


def test_random_split_report_shares(spark, sf001):
    from keelson.plans.manifest_reports import random_split_sides

    sides = random_split_sides(spark, sf001)
    total = sides.count()
    train = sides.where(F.col("side") == "train").count()
    assert abs(train / total - 0.7) <= 0.01
    assert sides.where(F.col("PassengerId").isNull()).count() == 0
