"""Size-checked broadcast and the spreading of small training inputs."""

from __future__ import annotations

from keelson.operators.broadcast import bounded_broadcast
from keelson.operators.training import fit_linear_classifier


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_table_is_broadcast_and_large_one_is_not(spark):
    big = spark.range(0, 5000).withColumnRenamed("id", "k")
    small = spark.range(0, 10).withColumnRenamed("id", "k")
    joined = big.join(bounded_broadcast(small, max_rows=100), "k")
    assert joined.count() == 10
    assert "BroadcastExchange" in _plan(joined)
    unchanged = bounded_broadcast(big, max_rows=100)
    assert unchanged is big


class _CountsPartitions:
    """Stands in for an estimator: "fits" the number of partitions of its training rows."""

    def estimator(self, features, label):
        return self

    def fit(self, train):
        return train.rdd.getNumPartitions()


def test_training_rows_are_spread_only_on_request(spark):
    rows = spark.range(100).selectExpr("id AS features", "id AS label")
    for given in (1, 3, 40):
        train = rows.repartition(given)
        assert fit_linear_classifier(train, _CountsPartitions()) == given
        assert fit_linear_classifier(train, _CountsPartitions(), partitions=5) == 5
