"""Physical-plan properties that matter at scale: one scan, filters and
column pruning pushed into the Parquet reader, no Python evaluation, one
aggregate for many metrics, and no shuffle of raw rows by a hot key."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from keelson.operators.auc import exact_roc_auc
from keelson.plans import manifest_reports as mr
from keelson.plans import model_reports as md
from keelson.plans import scoring_log as sl

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


@pytest.fixture(autouse=True)
def full_scan_metadata(spark):
    """Print scan schemas and filters in full rather than truncated."""
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", previous)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(plan: str) -> int:
    return len(re.findall(r"FileScan parquet", plan))


@pytest.mark.parametrize(
    "report",
    [mr.passenger_feature_table, mr.assembled_features, md.svm_scores, md.logistic_scores, md.all_model_scores],
    ids=lambda f: f.__name__,
)
def test_feature_and_scoring_plans_scan_once_narrow(spark, sf001, report):
    plan = plan_text(report(spark, sf001))
    assert scans(plan) == 1
    assert not any(node in plan for node in PYTHON_NODES)
    read_schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    for unused in ("Name", "Ticket", "Fare", "Cabin"):
        assert f"{unused}:" not in read_schema
    assert "Exchange" not in plan


def test_scoring_filters_reach_the_scan(spark, sf001):
    plan = plan_text(md.svm_scores(spark, sf001))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
    for column in ("Pclass", "SibSp", "Parch"):
        assert f"IsNotNull({column})" in pushed


@pytest.mark.parametrize(
    "report",
    [sl.log_evaluation_summary, sl.evaluation_by_model, sl.log_hard_roc_auc],
    ids=lambda f: f.__name__,
)
def test_metrics_are_one_aggregate_over_one_scan(spark, sf001, report):
    plan = plan_text(report(spark, sf001)).split("Initial Plan")[-1]
    assert scans(plan) == 1
    assert len(re.findall(r"Exchange ", plan)) == 1
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize(
    "report", [md.svm_fixed_model_evaluation, md.logistic_fixed_model_evaluation], ids=lambda f: f.__name__
)
def test_fixed_model_evaluation_reads_the_table_once(spark, sf001, report):
    plan = plan_text(report(spark, sf001)).split("Initial Plan")[-1]
    assert scans(plan) == 1
    assert not any(node in plan for node in PYTHON_NODES)
    # The only shuffle of passenger rows is the partial-aggregated table of counts.
    first_exchange = plan.rfind("Exchange ")
    assert "HashAggregate" in plan[first_exchange:]


def shuffles_raw_rows_by_model(plan: str) -> bool:
    """Whether rows that no aggregate has reduced are shuffled by the model alone."""
    lines = plan.splitlines()
    for k, line in enumerate(lines):
        if re.search(r"Exchange hashpartitioning\(model_id#\d+, \d+\)", line):
            below = next(node for node in lines[k + 1 :] if "Project" not in node and "Sort" not in node)
            if "Aggregate" not in below:
                return True
    return False


def test_exact_auc_never_shuffles_rows_by_model_alone(spark, sf001):
    log = spark.read.parquet(f"{sf001}/model_outputs.parquet")
    plan = plan_text(exact_roc_auc(log, ["model_id"], "raw_score", "label", rows_per_bucket=1000))
    assert "BroadcastHashJoin" in plan and not shuffles_raw_rows_by_model(plan)
    assert not any(node in plan for node in PYTHON_NODES)
    ranked = log.withColumn("rank", F.rank().over(Window.partitionBy("model_id").orderBy("raw_score")))
    assert shuffles_raw_rows_by_model(plan_text(ranked))


def test_csv_parse_stays_in_the_jvm(spark, tmp_path):
    from keelson.sources.passenger_csv import read_passenger_csv

    (tmp_path / "a.csv").write_text("PassengerId,Survived\n1,0\n")
    plan = plan_text(read_passenger_csv(spark, str(tmp_path)))
    assert "from_csv" in plan
    assert not any(node in plan for node in PYTHON_NODES)
