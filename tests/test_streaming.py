"""Streaming jobs, stopped and restarted from their checkpoints, must give
exactly the batch results: nothing lost, nothing counted twice."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from keelson.operators.metrics import evaluation_by_group
from keelson.plans.model_reports import logistic_scoring, supplied_model
from keelson.plans.tables import read_table
from keelson.schema import PASSENGER_HEADER
from keelson.sources.passenger_csv import malformed_lines, read_passenger_csv
from keelson.streaming.batches import read_batches, read_changelog
from keelson.streaming.csv_ingest import start_csv_ingest
from keelson.streaming.evaluation import daily_evaluation, read_daily_evaluation, start_daily_evaluation, start_running_evaluation
from keelson.streaming.scoring import start_stream_scoring


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


# Made-up passenger lines for the test, two of them malformed.
FIRST = "\n".join([PASSENGER_HEADER, '1,0,3,"A, B.",male,22,1,0,T1,7.5,,S', '2,1,1,"C, D.",female,28.5,0,0,T2,9.0,C85,C']) + "\n"
SECOND = "\r\n".join([PASSENGER_HEADER, '3,1,2,"E, F.",female,,0,2,T3,13.0,,Q', '4,0,3rd,"G, H.",male,30,0,0,T4,8.0,,S', '3,1,2,"E, F.",female,,0,2,T3,13.0,,Q']) + "\r\n"


def test_csv_ingest_restarts_without_loss_or_duplicates(spark, tmp_path):
    landing, table, quarantine, checkpoint = (str(tmp_path / p) for p in ("in", "table", "bad", "ck"))
    os.makedirs(landing)
    (tmp_path / "in" / "first.csv").write_text(FIRST)
    _run(start_csv_ingest(spark, landing, table, quarantine, checkpoint))
    (tmp_path / "in" / "second.csv").write_text(SECOND)
    _run(start_csv_ingest(spark, landing, table, quarantine, checkpoint))
    _run(start_csv_ingest(spark, landing, table, quarantine, checkpoint))
    assert _rows(read_batches(spark, table)) == _rows(read_passenger_csv(spark, landing, on_malformed="drop"))
    assert _rows(read_batches(spark, quarantine)) == _rows(malformed_lines(spark, landing))
    assert read_batches(spark, table).count() == 3


def _land_parts(table, folder, column, n):
    """Write ``table`` as ``n`` Parquet files in order of ``column`` (one file per slice)."""
    os.makedirs(folder, exist_ok=True)
    ordered = table.sort_by(column) if column else table
    size = -(-ordered.num_rows // n)
    names = []
    for i in range(n):
        name = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(ordered.slice(i * size, size), name)
        names.append(name)
    return names


def test_stream_scoring_equals_batch_scoring(spark, sf0001, tmp_path):
    source = pq.read_table(f"{sf0001}/manifest.parquet")
    staging, landing = tmp_path / "staging", str(tmp_path / "in")
    parts = _land_parts(source, str(staging), None, 3)
    os.makedirs(landing)
    model = supplied_model(spark, sf0001, "logit_v1")
    manifest = read_table(spark, sf0001, "manifest")
    output, checkpoint = str(tmp_path / "out"), str(tmp_path / "ck")
    for part in parts:
        os.rename(part, os.path.join(landing, os.path.basename(part)))
        _run(start_stream_scoring(spark, landing, manifest.schema, logistic_scoring(model), output, checkpoint))
    assert _rows(spark.read.parquet(output)) == _rows(logistic_scoring(model)(manifest))


@pytest.fixture()
def log_landing(spark, sf001, tmp_path):
    table = pq.read_table(f"{sf001}/model_outputs.parquet")
    parts = _land_parts(table, str(tmp_path / "staging"), "received_at", 6)
    landing = str(tmp_path / "in")
    os.makedirs(landing)
    return parts, landing, read_table(spark, sf001, "model_outputs")


def _feed(parts, landing, start):
    for i, part in enumerate(parts):
        os.rename(part, os.path.join(landing, os.path.basename(part)))
        if i % 2 == 1:
            _run(start())


@pytest.mark.parametrize("order", [(0, 1, 2, 3, 4, 5), (5, 4, 3, 2, 1, 0), (3, 0, 5, 1, 4, 2)])
def test_daily_evaluation_stream_equals_batch_in_any_order(spark, log_landing, tmp_path, order):
    parts, landing, log = log_landing
    output, checkpoint = str(tmp_path / "out"), str(tmp_path / "ck")
    _feed([parts[k] for k in order], landing, lambda: start_daily_evaluation(spark, landing, log.schema, output, checkpoint, max_files_per_trigger=1))
    streamed = read_daily_evaluation(spark, output)
    assert _rows(streamed) == _rows(daily_evaluation(log))
    late = log.where("received_at > scored_at + INTERVAL 24 HOURS").count()
    assert late > 0 and streamed.groupBy().sum("n").first()[0] < log.select("output_id").distinct().count()


def test_running_evaluation_stream_equals_batch(spark, log_landing, tmp_path):
    parts, landing, log = log_landing
    output, checkpoint = str(tmp_path / "out"), str(tmp_path / "ck")
    _feed(parts, landing, lambda: start_running_evaluation(spark, landing, log.schema, output, checkpoint, max_files_per_trigger=2))
    streamed = read_changelog(spark, output, ["model_id"])
    assert _rows(streamed) == _rows(evaluation_by_group(log, ["model_id"]))


def test_daily_batch_form_uses_the_earliest_copy(spark):
    # Made-up log rows: an on-time event and its re-send, a late event, an
    # unlabelled event, and an id whose first copy is late while a later,
    # different copy is on time (the id is late and never counts).
    rows = [
        (1, "m", 1, 1.0, 1.0, 0.5, "2026-03-01 10:00:00", "2026-03-01 10:00:05"),
        (1, "m", 1, 1.0, 1.0, 0.5, "2026-03-01 10:00:00", "2026-03-02 09:00:00"),
        (2, "m", 2, 0.0, 1.0, 0.5, "2026-03-01 23:00:00", "2026-03-03 00:00:00"),
        (3, "m", 3, None, 1.0, 0.5, "2026-03-02 01:00:00", "2026-03-02 01:00:01"),
        (4, "m", 4, 1.0, 1.0, 0.5, "2026-03-01 01:00:00", "2026-03-03 01:00:00"),
        (4, "m", 4, 0.0, 0.0, 0.5, "2026-03-03 12:00:00", "2026-03-03 12:00:01"),
    ]
    df = spark.createDataFrame(rows, "output_id long, model_id string, PassengerId long, label double, prediction double, raw_score double, scored_at string, received_at string")
    df = df.selectExpr("output_id", "model_id", "PassengerId", "label", "prediction", "raw_score",
                       "to_timestamp(scored_at) AS scored_at", "to_timestamp(received_at) AS received_at")
    got = {(r.day.isoformat(), r.n, r.correct, r.tp) for r in daily_evaluation(df).collect()}
    assert got == {("2026-03-01", 1, 1, 1), ("2026-03-02", 1, 0, 0)}
