"""Structured Streaming jobs: CSV ingestion, scoring and evaluation.

Every job keeps its progress in a checkpoint folder, so it can be stopped and
restarted without losing or repeating input, and writes its output
idempotently: either to Spark's exactly-once file sink, or from
``foreachBatch`` into one folder per micro-batch id, overwritten if Spark
replays that batch after a failure.
"""

from keelson.streaming.csv_ingest import read_ingested, start_csv_ingest
from keelson.streaming.evaluation import (
    daily_evaluation,
    read_changelog,
    read_daily_evaluation,
    start_daily_evaluation,
    start_running_evaluation,
)
from keelson.streaming.scoring import start_stream_scoring

__all__ = [
    "read_ingested",
    "start_csv_ingest",
    "daily_evaluation",
    "read_changelog",
    "read_daily_evaluation",
    "start_daily_evaluation",
    "start_running_evaluation",
    "start_stream_scoring",
]
