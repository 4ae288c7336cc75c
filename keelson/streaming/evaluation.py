"""Evaluation of a scoring log read as a stream.

``start_daily_evaluation`` keeps a ledger of scoring events: each micro-batch
appends its earliest received copy of every ``output_id``, without any stream
state. ``read_daily_evaluation`` takes the earliest copy of each event over
the whole ledger, leaves out events whose earliest copy was received more
than ``lateness_hours`` after it was scored, and counts the rest per model
and UTC day of ``scored_at``. The result equals :func:`daily_evaluation` in
whatever order the log arrives.

``start_running_evaluation`` keeps running per-model totals over every row,
however late, and re-emits a model's totals whenever its rows arrive; the
state is one row per model. Its changelog holds the latest totals per model.

Every micro-batch writes into its own folder named by batch id, overwritten
if Spark replays the batch, so restarts neither lose nor repeat counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from keelson.operators.metrics import evaluation_by_group
from keelson.streaming.batches import changelog_sink, read_batches, read_changelog, with_trigger, write_batch

__all__ = [
    "daily_evaluation",
    "read_changelog",
    "read_daily_evaluation",
    "start_daily_evaluation",
    "start_running_evaluation",
    "DAILY_OUTPUTS",
]

DAILY_OUTPUTS = ("n", "correct", "tp", "tn", "fp", "fn")


def _utc_day(ts) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def _on_time(events: DataFrame, lateness_hours: int) -> DataFrame:
    limit = F.col("scored_at") + F.make_dt_interval(hours=F.lit(lateness_hours))
    return events.where(F.col("received_at") <= limit)


def _daily_counts(events: DataFrame) -> DataFrame:
    """Per model and UTC day of scored_at: events, correct ones and the four cells."""
    y, p = F.col("label"), F.col("prediction")
    grouped = events.groupBy("model_id", _utc_day(F.col("scored_at")).alias("day"))
    return grouped.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(p == y).alias("correct"),
        F.count_if((y == 1.0) & (p == 1.0)).alias("tp"),
        F.count_if((y == 0.0) & (p == 0.0)).alias("tn"),
        F.count_if((y == 0.0) & (p == 1.0)).alias("fp"),
        F.count_if((y == 1.0) & (p == 0.0)).alias("fn"),
    )


EVENT_FIELDS = ("received_at", "scored_at", "model_id", "label", "prediction")


def first_copies(events: DataFrame) -> DataFrame:
    """The earliest received copy of each ``output_id``, ties broken by the remaining fields."""
    first = events.groupBy("output_id").agg(F.min(F.struct(*EVENT_FIELDS)).alias("_first"))
    return first.select("output_id", "_first.*")


def daily_evaluation(events: DataFrame, lateness_hours: int = 24) -> DataFrame:
    """Batch form of the daily evaluation, independent of arrival order.

    Each output_id is represented by its earliest received copy (ties broken
    by the remaining fields); the event is kept when that copy is on time.
    """
    return _daily_counts(_on_time(first_copies(events), lateness_hours))


def start_daily_evaluation(
    spark: SparkSession,
    source_path: str,
    schema: T.StructType,
    output_path: str,
    checkpoint_path: str,
    *,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start keeping the ledger of scoring events of the log files at ``source_path``.

    Read the result with ``read_daily_evaluation(spark, output_path)``.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))

    def add_to_ledger(batch: DataFrame, batch_id: int) -> None:
        write_batch(first_copies(batch), output_path, batch_id)

    writer = reader.parquet(source_path).writeStream.foreachBatch(add_to_ledger)
    return with_trigger(writer.option("checkpointLocation", checkpoint_path), available_now, interval).start()


def read_daily_evaluation(spark: SparkSession, ledger_path: str, lateness_hours: int = 24) -> DataFrame:
    """The daily evaluation of all events in the ledger so far."""
    return daily_evaluation(read_batches(spark, ledger_path), lateness_hours)


def start_running_evaluation(
    spark: SparkSession,
    source_path: str,
    schema: T.StructType,
    output_path: str,
    checkpoint_path: str,
    *,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the running per-model evaluation of the log files at ``source_path``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    totals = evaluation_by_group(reader.parquet(source_path), ["model_id"])
    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(changelog_sink(output_path))
        .option("checkpointLocation", checkpoint_path)
    )
    return with_trigger(writer, available_now, interval).start()


# The daily evaluation in SQL over a view named model_outputs (the batch form's result).
DAILY_EVALUATION_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY output_id
           ORDER BY received_at, scored_at, model_id, label NULLS FIRST, prediction NULLS FIRST) AS copy
  FROM model_outputs
), kept AS (
  SELECT * FROM ranked
  WHERE copy = 1 AND received_at <= scored_at + INTERVAL 24 HOUR
)
SELECT model_id, CAST(timezone('UTC', scored_at) AS DATE) AS day,
       count(*) AS n,
       count(*) FILTER (WHERE prediction = label) AS correct,
       count(*) FILTER (WHERE label = 1.0 AND prediction = 1.0) AS tp,
       count(*) FILTER (WHERE label = 0.0 AND prediction = 0.0) AS tn,
       count(*) FILTER (WHERE label = 0.0 AND prediction = 1.0) AS fp,
       count(*) FILTER (WHERE label = 1.0 AND prediction = 0.0) AS fn
FROM kept
GROUP BY 1, 2
"""
