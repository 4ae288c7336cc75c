"""Continuous ingestion of passenger CSV files landing in a folder.

The file source remembers which files it has processed in the checkpoint,
so each file is read once across restarts. Each micro-batch is parsed once
(persisted for the two writes); clean rows go to the typed table and lines
with an unparsable number to the quarantine, never to both. The writes go to
folders named after the micro-batch id, so a batch that Spark replays after a
failure replaces its own partial output instead of duplicating it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from keelson.schema import PASSENGER_FIELDS
from keelson.sources.passenger_csv import LINE_OPTIONS, parse_passenger_lines, split_by_policy
from keelson.streaming.batches import read_batches, with_trigger, write_batch


def start_csv_ingest(
    spark: SparkSession,
    landing_path: str,
    table_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    *,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
    fields: tuple[tuple[str, T.DataType], ...] = PASSENGER_FIELDS,
) -> StreamingQuery:
    """Start ingesting the CSV files of ``landing_path``; returns the running query."""
    reader = spark.readStream.format("csv").schema("value STRING").options(**LINE_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.load(landing_path).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line")
    )

    def ingest(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_passenger_lines(batch, fields=fields).persist()
        try:
            good, quarantine = split_by_policy(parsed, fields)
            write_batch(good, table_path, batch_id)
            write_batch(quarantine, quarantine_path, batch_id)
        finally:
            parsed.unpersist()

    writer = lines.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint_path)
    return with_trigger(writer, available_now, interval).start()


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The typed rows (or quarantined lines) written so far."""
    return read_batches(spark, table_path)
