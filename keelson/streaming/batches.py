"""Idempotent per-micro-batch output folders."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

BATCH_COLUMN = "batch_id"


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch to its own folder, replacing a partial earlier attempt."""
    df.write.mode("overwrite").parquet(batch_folder(path, batch_id))


def changelog_sink(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch's rows under its batch id."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)

    return sink


def with_trigger(writer: DataStreamWriter, available_now: bool, interval: str) -> DataStreamWriter:
    """Run until the input present at start is processed, or every ``interval``."""
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All rows written by the batches, without the batch id."""
    return spark.read.parquet(path).drop(BATCH_COLUMN)


def read_changelog(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The latest version of each key from an update-mode changelog."""
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in (*keys, BATCH_COLUMN)]
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_latest")
    )
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in values])
