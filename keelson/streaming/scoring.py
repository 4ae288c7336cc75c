"""Scoring passenger rows as they arrive, with a model known up front."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from keelson.streaming.batches import with_trigger


def start_stream_scoring(
    spark: SparkSession,
    source_path: str,
    schema: T.StructType,
    score: Callable[[DataFrame], DataFrame],
    output_path: str,
    checkpoint_path: str,
    *,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Read Parquet files from ``source_path`` as a stream, apply ``score`` and
    append the result to Parquet at ``output_path``.

    ``score`` is any stateless DataFrame function (for example a supplied
    logistic model's scoring projection). The file sink commits each batch
    exactly once, and the checkpoint lets a restarted query resume where it
    stopped.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    scored = score(reader.parquet(source_path))
    writer = (
        scored.writeStream.format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    return with_trigger(writer, available_now, interval).start()
