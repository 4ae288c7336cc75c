"""Locating shared storage for job outputs, checkpoints and stream state.

On a cluster, every file a job writes must live on storage that all
executors see. The session's ``spark.checkpoint.dir`` names such a folder;
jobs that need scratch or output space take it from there. Only a session that
runs on one machine, where every folder is shared, gets a new temporary one
when it names none.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none, a local session gets a new temporary folder as
    its checkpoint folder; on a cluster this raises ``RuntimeError``.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        checkpoint = spark.sparkContext.getCheckpointDir()
        configured = checkpoint if checkpoint else None
    if not configured and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="keelson-"))
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on shared "
            "storage that every executor can read and write"
        )
    return configured.rstrip("/")


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique sub-folder name of the shared folder for one run."""
    return f"{shared_work_dir(spark)}/keelson-{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet below ``spark.checkpoint.dir`` and read back.

    Later steps read the files instead of repeating the work, also after executors are lost.
    """
    path = fresh_work_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
