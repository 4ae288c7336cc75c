"""Merging newly delivered CSV files into the curated passenger table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.plans.curation import NO_KEY, curate_manifest, standardized
from keelson.plans.tables import read_table
from keelson.schema import PASSENGER_COLUMNS
from keelson.sources.passenger_csv import parse_passenger_lines
from keelson.sources.storage import fresh_work_dir

MALFORMED = "unparsable number"


def merge_deliveries(passengers: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The passenger table after the delivered lines, and the lines that were set aside, with the reason.

    ``lines`` holds the text lines of CSV files: ``file_name``, ``line_no`` (from 1) and ``line``. Files count in
    the order of their names, compared byte by byte. A passenger's last good line replaces their whole
    row, nulls included, or adds it. Lines with an unparsable number or without a key change nothing.
    Merging the same files again gives the same table. Each task keeps only the last line of a passenger
    before the shuffle.
    """
    parsed = parse_passenger_lines(lines, keep=("file_name", "line_no"), line_number_col="line_no")
    reason = F.when(F.size("bad_columns") > 0, MALFORMED).when(F.col("PassengerId").isNull(), NO_KEY)
    judged = parsed.withColumn("reason", reason)
    good = standardized(judged.where("reason IS NULL"))
    last = good.groupBy("PassengerId").agg(F.max(F.struct("file_name", "line_no", F.struct(*PASSENGER_COLUMNS).alias("row"))).alias("last")).select("last.row.*")
    kept = passengers.join(last.select("PassengerId"), "PassengerId", "left_anti")
    return kept.select(*PASSENGER_COLUMNS).unionByName(last), judged.where("reason IS NOT NULL").select("file_name", "line_no", "line", "reason")


def merge_csv_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated passengers with all deliveries merged in, written to the shared folder and read back."""
    merged, aside = merge_deliveries(curate_manifest(spark, tables_dir), read_table(spark, tables_dir, "manifest_csv"))
    out = fresh_work_dir(spark, "merged")
    merged.write.parquet(f"{out}/passengers")
    aside.write.parquet(f"{out}/aside")
    return spark.read.parquet(f"{out}/passengers")
