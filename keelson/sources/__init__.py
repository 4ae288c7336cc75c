"""Data sources: passenger CSV ingestion and shared-storage helpers."""

from keelson.sources.passenger_csv import (
    csv_lines,
    ingest_passenger_csv,
    malformed_lines,
    parse_passenger_lines,
    read_passenger_csv,
)
from keelson.sources.storage import fresh_work_dir, shared_work_dir

__all__ = [
    "csv_lines",
    "ingest_passenger_csv",
    "malformed_lines",
    "parse_passenger_lines",
    "read_passenger_csv",
    "shared_work_dir",
    "fresh_work_dir",
]
