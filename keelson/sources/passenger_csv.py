"""Passenger CSV ingestion.

Files are read as text lines and each line is parsed with Spark's CSV parser
(``from_csv``) into the twelve declared columns as strings, bound by position.
Numeric columns are then typed with the strict casts of
:mod:`keelson.functions.casts`. Typing after parsing, rather than handing a
typed schema to the CSV reader, makes malformed-row detection independent of
which columns a later query happens to select, and keeps the original line
text so that rejected lines can be quarantined verbatim.

CSV rules:

* header lines (equal to the declared header) are skipped wherever they occur,
  and so are blank lines; a trailing carriage return is part of the line break;
* fields split on commas outside double quotes, a doubled quote inside quotes
  is one quote, and the outer quotes are removed;
* an empty field is null and nothing is trimmed;
* missing trailing fields are null and extra fields are ignored;
* integers must look like ``[+-]?[0-9]+`` and fit their type, decimals like
  ``[+-]?digits[.digits]``.

Malformed-line policy (``on_malformed``): ``"null"`` keeps the row with the
failing fields nulled; ``"drop"`` removes the row. :func:`malformed_lines`
lists exactly the lines that ``"drop"`` removes, with the failing columns.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions.casts import failed_cast, strict_cast
from keelson.schema import PASSENGER_FIELDS, PASSENGER_HEADER

# Options for Spark's CSV parser: double quotes quote fields and a doubled
# quote inside a quoted field stands for one quote character.
CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}

# Options that make the CSV reader return whole lines: a carriage return always ends a line, so as
# a separator it never cuts one. The first line of each file is skipped as its header.
LINE_OPTIONS = {"header": "true", "sep": "\r", "quote": "", "escape": "\x02", "comment": "", "maxCharsPerColumn": "-1"}

_RAW = "_raw_"


def _string_schema(fields: tuple[tuple[str, T.DataType], ...]) -> str:
    return ", ".join(f"`{_RAW}{name}` STRING" for name, _ in fields)


def csv_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The text lines of the CSV files at ``path`` with the name of their file.

    Columns: ``file_name`` (base name of the file) and ``line`` (the text
    without its line break). The first line of every file is left out. Large files are split across tasks. Raises
    ``FileNotFoundError`` when ``path`` does not exist.
    """
    try:
        text = spark.read.schema("value STRING").options(**LINE_OPTIONS).csv(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error):
            raise FileNotFoundError(f"File {path} does not exist") from error
        raise
    return text.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("line"),
    )


def parse_passenger_lines(
    lines: DataFrame,
    *,
    line_col: str = "line",
    fields: tuple[tuple[str, T.DataType], ...] = PASSENGER_FIELDS,
    header: str = PASSENGER_HEADER,
    keep: tuple[str, ...] = ("file_name",),
    line_number_col: str | None = None,
) -> DataFrame:
    """Parse CSV text lines into typed columns plus a ``bad_columns`` array.

    ``lines`` holds one text line per row in ``line_col``. Header and blank
    lines are removed; when the lines carry their 1-based position in their
    file (``line_number_col``, as a table of landed lines does), line 1 of
    every file is removed whatever it holds. The result has the ``keep`` columns, the original line
    as ``line``, the declared columns typed under the strict rules (failing
    fields null) and ``bad_columns``, the names of the non-empty fields that
    failed their type, in schema order.
    """
    text = F.regexp_replace(F.col(line_col), "\r$", "")
    data_lines = lines if line_number_col is None else lines.where(F.col(line_number_col) != F.lit(1))
    data = data_lines.select(*keep, text.alias("line")).where(
        ~F.col("line").rlike(r"^[ \t]*$") & (F.col("line") != F.lit(header))
    )
    # The parse is one generator output, so filters on its fields (the
    # malformed-line policy) stay above it and each line is parsed once.
    parsed = data.select(
        *keep,
        "line",
        F.inline(F.array(F.from_csv(F.col("line"), _string_schema(fields), CSV_OPTIONS))),
    )
    raw = {name: F.col(f"`{_RAW}{name}`") for name, _ in fields}
    typed = [strict_cast(raw[name], dtype).alias(name) for name, dtype in fields]
    bad = F.array_compact(
        F.array(*[F.when(failed_cast(raw[name], dtype), F.lit(name)) for name, dtype in fields])
    )
    return parsed.select(*keep, "line", *typed, bad.alias("bad_columns"))


def _columns(fields: tuple[tuple[str, T.DataType], ...]) -> list[str]:
    return [name for name, _ in fields]


def apply_malformed_policy(
    parsed: DataFrame,
    on_malformed: str,
    fields: tuple[tuple[str, T.DataType], ...] = PASSENGER_FIELDS,
) -> DataFrame:
    """Typed rows of parsed lines under the ``"null"`` or ``"drop"`` policy."""
    if on_malformed == "null":
        kept = parsed
    elif on_malformed == "drop":
        kept = parsed.where(F.size("bad_columns") == 0)
    else:
        raise ValueError(f"on_malformed must be 'null' or 'drop', got {on_malformed!r}")
    return kept.select(*_columns(fields))


def read_passenger_csv(
    spark: SparkSession,
    path: str | list[str],
    *,
    on_malformed: str = "drop",
    fields: tuple[tuple[str, T.DataType], ...] = PASSENGER_FIELDS,
) -> DataFrame:
    """Read passenger CSV files into the declared, typed columns.

    ``on_malformed="drop"`` (the default, as the survival jobs use) removes
    lines with a non-empty field that fails its type; ``"null"`` keeps them
    with that field nulled.
    """
    parsed = parse_passenger_lines(csv_lines(spark, path), fields=fields)
    return apply_malformed_policy(parsed, on_malformed, fields)


def malformed_lines(
    spark: SparkSession,
    path: str | list[str],
    *,
    fields: tuple[tuple[str, T.DataType], ...] = PASSENGER_FIELDS,
) -> DataFrame:
    """Data lines that the ``"drop"`` policy removes: file, line and failing columns."""
    parsed = parse_passenger_lines(csv_lines(spark, path), fields=fields)
    return parsed.where(F.size("bad_columns") > 0).select("file_name", "line", "bad_columns")


def split_by_policy(parsed: DataFrame, fields=PASSENGER_FIELDS) -> tuple[DataFrame, DataFrame]:
    """Typed rows that parse cleanly, and the quarantine of the others."""
    ok: Column = F.size("bad_columns") == 0
    good = parsed.where(ok).select(*_columns(fields))
    quarantine = parsed.where(~ok).select("file_name", "line", "bad_columns")
    return good, quarantine


def ingest_passenger_csv(
    spark: SparkSession,
    path: str | list[str],
    table_path: str,
    quarantine_path: str,
    *,
    mode: str = "errorifexists",
    fields: tuple[tuple[str, T.DataType], ...] = PASSENGER_FIELDS,
) -> tuple[str, str]:
    """Write the typed table and the quarantine of malformed lines as Parquet.

    Every data line lands in exactly one of the two outputs. Each output reads
    and parses the files by itself, which costs less than keeping all lines.
    """
    good, quarantine = split_by_policy(parse_passenger_lines(csv_lines(spark, path), fields=fields), fields)
    good.write.mode(mode).parquet(table_path)
    quarantine.write.mode(mode).parquet(quarantine_path)
    return table_path, quarantine_path
