"""Decomposition of space-separated code lists such as cabin numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def code_list_parts(
    codes: Column,
    *,
    missing_letter: str = "X",
    missing_rest: str = "-1",
    missing_count: int = 0,
) -> tuple[Column, Column, Column]:
    """Split a code list like ``"C23 C25 C27"`` into three columns.

    Returns ``(letter, rest, count)``: the first character of the first code,
    the remainder of the first code (``""`` when it is a bare letter) and the
    number of codes. The value is trimmed of leading and trailing spaces and
    then split on single spaces, so doubled inner spaces count an empty code.
    A null or blank value gives the three ``missing_*`` defaults.
    """
    cleaned = F.nullif(F.trim(codes), F.lit(""))
    first = F.substring_index(cleaned, " ", 1)
    present = cleaned.isNotNull()
    letter = F.when(present, F.substring(first, 1, 1)).otherwise(F.lit(missing_letter))
    rest = F.when(present, F.substr(first, F.lit(2))).otherwise(F.lit(missing_rest))
    count = F.when(present, F.size(F.split(cleaned, " "))).otherwise(F.lit(missing_count))
    return letter, rest, count.cast("int")
