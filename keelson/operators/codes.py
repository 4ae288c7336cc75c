"""Code-list parsing as a table operator."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions.codes import code_list_parts


def parse_code_list(
    df: DataFrame,
    key: str = "PassengerId",
    codes: str = "Cabin",
    names: tuple[str, str, str] = ("Char", "CharRest", "Cabins"),
) -> DataFrame:
    """One row per input row: the key and the three parts of the code list.

    See :func:`keelson.functions.codes.code_list_parts` for the parsing rules.
    """
    letter, rest, count = code_list_parts(F.col(codes))
    return df.select(
        F.col(key),
        letter.alias(names[0]),
        rest.alias(names[1]),
        count.alias(names[2]),
    )


def with_code_list(
    df: DataFrame,
    codes: str = "Cabin",
    names: tuple[str, str, str] = ("Char", "CharRest", "Cabins"),
) -> DataFrame:
    """Add the three code-list parts to every row, without a join."""
    letter, rest, count = code_list_parts(F.col(codes))
    return df.withColumns({names[0]: letter, names[1]: rest, names[2]: count})
