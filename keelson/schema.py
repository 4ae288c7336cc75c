"""Declared schemas and names shared by the passenger-survival workload."""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve columns of the passenger CSV, in file order, with their declared types.
PASSENGER_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("PassengerId", T.LongType()),
    ("Survived", T.IntegerType()),
    ("Pclass", T.IntegerType()),
    ("Name", T.StringType()),
    ("Sex", T.StringType()),
    ("Age", T.IntegerType()),
    ("SibSp", T.IntegerType()),
    ("Parch", T.IntegerType()),
    ("Ticket", T.StringType()),
    ("Fare", T.DoubleType()),
    ("Cabin", T.StringType()),
    ("Embarked", T.StringType()),
)

PASSENGER_COLUMNS: tuple[str, ...] = tuple(name for name, _ in PASSENGER_FIELDS)

PASSENGER_SCHEMA = T.StructType(
    [T.StructField(name, dtype, True) for name, dtype in PASSENGER_FIELDS]
)

# The header line that every passenger CSV file starts with.
PASSENGER_HEADER = ",".join(PASSENGER_COLUMNS)

# Output schema of code-list parsing: key, deck letter, rest of first code, code count.
CABIN_SCHEMA = T.StructType(
    [
        T.StructField("PassengerId", T.LongType(), True),
        T.StructField("Char", T.StringType(), True),
        T.StructField("CharRest", T.StringType(), True),
        T.StructField("Cabins", T.IntegerType(), True),
    ]
)
