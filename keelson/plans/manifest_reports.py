"""Reports over the passenger table (``manifest``): projections, features,
code-list parsing, enrichment, labels, splits and data-quality checks.

Each function takes the folder of tables and returns a lazy DataFrame. The
``*_SQL`` constants state the same results in plain SQL over a view named
``manifest``; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.codes import parse_code_list, with_code_list
from keelson.operators.columns import drop_columns, fill_missing, select_columns
from keelson.operators.enrich import enrich_join
from keelson.operators.features import (
    assemble_features,
    feature_table,
    features_as_array,
    indicator_table,
    sqrt_feature_table,
)
from keelson.operators.labels import label_table, with_label_index
from keelson.operators.preview import preview_rows
from keelson.operators.quality import column_profile, duplicate_keys
from keelson.operators.split import with_hash_side, with_random_side
from keelson.plans.pipeline import eligible_rows
from keelson.plans.presets import (
    LABEL_COLUMN,
    PASSENGER_FEATURES,
    SCORING_REQUIRED,
    SPLIT_SEED,
    TRAIN_FRACTION,
)
from keelson.plans.tables import read_table
from keelson.schema import PASSENGER_COLUMNS

MANIFEST_TABLE = "manifest"
SPEC = PASSENGER_FEATURES


def _manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MANIFEST_TABLE)


def cabin_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PassengerId and Cabin of every row, the input of cabin parsing."""
    return select_columns(_manifest(spark, tables_dir), ["PassengerId", "Cabin"])


def modelling_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row without the identifier and text columns."""
    return drop_columns(_manifest(spark, tables_dir), SPEC.drop)


def indicator_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PassengerId and the 0/1 indicators of Sex and Embarked."""
    return indicator_table(_manifest(spark, tables_dir), SPEC)


def imputed_age_and_fare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row with null and NaN replaced by 0 in Age and Fare only."""
    return fill_missing(_manifest(spark, tables_dir), 0, ["Age", "Fare"])


def passenger_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model-ready feature table, keyed by PassengerId, with Survived."""
    return feature_table(_manifest(spark, tables_dir), SPEC, extra=[LABEL_COLUMN])


def parsed_cabins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deck letter, rest of the first code and number of codes of every row."""
    return parse_code_list(_manifest(spark, tables_dir))


def sqrt_age_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PassengerId and sqr_fare, the rounded square root of Age (0.0 if missing)."""
    return sqrt_feature_table(_manifest(spark, tables_dir), SPEC)


def cabin_enriched_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passenger rows joined with their parsed cabin rows on PassengerId."""
    manifest = _manifest(spark, tables_dir)
    return enrich_join(manifest, parse_code_list(manifest), ["PassengerId"])


def cabin_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 parsed cabin rows in key order (null keys excluded)."""
    parsed = parse_code_list(_manifest(spark, tables_dir)).where(F.col("PassengerId").isNotNull())
    return preview_rows(parsed, ["PassengerId", "Char", "CharRest", "Cabins"], 20)


def assembled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PassengerId and the ten features as an array, in model order."""
    rows = eligible_rows(_manifest(spark, tables_dir), SCORING_REQUIRED)
    table = feature_table(rows, SPEC)
    assembled = assemble_features(table, SPEC.feature_columns(), "features")
    return features_as_array(assembled.select("PassengerId", "features"))


def labelled_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PassengerId, Survived and its label index, for every labelled row."""
    labelled = eligible_rows(_manifest(spark, tables_dir), [LABEL_COLUMN])
    return with_label_index(labelled.select("PassengerId", LABEL_COLUMN), LABEL_COLUMN)


def survival_label_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each class value of Survived with its row count and label index."""
    return label_table(_manifest(spark, tables_dir), LABEL_COLUMN)


def hash_split_sides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PassengerId and its side of the reproducible 70/30 hash split."""
    keyed = with_hash_side(_manifest(spark, tables_dir), "PassengerId", SPLIT_SEED, TRAIN_FRACTION)
    return keyed.select("PassengerId", "side")


def random_split_sides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PassengerId and its side of the seeded random 70/30 split."""
    keyed = _manifest(spark, tables_dir).where(F.col("PassengerId").isNotNull()).select("PassengerId")
    return with_random_side(keyed, [TRAIN_FRACTION, 1.0 - TRAIN_FRACTION], SPLIT_SEED)


def manifest_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, nulls and distinct values of each of the twelve columns."""
    return column_profile(_manifest(spark, tables_dir), PASSENGER_COLUMNS)


def deck_survival_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survival rate per cabin deck letter and ticket class over labelled rows.

    The deck is the letter from cabin parsing ('X' when the cabin is
    missing), so this shows whether the code list carries signal beyond the
    class. One aggregate; rows without a label or class are left out.
    """
    manifest = _manifest(spark, tables_dir)
    labelled = with_code_list(eligible_rows(manifest, [LABEL_COLUMN, "Pclass"]))
    return labelled.groupBy(F.col("Char").alias("deck"), "Pclass").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col(LABEL_COLUMN).cast("double")).alias("survival_rate"),
    )


def duplicate_passenger_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys held by several rows, with how many distinct versions they have."""
    return duplicate_keys(_manifest(spark, tables_dir), "PassengerId")


_SQRT_AGE = "CASE WHEN Age >= 0 THEN round(sqrt(CAST(Age AS DOUBLE)), 6) ELSE 0.0 END"

_INDICATORS = """
CASE WHEN Sex = 'male' THEN 1 ELSE 0 END AS Gender_male,
CASE WHEN Sex = 'female' THEN 1 ELSE 0 END AS Gender_female,
CASE WHEN Embarked = 'C' THEN 1 ELSE 0 END AS Embarked_C,
CASE WHEN Embarked = 'S' THEN 1 ELSE 0 END AS Embarked_S,
CASE WHEN Embarked = 'Q' THEN 1 ELSE 0 END AS Embarked_Q
"""

_CABIN_PARTS = """
CASE WHEN c IS NULL THEN 'X' ELSE substr(split_part(c, ' ', 1), 1, 1) END AS Char,
CASE WHEN c IS NULL THEN '-1' ELSE substr(split_part(c, ' ', 1), 2) END AS CharRest,
CAST(CASE WHEN c IS NULL THEN 0 ELSE len(string_split(c, ' ')) END AS INTEGER) AS Cabins
"""

CABIN_INPUT_SQL = "SELECT PassengerId, Cabin FROM manifest"

MODELLING_COLUMNS_SQL = "SELECT Survived, Pclass, Age, SibSp, Parch FROM manifest"

INDICATOR_COLUMNS_SQL = f"SELECT PassengerId, {_INDICATORS} FROM manifest"

IMPUTED_AGE_AND_FARE_SQL = """
SELECT PassengerId, Survived, Pclass, Name, Sex, coalesce(Age, 0) AS Age, SibSp, Parch, Ticket,
       CASE WHEN Fare IS NULL OR isnan(Fare) THEN 0.0 ELSE Fare END AS Fare, Cabin, Embarked
FROM manifest
"""

PASSENGER_FEATURE_TABLE_SQL = f"""
SELECT PassengerId, Survived, Pclass, coalesce(Age, 0) AS Age, SibSp, Parch,
       {_SQRT_AGE} AS sqr_fare, {_INDICATORS}
FROM manifest
"""

PARSED_CABINS_SQL = f"""
SELECT PassengerId, {_CABIN_PARTS}
FROM (SELECT PassengerId, nullif(trim(Cabin, ' '), '') AS c FROM manifest)
"""

SQRT_AGE_FEATURE_SQL = f"SELECT PassengerId, {_SQRT_AGE} AS sqr_fare FROM manifest"

CABIN_ENRICHED_PASSENGERS_SQL = f"""
SELECT m.PassengerId, m.Survived, m.Pclass, m.Name, m.Sex, m.Age, m.SibSp, m.Parch, m.Ticket,
       m.Fare, m.Cabin, m.Embarked, p.Char, p.CharRest, p.Cabins
FROM manifest m
JOIN (SELECT PassengerId, {_CABIN_PARTS}
      FROM (SELECT PassengerId, nullif(trim(Cabin, ' '), '') AS c FROM manifest)) p
  ON m.PassengerId = p.PassengerId
"""

CABIN_PREVIEW_SQL = f"""
SELECT * FROM (
  SELECT PassengerId, {_CABIN_PARTS}
  FROM (SELECT PassengerId, nullif(trim(Cabin, ' '), '') AS c FROM manifest
        WHERE PassengerId IS NOT NULL)
)
ORDER BY PassengerId, Char, CharRest, Cabins
LIMIT 20
"""

ASSEMBLED_FEATURES_SQL = f"""
SELECT PassengerId,
       [CAST(Pclass AS DOUBLE), CAST(coalesce(Age, 0) AS DOUBLE), CAST(SibSp AS DOUBLE),
        CAST(Parch AS DOUBLE), {_SQRT_AGE},
        CASE WHEN Sex = 'male' THEN 1.0 ELSE 0.0 END, CASE WHEN Sex = 'female' THEN 1.0 ELSE 0.0 END,
        CASE WHEN Embarked = 'C' THEN 1.0 ELSE 0.0 END, CASE WHEN Embarked = 'S' THEN 1.0 ELSE 0.0 END,
        CASE WHEN Embarked = 'Q' THEN 1.0 ELSE 0.0 END] AS features
FROM manifest
WHERE Pclass IS NOT NULL AND SibSp IS NOT NULL AND Parch IS NOT NULL
"""

_DICTIONARY = """
SELECT Survived, n,
       CAST(row_number() OVER (ORDER BY n DESC, CAST(Survived AS VARCHAR)) - 1 AS DOUBLE) AS label
FROM (SELECT Survived, count(*) AS n FROM manifest WHERE Survived IS NOT NULL GROUP BY Survived)
"""

SURVIVAL_LABEL_DICTIONARY_SQL = _DICTIONARY

LABELLED_PASSENGERS_SQL = f"""
SELECT m.PassengerId, m.Survived, d.label
FROM manifest m JOIN ({_DICTIONARY}) d ON m.Survived = d.Survived
"""

HASH_SPLIT_SIDES_SQL = """
SELECT PassengerId,
       CASE WHEN substr(md5('5043:' || CAST(PassengerId AS VARCHAR)), 1, 8) < 'b3333333'
            THEN 'train' ELSE 'test' END AS side
FROM manifest
WHERE PassengerId IS NOT NULL
"""

MANIFEST_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, count(*) AS n_rows, "
    f"count(*) FILTER (WHERE \"{name}\" IS NULL) AS n_null, "
    f"count(DISTINCT \"{name}\") AS n_distinct FROM manifest"
    for name in PASSENGER_COLUMNS
)

DUPLICATE_PASSENGER_IDS_SQL = f"""
WITH versions AS (
  SELECT {", ".join(PASSENGER_COLUMNS)}, count(*) AS copies
  FROM manifest
  WHERE PassengerId IS NOT NULL
  GROUP BY {", ".join(PASSENGER_COLUMNS)}
)
SELECT PassengerId, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_variants
FROM versions
GROUP BY PassengerId
HAVING sum(copies) >= 2
"""

DECK_SURVIVAL_RATES_SQL = """
SELECT Char AS deck, Pclass, count(*) AS n, avg(CAST(Survived AS DOUBLE)) AS survival_rate
FROM (
  SELECT Survived, Pclass,
         CASE WHEN c IS NULL THEN 'X' ELSE substr(split_part(c, ' ', 1), 1, 1) END AS Char
  FROM (SELECT Survived, Pclass, nullif(trim(Cabin, ' '), '') AS c FROM manifest
        WHERE Survived IS NOT NULL AND Pclass IS NOT NULL)
)
GROUP BY 1, 2
"""
