"""One trustworthy row per passenger, and the tables that build on it.

Deliveries of the passenger table spell codes in several ways, use sentinels for missing values
and repeat passengers, sometimes with other values. Curation standardizes the rows and keeps the
passengers whose rows agree; the others go to a quarantine.

Each job takes the folder of tables and returns a DataFrame. The ``*_SQL`` constants state the same
results over views named ``manifest`` and ``model_outputs``; the tests run them in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.metrics import count_where, safe_ratio
from keelson.functions.splits import hash_in_train
from keelson.operators.broadcast import bounded_broadcast
from keelson.operators.quality import agreement
from keelson.plans.presets import SPLIT_SEED, TRAIN_FRACTION
from keelson.plans.tables import read_table
from keelson.schema import PASSENGER_COLUMNS
from keelson.sources.storage import fresh_work_dir, stored

NO_KEY, CONTRADICTION = "no PassengerId", "contradictory versions"


def standard_sex(sex: Column) -> Column:
    """``male`` or ``female`` from their spellings with outer spaces, capitals or one letter; else null."""
    text = F.lower(F.trim(sex))
    return F.when(text.isin("male", "m"), "male").when(text.isin("female", "f"), "female")


def standard_port(port: Column) -> Column:
    """``C``, ``S`` or ``Q`` from their spellings with outer spaces, a final dot or in lower case; else null."""
    text = F.regexp_replace(F.trim(port), r"\.\z", "")
    return F.when(text.isin("C", "c"), "C").when(text.isin("S", "s"), "S").when(text.isin("Q", "q"), "Q")


def standardized(rows: DataFrame) -> DataFrame:
    """Uniform codes and no sentinels in Sex, Embarked, Age and (if there is one) Fare; the rest stays as it is."""
    rules = {
        "Sex": standard_sex(F.col("Sex")),
        "Embarked": standard_port(F.col("Embarked")),
        "Age": F.when(F.col("Age") >= 0, F.col("Age")),
    }
    if "Fare" in rows.columns:
        rules["Fare"] = F.when(~F.isnan("Fare"), F.col("Fare"))
    return rows.withColumns(rules)


def write_curated(manifest: DataFrame, table_path: str, quarantine_path: str, mode: str = "errorifexists") -> None:
    """Write one standardized row per passenger, and the rows that can't be trusted as they were delivered.

    A passenger whose standardized rows differ in any column is quarantined with all rows, and so is every row
    without a key; ``reason`` says which. No passenger is in both tables, and curating the result again
    changes nothing.
    """
    agreed, disputed = agreement(standardized(manifest.select(*PASSENGER_COLUMNS)), "PassengerId")
    agreed.write.mode(mode).parquet(table_path)
    marked = manifest.join(bounded_broadcast(stored(disputed.toDF("_disputed"), "disputed")), F.col("PassengerId") == F.col("_disputed"), "left")
    reason = F.when(F.col("PassengerId").isNull(), NO_KEY).when(F.col("_disputed").isNotNull(), CONTRADICTION)
    marked.withColumn("reason", reason).drop("_disputed").where("reason IS NOT NULL").write.mode(mode).parquet(quarantine_path)


def curate_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated passenger table, written to the shared folder with its quarantine and read back."""
    out = fresh_work_dir(spark, "curated")
    write_curated(read_table(spark, tables_dir, "manifest"), f"{out}/passengers", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/passengers")


def curated_passengers(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The curated rows alone, with only these columns kept. Joins read them from files, so Spark can split hot keys."""
    rows, _ = agreement(standardized(read_table(spark, tables_dir, "manifest").select(*PASSENGER_COLUMNS)), "PassengerId")
    return stored(rows.select(*columns), "curated")


def with_companions(passengers: DataFrame, seed: int = SPLIT_SEED, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """PassengerId, the number of companions on the same Ticket and what is known of their survival.

    Only companions on the training side of the hash split with a known Survived count for
    ``labelled_companions`` and ``companion_survival``. Each figure is the ticket's total less the passenger's own
    share, so their own label never reaches their row. Without a Ticket there are no companions.
    """
    known = hash_in_train(F.col("PassengerId"), seed, fraction) & F.col("Survived").isNotNull()
    rows = passengers.select("PassengerId", "Ticket", known.cast("long").alias("_known"), F.when(known & (F.col("Survived") == 1), 1).otherwise(0).alias("_survived"))
    totals = rows.where("Ticket IS NOT NULL").groupBy("Ticket").agg(F.count("*").alias("_all"), F.sum("_known").alias("_all_known"), F.sum("_survived").alias("_all_survived"))
    both = rows.join(bounded_broadcast(stored(totals.where("_all > 1"), "tickets")), "Ticket", "left")
    less = lambda total, own: F.coalesce(F.col(total) - own, F.lit(0)).cast("long")
    out = both.select("PassengerId", less("_all", 1).alias("companions"), less("_all_known", F.col("_known")).alias("labelled_companions"), less("_all_survived", F.col("_survived")).alias("_with"))
    return out.select("PassengerId", "companions", "labelled_companions", safe_ratio(F.col("_with"), F.col("labelled_companions")).alias("companion_survival"))


def companion_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and known survival rate of every curated passenger's travelling party, themselves left out."""
    return with_companions(curated_passengers(spark, tables_dir, "PassengerId", "Ticket", "Survived"))


def with_imputed_ages(passengers: DataFrame) -> DataFrame:
    """PassengerId, the title in Name, Age and whether it was filled in.

    An unknown age becomes the median of the known ages with the same title and Pclass, else of the same title,
    else of all passengers. Medians come from the counts of each age, so a title that most passengers share
    is no larger than any other.
    """
    title = F.nullif(F.trim(F.regexp_extract("Name", r"^[^,]*,([^.]*)\.", 1)), F.lit(""))
    rows = passengers.select("PassengerId", title.alias("title"), "Pclass", F.col("Age").cast("double").alias("Age"))
    ages = stored(rows.where("Age IS NOT NULL").groupBy("title", "Pclass", "Age").agg(F.count("*").alias("n")), "ages")
    median = F.expr("percentile(Age, 0.5, n)")
    in_class = ages.groupBy("title", "Pclass").agg(median.alias("_in_class")).toDF("_title", "_pclass", "_in_class")
    titled = ages.groupBy("title").agg(median.alias("_titled")).toDF("_title2", "_titled")
    found = rows.join(bounded_broadcast(in_class), F.col("title").eqNullSafe(F.col("_title")) & F.col("Pclass").eqNullSafe(F.col("_pclass")), "left")
    found = found.join(bounded_broadcast(titled), F.col("title").eqNullSafe(F.col("_title2")), "left").join(F.broadcast(ages.agg(median.alias("_any"))))
    return found.select("PassengerId", "title", F.coalesce("Age", "_in_class", "_titled", "_any").alias("Age"), F.col("Age").isNull().alias("imputed"))


def impute_ages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every curated passenger with a plausible age."""
    return with_imputed_ages(curated_passengers(spark, tables_dir, "PassengerId", "Name", "Pclass", "Age"))


def errors_by_segment(log: DataFrame, passengers: DataFrame, segment: tuple[str, ...] = ("Sex", "Pclass")) -> DataFrame:
    """Counts and error rates of each model per group of passengers; unknown attributes are a group of their own.

    ``passengers`` has one row per PassengerId. Every log row counts once, so the totals of a model over its
    segments are those of the whole log.
    """
    rows = log.select("model_id", "PassengerId", "label", "prediction").join(passengers.select("PassengerId", *segment), "PassengerId", "left")
    y, p = F.col("label"), F.col("prediction")
    judged = y.isNotNull() & p.isNotNull()
    rate = lambda label, predicted: safe_ratio(count_where((y == label) & (p == predicted)), count_where((y == label) & judged))
    return rows.groupBy("model_id", *segment).agg(
        F.count("*").alias("totalResults"), count_where(y == p).alias("correct"), count_where(y != p).alias("wrong"),
        rate(1.0, 0.0).alias("miss_rate"), rate(0.0, 1.0).alias("false_alarm_rate"),
    )


def evaluation_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On which groups of passengers, by sex and class, each deployed model errs."""
    return errors_by_segment(read_table(spark, tables_dir, "model_outputs"), curated_passengers(spark, tables_dir, "PassengerId", "Sex", "Pclass"))


_STANDARD = """
SELECT PassengerId, Survived, Pclass, Name,
       CASE WHEN lower(trim(Sex, ' ')) IN ('male', 'm') THEN 'male'
            WHEN lower(trim(Sex, ' ')) IN ('female', 'f') THEN 'female' END AS Sex,
       CASE WHEN Age >= 0 THEN Age END AS Age, SibSp, Parch, Ticket,
       CASE WHEN NOT isnan(Fare) THEN Fare END AS Fare, Cabin,
       CASE WHEN trim(Embarked, ' ') IN ('C', 'c', 'C.', 'c.') THEN 'C'
            WHEN trim(Embarked, ' ') IN ('S', 's', 'S.', 's.') THEN 'S'
            WHEN trim(Embarked, ' ') IN ('Q', 'q', 'Q.', 'q.') THEN 'Q' END AS Embarked
FROM manifest WHERE PassengerId IS NOT NULL
"""

CURATED_MANIFEST_SQL = f"""
SELECT * FROM (SELECT DISTINCT * FROM ({_STANDARD}))
QUALIFY count(*) OVER (PARTITION BY PassengerId) = 1
"""

COMPANION_FEATURES_SQL = f"""
WITH p AS (
  SELECT PassengerId, Ticket, Survived,
         Survived IS NOT NULL AND substr(md5('5043:' || CAST(PassengerId AS VARCHAR)), 1, 8) < 'b3333333' AS known
  FROM ({CURATED_MANIFEST_SQL})
)
SELECT a.PassengerId, count(b.PassengerId) AS companions, count(*) FILTER (WHERE b.known) AS labelled_companions,
       avg(CAST(b.Survived AS DOUBLE)) FILTER (WHERE b.known) AS companion_survival
FROM p a LEFT JOIN p b ON a.Ticket = b.Ticket AND a.PassengerId <> b.PassengerId
GROUP BY a.PassengerId
"""

IMPUTED_AGES_SQL = f"""
WITH p AS (
  SELECT PassengerId, Pclass, CAST(Age AS DOUBLE) AS Age,
         nullif(trim(regexp_extract(Name, '^[^,]*,([^.]*)\\.', 1), ' '), '') AS title
  FROM ({CURATED_MANIFEST_SQL})
)
SELECT PassengerId, title,
       coalesce(Age, median(Age) OVER (PARTITION BY title, Pclass), median(Age) OVER (PARTITION BY title), median(Age) OVER ()) AS Age,
       Age IS NULL AS imputed
FROM p
"""

EVALUATION_BY_SEGMENT_SQL = f"""
SELECT model_id, p.Sex, p.Pclass, count(*) AS totalResults,
       count(*) FILTER (WHERE prediction = label) AS correct, count(*) FILTER (WHERE prediction <> label) AS wrong,
       CAST(count(*) FILTER (WHERE label = 1 AND prediction = 0) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE label = 1 AND prediction IS NOT NULL), 0) AS miss_rate,
       CAST(count(*) FILTER (WHERE label = 0 AND prediction = 1) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE label = 0 AND prediction IS NOT NULL), 0) AS false_alarm_rate
FROM model_outputs o LEFT JOIN ({CURATED_MANIFEST_SQL}) p ON o.PassengerId = p.PassengerId
GROUP BY model_id, p.Sex, p.Pclass
"""
