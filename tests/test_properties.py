"""Laws checked on generated inputs: indicator exclusivity, confusion cells
adding up, and split sides being disjoint and complete."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keelson.operators.features import Indicators, add_indicators
from keelson.operators.metrics import confusion_counts, evaluation_summary, prediction_counts
from keelson.operators.split import with_hash_side

SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
VALUES = st.one_of(st.none(), st.sampled_from(["C", "S", "Q", "c", " S", "S.", "", "Q "]))


@SETTINGS
@given(st.lists(VALUES, min_size=1, max_size=30))
def test_indicators_of_one_column_sum_to_at_most_one(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "Embarked string")
    encoded = add_indicators(df, [Indicators("Embarked", "Embarked", ("C", "S", "Q"))])
    sums = [r.s for r in encoded.select((F.col("Embarked_C") + F.col("Embarked_S") + F.col("Embarked_Q")).alias("s")).collect()]
    assert all(s in (0, 1) for s in sums)
    assert sum(sums) == sum(1 for v in values if v in ("C", "S", "Q"))


BINARY = st.sampled_from([0.0, 1.0])


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), BINARY), st.one_of(st.none(), BINARY)), max_size=40))
def test_confusion_cells_add_up(spark, pairs):
    df = spark.createDataFrame(pairs, "label double, prediction double")
    cells = confusion_counts(df).first()
    counts = prediction_counts(df).first()
    summary = evaluation_summary(df).first()
    both = sum(1 for y, p in pairs if y is not None and p is not None)
    assert cells.tp + cells.tn + cells.fp + cells.fn == both == counts.correct + counts.wrong
    assert counts.totalResults == len(pairs)
    assert summary.truePositive == cells.tn
    assert summary.correct - summary.truePositive == cells.tp


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(-(2**40), 2**40)), min_size=1, max_size=50), st.integers(1, 5))
def test_hash_sides_are_disjoint_complete_and_partition_free(spark, keys, partitions):
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    one = sorted((r.k, r.side) for r in with_hash_side(df.repartition(1), "k", 5043, 0.7).collect())
    many = sorted((r.k, r.side) for r in with_hash_side(df.repartition(partitions), "k", 5043, 0.7).collect())
    assert one == many
    assert len(one) == sum(1 for k in keys if k is not None)
    assert all(side in ("train", "test") for _, side in one)


def _cabin_parts(value):
    """Plain-Python form of the code-list rule."""
    cleaned = None if value is None else value.strip(" ")
    if not cleaned:
        return ("X", "-1", 0)
    first = cleaned.split(" ")[0]
    return (first[:1], first[1:], len(cleaned.split(" ")))


CODES = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("ABCFG0123456789 ")), max_size=14))


@SETTINGS
@given(st.lists(CODES, min_size=1, max_size=40))
def test_code_list_parts_match_plain_python(spark, codes):
    from keelson.operators.codes import parse_code_list

    df = spark.createDataFrame([(i, c) for i, c in enumerate(codes)], "PassengerId long, Cabin string")
    got = {r.PassengerId: (r.Char, r.CharRest, r.Cabins) for r in parse_code_list(df).collect()}
    assert got == {i: _cabin_parts(c) for i, c in enumerate(codes)}


NUMERIC_TEXT = st.text(alphabet=st.sampled_from(list("0123456789+-. eE")), min_size=1, max_size=22)


@SETTINGS
@given(st.lists(NUMERIC_TEXT, min_size=1, max_size=40))
def test_strict_casts_follow_the_text_rules(spark, texts):
    import re

    from pyspark.sql import types as T

    from keelson.functions.casts import strict_cast

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, t string")
    rows = df.select(
        "i",
        strict_cast(F.col("t"), T.IntegerType()).alias("as_int"),
        strict_cast(F.col("t"), T.LongType()).alias("as_long"),
        strict_cast(F.col("t"), T.DoubleType()).alias("as_double"),
    ).collect()
    integer = re.compile(r"^[+-]?[0-9]+$")
    decimal = re.compile(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$")

    def fits(text, bits):
        if not integer.match(text):
            return None
        value = int(text)
        return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None

    for r in rows:
        text = texts[r.i]
        assert r.as_int == fits(text, 32)
        assert r.as_long == fits(text, 64)
        assert r.as_double == (float(text) if decimal.match(text) else None)
