"""Label indexing by frequency, ties by text, and decoding."""

from __future__ import annotations

import pytest

from keelson.operators.labels import LabelDictionary, index_label, label_table, with_label_index


def _frame(spark, values):
    return spark.createDataFrame([(v,) for v in values], "Survived int")


@pytest.mark.parametrize(
    "values, mapping",
    [
        ([0, 0, 1], {0: 0.0, 1: 1.0}),
        ([1, 1, 0], {1: 0.0, 0: 1.0}),
        ([1, 0], {0: 0.0, 1: 1.0}),
        ([1, None, 1, 0, None], {1: 0.0, 0: 1.0}),
        ([2, 10, 10, 2, 3], {10: 0.0, 2: 1.0, 3: 2.0}),
    ],
)
def test_frequency_order_with_text_ties(spark, values, mapping):
    df, dictionary = index_label(_frame(spark, values), "Survived")
    got = {r.Survived: r.label for r in df.where("Survived IS NOT NULL").collect()}
    assert got == mapping
    assert [dictionary.index_of(v) for v in dictionary.labels] == sorted(mapping.values())


def test_decode_inverts_index(spark):
    dictionary = LabelDictionary.fit(_frame(spark, [1, 1, 0]), "Survived")
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,)], "p double")
    got = [r.v for r in df.select(dictionary.decode_column(df.p).alias("v")).collect()]
    assert got == [1, 0, None]
    table = {r.Survived: (r.n, r.label) for r in dictionary.to_frame(spark).collect()}
    assert table == {1: (2, 0.0), 0: (1, 1.0)}


def test_too_many_labels_is_an_error(spark):
    with pytest.raises(ValueError):
        LabelDictionary.fit(_frame(spark, list(range(20))), "Survived", max_labels=10)


def test_any_number_of_labels_can_be_indexed(spark):
    df = _frame(spark, [*range(1001), 7, None])
    got = {r.Survived: r.label for r in with_label_index(df, "Survived").collect()}
    by_text = sorted((v for v in range(1001) if v != 7), key=str)
    assert got == {7: 0.0, None: None, **{v: k + 1.0 for k, v in enumerate(by_text)}}
    assert label_table(df, "Survived").where("Survived = 7").first()[:] == (7, 2, 0.0)


def test_label_index_from_counts_matches_dictionary(spark):
    from keelson.operators.labels import with_label_index_from_counts

    # Counts per (class value, side): value 1 is most frequent overall.
    counts = spark.createDataFrame(
        [(1, "train", 5), (1, "test", 2), (0, "train", 3), (0, "test", 3), (2, "test", 6), (None, "test", 9)],
        "Survived int, side string, n long",
    )
    got = {(r.Survived, r.side): r.label for r in with_label_index_from_counts(counts, "Survived", "n").collect()}
    assert got[(1, "train")] == got[(1, "test")] == 0.0
    assert got[(0, "train")] == 1.0 and got[(2, "test")] == 2.0
    assert got[(None, "test")] is None
    tied = spark.createDataFrame([(1, 4), (0, 4)], "Survived int, n long")
    assert {r.Survived: r.label for r in with_label_index_from_counts(tied, "Survived", "n").collect()} == {0: 0.0, 1: 1.0}
