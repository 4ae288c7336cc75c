"""The dataset manifest against hash trees built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from keelson.llm.merkle import fold_proof, leaf_digest, merkle_manifest


def _digest(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def _climb(level: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over the digests, and for each the ones before and after it per level."""
    at, steps = list(range(len(level))), [[] for _ in level]
    while len(level) > 1:
        for own, place in zip(steps, at, strict=True):
            run = level[place // fanout * fanout :][:fanout]
            own.append(("".join(run[: place % fanout]), "".join(run[place % fanout + 1 :])))
        level = [_digest(*level[k : k + fanout]) for k in range(0, len(level), fanout)]
        at = [place // fanout for place in at]
    return level[0], steps


def _plain(rows: list[tuple], fanout: int) -> list[tuple]:
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0], _digest(*map(_field, row))))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = []
    for group in order:
        leaves = sorted(groups[group], key=lambda leaf: (leaf[0] is not None, leaf[0] or 0, leaf[1]))
        trees.append((leaves, *_climb([digest for _, digest in leaves], fanout)))
    root, above = _climb([subroot for _, subroot, _ in trees], fanout)
    return [(key, digest, subroot, root, steps + top) for (leaves, subroot, paths), top in zip(trees, above, strict=True) for (key, digest), steps in zip(leaves, paths, strict=True)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Groups of many sizes, a null and an empty group, null values, null and repeated keys, repeated rows, a long text."""
    langs = [None, "en", "", "fr", "de"]
    many = [(k * 3 % 101, langs[k % 5 if k % 7 else 1], f"t{k} é" if k % 4 else None) for k in range(100)]
    return [*many, (None, "en", "x"), (None, "en", "x"), (5, "en", "again"), (5, "en", "again"), (1, "alone", "y" * 100_000)]


@pytest.mark.parametrize("fanout, levels", [(2, 10), (2, 2), (3, 2)])
def test_digests_and_proofs_match_plain_trees(spark, rows, fanout, levels):
    table = spark.createDataFrame(rows, "id long, lang string, text string").withColumn("proof", F.lit("own")).repartition(4)
    made = merkle_manifest(table, "id", "lang", ["id", "lang", "text"], fanout=fanout, levels=levels)
    assert made.columns == ["id", "leaf", "subroot", "root", "proof"]
    found = [(r.id, r.leaf, r.subroot, r.root, [tuple(step) for step in r.proof]) for r in made.collect()]
    assert sorted(found, key=str) == sorted(_plain(rows, fanout), key=str)


def test_a_changed_row_does_not_fit_its_proof(spark):
    table = spark.createDataFrame([(k, "en", f"t{k}") for k in range(20)], "id long, lang string, text string")
    changed = table.withColumn("text", F.when(F.col("id") == 7, "other").otherwise(F.col("text"))).withColumn("found", leaf_digest(["id", "text"]))
    kept = changed.withColumn("text", F.concat(F.lit("t"), F.col("id").cast("string")))
    made = merkle_manifest(kept, "id", "lang", ["id", "text"], carry=["found"])
    assert [r.id for r in made.where(fold_proof(F.col("found"), F.col("proof")) != F.col("root")).collect()] == [7]


def test_an_empty_table_has_no_proofs(spark):
    assert merkle_manifest(spark.createDataFrame([], "id long, lang string"), "id", "lang", ["id"]).count() == 0
