"""The corpus pipeline's stages on tables with nulls, repeated rows, repeated ids and extra columns."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as cp

EXTRA = {"score": "1.5", "matches": "'m'", "copy": "7", "row": "8", "class_id": "9", "label": "'l'", "node": "'n'"}


@pytest.fixture(scope="module")
def tables(spark, sf001, tmp_path_factory):
    """The given tables with odd rows added: a repeated row, one of nulls, a repeated id, an empty text, a leaked item."""
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels, items = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("labels", "benchmark"))
    first = docs.orderBy("doc_id").limit(1)
    item = items.where("text IS NOT NULL").orderBy(F.length("text").desc(), "item_id").first().text
    nulls = docs.limit(1).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in docs.schema))
    odd = first.union(first).union(nulls).union(nulls)
    odd = odd.union(first.withColumn("text", F.lit(""))).union(first.withColumn("text", F.lit(f"Before it. {item} After it.")))
    docs.union(odd).withColumns({k: F.expr(v) for k, v in EXTRA.items()}).write.parquet(f"{folder}/documents.parquet")
    for name, table in (("labels", labels), ("benchmark", items)):
        none = table.limit(1).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in table.schema))
        table.union(none).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_each_stage_keeps_the_columns_and_does_its_work(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    stages = dict(cp.STAGES)
    for name in ("quality", "similar", "benchmark", "mix"):
        out = stages[name](spark, docs, tables)
        assert out.dtypes == docs.dtypes, name
        own = out.select(*EXTRA).distinct().collect()
        assert own == docs.select(*EXTRA).distinct().collect(), name
        rows = out.select("doc_id", "text").collect()
        if name == "similar":
            assert max(Counter(r.text for r in rows if r.text).values()) == 1
            assert sum(not r.text for r in rows) == 1
            assert any((r.text or "").startswith("Before it. ") for r in rows)
        if name == "benchmark":
            assert not any((r.text or "").startswith("Before it. ") for r in rows)
            assert sum(r.text is None for r in rows) == docs.where("text IS NULL").count()


def test_all_stages_in_order(spark, tables):
    index = cp.run(spark, tables).orderBy("start").collect()
    assert index and index[0].start == 0
    assert all(a.start + a.n_tokens == b.start for a, b in zip(index, index[1:]))


def test_stages_take_an_empty_table(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for name, stage in cp.STAGES:
        assert stage(spark, docs, tables).count() == 0, name
