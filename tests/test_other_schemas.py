"""The operators take column names and vocabularies as arguments, so they run
unchanged on tables with another schema: documents, labels and embeddings."""

from __future__ import annotations

from pyspark.sql import functions as F

from keelson.operators.columns import fill_missing
from keelson.operators.enrich import enrich_join
from keelson.operators.features import Indicators, add_indicators, assemble_features
from keelson.operators.labels import LabelDictionary
from keelson.operators.metrics import evaluation_by_group
from keelson.operators.quality import column_profile, duplicate_keys
from keelson.operators.split import with_hash_side
from keelson.operators.training import LogisticParams, fit_linear_classifier
from keelson.plans.tables import read_table


def test_indicators_on_document_languages(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    encoded = add_indicators(docs, [Indicators("lang", "lang", ("de", "en", "es", "fr"))])
    totals = encoded.agg(*[F.sum(f"lang_{v}").alias(v) for v in ("de", "en", "es", "fr")], F.count("*").alias("n")).first()
    expected = {r.lang: r["count"] for r in docs.groupBy("lang").count().collect()}
    for lang in ("de", "en", "es", "fr"):
        assert totals[lang] == expected.get(lang, 0)


def test_labels_join_documents_and_index(spark, sf0001):
    docs = read_table(spark, sf0001, "documents").select("doc_id", "n_chars")
    labels = read_table(spark, sf0001, "labels")
    joined = enrich_join(labels, docs, ["doc_id"])
    assert joined.count() == labels.join(docs, "doc_id").count()
    dictionary = LabelDictionary.fit(labels, "quality")
    counts = {r.quality: r["count"] for r in labels.groupBy("quality").count().collect()}
    assert dictionary.labels[0] == max(counts, key=lambda k: (counts[k], -k))
    filled = fill_missing(joined, 0, ["n_chars"])
    assert filled.where(F.col("n_chars").isNull()).count() == 0


def test_profile_and_split_on_documents(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    profile = {r.column_name: r for r in column_profile(docs).collect()}
    assert profile["doc_id"].n_distinct == profile["doc_id"].n_rows
    assert duplicate_keys(docs.select("doc_id", "lang"), "doc_id").count() == 0
    sides = with_hash_side(docs, "doc_id", 5043, 0.7).groupBy("side").count().collect()
    assert {r.side for r in sides} <= {"train", "test"}


def test_wide_embedding_features_train_and_evaluate(spark, sf0001):
    emb = read_table(spark, sf0001, "embeddings")
    dims = 8
    wide = emb.select(
        "vec_id",
        (F.col("label") >= 5).cast("double").alias("label"),
        *[F.col("embedding")[i].cast("double").alias(f"e{i}") for i in range(dims)],
    )
    assembled = assemble_features(wide, [f"e{i}" for i in range(dims)])
    model = fit_linear_classifier(assembled, LogisticParams(max_iter=10))
    scored = model.transform(assembled).select(F.lit("emb").alias("g"), "label", "prediction")
    (row,) = evaluation_by_group(scored, ["g"]).collect()
    assert row.totalResults == emb.count()
    assert row.correct + row.wrong == row.totalResults
    assert row.roc_auc is None or 0.0 <= row.roc_auc <= 1.0

