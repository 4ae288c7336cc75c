"""The operators with production settings over a folder of Parquet tables.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame about every row of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.decontaminate import benchmark_matches
from keelson.llm.exact_dedup import exact_duplicates
from keelson.llm.jaccard import similar_documents
from keelson.llm.language import learn_profiles, predict_language
from keelson.llm.mixing import mix_sources, tempered_weights
from keelson.llm.passages import remove_repeated_passages
from keelson.llm.pii import KINDS, personal_data
from keelson.llm.quality import TRAINING_ROWS, label_sample, quality_scores
from keelson.llm.token_store import token_round_trip
from keelson.llm.urls import ALLOW, BLOCK, judge_urls
from keelson.plans.tables import read_table

TOKENIZER, END_ID = "word_bpe_49k.json", 2
URL_RULES = [
    (ALLOW, "com/"),
    (BLOCK, "example.com/en/"),
    (ALLOW, "www.example.com/en/"),
    (BLOCK, "net/es/"),
    (BLOCK, "net/fr/"),
]


def fold(folds: int, key: str = "doc_id") -> Column:
    """The document's fold, from 0: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document and benchmark item found in its text, with the words that differ."""
    found = benchmark_matches(read_table(spark, tables_dir, "documents").select("doc_id", "text"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.explode("matches").alias("m")).select("doc_id", "m.item_id", "m.edits")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; profiles are learned on four of five folds."""
    docs = read_table(spark, tables_dir, "documents")
    profiles = learn_profiles(docs.where(fold(5) != 0))
    found = predict_language(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score")


def labelled_texts(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """``text`` and ``label`` of about ``rows`` documents with a quality label, outside the held-out fold."""
    known = labels.where((fold(3) != 1) & F.col("quality").isNotNull()).select("doc_id", F.col("quality").alias("label"))
    picked = label_sample(known, rows, "doc_id")
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "label")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document; labels of one fold in three are never used."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = quality_scores(docs, labelled_texts(docs, read_table(spark, tables_dir, "labels")))
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as coded token ids and report what the files hold for each."""
    docs = read_table(spark, tables_dir, "documents")
    return token_round_trip(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), END_ID)


def document_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group and number of links of every document, for texts that share most five-word n-grams."""
    return similar_documents(read_table(spark, tables_dir, "documents"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are copies of each other but for white space, and which one stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    judged = judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "template", "bad_share")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document.

    Counts and digest are of the spans that the strict patterns find, ``spans`` lists all.
    """
    found = personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    order = lambda s: F.struct(s["start"], F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]), s["end"], s["kind"].alias("kind"))
    text = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    listed = lambda spans: F.array_join(F.transform(F.array_sort(F.transform(spans, order)), text), ",")
    everything = listed(F.concat("base_spans", "added_spans"))
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(F.col("base_spans")).cast("binary"), 256).alias("base_sha256"), everything.alias("spans"))


def mixed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents mixed so that small sources weigh more, in shuffled order."""
    docs = read_table(spark, tables_dir, "documents")
    return mix_sources(docs, tempered_weights(docs))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document when passages of 35 words or more that occur again are removed."""
    cut = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
