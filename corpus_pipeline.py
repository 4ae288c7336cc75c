"""From raw documents to training tokens: filter, deduplicate, decontaminate, mix and encode.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; ``run`` applies them in
order to the documents of a folder of tables and stores each result for the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.decontaminate import benchmark_matches
from keelson.llm.jaccard import similar_documents
from keelson.llm.mixing import mix_sources, tempered_weights
from keelson.llm.quality import quality_scores
from keelson.llm.queries import END_ID, TOKENIZER, labelled_texts
from keelson.llm.storage import stored
from keelson.llm.token_store import token_round_trip
from keelson.plans.tables import read_table


def unused(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one if the table has such a column, so that no column is overwritten."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name = f"{name}_"
    return name


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are more likely of bad quality than of good."""
    score = unused(docs, "score")
    scored = quality_scores(docs, labelled_texts(docs, read_table(spark, tables_dir, "labels")), result=score)
    return scored.where(F.col(score) >= 0.5).drop(score)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of similar documents only the first row stays.

    Rows are told apart by their own number, so repeated rows, rows without ``doc_id`` and
    different texts under one ``doc_id`` are judged one by one.
    """
    row = unused(docs, "row")
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    found = similar_documents(numbered.select(F.col(row).alias("doc_id"), "text"))
    dropped = stored(found.where("doc_id != class_id").select(F.col("doc_id").alias(row)), "similar")
    return numbered.join(dropped, row, "left_anti").drop(row)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    matches = unused(docs, "matches")
    found = benchmark_matches(docs, read_table(spark, tables_dir, "benchmark"), result=matches)
    return found.where(F.size(matches) == 0).drop(matches)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and thin out documents so that small sources weigh more, and shuffle them."""
    number = unused(docs, "copy")
    return mix_sources(docs, tempered_weights(docs), number=number).drop(number)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the texts as coded token ids and return the index of the files."""
    return token_round_trip(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), END_ID)


STAGES = [
    ("quality", keep_good_texts),
    ("similar", keep_one_of_similar),
    ("benchmark", drop_benchmark_leaks),
    ("mix", mix_to_weights),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; returns the index of the stored tokens."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
