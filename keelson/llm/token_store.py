"""Store a corpus as Huffman-coded token ids, in document order, and read it back.

The store is a folder of Parquet files with one row per document: the coded ids, and the bits
that each block of 256 ids takes, so that any block can be decoded alone. Rows are ordered by
``shard``, ``doc_id`` and ``row``. Codes come from the counts of all ids in the corpus; the
table ``codes`` beside the documents holds each id's code length, from which the canonical codes follow.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.llm import huffman
from keelson.llm.storage import stored
from keelson.llm.tokenize import id_type, word_tokenizer
from keelson.llm.words import slices
from keelson.sources.storage import fresh_work_dir

TOKENS_PER_SHARD = 1 << 26
TEXT_BYTES = 1 << 23  # encoded at once; the more, the fewer words are looked up again
KEYS = ("shard", "doc_id", "row", "n_tokens")
KEYS_SCHEMA = "shard int, doc_id long, row long, n_tokens long"


def _gathered(batches: Iterator[pa.RecordBatch], least_bytes: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at least ``least_bytes``, except for the last one."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(x.nbytes for x in held) >= least_bytes:
            whole, held = pa.concat_batches(held), []
            yield whole
    if held:
        yield pa.concat_batches(held)


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """``doc_id``, ``row`` and the document's ids, as little-endian integers in ``ids``.

    Whole texts are encoded without special tokens and ``end_id`` is appended; a null text
    counts as empty. ``row`` tells rows with the same ``doc_id`` apart. The tokenizer must be
    one that splits at white space and drops it.

    Each task ends with a row of its own that has no ``ids`` but ``counts``, how often each id
    occurred in the task, so that nobody needs to read the ids again to count them.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    schema = pa.schema([("doc_id", pa.int64()), ("row", pa.int64()), ("ids", pa.binary()), ("counts", pa.map_(pa.int64(), pa.int64()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer.value)
        end = np.array([end_id], words.dtype).tobytes()
        total = np.zeros(max(words.tokenizer.get_vocab_size(), end_id + 1), np.int64)
        for batch in _gathered(batches, TEXT_BYTES):
            for first, texts in slices(batch["text"], TEXT_BYTES):
                ids = pc.binary_join_element_wise(words.encode(texts), end, b"")
                total += np.bincount(np.frombuffer(b"".join(ids.to_pylist()), words.dtype), minlength=len(total))
                part = batch.slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["row"], ids, pa.nulls(len(ids), schema.field("counts").type)], schema=schema)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pylist([{"counts": list(zip(used.tolist(), total[used].tolist(), strict=True))}], schema)

    rows = docs.select(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("row"), "text")
    return rows.mapInArrow(encode, "doc_id long, row long, ids binary, counts map<long, long>")


def write_token_store(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, tokens_per_shard: int = TOKENS_PER_SHARD) -> None:
    """Tokenize ``docs`` (``doc_id``, ``text``) and write the store below ``path``.

    Documents lie in ascending ``doc_id``, null ids first; rows that share an id keep the order
    in which they were read. Only the counts of the vocabulary and the ``doc_id`` bounds of the
    shards reach the driver.
    """
    spark = docs.sparkSession
    vocabulary = word_tokenizer(Path(tokenizer_file).read_text(encoding="utf-8")).tokenizer.get_vocab_size()
    dtype = id_type(max(vocabulary, end_id + 1))
    tokenized = stored(tokenize(docs, tokenizer_file, end_id), "token-ids")
    tokens = tokenized.where("ids IS NOT NULL").drop("counts")
    counts = np.zeros(max(vocabulary, end_id + 1), np.int64)
    for found in tokenized.select(F.explode("counts").alias("id", "n")).groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[found.id] = found.n
    lengths = huffman.code_lengths(counts)
    codes = huffman.canonical_codes(lengths)
    shards = max(1, -(-int(counts.sum()) // tokens_per_shard))
    cuts = [k / shards for k in range(1, shards)] or [1.0]
    accuracy = max(10_000, 10 * shards)  # to a tenth of a shard
    bounds = np.array(tokens.select(F.percentile_approx("doc_id", cuts, accuracy)).first()[0] or [0], np.int64)
    coding = spark.sparkContext.broadcast((codes, lengths))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_tokenizer.cache_clear()  # the words it remembers take memory that this step needs
        codes, lengths = coding.value
        for batch in batches:
            coded = [(np.frombuffer(ids.as_buffer(), dtype)) for ids in batch["ids"]]
            packed = [huffman.encode(ids, codes, lengths) for ids in coded]
            keys = np.searchsorted(bounds, batch["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False), "left")
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.minimum(keys, shards - 1), pa.int32()), batch["doc_id"], batch["row"],
                    pa.array([len(x) for x in coded], pa.int64()), pa.array([x[0] for x in packed], pa.binary()),
                    pa.array([x[1].astype("<u2").tobytes() for x in packed], pa.binary()),
                ],
                ["shard", "doc_id", "row", "n_tokens", "bits", "block_bits"],
            )

    schema = "shard int, doc_id long, row long, n_tokens long, bits binary, block_bits binary"
    coded = tokens.mapInArrow(encode, schema).repartitionById(shards, F.col("shard")).sortWithinPartitions("doc_id", "row")
    coded.write.option("compression", "none").parquet(f"{path}/documents")
    used = np.flatnonzero(lengths)
    table = spark.createDataFrame([(int(i), int(lengths[i])) for i in used], "id long, length int")
    table.coalesce(1).write.parquet(f"{path}/codes")


def _decoder(spark: SparkSession, path: str):
    """A function that turns batches of a store's rows into batches with their ``ids``."""
    found = spark.read.parquet(f"{path}/codes").collect()
    lengths = np.zeros(max((r.id for r in found), default=0) + 1, np.uint8)
    for r in found:
        lengths[r.id] = r.length
    coding = spark.sparkContext.broadcast(lengths)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = huffman.decoding_table(coding.value)
        for whole in batches:
            for first, part in slices(whole["bits"]):
                batch = whole.slice(first, len(part))
                sizes = batch["n_tokens"].to_numpy()
                bits = [np.frombuffer(x.as_buffer(), "<u2").astype(np.int64) for x in batch["block_bits"]]
                bytes_before = np.cumsum([0, *(len(x.as_buffer()) for x in part)])
                starts = np.concatenate([8 * b + np.cumsum(x) - x for b, x in zip(bytes_before, bits, strict=False)])
                counts = np.concatenate([np.minimum(huffman.BLOCK, n - huffman.BLOCK * np.arange(len(x))) for n, x in zip(sizes, bits, strict=True)])
                ids = huffman.decode(np.frombuffer(b"".join(part.to_pylist()), np.uint8), starts, counts, table).astype("<u4")
                texts = [ids[e - n : e].tobytes() for e, n in zip(np.cumsum(sizes), sizes, strict=True)]
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in KEYS), pa.array(texts, pa.binary())], [*KEYS, "ids"])

    return decode


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a store with their decoded ``ids`` (little-endian unsigned 32-bit)."""
    return spark.read.parquet(f"{path}/documents").mapInArrow(_decoder(spark, path), f"{KEYS_SCHEMA}, ids binary")


def document_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a store: ``start`` (ids before it), ``n_tokens`` and the CRC-32 of its decoded ids.

    Positions are summed within each shard, and over the table of shards, never over all rows
    in one task.
    """
    decode = _decoder(spark, path)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in decode(batches):
            sums = pa.array([zlib.crc32(x.as_buffer()) for x in batch["ids"]], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in KEYS), sums], [*KEYS, "ids_crc32"])

    found = stored(spark.read.parquet(f"{path}/documents").mapInArrow(check, f"{KEYS_SCHEMA}, ids_crc32 long"), "token-index")
    shards = found.groupBy("shard").agg(F.sum("n_tokens").alias("n")).withColumn("before", F.sum("n").over(Window.orderBy("shard")) - F.col("n"))
    within = Window.partitionBy("shard").orderBy("doc_id", "row")
    start = F.col("before") + F.sum("n_tokens").over(within) - F.col("n_tokens")
    return found.join(shards.select("shard", "before"), "shard").select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")


def token_round_trip(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Write ``docs`` as a new token store on shared storage and index what the files hold."""
    path = fresh_work_dir(docs.sparkSession, "token-store")
    write_token_store(docs, path, tokenizer_file, end_id)
    return document_index(docs.sparkSession, path)
