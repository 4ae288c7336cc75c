"""Exact deduplication behind a two-pass Bloom filter, in DataFrame functions only.

The first pass marks the cells of a bit table that two or more texts fall into. The second pass
probes it: a text with an unmarked cell is the only one of its kind and passes straight through;
only the others are shuffled and compared by their full hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.storage import stored

BITS_PER_TEXT, LEAST_BITS, MOST_BITS = 16, 1 << 20, 1 << 31
WHITE_SPACE = " \t\n\x0b\x0c\r"


def _cell(hash_col: str, which: int, bits: int) -> Column:
    return F.pmod(F.xxhash64(hash_col, F.lit(which)), F.lit(bits))


def repeated_cells(hashes: DataFrame, hash_col: str, bits: int, probes: int = 2, least: int = 2) -> DataFrame:
    """The filter: bitmaps of the cells that at least ``least`` rows fall into, by ``bucket``."""
    cells = hashes.select(F.explode(F.array(*(_cell(hash_col, k, bits) for k in range(probes)))).alias("cell"))
    marked = cells.groupBy("cell").count().where(F.col("count") >= least)
    return marked.groupBy(F.bitmap_bucket_number("cell").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bitmap"))


def maybe_repeated(hashes: DataFrame, hash_col: str, cells: DataFrame, bits: int, probes: int = 2) -> DataFrame:
    """``hashes`` with ``repeated``: false only where the row is certainly the only one with its hash.

    The filter is broadcast; it never has more than ``bits`` bits.
    """
    out, marks = hashes, []
    for k in range(probes):
        cell = _cell(hash_col, k, bits)
        part = F.broadcast(cells.toDF(f"_bucket{k}", f"_bitmap{k}"))
        out = out.join(part, F.bitmap_bucket_number(cell) == F.col(f"_bucket{k}"), "left")
        bit = F.bitmap_bit_position(cell)
        byte = F.conv(F.hex(F.substring(F.col(f"_bitmap{k}"), (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
        marks.append(F.coalesce(F.getbit(byte, (bit % 8).cast("int")), F.lit(0)) == 1)
    repeated = marks[0]
    for mark in marks[1:]:
        repeated = repeated & mark
    return out.select(*hashes.columns, repeated.alias("repeated"))


def maybe_among(rows: DataFrame, key: Column, wanted: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """The ``rows`` whose ``key`` is in the only column of ``wanted``, and a few others.

    No row is shuffled. With 16 bits a wanted key, up to ``most_bits``, about one other row in 70 passes.
    """
    bits = min(max(1 << (BITS_PER_TEXT * wanted.count()).bit_length(), LEAST_BITS), most_bits)
    cells = repeated_cells(wanted.toDF("_key"), "_key", bits, least=1)
    return maybe_repeated(rows.withColumn("_key", key), "_key", cells, bits).where("repeated").select(*rows.columns)


def exact_duplicates(docs: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Which documents are copies, white space aside, and which one of each group stays.

    Per row of ``docs``: ``doc_id``, ``keep_id`` (the longest original text, then the smallest
    ``doc_id``), ``group_size``, ``kept`` and ``text_sha256`` of the text without white space. A
    null text counts as empty. Rows that repeat the kept ``doc_id`` are all marked as kept.
    The filter has about 16 bits a text, up to ``most_bits``; with many more texts it lets more rows
    through to the shuffle, and the result stays the same.
    """
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(F.translate(text, WHITE_SPACE, "").cast("binary"), 256)
    hashes = stored(docs.select("doc_id", F.length(text).alias("chars"), F.unhex(digest).alias("digest")), "text-hashes")
    bits = min(max(1 << (BITS_PER_TEXT * hashes.count()).bit_length(), LEAST_BITS), most_bits)
    probed = maybe_repeated(hashes, "digest", repeated_cells(hashes, "digest", bits), bits)
    single = probed.where("NOT repeated").select("doc_id", "digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    several = probed.where("repeated").select("doc_id", "chars", "digest")
    groups = several.groupBy("digest").agg(F.min(F.struct(-F.col("chars"), "doc_id")).alias("first"), F.count("*").alias("group_size"))
    groups = stored(groups, "copies")  # read from files, so that Spark can split the join at a digest that many rows have
    grouped = several.join(groups, "digest").select("doc_id", "digest", F.col("first.doc_id").alias("keep_id"), "group_size")
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return single.union(grouped).select("doc_id", "keep_id", "group_size", kept, F.lower(F.hex("digest")).alias("text_sha256"))
