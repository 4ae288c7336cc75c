"""Jaccard similarity join of documents on their sets of word n-grams.

MinHash values are cut into bands; documents that agree in a whole band are candidates, and
each candidate pair is verified on the full n-gram sets. Documents with equal sets are one node.
A band's bucket is cut into blocks of bounded size, in sets and in n-grams, and each pair of blocks is a task of its
own, which returns link counts and a spanning forest, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.exact_dedup import maybe_among
from keelson.llm.storage import stored
from keelson.llm.words import distinct_in_rows, mix, shingle_hashes, slices, word_hashes

SIMILARITY, NGRAM, RECALL, MOST_HASHES = 0.8, 5, 0.99, 128
BLOCK_SHINGLES, BLOCK_SETS = 1 << 20, 2000
NO_ID = (1 << 63) - 1  # stands for a missing doc_id, so that every other one is smaller


def bands_and_rows(similarity: float, recall: float, most_hashes: int = MOST_HASHES) -> tuple[int, int]:
    """The most selective banding (most rows) that finds pairs at ``similarity`` with ``recall``."""
    for rows in range(most_hashes, 0, -1):
        bands = most_hashes // rows
        if 1 - (1 - similarity**rows) ** bands >= recall:
            while 1 - (1 - similarity**rows) ** (bands - 1) >= recall:
                bands -= 1
            return bands, rows
    raise ValueError(f"{most_hashes} hashes can't reach a recall of {recall}")


def _signatures(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """Per document: node (128-bit hash of its n-gram set), set size and band hashes."""
    rng = np.random.default_rng(n)
    odd = rng.integers(1 << 62, size=bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch["text"]):
                sets, at = distinct_in_rows(*shingle_hashes(*word_hashes(texts), n))
                node = np.stack([np.add.reduceat(mix(sets ^ np.uint64(k)), at[:-1]) for k in (1, 2)], axis=1)
                keys = np.zeros((len(texts), bands), np.uint64)
                for k, factor in enumerate(odd):
                    keys[:, k // rows] = mix(keys[:, k // rows] ^ np.minimum.reduceat(sets * factor, at[:-1]))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * bands, pa.int32()), pa.array(keys.ravel().view(np.int64)))
                nodes = pa.array([x.tobytes() for x in node], pa.binary())
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, len(texts)), nodes, pa.array(np.diff(at)), lists], ["doc_id", "node", "size", "bands"])

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, node binary, size long, bands array<long>")


def _sets(docs: DataFrame, n: int) -> DataFrame:
    """The n-gram set of each document as little-endian 64-bit hashes, by node."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in slices(batch["text"]):
                sets, at = distinct_in_rows(*shingle_hashes(*word_hashes(texts), n))
                node = np.stack([np.add.reduceat(mix(sets ^ np.uint64(k)), at[:-1]) for k in (1, 2)], axis=1)
                parts = [sets[a:b].tobytes() for a, b in zip(at[:-1], at[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in node], pa.binary()), pa.array(parts, pa.binary())], ["node", "shingles"])

    return docs.select("text").mapInArrow(gather, "node binary, shingles binary")


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the sets share."""
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(values, return_inverse=True, return_counts=True)
    shared = np.cumsum(times > 1) - 1
    keep = times[column] > 1
    column, owner = shared[column[keep]], owner[keep]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        part = np.zeros((len(sets), 4096), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        total += part @ part.T
    return total


def _verify(similarity: float):
    """Links within one block, or between two blocks, of one bucket."""

    def verify(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["first_id", "node"])
        sets = [np.frombuffer(x, np.uint64) for x in group["shingles"]]
        sizes = np.array([len(s) for s in sets], np.float64)
        both = common_counts(sets)
        linked = both >= similarity * (sizes[:, None] + sizes - both) - 1e-6
        bands, band = np.stack(group["bands"]), int(group["band"].iloc[0])
        for earlier in range(band):
            linked &= bands[:, earlier, None] != bands[:, earlier]
        if group["left"].iloc[0] != group["right"].iloc[0]:
            part = group["part"].to_numpy()
            linked &= part[:, None] != part
        np.fill_diagonal(linked, False)
        ids, nodes = group["first_id"].to_numpy(), group["node"].to_numpy()
        links = linked @ group["n"].to_numpy(np.int64)
        root = np.full(len(nodes), -1)
        for k in range(len(nodes)):
            if root[k] < 0:
                root[k], front = k, [k]
                while front:
                    new = np.flatnonzero(linked[front].any(axis=0) & (root < 0))
                    root[new], front = k, list(new)
        found = np.flatnonzero(links)
        other = root[found]
        return pd.DataFrame({"id": ids[found], "node": nodes[found], "other_id": ids[other], "other": nodes[other], "links": links[found]})

    return verify


def _are_stars(edges: DataFrame) -> bool:
    """Whether each node has at most one edge to a smaller node, which has none itself."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.union(edges.select("v", F.lit(0), F.lit(1))).groupBy("node").agg((F.sum("up") + F.max("down")).alias("roles"))
    return (ends.agg(F.max("roles")).first()[0] or 0) < 2


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node connected with it, for edges ``node``-``other``.

    Alternates the two star steps, each linking a node's neighbours to the smallest of them,
    until only stars are left. Each step is stored, so lost executors cost one step, and Spark can
    broadcast the smallest neighbours if they are few, or split a node with very many neighbours.
    """
    edges = edges.where("node != other").select(F.greatest("node", "other").alias("u"), F.least("node", "other").alias("v"))
    while True:
        least = edges.union(edges.select("v", "u")).groupBy("u").agg(F.min("v").alias("m"))
        least = stored(least.select(F.col("u").alias("v"), F.least("u", "m").alias("m")), "neighbours")
        large = stored(edges.join(least, "v").select("u", F.col("m").alias("v")).distinct(), "neighbours")
        least = stored(large.groupBy("u").agg(F.min("v").alias("m")), "neighbours")
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(small.union(least).distinct(), "components")
        if _are_stars(edges):
            return edges.toDF("node", "root")


def similar_documents(docs: DataFrame, similarity: float = SIMILARITY, n: int = NGRAM, recall: float = RECALL) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` of every document.

    Two documents are linked when the Jaccard similarity of their sets of ``n``-word n-grams is
    at least ``similarity``; each such pair is found with probability ``recall`` or more.
    ``n_links`` counts a document's links, ``class_id`` is the smallest ``doc_id`` connected
    with it by links. A text of fewer than ``n`` words is one n-gram; texts without words, null
    ones included, are copies of each other.
    """
    bands, rows = bands_and_rows(similarity, recall)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    signed = stored(_signatures(docs, n, bands, rows), "signatures")
    nodes = signed.groupBy("node").agg(F.coalesce(F.min("doc_id"), F.lit(NO_ID)).alias("first_id"), F.count("*").alias("n"), F.first("size").alias("size"), F.first("bands").alias("bands"))
    keys = nodes.select("node", "size", F.posexplode("bands").alias("band", "key"))
    buckets = keys.groupBy("band", "key").agg(F.count("*").alias("members"), F.sum("size").alias("volume"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("which")).where("members > 1")
    buckets = buckets.groupBy("members", "which", "volume").agg(F.min(F.struct("band", "key")).alias("b")).select("b.band", "b.key", F.ceil(F.greatest(F.col("volume") / BLOCK_SHINGLES, F.col("members") / BLOCK_SETS)).cast("int").alias("parts"))
    members = stored(keys.select("node", "band", "key").join(buckets, ["band", "key"]).join(nodes, "node"), "buckets")
    # Only texts with candidates are read into sets; the few others that pass fall out at the join by node.
    wanted = maybe_among(docs, F.coalesce("doc_id", F.lit(NO_ID)), members.select("first_id"))
    sets = _sets(wanted, n).dropDuplicates(["node"])
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    work = members.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    work = work.withColumn("left", F.least("part", "other")).withColumn("right", F.greatest("part", "other")).drop("other", "parts", "size")
    found = work.join(sets, "node").groupBy("band", "key", "left", "right").applyInPandas(_verify(similarity), "id long, node binary, other_id long, other binary, links long")
    found = stored(found, "links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.struct("id", "node").alias("node"), F.struct(F.col("other_id").alias("id"), F.col("other").alias("node")).alias("other")))
    near = nodes.join(links, "node", "left").join(roots.select("node.node", F.col("root.id").alias("root_id")), "node", "left")
    near = near.select("node", F.coalesce("root_id", "first_id").alias("class_id"), (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    near = stored(near, "nodes")
    class_id = F.when(F.col("class_id") == NO_ID, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id")
    return signed.select("doc_id", "node").join(near, "node").select("doc_id", class_id, "n_links")
