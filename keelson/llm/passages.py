"""Removal of passages that occur more than once in a corpus, however long the documents are.

A window is a run of consecutive words. Each window has a minimiser: of the shorter word runs in it,
the one with the smallest hash. Consecutive windows that share their minimiser travel together,
as one string, to the bucket of that minimiser. Equal windows always meet there, and sorting the
bucket's windows shows which ones occur again.

Most minimisers occur once in a corpus, and their windows can't occur again. A first pass finds
them with a table of marked cells, so that only the other strings are shuffled. Windows of a
minimiser that is too frequent for one bucket are counted one by one, by their digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.storage import stored
from keelson.llm.words import mix, run_hashes, slices

WINDOW, CORE = 35, 8
BUCKET_STRINGS, MOST_PER_MINIMISER = 20_000, 50_000
LEAST_CELLS, MOST_CELLS = 1 << 20, 1 << 30
BITMAP_BYTES = 4096
_PRIME = np.uint64(0x9E3779B97F4A7C15)


class Strings:
    """The words of a slice of texts, and the groups of windows that share their minimiser.

    ``key`` is a group's minimiser, ``first`` its first window, ``size`` its number of windows.
    Words are the runs between white space of ASCII; ``starts`` and ``ends`` are their bytes.
    """

    def __init__(self, texts: pa.Array, window: int, core: int):
        plain = [b" ".join((t or b"").split()) for t in texts.cast(pa.large_binary()).to_pylist()]
        self.blob = b" ".join(plain)
        data = np.frombuffer(self.blob, np.uint8)
        bounds = np.minimum(np.concatenate([[0], np.cumsum([len(t) + 1 for t in plain])]), len(data)).astype(np.int64)
        inside = np.concatenate([[False], data != 32, [False]])
        self.starts = np.flatnonzero(inside[1:-1] & ~inside[:-2])
        self.ends = np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1
        words, self.at = run_hashes(data, inside[1:-1], bounds)
        counts = np.maximum(np.diff(self.at) - window + 1, 0)
        self.text = np.repeat(np.arange(len(plain)), counts)
        place = np.arange(len(self.text)) + np.repeat(self.at[:-1] - (np.cumsum(counts) - counts), counts)
        if not len(place):
            self.key, self.first, self.size = np.zeros(0, np.uint64), place, place
            return
        cores = np.zeros(len(words) - core + 1, np.uint64)
        for k in range(core):
            cores = cores * _PRIME + words[k : k + len(cores)]
        cores = mix(cores)
        least = (np.argmin(sliding_window_view(cores, window - core + 1), axis=1) + np.arange(len(words) - window + 1))[place]
        new = np.ones(len(place), bool)
        new[1:] = (np.diff(least) != 0) | (np.diff(self.text) != 0)
        first = np.flatnonzero(new)
        self.key, self.first, self.text = cores[least[first]], place[first], self.text[first]
        self.size = np.diff(np.append(first, len(place)))

    def string(self, first: int, words: int) -> bytes:
        """The ``words`` words from word ``first`` on, one space apart."""
        return self.blob[self.starts[first] : self.ends[first + words - 1]]


def _is_set(bitmap: np.ndarray, cell: np.ndarray) -> np.ndarray:
    return (bitmap[(cell >> np.uint64(3)).astype(np.int64)] >> (cell & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def shared_minimisers(docs: DataFrame, window: int, core: int, cells: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Two bitmaps of ``cells`` bits: cells that several groups of windows fall into, and more than ``most``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in slices(batch["text"]):
                cell, times = np.unique(Strings(texts, window, core).key & np.uint64(cells - 1), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(cell.astype(np.int64) + 1), pa.array(times)], ["cell", "times"])

    counted = docs.select("text").mapInArrow(count, "cell long, times long").groupBy("cell").agg(F.sum("times").alias("times"))
    bitmaps = counted.where("times > 1").groupBy(F.bitmap_bucket_number("cell").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("several"),
        F.expr(f"bitmap_construct_agg(bitmap_bit_position(cell)) FILTER (WHERE times > {most})").alias("many"),
    )
    several, many = np.zeros(cells // 8, np.uint8), np.zeros(cells // 8, np.uint8)
    for row in bitmaps.toLocalIterator():
        at = (row.bucket - 1) * BITMAP_BYTES
        for bitmap, part in ((several, row.several), (many, row.many)):
            bitmap[at : at + BITMAP_BYTES] = np.frombuffer(part, np.uint8) if part else 0
    return several, many


def repeated_runs(strings: pa.Table, window: int) -> pa.Table:
    """For all strings of a bucket, the runs of windows that occur more than once in it.

    Rows are ``text_key``, ``first`` (number of the string's first window in its text) and
    ``string``; the result has ``first`` and ``last`` window of each run.
    """
    bodies = strings["string"].to_pylist()
    order = sorted(range(len(bodies)), key=bodies.__getitem__)
    distinct, number, copies = [], np.zeros(len(bodies), np.int64), []
    for k in order:
        if not distinct or bodies[k] != distinct[-1]:
            distinct.append(bodies[k])
            copies.append(0)
        number[k] = len(distinct) - 1
        copies[-1] += 1
    blob = b" ".join(distinct)
    gaps = np.flatnonzero(np.frombuffer(blob, np.uint8) == 32)
    starts, ends = np.concatenate([[0], gaps + 1]), np.append(gaps, len(blob))
    words = np.array([body.count(b" ") + 1 for body in distinct])
    counts = words - window + 1
    offset = np.cumsum(counts) - counts
    place = np.arange(counts.sum()) + np.repeat(np.cumsum(words) - words - offset, counts)
    windows = [blob[a:b] for a, b in zip(starts[place].tolist(), ends[place + window - 1].tolist(), strict=True)]
    again = np.repeat(np.array(copies) > 1, counts)
    ranked = sorted(range(len(windows)), key=windows.__getitem__)
    for a, b in zip(ranked, ranked[1:]):
        if windows[a] == windows[b]:
            again[a] = again[b] = True
    # Runs of marked windows within each distinct string, then one row for each string that holds them.
    owner = np.repeat(np.arange(len(distinct)), counts)
    begins = again.copy()
    begins[1:] &= ~(again[:-1] & (owner[1:] == owner[:-1]))
    stops = again.copy()
    stops[:-1] &= ~(again[1:] & (owner[1:] == owner[:-1]))
    begins, stops = np.flatnonzero(begins), np.flatnonzero(stops)
    runs = np.bincount(owner[begins], minlength=len(distinct))
    upto = np.cumsum(runs) - runs
    row = np.repeat(np.arange(len(bodies)), runs[number])
    run = np.arange(len(row)) - np.repeat(np.cumsum(runs[number]) - runs[number], runs[number]) + upto[number[row]]
    base = strings["first"].to_numpy()[row] - offset[number[row]]
    return pa.table({"text_key": strings["text_key"].take(pa.array(row)), "first": pa.array(base + begins[run], pa.int64()), "last": pa.array(base + stops[run], pa.int64())})


def repeated_windows(docs: DataFrame, window: int = WINDOW, core: int = CORE, most: int = MOST_PER_MINIMISER) -> DataFrame:
    """Runs of windows that occur more than once in the corpus: ``text_key``, ``first`` and ``last`` window.

    ``docs`` has ``text_key``, a digest of ``text``: equal texts have equal runs.
    """
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    cells = min(max(1 << (chars // 4).bit_length(), LEAST_CELLS), MOST_CELLS)
    buckets = chars // (40 * BUCKET_STRINGS) + 1
    several, many = shared_minimisers(docs, window, core, cells, most)
    marked = docs.sparkSession.sparkContext.broadcast((several, many))

    def groups(batch: pa.RecordBatch, frequent: bool) -> Iterator[tuple[pa.Array, Strings, np.ndarray]]:
        several, many = marked.value
        for start, texts in slices(batch["text"]):
            found = Strings(texts, window, core)
            cell = found.key & np.uint64(cells - 1)
            picked = _is_set(many, cell) if frequent else _is_set(several, cell) & ~_is_set(many, cell)
            yield batch["text_key"].slice(start, len(texts)), found, np.flatnonzero(picked)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, found, picked in groups(batch, False):
                text = found.text[picked]
                bodies = [found.string(*x) for x in zip(found.first[picked].tolist(), (found.size[picked] + window - 1).tolist(), strict=True)]
                bucket = mix(found.key[picked]) % np.uint64(buckets)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket.astype(np.int64)), keys.take(pa.array(text)), pa.array(found.first[picked] - found.at[text]), pa.array(bodies, pa.binary())],
                    ["bucket", "text_key", "first", "string"],
                )

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, found, picked in groups(batch, True):
                text = np.repeat(found.text[picked], found.size[picked])
                place = [w for k in picked for w in range(found.first[k], found.first[k] + found.size[k])]
                digests = [hashlib.sha256(found.string(w, window)).digest()[:16] for w in place]
                first = np.array(place, np.int64) - found.at[text]
                yield pa.RecordBatch.from_arrays([keys.take(pa.array(text)), pa.array(first), pa.array(digests, pa.binary())], ["text_key", "first", "window"])

    strings = docs.select("text_key", "text").mapInArrow(send, "bucket long, text_key binary, first long, string binary")
    runs = strings.groupBy("bucket").applyInArrow(lambda bucket: repeated_runs(bucket, window), "text_key binary, first long, last long")
    if many.any():
        alone = stored(docs.select("text_key", "text").mapInArrow(single, "text_key binary, first long, window binary"), "windows")
        again = alone.groupBy("window").count().where("count > 1").select("window")
        runs = runs.union(alone.join(again, "window").select("text_key", "first", F.col("first").alias("last")))
    return runs


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, core: int = CORE, most: int = MOST_PER_MINIMISER) -> DataFrame:
    """``doc_id``, ``text``, ``n_words`` and ``n_removed`` of every row, without the passages that occur again.

    Every word goes that lies in a run of ``window`` words which also starts anywhere else in the
    corpus, in the same text too; all its occurrences go, and what they leave is not judged again.
    Words are the runs between ASCII white space and are compared as they are. The words that stay are
    joined by one space. A null text has no words; texts of fewer than ``window`` words stay
    whole. Rows that repeat a text count as occurrences of their own. Other columns are ignored.
    """
    key = F.substring(F.unhex(F.sha2(F.col("text").cast("binary"), 256)), 1, 16)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", key)
    runs = repeated_windows(docs.select("text_key", "text"), window, core, most)
    marks = stored(runs.groupBy("text_key").agg(F.collect_set(F.struct("first", "last")).alias("runs")), "passages")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, total, gone = [], [], []
            for text, runs in zip(batch["text"].cast(pa.large_binary()).to_pylist(), batch["runs"].to_pylist(), strict=True):
                words = text.split()
                stay = np.ones(len(words), bool)
                for run in runs or ():
                    stay[run["first"] : run["last"] + window] = False
                total.append(len(words))
                gone.append(len(words) - int(stay.sum()))
                kept.append(b" ".join(w for w, s in zip(words, stay.tolist(), strict=True) if s) if gone[-1] else b" ".join(words))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(kept, pa.binary()).cast(pa.string()), pa.array(total), pa.array(gone)], ["doc_id", "text", "n_words", "n_removed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.join(marks, "text_key", "left").select("doc_id", "text", "runs")
    return found.mapInArrow(cut, f"doc_id {kind}, text string, n_words long, n_removed long")
