"""Find benchmark items inside documents, also when some of their words were changed.

Texts are sequences of words. A CGK walk copies a window's words to a longer sequence: at each
step it writes the current word and, depending on a random bit drawn for the step and the word,
stays or moves on. Two windows a few edits apart soon walk in step again, so their copies differ
in few places. Keys made of a few sampled places find pairs of windows whose copies agree there;
shorter windows, repeated walks and samples raise the recall, and each item length gets what it
needs to reach the wanted one. Every candidate is then verified by its exact word edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.words import mix, slices, word_hashes

SIMILARITY, RECALL = 0.8, 0.99
ITEMS_PER_PASS = 5000


class Search(NamedTuple):
    """Words per window, walks over each window, keys per walk and sampled places per key."""

    size: int
    walks: int
    samples: int
    places: int


SEARCHES = [Search(*s) for s in ((5, 1, 2, 5), (4, 1, 2, 4), (4, 2, 4, 4), (4, 4, 4, 3), (3, 4, 4, 3), (3, 2, 2, 2), (2, 2, 2, 2), (1, 1, 1, 1))]
TRIALS, LONGEST_TRIED = 1000, 40


def windows(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and first word of every window of ``size`` words in texts that start and end ``at``."""
    counts = np.maximum(0, np.diff(at) - size + 1)
    row = np.repeat(np.arange(len(counts)), counts)
    return row, at[row] + np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)


def walk_keys(words: np.ndarray, starts: np.ndarray, search: Search, walk: int) -> np.ndarray:
    """Keys (windows x samples) of one CGK walk over the window from each start."""
    size, _, samples, places = search
    rng = np.random.default_rng((walk, size))
    steps = max(1, 2 * size - 2)
    picks = np.sort(np.argsort(rng.random((samples, steps)), axis=1)[:, :places], axis=1)
    wanted = {int(p): np.flatnonzero((picks == p).any(axis=1)) for p in np.unique(picks)}
    keys = np.zeros((samples, len(starts)), np.uint64)
    at, last = starts.copy(), starts + size - 1
    for step in range(max(wanted) + 1):
        now = words[at]
        for sample in wanted.get(step, ()):
            keys[sample] = (keys[sample] ^ now) * np.uint64(0x9E3779B97F4A7C15)
            keys[sample] ^= keys[sample] >> np.uint64(29)
        at += (now >> np.uint64(rng.integers(64)) & np.uint64(1)).astype(np.int64)
        np.minimum(at, last, out=at)
    return (mix(keys) + np.arange(samples, dtype=np.uint64)[:, None] + np.uint64(walk * samples)).T


def allowed_edits(size: int, similarity: float) -> int:
    return int((1 - similarity) * size + 1e-9)


def _edited(items: np.ndarray, edits: int, even: bool, rng: np.random.Generator) -> list[np.ndarray]:
    """Each item with words replaced at even distances, or replaced, removed and added anywhere."""
    size, out = items.shape[1], []
    for item in items:
        words = list(item)
        places = (np.arange(1, edits + 1) * (size + 1) // (edits + 1)) - 1 if even else np.sort(rng.choice(size, edits, replace=False))
        for place in places[::-1]:
            new = rng.integers(1 << 63, dtype=np.uint64)
            words[place : place + 1] = ([new], [], [new, words[place]])[0 if even else rng.integers(3)]
        out.append(np.array(words, np.uint64))
    return out


@lru_cache(maxsize=1000)
def search_for(size: int, similarity: float, recall: float) -> Search:
    """The most selective search that finds items of ``size`` words with ``recall`` at all allowed edits.

    The recall is measured on random words, both with edits anywhere and with edits at even
    distances, which leave the shortest unchanged parts. Longer items have more windows, so
    beyond ``LONGEST_TRIED`` words the search for that length serves.
    """
    size = min(size, LONGEST_TRIED)
    rng = np.random.default_rng(size)
    items = rng.integers(1 << 63, size=(TRIALS, size), dtype=np.uint64)
    edited = [_edited(items, allowed_edits(size, similarity), even, rng) for even in (False, True)]
    for search in SEARCHES:
        if search.size <= size and all(_found_share(items, texts, search) >= recall for texts in edited):
            return search
    return SEARCHES[-1]


def _found_share(items: np.ndarray, texts: list[np.ndarray], search: Search) -> float:
    """Share of the texts that have a key in common with their item."""
    words, at = np.concatenate(texts), np.cumsum([0, *map(len, texts)])
    row, starts = windows(at, search.size)
    _, known = windows(np.arange(len(items) + 1) * items.shape[1], search.size)
    found = np.zeros(len(texts), bool)
    for walk in range(search.walks):
        keys = walk_keys(words, starts, search, walk)
        found[row[np.isin(keys, walk_keys(items.ravel(), known, search, walk)).any(axis=1)]] = True
    return found.mean()


def distances(item: np.ndarray, regions: np.ndarray) -> np.ndarray:
    """Fewest word edits that turn the item into some part of each region (regions x words)."""
    if not len(regions):
        return np.zeros(0, np.int64)
    width = np.arange(regions.shape[1] + 1)
    row = np.zeros((len(regions), len(width)), np.int64)
    for k, word in enumerate(item, 1):
        new = np.empty_like(row)
        new[:, 0] = k
        new[:, 1:] = np.minimum(row[:, :-1] + (regions != word), row[:, 1:] + 1)
        row = np.minimum.accumulate(new - width, axis=1) + width
    return row.min(axis=1)


class ItemIndex:
    """Keys of every window of the items, by kind of search, and the items' words."""

    def __init__(self, ids: list, texts: list[str], similarity: float, recall: float):
        words, at = word_hashes(pa.array(texts, pa.large_string()))
        self.similarity = similarity
        self.items = [(i, words[a:b]) for i, a, b in zip(ids, at[:-1], at[1:], strict=True) if b > a]
        self.searches: list[tuple[Search, np.ndarray, np.ndarray]] = []
        chosen = [search_for(len(w), similarity, recall) for _, w in self.items]
        for search in sorted(set(chosen)):
            keys, owners = [], []
            for owner in (k for k, s in enumerate(chosen) if s == search):
                item = self.items[owner][1]
                starts = np.arange(len(item) - search.size + 1)
                for walk in range(search.walks):
                    found = walk_keys(item, starts, search, walk)
                    keys.append(found.ravel())
                    owners.append(np.repeat(owner << 20 | starts, search.samples))
            keys, owners = np.concatenate(keys), np.concatenate(owners)
            order = np.argsort(keys, kind="stable")
            self.searches.append((search, keys[order], owners[order]))

    def search(self, words: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(text row, item number, edits) of each item found, with its fewest edits."""
        best: dict[tuple[int, int], int] = {}
        for search, keys, owners in self.searches:
            row, starts = windows(at, search.size)
            if not len(starts):
                continue
            pairs = []
            table = np.zeros(1 << 20, bool)
            table[(keys >> np.uint64(44)).astype(np.int64)] = True
            for walk in range(search.walks):
                found = walk_keys(words, starts, search, walk)
                where, sample = np.nonzero(table[(found >> np.uint64(44)).astype(np.int64)])
                value = found[where, sample]
                low, high = np.searchsorted(keys, value, "left"), np.searchsorted(keys, value, "right")
                many = high - low
                hit = np.repeat(low - (np.cumsum(many) - many), many) + np.arange(many.sum())
                owner = owners[hit]
                begin = np.repeat(starts[where], many) - (owner & 0xFFFFF)
                pairs.append(np.stack([owner >> 20, np.repeat(row[where], many), begin], axis=1))
            found = np.unique(np.concatenate(pairs), axis=0)
            for number in np.unique(found[:, 0]):
                item = self.items[number][1]
                most = allowed_edits(len(item), self.similarity)
                part = found[found[:, 0] == number]
                for block in np.array_split(part, -(-len(part) // 2000)):
                    place = block[:, 2:] - most + np.arange(len(item) + 2 * most)
                    inside = (place >= at[block[:, 1]][:, None]) & (place < at[block[:, 1] + 1][:, None])
                    regions = np.where(inside, words[np.clip(place, 0, len(words) - 1)], np.uint64(0))
                    enough = np.isin(regions, item).sum(axis=1) >= len(item) - most
                    for (_, text, _), edits in zip(block[enough], distances(item, regions[enough]), strict=True):
                        if edits <= most:
                            key = int(text), int(number)
                            best[key] = min(int(edits), best.get(key, most))
        yield from ((text, number, edits) for (text, number), edits in sorted(best.items()))


def benchmark_matches(docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL, result: str = "matches") -> DataFrame:
    """``docs`` with ``result``: the items found in the whole text, each with its word edits.

    An item of n words is in a text where some part of it is at most ``(1 - similarity) * n`` word
    edits away; each is found with probability ``recall`` or more. Items without words and null
    texts match nothing. Only the items reach the driver, ``ITEMS_PER_PASS`` at a time, each pass
    reading all documents; with more items the passes' matches are joined to one array. A column
    that is named as ``result`` is replaced.
    """
    spark = docs.sparkSession
    listed = items.select("item_id", "text").where("text IS NOT NULL").distinct()
    passes = max(1, -(-listed.count() // ITEMS_PER_PASS))
    kind = items.schema["item_id"].dataType.simpleString()
    out = docs.withColumn(result, F.expr(f"CAST(array() AS array<struct<item_id: {kind}, edits: int>>)"))
    for k in range(passes):
        part = listed.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).orderBy("item_id", "text").collect()
        index = spark.sparkContext.broadcast(ItemIndex([r.item_id for r in part], [r.text for r in part], similarity, recall))
        out = out.withColumn(result, F.concat(F.col(f"`{result}`"), _matcher(index, kind)("text")))
    return out


def _matcher(index, kind: str):
    @F.pandas_udf(f"array<struct<item_id: {kind}, edits: int>>")
    def match(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = index.value
        for texts in batches:
            out: list[list[dict]] = [[] for _ in range(len(texts))]
            for first, part in slices(pa.array(texts, pa.large_string(), from_pandas=True)):
                for row, number, edits in known.search(*word_hashes(part)):
                    out[first + row].append({"item_id": known.items[number][0], "edits": edits})
            yield pd.Series(out)

    return match
