"""Words and word shingles of many texts at once, as 64-bit hashes in NumPy arrays.

A word is a run of letters and digits after lower-casing. Characters beyond ASCII belong to
words, except Latin-1 signs and the spaces and punctuation of all scripts. In scripts written
without spaces between words, such as Chinese, Japanese and Thai, each character is a word. Texts are handled in slices of bounded size, so memory does not grow
with the number of rows in a batch, only with the longest single text.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_PRIME = np.uint64(0x9E3779B97F4A7C15)


def _word_bytes() -> np.ndarray:
    table = np.zeros(256, bool)
    table[128:] = True
    for first, last in ("09", "az", "AZ"):
        table[ord(first) : ord(last) + 1] = True
    return table


_IS_WORD = _word_bytes()
_BETWEEN, _PART, _ALONE = range(3)
# Code points of the scripts written without spaces: Thai and Lao, Myanmar, Khmer, Tai Le to Khmer
# symbols, Tai Tham, Balinese, radicals, kana to ideographs, Yi, Javanese to Tai Viet,
# compatibility ideographs, halfwidth kana, Tangut to kana supplements, further ideographs.
_UNSPACED = (
    (0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19FF), (0x1A20, 0x1AAF), (0x1B00, 0x1B7F),
    (0x2E80, 0x2FDF), (0x3000, 0x312F), (0x31A0, 0x9FFF), (0xA000, 0xA4CF), (0xA980, 0xAADF),
    (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x16FE0, 0x1B2FF), (0x20000, 0x3FFFF),
)
_POWERS = np.cumprod(np.full(1 << 12, _PRIME, np.uint64), dtype=np.uint64)


@lru_cache(maxsize=1)
def _character_kinds() -> np.ndarray:
    """Whether each code point is between words, part of a word or a word of its own."""
    kinds = np.full(0x110000, _PART, np.uint8)
    for first, last in _UNSPACED:
        kinds[first : last + 1] = _ALONE
    kinds[[c for c in range(0x20000) if unicodedata.category(chr(c))[0] in "PZ"]] = _BETWEEN
    kinds[0x80:0xC0] = kinds[0x2000:0x2080] = _BETWEEN
    return kinds


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def slices(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut an array of texts into (first row, slice) pieces of about ``most_bytes`` each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
        yield first, texts.slice(first, last - first)
        first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and the offset where each text starts and ends."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def run_hashes(data: np.ndarray, inside: np.ndarray, offsets: np.ndarray, cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hash each run of ``inside`` bytes; runs end where a text ends and at each of the ``cuts``.

    Returns the hashes in reading order and the position in them where each text starts.
    """
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    before[offsets[:-1]] = False
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    after[offsets[1:]] = False
    if cuts is not None:
        before[cuts] = after[cuts] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    lengths = ends - starts
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    chars = data[inside].astype(np.uint64) + np.uint64(1)
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(chars)) - np.repeat(first, lengths)
    powers = _POWERS
    if lengths.max() > len(powers):
        powers = np.cumprod(np.full(lengths.max(), _PRIME, np.uint64), dtype=np.uint64)
    return mix(np.add.reduceat(chars * powers[place], first)), np.searchsorted(starts, offsets)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, and the position where each text's words start and end."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    inside = _IS_WORD[data]
    lead = np.flatnonzero(data >= 0xC0)
    if not len(lead):
        return run_hashes(data, inside, offsets)
    first = data[lead]
    width = 2 + (first >= 0xE0).astype(np.int64) + (first >= 0xF0)
    code = (first & (0x7F >> width)).astype(np.int64)
    for k in range(1, 4):
        more = width > k
        code[more] = code[more] << 6 | data[lead[more] + k] & 0x3F
    kind = _character_kinds()[code]
    for k in range(4):
        inside[lead[(kind == _BETWEEN) & (width > k)] + k] = False
    alone = kind == _ALONE
    return run_hashes(data, inside, offsets, np.concatenate([lead[alone], lead[alone] + width[alone]]))


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-word shingles of each text, in reading order and with repeats.

    A text of fewer than n words has one shingle of all its words, a text without words the
    shingle 0, so every text has at least one.
    """
    counts = np.diff(offsets)
    padded = np.concatenate([mix(words), np.zeros(n, np.uint64)])
    rolled = np.zeros(len(words) + 1, np.uint64)
    for k in range(n):
        rolled = rolled * _PRIME + padded[k : k + len(rolled)]
    sizes = np.maximum(counts - n + 1, 1)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    place = np.repeat(offsets[:-1] - starts[:-1], sizes) + np.arange(starts[-1])
    hashes = mix(rolled[place])
    for row in np.flatnonzero(counts < n):
        short = np.uint64(0)
        for word in padded[offsets[row] : offsets[row + 1]]:
            short = np.uint64((int(short) * int(_PRIME) + int(word)) & 0xFFFFFFFFFFFFFFFF)
        hashes[starts[row]] = mix(np.array([short]))[0]
    return hashes, starts


def distinct_in_rows(values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort each row's values and drop repeats within the row."""
    rows = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    order = np.lexsort((values, rows))
    values, rows = values[order], rows[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
    return values[new], np.searchsorted(rows[new], np.arange(len(starts)))
