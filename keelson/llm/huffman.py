"""Canonical length-limited Huffman codes for arrays of token ids.

Ids are written most significant bit first. Every ``BLOCK`` ids the encoder notes how many
bits the block took, so each block can be decoded on its own; the decoder walks all blocks of
an array side by side, one id of each at a time.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
MOST_BITS = 16


def code_lengths(counts: np.ndarray, most_bits: int = MOST_BITS) -> np.ndarray:
    """Optimal code length per symbol with no code over ``most_bits`` bits (package-merge).

    Symbols with count 0 get length 0; a lone symbol gets length 1. If there are too many symbols
    for codes of ``most_bits`` bits, the limit is one bit more than codes of equal length take.
    """
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    if len(used) > 1 << most_bits:
        most_bits = (len(used) - 1).bit_length() + 1
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.float64)
    row, levels = weights, [np.ones(len(used), bool)]
    for _ in range(most_bits - 1):
        packages = row[: len(row) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, packages])
        order = np.argsort(both, kind="stable")
        row = both[order]
        levels.append(order < len(used))
    take = 2 * len(used) - 2
    for single in reversed(levels):
        singles = int(single[:take].sum())
        lengths[used[:singles]] += 1
        take = 2 * (take - singles)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The code of each symbol: shorter codes first, then by symbol."""
    codes = np.zeros(len(lengths), np.uint64)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    step = np.uint64(1) << (np.uint64(64 - 1) - lengths[order].astype(np.uint64))
    ends = np.cumsum(step, dtype=np.uint64)
    codes[order] = (ends - step) >> (np.uint64(64 - 1) - lengths[order].astype(np.uint64))
    return codes


def decoding_table(lengths: np.ndarray, most_bits: int = MOST_BITS) -> tuple[np.ndarray, np.ndarray]:
    """The symbol and the code length for every possible value of the next bits.

    These are ``most_bits`` bits, or as many as the longest code has.
    """
    most_bits = max(most_bits, int(lengths.max(initial=0)))
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    span = 1 << (most_bits - lengths[order].astype(np.int64))
    symbols = np.zeros(1 << most_bits, np.uint32)
    sizes = np.ones(1 << most_bits, np.int64)
    filled = int(span.sum())
    symbols[:filled] = np.repeat(order, span)
    sizes[:filled] = np.repeat(lengths[order], span)
    return symbols, sizes


def encode(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The coded ids, padded to whole bytes, and the number of bits of each block of ids."""
    if not len(ids):
        return b"", np.zeros(0, np.uint16)
    size = lengths[ids].astype(np.int64)
    end = np.cumsum(size)
    start = end - size
    word, room = start >> 5, 64 - (start & 31) - size
    parts = codes[ids] << room.astype(np.uint64)
    words = np.zeros((int(end[-1]) >> 5) + 2, np.uint64)
    first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
    sums = np.add.reduceat(parts, first)
    words[word[first]] += sums >> np.uint64(32)
    words[word[first] + 1] += sums & np.uint64(0xFFFFFFFF)
    blocks = np.diff(np.concatenate([start[::BLOCK], end[-1:]]))
    return words.astype(">u4").tobytes()[: (int(end[-1]) + 7) // 8], blocks.astype(np.uint16)


def decode(data: np.ndarray, starts: np.ndarray, counts: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Decode many blocks at once.

    ``starts`` are bit positions in ``data`` (bytes), ``counts`` the ids in each block. Returns
    the ids of all blocks, one after the other.
    """
    symbols, sizes = table
    code_bits = len(symbols).bit_length() - 1
    data = np.concatenate([data, np.zeros(4, np.uint8)]).astype(np.int64)
    window, shift = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:], 24 - code_bits
    if shift < 7:  # a code that starts at a byte's last bit would not fit into three bytes
        window, shift = (window[:-1] << 8) | data[3:], shift + 8
    order = np.argsort(-counts, kind="stable")
    place = (np.cumsum(counts) - counts)[order]
    at, left = starts[order].copy(), counts[order]
    ids = np.empty(int(counts.sum()), np.uint32)
    for step in range(int(left[0]) if len(left) else 0):
        alive = int(np.searchsorted(-left, -step, "left"))
        at, place = at[:alive], place[:alive]
        next_bits = (window[at >> 3] >> (shift - (at & 7))) & (len(symbols) - 1)
        ids[place + step] = symbols[next_bits]
        at += sizes[next_bits]
    return ids
