"""Word-aligned packing of integers (Simple-8b) on whole NumPy arrays.

Each 64-bit word holds a 4-bit selector and as many values as fit the width it
names. Values are packed in blocks that start on a word of their own; the
offsets of those words let all blocks be decoded at once. A value of more than
60 bits is kept in a list of escapes, and its word holds its place there.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BLOCK = 256

#: Values per word and bits per value, by selector.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1])
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 60])
ESCAPE = len(COUNTS) - 1


class Packed(NamedTuple):
    words: np.ndarray  # uint64
    offsets: np.ndarray  # int32: the first word of each block
    escapes: np.ndarray  # uint64
    n: int


def _fields(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For words with so many values: the word and the slot of each value."""
    word = np.repeat(np.arange(len(counts)), counts)
    return word, np.arange(len(word)) - np.repeat(np.cumsum(counts) - counts, counts)


def pack(values: np.ndarray) -> Packed:
    values = values.astype(np.uint64)
    n = len(values)
    at = np.arange(n, dtype=np.int32)
    to_block_end = np.minimum(BLOCK - at % BLOCK, n - at)
    selector = np.full(n, ESCAPE, np.int8)
    taken = np.ones(n, np.int32)
    widest = int(values.max()) if n else 0
    for s in range(ESCAPE - 1, -1, -1):
        most = np.minimum(np.int32(COUNTS[s]), to_block_end)
        fits = np.ones(n, bool)
        if widest >> int(WIDTHS[s]):
            next_wider = np.where(values >> np.uint64(WIDTHS[s]), at, np.int32(n))[::-1]
            fits = np.minimum.accumulate(next_wider)[::-1] - at >= most
        selector[fits] = s
        taken[fits] = most[fits]

    first = at[::BLOCK]
    heads, here = [], first
    while len(here):  # the next word of every block at once
        heads.append(here)
        here = here + taken[here]
        here = here[(here % BLOCK != 0) & (here < n)]
    heads = np.sort(np.concatenate(heads)) if heads else at[:0]
    selector, counts = selector[heads].astype(np.int64), taken[heads]
    word, slot = _fields(counts)
    escaped = selector == ESCAPE
    escapes = values[heads[escaped]]
    values = values.copy()
    values[heads[escaped]] = np.arange(len(escapes), dtype=np.uint64)
    words = selector.astype(np.uint64) << np.uint64(60)
    if n:
        words |= np.bitwise_or.reduceat(values << (slot * WIDTHS[selector][word]).astype(np.uint64), heads)
    return Packed(words, np.searchsorted(heads, first).astype(np.int32), escapes, n)


def unpack(packed: Packed) -> np.ndarray:
    words, offsets, escapes, n = packed
    selector = (words >> np.uint64(60)).astype(np.int64)
    full = np.cumsum(COUNTS[selector]) - COUNTS[selector]
    block = np.searchsorted(offsets, np.arange(len(words)), "right") - 1
    start = full - full[offsets][block] + block * BLOCK if len(words) else full
    counts = np.minimum(COUNTS[selector], np.minimum((block + 1) * BLOCK, n) - start)
    word, slot = _fields(counts)
    width = WIDTHS[selector][word]
    values = (words[word] >> (slot * width).astype(np.uint64)) & ((np.uint64(1) << width.astype(np.uint64)) - np.uint64(1))
    escaped = selector[word] == ESCAPE
    values[escaped] = escapes[values[escaped].astype(np.int64)]
    return values
