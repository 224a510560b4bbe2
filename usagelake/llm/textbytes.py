"""Text columns as NumPy byte arrays, with words and hashes of substrings.

Python tasks get their rows as Arrow batches. Working on the UTF-8 bytes of a
whole slice of documents at once keeps the cost at a few nanoseconds a byte,
without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once. A longer document makes a slice of its own.
SLICE_BYTES = 1 << 20

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse, for positions below n."""
    if len(_powers[0]) < n:
        n = max(n, SLICE_BYTES + 1)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            table = np.full(n, base, np.uint64)
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    return _powers


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column, and where each row begins and ends in
    them. NULL counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, ends, data = column.buffers()
    if not len(column) or ends is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    ends = np.frombuffer(ends, np.int64 if wide else np.int32)
    ends = ends[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[ends[0]:ends[-1]], ends - ends[0]


def slices(batches: Iterable[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each piece holds at most ``most`` bytes of
    text, or a single row."""
    for batch in batches:
        ends = utf8(batch.column(column))[1]
        at = 0
        while at < batch.num_rows:
            stop = max(at + 1, int(np.searchsorted(ends, ends[at] + most, "right")) - 1)
            yield batch.slice(at, stop - at)
            at = stop


class Texts:
    """The texts of one slice: bytes, row ends, words and substring hashes."""

    def __init__(self, column: pa.Array, lower: bool = False):
        self.data, self.ends = utf8(column)
        if lower:
            self.data = LOWER[self.data]
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.ends) - 1

    def _running_sums(self) -> np.ndarray:
        if self._sums is None:
            power = _power_tables(len(self.data) + 1)[0]
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_CODES[self.data] * power[:len(self.data)], out=self._sums[1:])
        return self._sums

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """64-bit hashes of the substrings [start, stop) in the slice."""
        sums, inverse = self._running_sums(), _power_tables(len(self.data) + 1)[1]
        h = (sums[stops] - sums[starts]) * inverse[starts]
        return mix(h + (stops - starts).astype(np.uint64) * np.uint64(_BASE))

    def hashes_of_length(self, length: int) -> np.ndarray:
        """The same hashes for all substrings of one length, by start, also
        those that cross from one row into the next."""
        sums, inverse = self._running_sums(), _power_tables(len(self.data) + 1)[1]
        n = max(len(self.data) - length + 1, 0)
        return mix((sums[length:length + n] - sums[:n]) * inverse[:n] + np.uint64(length * _BASE % 2**64))

    def words(self, cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and stop of every word (a run of bytes other than ASCII white
        space, within one row), and where each row's words begin and end.
        ``cuts`` names further positions at which a word is cut in two."""
        inside = ~SPACES[self.data]
        before = np.zeros(len(inside) + 1, bool)
        before[1:] = inside
        edges = self.ends[(self.ends > 0) & (self.ends < len(inside))]
        if cuts is not None:
            edges = np.concatenate([edges, cuts])
        first = inside & ~before[:-1]
        first[edges] = inside[edges]
        after = np.zeros(len(inside) + 1, bool)
        after[:-1] = inside
        last = inside & ~after[1:]
        last[edges - 1] = inside[edges - 1]
        starts = np.flatnonzero(first)
        return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, self.ends)


def row_of(ends: np.ndarray) -> np.ndarray:
    """The row number of each item, for items laid out by row ends."""
    return np.repeat(np.arange(len(ends) - 1), np.diff(ends))


def run_hashes(items: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a run of ``length`` items of one row starts, and its hash."""
    starts = np.flatnonzero(np.repeat(ends[1:], np.diff(ends)) - np.arange(len(items)) >= length)
    h = np.zeros(len(starts), np.uint64)
    for k in range(length):
        h = mix(h * np.uint64(3) + items[starts + k])
    return starts, h


def sums_by_row(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of the values of each row."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[ends[1:]] - total[ends[:-1]]


def covered(starts: np.ndarray, stops: np.ndarray, n: int) -> np.ndarray:
    """Which of n items lie in at least one span [start, stop)."""
    depth = np.zeros(n + 1, np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, stops, -1)
    return np.cumsum(depth[:-1]) > 0
