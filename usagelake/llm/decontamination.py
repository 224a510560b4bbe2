"""Finding benchmark passages in documents, small edits included.

Benchmark items are cut into overlapping windows. By the q-gram lemma, a window
found in a document with at most k edits shares at least
``length - q + 1 - q * k`` of its q-grams with the place where it is found, all
on nearly the same diagonal. So q-grams shared by both sides are counted in
overlapping diagonal bands, bands below that bound are ruled out, and the rest
are verified by aligning window and document inside the band.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelake.llm.staging import bound_batches
from usagelake.llm.textbytes import mix, slices, utf8
from usagelake.sources.tables import read_table

Q = 12
WINDOW = 100
EDITS_PER_100 = 7

#: Bytes of benchmark text compared with all documents in one pass. A larger
#: benchmark takes several passes.
PASS_BYTES = 4 << 20

#: ASCII letters, digits and all bytes of other characters count; everything
#: else is a gap between words.
_FOLD = np.array([c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)], np.uint8)

_FILTER_BITS = 22


def fold(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Texts without case, punctuation and repeated gaps, and their ends."""
    data, ends = utf8(pc.utf8_lower(column))
    data = _FOLD[data]
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != 32) | (data[:-1] != 32)
    kept = np.zeros(len(data) + 1, np.int64)
    np.cumsum(keep, out=kept[1:])
    return data[keep], kept[ends]


def qgrams(data: np.ndarray) -> np.ndarray:
    """A 64-bit name for the q-gram at each position."""
    n = len(data) - Q + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    eight = np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data).data, strides=(1,))
    return mix(eight[:n] * np.uint64(3) + eight[Q - 8:Q - 8 + n] * np.uint64(0x9E3779B97F4A7C15))


class Patterns:
    """Windows of benchmark items with an index of their q-grams."""

    def __init__(self, item_ids: list[int | None], texts: list[str | None]):
        data, ends = fold(pa.array(texts, pa.string()))
        self.items, windows = [], []
        for item, start, stop in zip(item_ids, ends[:-1].tolist(), ends[1:].tolist()):
            last = max(start, stop - WINDOW)
            for at in sorted({*range(start, last, WINDOW // 2), last}):
                if stop - at >= Q:
                    self.items.append(item)
                    windows.append(data[at:min(stop, at + WINDOW)])
        self.lengths = np.array([len(w) for w in windows], np.int64)
        self.edits = np.minimum(self.lengths * EDITS_PER_100 // 100, (self.lengths - Q) // Q)
        self.least = self.lengths - Q + 1 - Q * self.edits
        self.bytes = np.zeros((len(windows), WINDOW), np.uint8)
        for row, window in zip(self.bytes, windows):
            row[:len(window)] = window
        grams = [qgrams(w) for w in windows]
        names = np.concatenate(grams) if grams else np.zeros(0, np.uint64)
        order = np.argsort(names, kind="stable")
        self.window = np.repeat(np.arange(len(windows)), [len(g) for g in grams])[order]
        self.at = np.concatenate([np.arange(len(g)) for g in grams])[order] if grams else order
        self.names, first = np.unique(names[order], return_index=True)
        self.first = np.append(first, len(names))
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.names >> np.uint64(64 - _FILTER_BITS)] = True


def _edits(patterns: Patterns, window: np.ndarray, diagonal: np.ndarray, width: int, data: np.ndarray,
           row_start: np.ndarray, row_end: np.ndarray) -> np.ndarray:
    """Fewest edits between each window and any part of its row, on the
    ``width`` diagonals from ``diagonal`` on."""
    lane = np.arange(width)
    cost = np.zeros((len(window), width), np.int64)
    best = np.full(len(window), WINDOW)
    for i in range(int(patterns.lengths[window].max())):
        at = diagonal[:, None] + lane + i
        inside = (at >= row_start[:, None]) & (at < row_end[:, None])
        differs = ~inside | (data[np.clip(at, 0, len(data) - 1)] != patterns.bytes[window, i][:, None])
        step = cost + differs
        step[:, :-1] = np.minimum(step[:, :-1], cost[:, 1:] + 1)
        cost = np.minimum.accumulate(step - lane, axis=1) + lane
        done = patterns.lengths[window] == i + 1
        best[done] = cost[done].min(axis=1)
    return best


def find_passages(column: pa.Array, patterns: Patterns) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows that hold a benchmark window, the window, and the edits between."""
    data, ends = fold(column)
    names = qgrams(data)
    at = np.flatnonzero(patterns.filter[names >> np.uint64(64 - _FILTER_BITS)])
    places = np.searchsorted(patterns.names, names[at])
    known = places < len(patterns.names)
    known[known] = patterns.names[places[known]] == names[at[known]]
    at, places = at[known], places[known]
    row = np.searchsorted(ends, at, "right") - 1
    whole = at + Q <= ends[row + 1]
    at, places, row = at[whole], places[whole], row[whole]
    counts = patterns.first[places + 1] - patterns.first[places]
    entry = np.repeat(patterns.first[places] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    at, row, window = np.repeat(at, counts), np.repeat(row, counts), patterns.window[entry]
    diagonal = at - patterns.at[entry] + WINDOW
    most = int(patterns.edits.max(initial=0)) + 1

    # two sets of bands, each overlapping the other by half
    band = np.concatenate([diagonal // (2 * most) * 2, (diagonal + most) // (2 * most) * 2 + 1])
    key = (np.tile(row, 2) * len(patterns.lengths) + np.tile(window, 2)) * (len(data) + 4 * WINDOW) + band
    key = np.unique(np.stack([key, np.tile(at, 2)]), axis=1)[0] if len(key) else key
    key, shared = np.unique(key, return_counts=True)
    pair, band = np.divmod(key, len(data) + 4 * WINDOW)
    row, window = np.divmod(pair, len(patterns.lengths)) if len(pair) else (pair, pair)
    enough = shared >= patterns.least[window]
    row, window, band = row[enough], window[enough], band[enough]
    first = band // 2 * (2 * most) - band % 2 * most - WINDOW - most
    edits = np.zeros(len(row), np.int64)
    for i in range(0, len(row), 8192):
        part = slice(i, i + 8192)
        edits[part] = _edits(patterns, window[part], first[part], 4 * most, data, ends[row[part]], ends[row[part] + 1])
    found = edits <= patterns.edits[window]
    return row[found], window[found], edits[found]


def benchmark_passes(benchmark: DataFrame, most_bytes: int = PASS_BYTES) -> Iterator[Patterns]:
    """The benchmark (``item_id``, ``text``) in parts of bounded size."""
    ids, texts, size = [], [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        size += len(row.text or "")
        if size >= most_bytes:
            yield Patterns(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield Patterns(ids, texts)


def leaked_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it: ``doc_id``,
    ``item_id``, ``edits`` (of its best window) and ``windows`` found.

    A window of 100 characters may have 7 edits; case, punctuation and white
    space do not count. Items of under 12 letters are too short to be told
    from chance and never match; nor do NULL texts. A repeated row of
    ``docs`` gives the same finding once more in ``windows``.
    """
    bound_batches(docs)
    found = docs.sparkSession.createDataFrame([], "doc_id bigint, item_id bigint, edits bigint")
    for patterns in benchmark_passes(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(patterns)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            patterns = shared.value
            for part in slices(batches, "text"):
                row, window, edits = find_passages(part.column("text"), patterns)
                items = pa.array([patterns.items[w] for w in window.tolist()], pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(row)), items, pa.array(edits, pa.int64())],
                                                 ["doc_id", "item_id", "edits"])

        found = found.union(docs.select(F.col("doc_id").cast("long"), "text")
                            .mapInArrow(search, "doc_id bigint, item_id bigint, edits bigint"))
    return found.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"), F.count("*").alias("windows"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, unchanged."""
    bound_batches(docs)
    for patterns in benchmark_passes(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(patterns)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, "text"):
                clean = np.ones(part.num_rows, bool)
                clean[find_passages(part.column("text"), shared.value)[0]] = False
                yield part.filter(pa.array(clean))

        docs = docs.mapInArrow(search, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return leaked_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
