"""Quality rules on repetition inside a document.

Every document gets a suffix array over its words. Neighbours in it share
their longest common prefixes, which are the maximal repeated word runs. The
spans of all repeats are united; a document fails when they cover too much of
it or when one repeat is too long. Everything about a document is decided
inside its own task, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelake.llm.staging import bound_batches, numbered_columns
from usagelake.llm.textbytes import SPACES, Texts, covered, row_of, run_hashes, slices, sums_by_row
from usagelake.sources.tables import read_table

#: Shortest repeated word run that counts, the largest share of a document's
#: words that repeats may cover, and the longest repeat allowed, in words.
SHORTEST_REPEAT = 8
MOST_COVERED = 0.3
LONGEST_REPEAT = 100

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "covered_words", "longest_repeat")


def seen_before(keys: np.ndarray) -> np.ndarray:
    """Which keys equal an earlier one."""
    order = np.argsort(keys, kind="stable")
    out = np.zeros(len(keys), bool)
    out[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return out


def _ranks(first: np.ndarray, second: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """For sorted pairs: how far each lies behind the first pair with the same
    first part once equal pairs are merged, and which pairs occur twice."""
    at = np.arange(len(first))
    old = np.ones(len(first), bool)
    old[1:] = first[1:] != first[:-1]
    new = old
    if second is not None:
        new = old.copy()
        new[1:] |= second[1:] != second[:-1]
    tied = ~new
    tied[:-1] |= ~new[1:]
    start = np.maximum.accumulate(np.where(new, at, 0))
    return start if second is None else start - np.maximum.accumulate(np.where(old, at, 0)), tied


def repeat_lengths(words: np.ndarray, ends: np.ndarray, shortest: int) -> np.ndarray:
    """For each word, the length of the longest run starting there that also
    starts elsewhere in the same row; 0 where that is below ``shortest``.

    Only suffixes that begin inside a repeated window of ``shortest`` words can
    matter, so only they are sorted, by prefix doubling among those still tied.
    Text without repeats costs one sort of its windows.
    """
    n = len(words)
    longest = np.zeros(n, np.int64)
    rows = row_of(ends)
    own = words + rows.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    starts, names = run_hashes(own, ends, shortest)
    starts = starts[seen_before(names) | seen_before(names[::-1])[::-1]]
    suffixes = np.flatnonzero(covered(starts, starts + shortest, n))
    if not len(suffixes):
        return longest
    suffixes = suffixes[np.argsort(own[suffixes], kind="stable")]
    rank = -1 - np.arange(n + 1)  # every other suffix differs from all
    rank[suffixes], tied = _ranks(own[suffixes])
    ties, row_end, length, levels = suffixes[tied], ends[1:][rows], 1, []
    while len(ties):
        levels.append((length, rank.copy()))
        after = ties + length
        second = np.where(after < row_end[ties], rank[np.minimum(after, n)], -1 - n - ties)
        order = np.lexsort((second, rank[ties]))
        ties, second = ties[order], second[order]
        further, tied = _ranks(rank[ties], second)
        rank[ties] += further
        ties, length = ties[tied], length * 2

    suffixes = suffixes[np.argsort(rank[suffixes])]
    a, b = suffixes[:-1], suffixes[1:]
    common = np.zeros(len(a), np.int64)
    for length, known in reversed(levels):
        inside = np.maximum(a, b) + common + length <= row_end[a]
        common += length * (inside & (known[np.minimum(a + common, n)] == known[np.minimum(b + common, n)]))
    common[common < shortest] = 0
    longest[a] = common
    longest[b] = np.maximum(longest[b], common)
    return longest


def _measure(texts: Texts, shortest: int) -> dict[str, np.ndarray]:
    starts, stops, ends = texts.words()
    words = texts.hashes(starts, stops)
    points = (texts.data & 0xC0) != 0x80

    breaks = np.flatnonzero(texts.data == 10)
    line_starts = np.union1d(texts.ends[:-1][np.diff(texts.ends) > 0], breaks + 1)
    line_starts = line_starts[line_starts < len(texts.data)]
    line_stops = np.append(line_starts[1:], len(texts.data))
    line_stops = line_stops - (texts.data[line_stops - 1] == 10) if len(line_stops) else line_stops
    filled = np.searchsorted(starts, line_stops) > np.searchsorted(starts, line_starts)
    line_starts, line_stops = line_starts[filled], line_stops[filled]
    line_rows = np.searchsorted(texts.ends, line_starts, "right") - 1
    lines = texts.hashes(line_starts, line_stops) + line_rows.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)

    five, names = run_hashes(words, ends, 5)
    names = names + row_of(ends)[five].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    again = seen_before(names) | seen_before(names[::-1])[::-1]
    repeats = repeat_lengths(words, ends, shortest)
    spans = np.flatnonzero(repeats)
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, row_of(ends)[spans], repeats[spans])
    return {
        "n_words": np.diff(ends),
        "word_chars": sums_by_row(points & ~SPACES[texts.data], texts.ends),
        "n_symbols": sums_by_row(SYMBOLS[texts.data], texts.ends),
        "n_dup_lines": np.bincount(line_rows[seen_before(lines)], minlength=len(texts)),
        "n_repeat_words": sums_by_row(covered(five[again], five[again] + 5, len(words)), ends),
        "covered_words": sums_by_row(covered(spans, spans + repeats[spans], len(words)), ends),
        "longest_repeat": longest,
    }


def with_repetition(docs: DataFrame, shortest: int = SHORTEST_REPEAT, most_covered: float = MOST_COVERED,
                    longest: int = LONGEST_REPEAT, keep_columns: list[str] | None = None) -> DataFrame:
    """Measure every document and decide whether it stays.

    Needs a column ``text``; ``keep_columns`` (all by default) are passed on,
    except those named like a result. Results: counts of words, their code
    points, markup symbols, repeated lines and words in repeated five-word
    windows; ``covered_words`` and ``longest_repeat`` from the suffix array;
    ``base_failed`` (under 10 words, or over a fifth of the words in repeated
    windows) and ``kept``. NULL and empty texts have no words and fail.
    """
    bound_batches(docs)
    made = {*_COUNTS, "base_failed", "kept"}
    keep = [c for c in (keep_columns if keep_columns is not None else docs.columns) if c not in made]
    source = docs.select(*keep, *([] if "text" in keep else ["text"]))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = _measure(Texts(part.column("text")), shortest)
            yield pa.RecordBatch.from_arrays([part.column(c) for c in keep] + [pa.array(found[c], pa.int64()) for c in _COUNTS],
                                             [*keep, *_COUNTS])

    schema = source.select(*keep).schema
    for name in _COUNTS:
        schema = schema.add(name, "long")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    repetitive = (F.col("covered_words") > most_covered * F.col("n_words")) | (F.col("longest_repeat") > longest)
    return (source.mapInArrow(measure, schema)
            .withColumn("base_failed", failed).withColumn("kept", ~failed & ~repetitive))


def without_repetitive(docs: DataFrame) -> DataFrame:
    """The documents that pass the rules, with all their columns."""
    plain = numbered_columns(docs, "text")
    return with_repetition(plain).filter("kept").select(*plain.columns).toDF(*docs.columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repetition measures and the verdict for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_repetition(docs, keep_columns=["doc_id"])
