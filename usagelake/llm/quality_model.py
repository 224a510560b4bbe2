"""A quality classifier: an additive model with pairwise interactions.

Shallow trees are boosted in cycles, one feature at a time, and added up in a
lookup table per feature. The pairs of features that explain most of what is
left get tables of their own. A document's score is the sum of the table
entries of its bins, so scoring is a few array lookups.

The model is fitted on a bounded sample of labelled documents; features and
scores cover every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelake.llm.quality_rules import seen_before
from usagelake.llm.staging import stage
from usagelake.llm.textbytes import SPACES, Texts, row_of, run_hashes, slices, sums_by_row
from usagelake.sources.tables import read_table

#: Labelled documents used for fitting, at most, chosen by a hash of their id.
SAMPLE_ROWS = 50_000

BINS, PAIR_BINS = 32, 8
PAIRS = 6
CYCLES = 60
RATE = 0.15

FEATURES = ("words", "word_length", "distinct_words", "repeated_runs", "repeated_lines", "markup", "capitals", "digits",
            "punctuation", "exclamations", "non_ascii", "line_length", "links")

_KINDS = {"markup": b"#*$%&|<>{}[]=_\\~^", "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789",
          "punctuation": b".,;:?\"'()-", "exclamations": b"!", "links": b"/@"}
_MASKS = {name: np.isin(np.arange(256), list(chars)) for name, chars in _KINDS.items()}


def measure(column: pa.Array) -> dict[str, np.ndarray]:
    """The features of each text; an empty one has zeros."""
    texts = Texts(column)
    starts, stops, ends = texts.words()
    words, rows = texts.hashes(starts, stops), row_of(ends)
    n_words, n_bytes = np.maximum(np.diff(ends), 1), np.maximum(sums_by_row(~SPACES[texts.data], texts.ends), 1)
    salt = np.uint64(0xD6E8FEB86659FD93)
    repeated = seen_before(words + rows.astype(np.uint64) * salt)
    at, runs = run_hashes(words, ends, 3)
    repeated_runs = rows[at][seen_before(runs + rows[at].astype(np.uint64) * salt)]
    breaks = np.flatnonzero(texts.data == 10)
    line_ends = np.union1d(breaks, texts.ends[1:][np.diff(texts.ends) > 0])
    line_starts = np.append(0, line_ends[:-1])[:len(line_ends)]
    line_rows = np.searchsorted(texts.ends, np.minimum(line_starts, len(texts.data) - 1), "right") - 1
    lines = texts.hashes(line_starts, line_ends) + line_rows.astype(np.uint64) * salt
    n_lines = np.maximum(np.bincount(line_rows, minlength=len(texts)), 1)
    out = {"words": np.log1p(np.diff(ends)), "word_length": sums_by_row(stops - starts, ends) / n_words,
           "distinct_words": 1 - sums_by_row(repeated, ends) / n_words,
           "repeated_runs": np.bincount(repeated_runs, minlength=len(texts)) / n_words,
           "repeated_lines": np.bincount(line_rows[seen_before(lines)], minlength=len(texts)) / n_lines,
           "non_ascii": sums_by_row(texts.data >= 128, texts.ends) / n_bytes, "line_length": np.log1p(np.diff(ends) / n_lines)}
    return out | {name: sums_by_row(mask[texts.data], texts.ends) / n_bytes for name, mask in _MASKS.items()}


class Model(NamedTuple):
    edges: list[np.ndarray]  # bin edges by feature
    start: float
    tables: np.ndarray  # feature, bin
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray  # pair, bin, bin

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x, "right") for e, x in zip(self.edges, features)])

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probabilities for features given by row."""
        bins = self.bins(features)
        total = self.start + sum(table[b] for table, b in zip(self.tables, bins))
        for (i, j), table in zip(self.pairs, self.pair_tables):
            total = total + table[bins[i] * PAIR_BINS // BINS, bins[j] * PAIR_BINS // BINS]
        return 1 / (1 + np.exp(-total))


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1)


def _cut(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """The best place to cut a row of bins in two, and what it gains."""
    if len(g) < 2:
        return 0.0, 0
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gains = _gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h) - _gain(g.sum(), h.sum())
    return float(gains.max()), int(gains.argmax()) + 1


def _tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """A shallow tree over the bins of one feature, as a table."""
    gain, at = _cut(g, h) if depth else (0.0, 0)
    if gain <= 1e-9:
        return np.full(len(g), g.sum() / (h.sum() + 1))
    return np.concatenate([_tree(g[:at], h[:at], depth - 1), _tree(g[at:], h[at:], depth - 1)])


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """One cut on the first feature and one on the second on either side, as a
    table, and what the tree gains."""
    best, out = -1.0, np.zeros_like(g)
    for at in range(1, len(g)):
        sides = [(g[s].sum(axis=0), h[s].sum(axis=0)) for s in (slice(at), slice(at, None))]
        gain = sum(_cut(*side)[0] + _gain(side[0].sum(), side[1].sum()) for side in sides)
        if gain > best:
            best = gain
            out = np.concatenate([np.tile(_tree(*side, depth=1), (rows, 1)) for side, rows in zip(sides, (at, len(g) - at))])
    return out, best - float(_gain(g.sum(), h.sum()))


def fit(features: np.ndarray, labels: np.ndarray) -> Model:
    """Learn from features (by row) and labels (0 or 1)."""
    edges = [np.unique(np.quantile(x, np.arange(1, BINS) / BINS)) if len(x) else np.zeros(0) for x in features]
    rate = (labels.sum() + 1) / (len(labels) + 2)
    model = Model(edges, float(np.log(rate / (1 - rate))), np.zeros((len(features), BINS)), [], np.zeros((0, PAIR_BINS, PAIR_BINS)))
    if not len(labels):
        return model
    bins = model.bins(features)
    total = np.full(len(labels), model.start)

    def slopes(cells: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(cells, labels - p, n), np.bincount(cells, p * (1 - p), n)

    for _ in range(CYCLES):
        for table, b in zip(model.tables, bins):
            step = RATE * _tree(*slopes(b, BINS))
            table += step
            total += step[b]
    coarse = bins * PAIR_BINS // BINS
    cells = {(i, j): coarse[i] * PAIR_BINS + coarse[j] for i, j in combinations(range(len(features)), 2)}

    def pair_tree(pair: tuple[int, int]) -> tuple[np.ndarray, float]:
        return _pair_tree(*(x.reshape(PAIR_BINS, PAIR_BINS) for x in slopes(cells[pair], PAIR_BINS**2)))

    pairs = sorted(cells, key=lambda pair: -pair_tree(pair)[1])[:PAIRS]
    tables = np.zeros((len(pairs), PAIR_BINS, PAIR_BINS))
    for _ in range(CYCLES // 2):
        for table, pair in zip(tables, pairs):
            step = RATE * pair_tree(pair)[0]
            table += step
            total += step.ravel()[cells[pair]]
    return model._replace(pairs=pairs, pair_tables=tables)


def document_features(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the features of its ``text``."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = measure(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(found[f], pa.float64()) for f in FEATURES)], ["doc_id", *FEATURES])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(extract, "doc_id bigint, " + ", ".join(f"{f} double" for f in FEATURES)))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Score every document.

    Needs ``doc_id`` and ``text`` in ``docs``, ``doc_id`` and ``quality`` (0 or
    1; NULL is left out) in ``labels``. One document in five by its id's
    checksum is held out from fitting. Returns ``doc_id``, ``held_out``,
    ``score`` (higher: label 1 is likelier) and ``predicted``. NULL and empty
    texts are scored like any other. Without labels all scores are 0.5.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % 5 == 0
    features = stage(document_features(docs).withColumn("held_out", held_out), "features")
    labelled = stage(labels.filter("quality is not null").groupBy("doc_id").agg(F.max("quality").cast("double").alias("_label"))
                     .join(features.filter("not held_out"), "doc_id"), "labelled")
    # Only hashes that may be among the smallest are sorted, or every partition would hand over a sample's worth of rows.
    share = (SAMPLE_ROWS + 10 * SAMPLE_ROWS ** 0.5) / max(labelled.count(), 1)
    near = labelled if share >= 1 else labelled.filter(F.xxhash64("doc_id") < int((share - 0.5) * 2**64))
    sample = near.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS).select("_label", *FEATURES).toPandas()
    model = fit(sample[list(FEATURES)].to_numpy(float).T, sample["_label"].to_numpy(float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(np.stack([batch.column(f).to_numpy() for f in FEATURES]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(scores), pa.array(scores >= threshold).cast(pa.int32())],
                                             ["doc_id", "held_out", "score", "predicted"])

    return features.mapInArrow(score, "doc_id bigint, held_out boolean, score double, predicted int")


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labels."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
