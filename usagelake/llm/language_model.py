"""Scoring documents with a bigram model by deleted interpolation.

The model mixes the bigram's relative frequency with a smoothed word
frequency. The weight of the bigram depends on how often its first word occurs
and is learned by expectation-maximisation over all documents with counts,
each scored as deleted: its own counts are taken out of the totals first.

Counts are exchanged in packed form. Documents are dealt into blocks of a few
megabytes. A block sends each of its words and bigrams once, with its count, to
the task that adds up that range of names, and gets the totals back in the same
order. So very frequent words cost one entry per block, and no table of counts
is ever held in one place.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelake.llm.packed import blocks_of, documents_of, expand, range_cuts, squeeze
from usagelake.llm.staging import stage
from usagelake.llm.textbytes import Texts, mix, row_of, sums_by_row
from usagelake.sources.tables import read_table

#: Added to every word count.
SMOOTHING = 0.1

END = np.uint64(0x5851F42D4C957F2D)

#: Bits of a bigram's name beside those that choose its range.
BIGRAM_BITS = 40

#: The ratio of both estimates is kept in steps of a quarter of a doubling.
_STEPS, _LOWEST, _RATIOS = 4, -40, 480


class Names(NamedTuple):
    words: np.ndarray  # sorted, distinct
    word_of: np.ndarray  # per token
    bigrams: np.ndarray
    bigram_of: np.ndarray


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Names of all tokens (words and one end per text) and each text's end."""
    texts = Texts(column, lower=True)
    starts, stops, ends = texts.words()
    return np.insert(texts.hashes(starts, stops), ends[1:], END), ends + np.arange(len(ends))


def _names(tokens: np.ndarray, ends: np.ndarray, range_bits: int) -> Names:
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[ends[:-1]] = END  # a text starts behind an end
    unused = np.uint64(64 - BIGRAM_BITS - range_bits)
    return Names(*np.unique(tokens, return_inverse=True),
                 *np.unique(mix(before * np.uint64(3) + tokens) >> unused << unused, return_inverse=True))


def exchange_counts(blocks: DataFrame, range_bits: int) -> DataFrame:
    """Corpus totals for the words and bigrams of every block, in the order of
    their names; block -1 has the number of tokens and of distinct words."""
    def send(block: pa.Table) -> pa.Table:
        docs = documents_of(block)
        tokens, ends = _tokens(docs.column("text"))
        names = _names(tokens, ends, range_bits)
        learned = np.repeat(~docs.column("held_out").to_numpy(zero_copy_only=False), np.diff(ends))
        columns = {"range": pa.array(np.arange(1 << range_bits), pa.int32()), "block": pa.array([block.column("block")[0].as_py()] * (1 << range_bits), pa.int64())}
        for kind, known, which in (("words", names.words, names.word_of), ("bigrams", names.bigrams, names.bigram_of)):
            counts = np.bincount(which[learned], minlength=len(known)).astype(np.uint32)
            cuts = range_cuts(known, range_bits)
            parts = [(np.diff(known[a:b], prepend=np.uint64(0)), counts[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
            columns[kind] = pa.array([squeeze(p[0]) for p in parts], pa.binary())
            columns[f"{kind}_n"] = pa.array([squeeze(p[1]) for p in parts], pa.binary())
        return pa.table(columns)

    def total(rows: pa.Table) -> pa.Table:
        out = {"block": [*rows.column("block").to_pylist(), -1], "range": [rows.column("range")[0].as_py()] * (rows.num_rows + 1)}
        tokens = distinct = 0
        for kind in ("words", "bigrams"):
            names = [np.cumsum(expand(x, np.uint64), dtype=np.uint64) for x in rows.column(kind).to_pylist()]
            counts = np.concatenate([expand(x, np.uint32) for x in rows.column(f"{kind}_n").to_pylist()])
            known, which = np.unique(np.concatenate(names), return_inverse=True)
            totals = np.bincount(which, counts, minlength=len(known)).astype(np.uint64)
            if kind == "words":
                tokens, distinct = int(totals.sum()), int((totals > 0).sum())
            ends = np.cumsum([len(x) for x in names])[:-1]
            out[kind] = [squeeze(x) for x in np.split(totals[which], ends)] + [None]
        n = rows.num_rows
        return pa.table({"block": pa.array(out["block"], pa.int64()), "range": pa.array(out["range"], pa.int32()),
                         "words": pa.array(out["words"], pa.binary()), "bigrams": pa.array(out["bigrams"], pa.binary()),
                         "tokens": pa.array([0] * n + [tokens], pa.int64()), "distinct": pa.array([0] * n + [distinct], pa.int64())})

    sent = blocks.groupBy("block").applyInArrow(send, "range int, block bigint, words binary, words_n binary, bigrams binary, bigrams_n binary")
    return sent.groupBy("range").applyInArrow(total, "block bigint, range int, words binary, bigrams binary, tokens bigint, distinct bigint")


class Counts(NamedTuple):
    """Corpus totals for each token of a block."""
    word: np.ndarray
    context: np.ndarray
    bigram: np.ndarray


def _look_up(names: Names, ends: np.ndarray, word_totals: np.ndarray, bigram_totals: np.ndarray) -> Counts:
    word = word_totals[names.word_of].astype(np.float64)
    context = np.empty_like(word)
    context[1:] = word[:-1]
    context[ends[:-1]] = word_totals[np.searchsorted(names.words, END)]
    return Counts(word, context, bigram_totals[names.bigram_of].astype(np.float64))


def _own_counts(names: Names, ends: np.ndarray) -> Counts:
    """How often each token's word, context and bigram occur in its own text."""
    rows = row_of(ends)

    def count(which: np.ndarray) -> np.ndarray:
        _, place, n = np.unique(rows * (which.max() + 1) + which, return_inverse=True, return_counts=True)
        return n[place].astype(np.float64)

    word = count(names.word_of)
    context = np.empty_like(word)
    context[1:] = word[:-1]
    context[ends[:-1]] = 1
    return Counts(word, context, count(names.bigram_of))


def _estimates(counts: Counts, tokens: np.ndarray | int, distinct: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Both estimates for each token, and the frequency class of its context."""
    word = (counts.word + SMOOTHING) / (tokens + SMOOTHING * (distinct + 1))
    bigram = counts.bigram / np.maximum(counts.context, 1)
    return word, np.minimum(bigram, 1), np.log2(np.maximum(counts.context, 0.5)).astype(np.int64) + (counts.context >= 1)


def learn_weights(histogram: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Expectation-maximisation: the weight of the bigram for each frequency
    class, from how often each ratio of both estimates occurs in it."""
    ratio = np.exp2((np.arange(_RATIOS) + 0.5) / _STEPS + _LOWEST)
    ratio[0] = 0
    weight = np.full(len(histogram), 0.5)
    total = np.maximum(histogram.sum(axis=1), 1)
    for _ in range(rounds):
        part = weight[:, None] * ratio
        weight = (histogram * part / (part + 1 - weight[:, None])).sum(axis=1) / total
        weight = np.minimum(weight, 0.999)
    weight[0] = 0
    return weight


def score_documents(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of all documents.

    Needs ``doc_id``, ``text`` (NULL: empty) and ``held_out`` (no counts are
    learned from such rows). Returns ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens that occur where counts are learned), ``train_tokens``,
    ``base_score`` (smoothed word frequencies alone) and ``score``. Words are
    compared without ASCII case. Repeated rows are scored and counted each.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), "held_out")
    blocks, n_blocks = blocks_of(docs)
    range_bits = min(max(1, n_blocks.bit_length()), 20)
    totals = stage(exchange_counts(blocks, range_bits), "counts")
    tokens, distinct = totals.filter("block = -1").agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()

    def look_up(docs: pa.Table, totals: pa.Table) -> tuple[np.ndarray, Names, Counts]:
        names_of, ends = _tokens(docs.column("text"))
        names = _names(names_of, ends, range_bits)
        totals = totals.sort_by("range")
        words, bigrams = (np.concatenate([expand(x, np.uint64) for x in totals.column(c).to_pylist()]) for c in ("words", "bigrams"))
        return ends, names, _look_up(names, ends, words, bigrams)

    def compare(docs: pa.Table, totals: pa.Table) -> pa.Table:
        docs = documents_of(docs)
        ends, names, counts = look_up(docs, totals)
        learned = np.repeat(~docs.column("held_out").to_numpy(zero_copy_only=False), np.diff(ends))
        counts = Counts(*((a - b)[learned] for a, b in zip(counts, _own_counts(names, ends))))
        word, bigram, level = _estimates(counts, tokens - np.repeat(np.diff(ends), np.diff(ends))[learned], distinct)
        ratio = np.zeros(len(word), np.int64)
        seen = bigram > 0
        ratio[seen] = np.clip((np.log2(bigram[seen] / word[seen]) - _LOWEST) * _STEPS, 1, _RATIOS - 1).astype(np.int64)
        cells, n = np.unique(level * _RATIOS + ratio, return_counts=True)
        return pa.table({"cell": pa.array(cells, pa.int64()), "n": pa.array(n, pa.int64())})

    def together(docs: DataFrame, totals: DataFrame, apply, schema: str) -> DataFrame:
        return docs.groupBy("block").cogroup(totals.filter("block >= 0").groupBy("block")).applyInArrow(apply, schema)

    cells = together(blocks, totals, compare, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    histogram = np.zeros((66, _RATIOS))
    for row in cells:
        histogram[divmod(row.cell, _RATIOS)] = row.n
    weights = learn_weights(histogram)

    def score(docs: pa.Table, totals: pa.Table) -> pa.Table:
        docs = documents_of(docs)
        ends, _, counts = look_up(docs, totals)
        word, bigram, level = _estimates(counts, tokens, distinct)
        weight = weights[level]
        return pa.table({"doc_id": docs.column("doc_id"), "held_out": docs.column("held_out"), "n_tokens": pa.array(np.diff(ends), pa.int64()),
                         "n_known": pa.array(sums_by_row(counts.word > 0, ends), pa.int64()), "train_tokens": pa.array([tokens] * docs.num_rows, pa.int64()),
                         "base_score": pa.array(np.add.reduceat(np.log10(word), ends[:-1])),
                         "score": pa.array(np.add.reduceat(np.log10(weight * bigram + (1 - weight) * word), ends[:-1]))})

    return together(blocks, totals, score, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents; one in ten by its id's checksum is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % 10 == 0
    return score_documents(read_table(spark, data_dir, "documents").select("doc_id", "text", held_out.alias("held_out")))
