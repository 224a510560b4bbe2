"""Removed passages against a table of all 50-byte strings."""

import random

import numpy as np
import pyarrow as pa
import pytest

from made_texts import SCHEMA, prose
from usagelake.llm import packed, passage_dedup
from usagelake.llm.passage_dedup import equal_prefix_groups, remove_earlier_passages
from usagelake.llm.textbytes import Texts


def plain_removal(texts):
    first = {}
    data = {d: (t or "").encode() for d, t in texts.items()}
    for d in sorted(data):
        for i in range(len(data[d]) - 49):
            first.setdefault(data[d][i:i + 50], d)
    out = {}
    for d, x in data.items():
        gone = np.zeros(len(x), bool)
        for i in range(len(x) - 49):
            if first[x[i:i + 50]] < d:
                gone[i:i + 50] = True
        spans = int(np.sum(gone & ~np.append(False, gone[:-1]))) if len(x) else 0
        out[d] = (len(x), int(gone.sum()), spans, bytes(np.frombuffer(x, np.uint8)[~gone]))
    return out


def test_groups_of_equal_prefixes():
    rng = np.random.default_rng(1)
    for symbols, depth in ((2, 3), (3, 9), (5, 20)):
        data = np.concatenate([np.tile(rng.integers(1, symbols + 1, 40), 6), rng.integers(0, symbols + 1, 300), np.zeros(depth, int)]).astype(np.int16)
        suffixes, new = equal_prefix_groups(data, depth)
        prefixes = [tuple(data[s:s + depth]) for s in suffixes]
        assert prefixes == sorted(prefixes) and sorted(suffixes) == list(range(len(data) - depth + 1))
        assert new.tolist() == [i == 0 or prefixes[i] != prefixes[i - 1] for i in range(len(prefixes))]


@pytest.mark.parametrize("together", [1000, 2])
def test_removal_equals_plain_search(spark, odd_documents, monkeypatch, together):
    monkeypatch.setattr(passage_dedup, "MOST_TOGETHER", together)
    monkeypatch.setattr(packed.blocks_of, "__defaults__", (40_000,))
    rng = random.Random(7)
    texts = {r.doc_id: r.text for r in odd_documents.collect()}
    passages = [prose(rng, n) for n in (8, 12, 30, 100)]
    for i in range(150):
        parts = [prose(rng, rng.randrange(0, 30)) + rng.choice(passages)[rng.randrange(0, 20):] for _ in range(3)]
        texts[100 + i * 7 % 151] = "".join(parts)
    docs = spark.createDataFrame([(d, t, None, None, None) for d, t in texts.items()], SCHEMA).repartition(3)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_earlier_passages(docs).collect()}
    assert found == plain_removal(texts)


def test_rows_sent_and_texts_searched_stay_few(monkeypatch):
    assert all(2 << passage_dedup.bits_of_ranges(n) <= n for n in (128, 204, 1500, 2500, 10_000))
    rng = random.Random(3)
    passage = prose(rng, 30).encode()[:50]
    texts = [prose(rng, 30).encode()[:60] for _ in range(3000)]
    texts[10], texts[2000] = (c * 5 + passage for c in (b"a", b"b"))
    searched = []
    compare = passage_dedup.earlier_windows
    monkeypatch.setattr(passage_dedup, "earlier_windows", lambda texts, ids: searched.extend(texts) or compare(texts, ids))
    bits = passage_dedup.earlier_in_parts(texts, np.arange(3000), np.zeros(3000, np.int64))
    assert np.flatnonzero(bits).tolist() == [2000] and bits[2000] == 1 << 5
    assert len(searched) < 100


def test_order_by_several_keys():
    rng = np.random.default_rng(2)
    for n, most in ((0, 5), (1, 5), (1000, 5), (1000, 2000)):
        names, around, ids = rng.integers(0, most, (3, n)).astype(np.uint64)
        assert passage_dedup.order_of(names, around, ids).tolist() == np.lexsort((ids, around, names)).tolist()


def test_empty_and_repeated_ids(spark):
    assert remove_earlier_passages(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(3, "x y" * 30, None, None, None)] * 2 + [(None, "x y" * 30, None, None, None), (None, None, None, None, None)]
    found = remove_earlier_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in found) == [(0, 0), (0, 90), (3, 0), (3, 0)]


def test_surroundings_whose_hashes_agree_in_half_their_bits_stay(spark):
    # made up for the test: both texts have one anchor and hashes with equal upper halves
    texts = {n: f"{n:08d} is the number of this notice, kept on fil" for n in (624245, 657680)}
    found = Texts(pa.array(list(texts.values())))
    first, second = found.hashes(found.ends[:-1], found.ends[1:]).tolist()
    assert first >> 32 == second >> 32 and first != second
    docs = spark.createDataFrame([(d, t, None, None, None) for d, t in texts.items()], SCHEMA)
    assert [r.n_removed for r in remove_earlier_passages(docs).collect()] == [0, 0]


def test_a_widespread_passage_is_not_compared_in_one_place(spark, monkeypatch):
    monkeypatch.setattr(packed.blocks_of, "__defaults__", (60_000,))
    compare = passage_dedup.earlier_windows

    def compare_few(texts, ids):
        assert len(texts) < 1000
        return compare(texts, ids)

    monkeypatch.setattr(passage_dedup, "earlier_windows", compare_few)
    monkeypatch.setattr(passage_dedup, "MOST_TOGETHER", 50, raising=False)
    rng = random.Random(5)
    passage = prose(rng, 30)
    texts = {i * 7 % 3001: prose(rng, 4) + passage + prose(rng, 4) for i in range(3000)}
    docs = spark.createDataFrame([(d, t, None, None, None) for d, t in texts.items()], SCHEMA).repartition(3)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_earlier_passages(docs).collect()}
    assert found == plain_removal(texts)
