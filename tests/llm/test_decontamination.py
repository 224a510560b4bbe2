"""Passages copied with and without edits, against a full alignment."""

import random
import re

import numpy as np
import pytest

from usagelake.llm.decontamination import benchmark_passes, leaked_passages, without_leaks
from made_texts import SCHEMA, prose


def fewest_edits(pattern, text):
    """Edits between a pattern and the best part of a text."""
    text = np.frombuffer(text, np.uint8)
    at = np.arange(len(text) + 1)
    cost = np.zeros(len(text) + 1, int)
    for i, p in enumerate(pattern, 1):
        row = np.append(i, np.minimum(cost[:-1] + (text != p), cost[1:] + 1))
        cost = np.minimum.accumulate(row - at) + at
    return cost.min()


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(5)
    items = [(i, prose(rng, rng.randrange(4, 60))) for i in range(12)] + [(12, None), (13, ""), (14, "short"), (15, prose(rng, 200))]
    docs = []
    for i in range(60):
        text = prose(rng, rng.randrange(0, 60))
        if i % 3:
            copy = list(rng.choice(items)[1] or "")
            for _ in range(rng.choice([0, 0, 1, 3, 6, 12]) if copy else 0):
                copy[rng.randrange(len(copy))] = rng.choice(["", "q", "zz"])
            text += "".join(copy).upper() + prose(rng, rng.randrange(0, 50))
        docs.append((i, text, "en", "s", 1))
    docs += [(60, None, None, None, None), (61, "", "en", "s", 0), (61, items[5][1], "en", "s", 0), (61, items[5][1], "en", "s", 0)]
    return spark.createDataFrame(docs, SCHEMA).cache(), spark.createDataFrame(items, "item_id long, text string")


def test_finds_what_full_alignment_finds(tables):
    docs, benchmark = tables
    (patterns,) = benchmark_passes(benchmark)
    found = {(r.doc_id, r.item_id): r.edits for r in leaked_passages(docs, benchmark).collect()}
    expected = {}
    for r in docs.collect():
        text = re.sub(r"[^a-z0-9ë]+", " ", (r.text or "").lower()).encode()
        for item, window, length, most in zip(patterns.items, patterns.bytes, patterns.lengths, patterns.edits):
            edits = fewest_edits(bytes(window[:length]), text)
            if edits <= most:
                expected[r.doc_id, item] = min(edits, expected.get((r.doc_id, item), 99))
    assert found == expected and len(found) > 15
    kept = sorted(r.doc_id for r in without_leaks(docs, benchmark).collect())
    leaking = {d for d, _ in found}
    assert kept == sorted([i for i in range(62) if i not in leaking] + [61])


def test_parts_and_empty_tables(tables):
    docs, benchmark = tables
    assert len(list(benchmark_passes(benchmark, most_bytes=500))) > 3
    assert leaked_passages(docs.limit(0), benchmark).count() == leaked_passages(docs, benchmark.limit(0)).count() == 0
