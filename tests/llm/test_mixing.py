"""Targets against a loop that reshares the excess, and the mixed texts."""

import re
from collections import defaultdict

import pytest

from usagelake.llm.mixing import mixed_documents, plan_mix, source_targets, word_count


def plain_targets(sizes):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    target, capped = {}, set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        free = sum(weight[s] for s in names if s not in capped)
        target = {s: 3 * sizes[s] if s in capped else left * weight[s] / free for s in names}
        over = {s for s in names if target[s] > 3 * sizes[s] + 1e-9}
        if not over:
            return target
        capped |= over


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 1000, None: 30}, {"a": 5}, {"b": 0, "a": 7}, {"x": 1, "y": 1, "z": 1, "é": 900, "Z": 20}])
def test_targets(spark, sizes):
    rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r.source: pytest.approx(r.target) for r in rows} == plain_targets(sizes)


def test_mix_meets_targets(odd_documents):
    docs = odd_documents.withColumn("size", word_count(odd_documents.text))
    rows = plan_mix(docs).collect()
    again = plan_mix(docs.repartition(5)).collect()
    assert len(rows) == docs.count() and {r.doc_id: r.taken for r in rows} == {r.doc_id: r.taken for r in again}
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) and 0 <= r.taken <= 3 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert target == {s: pytest.approx(t) for s, t in plain_targets(sizes).items()}
    assert all(abs(taken[s] - target[s]) <= 1 for s in sizes)
    mixed = mixed_documents(odd_documents)
    assert mixed.columns == odd_documents.columns
    words = defaultdict(int)
    for r in mixed.collect():
        words[r.doc_id] += len(re.findall(r"[^\x20\x09-\x0D]+", r.text))
    assert words == {r.doc_id: r.taken for r in rows if r.taken}


def test_empty(odd_documents):
    assert mixed_documents(odd_documents.limit(0)).count() == 0
