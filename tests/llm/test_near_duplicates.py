"""Groups against comparing every pair of documents."""

import random
import re

from collections import Counter

from pyspark.sql import functions as F

from made_texts import SCHEMA, prose
from usagelake.llm import near_duplicates as module
from usagelake.llm.components import components
from usagelake.llm.near_duplicates import near_duplicates, without_near_duplicates


def plain_groups(texts, n):
    sets = {}
    for doc, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())
    group = {d: d for d in texts}

    def root(d):
        while group[d] != d:
            d = group[d]
        return d

    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {d: (len(sets[d]), root(d), root(d) == d) for d in texts}


def test_groups_equal_all_pairs(spark, odd_documents):
    rng = random.Random(8)
    texts = {r.doc_id: r.text for r in odd_documents.collect()}
    bases = [prose(rng, n).split(" ") for n in (3, 8, 30, 120, 300)]
    for i in range(200):
        copy = list(bases[i % 5 if i < 100 else 3])
        for _ in range(rng.randrange(0, 1 + len(copy) // 9)):
            copy[rng.randrange(len(copy))] = rng.choice(["new", "Other", ""])
        texts[1000 + i] = " ".join(copy)
    docs = spark.createDataFrame([(d, t, None, None, None) for d, t in texts.items()], SCHEMA).repartition(4)
    for n in (2, 5):
        assert {r[0]: tuple(r[1:]) for r in near_duplicates(docs, words=n).collect()} == plain_groups(texts, n)


def test_chains_and_rings_are_one_component(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (102, 100), (7, 7), (200, 199), (199, 201)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 101: 100, 102: 100, 200: 199, 201: 199}


def test_empty_and_missing_ids(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "a b c", None, None, None), (None, "", None, None, None), (4, "a b C", None, None, None), (4, "a b C", None, None, None)]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [(0, 0, True), (0, 4, False), (4, 4, True), (4, 4, True)]


def test_groups_equal_all_pairs_when_bands_are_dealt_out(spark, monkeypatch):
    """Many texts around the limit, none of them a pivot of all others."""
    monkeypatch.setattr(module, "BLOCK_NODES", 7)
    monkeypatch.setattr(module, "BUCKET_ROWS", 50)
    monkeypatch.setattr(module, "PIVOT_ROUNDS", 1)
    rng, texts = random.Random(12), {}
    bases = [[f"w{rng.randrange(10**6)}" for _ in range(60)] for _ in range(3)]
    for i in range(150):
        copy = list(bases[i % 3])
        for at in rng.sample(range(60), rng.randrange(2, 7)):
            copy[at] = f"n{rng.randrange(10**6)}"
        texts[i] = " ".join(copy)
    docs = spark.createDataFrame([(d, t, None, None, None) for d, t in texts.items()], SCHEMA).repartition(4)
    expected = plain_groups(texts, 2)
    assert 5 < len({g[1] for g in expected.values()}) < 150
    assert {r[0]: tuple(r[1:]) for r in near_duplicates(docs, words=2).collect()} == expected


def test_rows_without_an_id_of_their_own_are_judged_by_their_texts(spark):
    rng = random.Random(2)
    a, b, c, d = (prose(rng, 80) for _ in range(4))
    rows = [(None, a), (None, b), (None, c), (None, c), (None, c + " more"), (3, a), (3, d), (3, d), (3, b + " more"), (4, ""), (4, ""), (None, None)]
    names = "_id id hash document node root doc place own_id n_shingles kept stays n".split()
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({n: F.lit(n) for n in names})
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    found = Counter((r.doc_id, r.text) for r in kept.collect())
    last = found.keys() & {(None, c), (None, c + " more")}
    assert len(last) == 1
    assert found == Counter([(3, a), (3, d), (3, b + " more"), (4, ""), (4, ""), (None, None), *last])
    assert all(r[n] == n for r in kept.collect() for n in names)

