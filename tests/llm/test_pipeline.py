"""The stages one after the other on small made-up documents."""

import random

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from made_texts import SCHEMA, prose
from usagelake.llm.exact_dedup import without_exact_copies
from usagelake.llm.line_dedup import without_repeated_lines


def test_stages_apply_their_decisions(spark, odd_documents, tmp_path):
    rng = random.Random(1)
    leak = prose(rng, 60)
    copies = prose(rng, 80)
    rows = [(500, prose(rng, 50) + leak, "en", "s1", 1), (501, copies, "en", "s2", 1), (502, copies + "end", "en", "s1", 1),
            (503, "again and " * 50, "en", "s2", 1), (504, prose(rng, 90), "en", None, 1), (504, prose(rng, 90), "en", None, 1)]
    docs = spark.createDataFrame(rows, SCHEMA).union(odd_documents)
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept, ids = docs, []
    for _, apply in STAGES[:-1]:
        kept = apply(spark, kept, str(tmp_path)).cache()
        assert kept.columns == docs.columns
        ids.append(sorted(r.doc_id for r in kept.collect() if r.doc_id >= 500))
    assert ids[:3] == [[500, 501, 502, 504, 504], [500, 501, 504, 504], [501, 504, 504]] and set(ids[3]) == {501, 504}
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert {501, 504} <= {r.doc_id for r in run(spark, str(tmp_path)).collect()}


def test_no_column_of_the_caller_is_changed(spark, odd_documents, tmp_path):
    """Columns named like those that the operators make for themselves."""
    names = ("_id runs document size source_size target taken n_words kept base_failed longest_repeat text_hash node root band "
             "block bit leaks item_id copies _copy _key row keep_id name rounds left at removed").split()
    docs = odd_documents.withColumns({n: F.lit(f"own {n}") for n in names})
    spark.createDataFrame([(1, "made up " * 30)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    steps = [lambda d, f=f: f(spark, d, str(tmp_path)) for _, f in STAGES[:-1]] + [without_exact_copies, without_repeated_lines]
    for apply in steps:
        found = apply(docs)
        assert found.columns[:len(docs.columns)] == docs.columns
        rows = found.collect()
        assert rows and all(r[n] == f"own {n}" for r in rows for n in names)

