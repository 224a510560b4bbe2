"""Generated usage: distribution limits, repeatability and defect injection."""

from __future__ import annotations


from pyspark.sql import functions as F

from comparing import duck
from usagelake.operators import generate as G
from usagelake.plans import generation as P


def test_generated_usage_meets_distribution_limits(spark, sf_medium):
    n = 100_000
    df = P.generate_usage(spark, sf_medium, n=n, seed=42).cache()
    stats = df.agg(F.count(F.lit(1)), F.countDistinct("trx_id"), F.mean("usage_mb"),
                   F.stddev_pop("usage_mb"), F.min("event_time"), F.max("event_time")).first()
    assert stats[0] == n and stats[1] == n
    assert abs(stats[2] - 500) < 5 and abs(stats[3] - 200) < 5
    assert stats[4] >= "2026-03-01 00:00:00" and stats[5] <= "2026-03-30 23:59:00"
    per_day = {r[0]: r[1] for r in df.groupBy(F.substring("event_time", 1, 10)).count().collect()}
    assert len(per_day) == 30
    assert all(abs(c - n / 30) <= 0.1 * n / 30 for c in per_day.values())
    users = {r[0] for r in duck(sf_medium).execute("SELECT user_id FROM subscribers").fetchall()}
    assert {r[0] for r in df.select("user_id").distinct().collect()} <= users
    assert df.where(~F.col("event_time").endswith(":00")).count() == 0
    assert df.orderBy("trx_id").first().trx_id == "TRX000001"
    df.unpersist()


def test_same_seed_same_rows_any_partitioning(spark, sf_small):
    subs = spark.read.parquet(f"{sf_small}/subscribers.parquet")
    a = G.generate_usage(subs, 5000, seed=3, partitions=2)
    b = G.generate_usage(subs.repartition(7), 5000, seed=3, partitions=11)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = G.generate_usage(subs, 5000, seed=4, partitions=2)
    assert a.exceptAll(c).count() > 0


def test_dense_index_is_a_rank(spark):
    df = spark.createDataFrame([(f"U{i:05d}",) for i in range(999, -1, -1)], "user_id string").repartition(5)
    got = sorted((r.idx, r.user_id) for r in G.dense_index(df, "user_id").collect())
    assert got == [(i, f"U{i:05d}") for i in range(1000)]


def test_injected_defects(spark, sf_medium):
    out = P.inject_defects(spark, sf_medium).cache()
    raw = spark.read.parquet(f"{sf_medium}/usage_raw.parquet")
    n = raw.count()
    assert out.count() == n and out.columns == raw.columns
    first = [r.trx_id for r in raw.orderBy("trx_id").limit(101).collect()]
    marked = out.where(F.col("event_time") == "FORMAT_SALAH_2026")
    marked_first = marked.where(F.col("trx_id").isin(first)).count()
    assert marked_first == 101
    nulls = out.where(F.col("usage_mb").isNull()).count() / n
    neg = out.where(F.col("usage_mb") == -150).count() / n
    raw_nulls = raw.where(F.col("usage_mb").isNull()).count() / n
    assert raw_nulls <= nulls <= raw_nulls + 0.05 + 0.01
    raw_neg = raw.where(F.col("usage_mb") == -150).count() / n
    assert abs((neg - raw_neg) - 0.02 * (1 - raw_neg)) < 0.005
    out.unpersist()


def test_defect_shares_on_clean_generated_rows(spark, sf_medium):
    clean = P.generate_usage(spark, sf_medium, n=100_000, seed=9)
    out = G.inject_defects(clean).cache()
    n = out.count()
    assert n == 100_000
    assert abs(out.where(F.col("usage_mb").isNull()).count() / n - 0.05 * 0.98) < 0.005
    assert abs(out.where(F.col("usage_mb") == -150).count() / n - 0.02) < 0.003
    marked = [r.trx_id for r in out.where(F.col("event_time") == "FORMAT_SALAH_2026").collect()]
    assert sorted(marked) == [f"TRX{i:06d}" for i in range(1, 102)]
    out.unpersist()


def test_mark_first_rows_with_tied_copies(spark):
    # Made-up rows with repeated keys at the cut-off.
    rows = [("A", 1)] * 3 + [("B", 2)] * 5 + [("C", 3)] * 2
    df = spark.createDataFrame(rows, "k string, v int").repartition(3)
    out = G.mark_first_rows(df.withColumn("t", F.lit("x")), "k", 6, "t", "M")
    got = sorted((r.k, r.t) for r in out.collect())
    assert got.count(("A", "M")) == 3 and got.count(("B", "M")) == 3 and got.count(("B", "x")) == 2
    assert got.count(("C", "x")) == 2 and len(got) == 10


def test_injected_defects_ignore_partitioning(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/usage_raw.parquet").select("trx_id", "user_id", "event_time", "usage_mb")
    a = G.inject_defects(raw)
    b = G.inject_defects(raw.repartition(7, "user_id"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.count() == raw.count()
