"""Quality reports, the salted sum, the gated ETL and source pulls."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from comparing import assert_same_rows, duck, duck_rows, spark_rows
from usagelake.functions import lists as L
from usagelake.functions.measures import mb_to_gb_exact
from usagelake.plans import etl_jobs as E
from usagelake.plans import quality_reports as Q
from usagelake.plans import skew_jobs as S

ORACLE_CASES = [
    (Q.defect_summary, Q.DEFECT_SUMMARY_SQL, False),
    (Q.hot_event_times, Q.HOT_EVENT_TIMES_SQL, True),
    (Q.duplicate_usage_rows, Q.DUPLICATE_USAGE_ROWS_SQL, False),
    (Q.namesake_groups, Q.NAMESAKE_GROUPS_SQL, False),
    (Q.subscriber_plan_mix, Q.SUBSCRIBER_PLAN_MIX_SQL, False),
    (S.salted_minute_totals, S.SALTED_MINUTE_TOTALS_SQL, False),
    (E.batch_gate_status, E.BATCH_GATE_STATUS_SQL, False),
    (E.gated_usage_etl, E.GATED_USAGE_ETL_SQL, False),
    (E.daily_network_usage, E.DAILY_NETWORK_USAGE_SQL, False),
    (E.scale_pull_values, E.SCALE_PULL_VALUES_SQL, False),
    (E.repeat_pull_values, E.REPEAT_PULL_VALUES_SQL, False),
    (E.scale_values_by_source, E.SCALE_VALUES_BY_SOURCE_SQL, False),
    (E.load_source_pulls, E.LOAD_SOURCE_PULLS_SQL, False),
]


@pytest.mark.parametrize("which", ["sf_small", "sf_medium", "odd_dir"])
@pytest.mark.parametrize("fn,sql,ordered", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
def test_matches_oracle(spark, request, which, fn, sql, ordered):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(spark_rows(fn(spark, data_dir)), duck_rows(duck(data_dir), sql), ordered)


def test_defect_summary_lists_every_defect(spark, sf_small):
    got = {r.defect: r.rows for r in Q.defect_summary(spark, sf_small).collect()}
    assert set(got) == set(Q.DEFECTS)
    assert all(v >= 0 for v in got.values())


def test_salted_equals_plain_and_salt_count_does_not_matter(spark, odd_dir):
    plain = duck_rows(duck(odd_dir), S.SALTED_MINUTE_TOTALS_SQL)
    for buckets in (1, 3, 10, 64):
        assert_same_rows(spark_rows(S.salted_minute_totals(spark, odd_dir, buckets=buckets)), plain)


def test_salted_run_reports_cleaned_rows(spark, sf_small, tmp_path):
    run = S.run_salted_totals(spark, sf_small, str(tmp_path / "totals"))
    expected = duck(sf_small).execute(
        "SELECT count(*) FROM usage_raw WHERE trx_id IS NOT NULL AND user_id IS NOT NULL "
        "AND event_time IS NOT NULL AND usage_mb IS NOT NULL AND CAST(usage_mb AS VARCHAR) NOT IN ('nan', '-nan') AND usage_mb > 0"
    ).fetchone()[0]
    assert run.cleaned_rows == expected


def test_salted_keys_shape(spark, sf_small):
    rows = S.salted_keys(spark, sf_small).collect()
    assert rows
    for r in rows:
        assert 0 <= r.salt <= 9
        assert r.salted_key == f"{r.event_time}_{r.salt}"
    # The salt does not follow the key alone: one hot key spreads over buckets.
    marker = {r.salt for r in rows if r.event_time == "FORMAT_SALAH_2026"}
    assert len(marker) > 1


def test_salted_sum_of_one_hot_key(spark):
    # Made-up rows: one key holds almost all of them.
    from usagelake.operators.aggregates import salted_sum
    rows = [("hot", 1.25)] * 900 + [("cold", 2.5)] * 10 + [(None, 4.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r.t for r in salted_sum(df, "k", "v", total="t").collect()}
    assert got == {"hot": 1125.0, "cold": 25.0, None: 4.0}


def test_mb_to_gb_half_even_cases(spark):
    df = spark.createDataFrame([(1500,), (0,), (3200,), (128,), (384,)], "mb long")
    got = [r[0] for r in df.select(mb_to_gb_exact("mb")).collect()]
    assert got == [1.46, 0.0, 3.12, 0.12, 0.38]


def test_gated_etl_inline_cases(spark, tmp_path):
    # Made-up extract batches and records, including an empty batch.
    batches = spark.createDataFrame([(1,), (2,), (3,)], "batch_id long")
    records = spark.createDataFrame(
        [(1, "U001", 1500, "5G"), (1, "U002", 0, "4G"), (1, "U003", 3200, "4G"), (3, "U004", 0, "4G")],
        "batch_id long, user_id string, usage_mb long, network string")
    run = E.run_gated_etl(spark, batches, records, str(tmp_path / "wh"), status_table=str(tmp_path / "st"))
    assert run.rows_loaded == 2 and run.alerts == 1
    assert spark.read.parquet(str(tmp_path / "st")).where("status = 'ALERT'").first().batch_id == 2
    loaded = sorted(tuple(r) for r in spark.read.parquet(str(tmp_path / "wh")).collect())
    assert loaded == [(1, "U001", 1.46, "5G"), (1, "U003", 3.12, "4G")]
    status = {r.batch_id: (r.records, r.loaded, r.status) for r in run.status.collect()}
    assert status == {1: (3, 2, "LOADED"), 2: (0, 0, "ALERT"), 3: (1, 0, "LOADED")}


def test_gate_sum_of_loaded_equals_loaded_rows(spark, odd_dir):
    loaded = E.batch_gate_status(spark, odd_dir).agg(F.sum("loaded")).first()[0]
    assert loaded == E.gated_usage_etl(spark, odd_dir).count()


def test_list_transforms_inline_cases(spark):
    df = spark.createDataFrame([("api", [1, 2, 3]), ("db", [4, 5, 6]), ("s3", [7, 8, 9]),
                                ("ftp", [1]), ("api", None), ("db", [None, 2]), ("s3", [])],
                               "source string, v array<long>")
    got = [r[0] for r in df.select(L.scale_by_source("v", "source")).collect()]
    assert got == [[10, 20, 30], [400, 500, 600], [7000, 8000, 9000], None, None, [None, 200], []]
    assert df.select(L.scale_values("v", 2)).first()[0] == [2, 4, 6]
    assert df.select(L.repeat_values("v", 2)).first()[0] == [1, 2, 3, 1, 2, 3]
    assert [r[0] for r in df.select(L.repeat_values("v", 2)).collect()][4:] == [None, [None, 2, None, 2], []]


def test_scale_map_by_source(spark):
    df = spark.createDataFrame([({"api": [1, 2, 3], "db": [4, 5, 6], "s3": [7, 8, 9]},)],
                               "m map<string, array<long>>")
    got = df.select(L.scale_map_by_source("m")).first()[0]
    assert got == {"api": [10, 20, 30], "db": [400, 500, 600], "s3": [7000, 8000, 9000]}


def test_union_sources_keeps_duplicates(spark):
    a = spark.createDataFrame([(1,), (1,)], "x long")
    b = spark.createDataFrame([(1,)], "x long")
    out = E.union_sources({"api": a, "db": b})
    assert sorted(tuple(r) for r in out.collect()) == [(1, "api"), (1, "api"), (1, "db")]


@pytest.mark.parametrize("which", ["sf_medium", "odd_dir"])
def test_defects_and_orphans_on_both_lookup_plans(spark, request, which):
    from usagelake.plans import usage_reports as R
    data_dir = request.getfixturevalue(which)
    con = duck(data_dir)
    for max_rows in (500_000, 0):
        assert_same_rows(spark_rows(Q.defect_summary(spark, data_dir, max_broadcast_rows=max_rows)),
                         duck_rows(con, Q.DEFECT_SUMMARY_SQL))
        assert_same_rows(spark_rows(R.orphan_usage(spark, data_dir, max_broadcast_rows=max_rows)),
                         duck_rows(con, R.ORPHAN_USAGE_SQL))


def test_salted_query_reports_its_cleaned_rows(spark, sf_small, caplog):
    with caplog.at_level("INFO", logger="usagelake.plans.skew_jobs"):
        S.salted_minute_totals(spark, sf_small)
    assert f"over {S.salted_input(spark, sf_small).count()} cleaned rows" in caplog.text
