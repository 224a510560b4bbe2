"""Usage reports against SQL oracles run in DuckDB on the same tables."""

from __future__ import annotations

import pytest

from comparing import assert_same_rows, duck, duck_rows, spark_rows
from usagelake import schemas
from usagelake.plans import usage_reports as R

ORACLE_CASES = [
    (R.clean_row_count, R.CLEAN_ROW_COUNT_SQL, False),
    (R.top_premium_from_raw, R.TOP_PREMIUM_FROM_RAW_SQL, True),
    (R.heavy_users_top_k, R.HEAVY_USERS_TOP_K_SQL, True),
    (R.premium_top_by_city, R.PREMIUM_TOP_BY_CITY_SQL, False),
    (R.usage_by_network, R.USAGE_BY_NETWORK_SQL, False),
    (R.user_period_summary, R.USER_PERIOD_SUMMARY_SQL, False),
    (R.user_daily_usage, R.USER_DAILY_USAGE_SQL, False),
    (R.hourly_usage_profile, R.HOURLY_USAGE_PROFILE_SQL, False),
    (R.usage_by_city_plan, R.USAGE_BY_CITY_PLAN_SQL, False),
    (R.daily_usage_by_city, R.DAILY_USAGE_BY_CITY_SQL, False),
    (R.orphan_usage, R.ORPHAN_USAGE_SQL, False),
    (R.usage_with_subscriber, R.USAGE_WITH_SUBSCRIBER_SQL, False),
    (R.usage_alert_labels, R.USAGE_ALERT_LABELS_SQL, False),
    (R.parse_event_time_report, R.PARSE_EVENT_TIME_SQL, False),
]


@pytest.mark.parametrize("which", ["sf_small", "sf_medium", "odd_dir"])
@pytest.mark.parametrize("fn,sql,ordered", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
def test_report_matches_oracle(spark, request, which, fn, sql, ordered):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(spark_rows(fn(spark, data_dir)), duck_rows(duck(data_dir), sql), ordered)


@pytest.mark.parametrize("which", ["sf_small", "sf_medium", "odd_dir"])
def test_top_premium_export_matches_oracle(spark, request, which, tmp_path):
    data_dir = request.getfixturevalue(which)
    out = str(tmp_path / "mart")
    got = R.top_premium(spark, data_dir, out_dir=out)
    assert_same_rows(spark_rows(got), duck_rows(duck(data_dir), R.TOP_PREMIUM_SQL), ordered=True)
    parts = [p for p in (tmp_path / "mart").iterdir() if p.name.endswith(".csv")]
    assert len(parts) == 1
    lines = parts[0].read_text(encoding="utf-8").splitlines()
    assert lines[0] == "name,city,plan,total_usage_mb"


def test_top_premium_equals_from_raw_without_plan(spark, sf_medium, tmp_path):
    with_plan = spark_rows(R.top_premium(spark, sf_medium, out_dir=str(tmp_path / "m")))
    without = spark_rows(R.top_premium_from_raw(spark, sf_medium))
    assert [(r[0], r[1], r[3]) for r in with_plan] == without


def test_clean_usage_csv_round_trip(spark, odd_dir, tmp_path):
    got = R.clean_usage(spark, odd_dir, out_dir=str(tmp_path / "clean"))
    assert_same_rows(spark_rows(got), duck_rows(duck(odd_dir), R.CLEAN_USAGE_SQL))
    parts = [p for p in (tmp_path / "clean").iterdir() if p.name.endswith(".csv")]
    for p in parts:
        first = p.read_text(encoding="utf-8").splitlines()[:1]
        assert first in ([], ["trx_id,user_id,event_time,usage_mb,network"])


def test_cleaning_twice_equals_once(spark, odd_dir):
    from usagelake.operators.cleaning import clean_usage
    from usagelake.sources.tables import read_table
    once = clean_usage(read_table(spark, odd_dir, "usage_raw"))
    assert once.exceptAll(clean_usage(once)).count() == 0
    assert clean_usage(once).count() == once.count()


def test_preview_takes_min_n_clean_rows(spark, sf_small):
    rows = R.usage_preview(spark, sf_small, n=5).collect()
    assert len(rows) == 5
    assert all(r.usage_mb > 0 and "FORMAT_SALAH" not in r.event_time for r in rows)


def test_quantiles_within_rank_error(spark, sf_medium):
    got = {r.plan: r for r in R.approx_usage_quantiles_by_plan(spark, sf_medium).collect()}
    con = duck(sf_medium)
    exact = con.execute(
        "WITH c AS (SELECT u.usage_mb, s.plan FROM usage_raw u JOIN subscribers s USING (user_id) "
        "WHERE usage_mb IS NOT NULL AND CAST(usage_mb AS VARCHAR) NOT IN ('nan', '-nan') AND usage_mb > 0 AND event_time IS NOT NULL "
        "AND NOT contains(event_time, 'FORMAT_SALAH')) SELECT plan, list(usage_mb ORDER BY usage_mb) FROM c "
        "GROUP BY plan").fetchall()
    assert len(got) == len(exact)
    for plan, values in exact:
        r = got[plan]
        n = len(values)
        assert r.rows == n
        for q, v in ((0.5, r.p50_usage_mb), (0.95, r.p95_usage_mb)):
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_distinct_users_within_error(spark, sf_medium):
    got = {r.day: r for r in R.approx_distinct_users_per_day(spark, sf_medium).collect()}
    exact = duck(sf_medium).execute(
        "SELECT CAST(strptime(event_time, '%Y-%m-%d %H:%M:%S') AS DATE) d, count(*), count(DISTINCT user_id) "
        "FROM usage_raw WHERE usage_mb IS NOT NULL AND CAST(usage_mb AS VARCHAR) NOT IN ('nan', '-nan') AND usage_mb > 0 "
        "AND user_id IS NOT NULL AND regexp_full_match(event_time, "
        "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
        "AND try_strptime(event_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL GROUP BY d").fetchall()
    assert len(got) == len(exact)
    for d, rows, users in exact:
        assert got[d].rows == rows
        assert abs(got[d].users - users) <= 0.05 * users


def test_gb_conversion_half_even(spark, sf_medium):
    rows = R.usage_gb_conversion(spark, sf_medium).collect()
    assert rows
    for r in rows:
        exact = r.usage_mb / 1024
        assert abs(r.usage_gb - round(exact, 2)) < 1e-9 or abs(exact * 100 % 1 - 0.5) < 1e-6


@pytest.mark.parametrize("which", ["sf_medium", "odd_dir"])
def test_rankings_match_oracle_on_both_join_plans(spark, request, which):
    data_dir = request.getfixturevalue(which)
    con = duck(data_dir)
    for max_rows in (500_000, 0):
        assert_same_rows(spark_rows(R.top_premium_from_raw(spark, data_dir, max_broadcast_rows=max_rows)),
                         duck_rows(con, R.TOP_PREMIUM_FROM_RAW_SQL), ordered=True)
        assert_same_rows(spark_rows(R.premium_top_by_city(spark, data_dir, max_broadcast_rows=max_rows)),
                         duck_rows(con, R.PREMIUM_TOP_BY_CITY_SQL))


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_spark_sql_mart_matches_oracle(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(spark_rows(R.top_plan_groups_sql(spark, data_dir)),
                     duck_rows(duck(data_dir), R.TOP_PREMIUM_SQL), ordered=True)
    fewer = spark_rows(R.top_plan_groups_sql(spark, data_dir, plan="Basic", k=3))
    assert len(fewer) == 3 and all(r[2] == "Basic" for r in fewer)


def test_usage_tiers_by_plan(spark, sf_medium):
    rows = R.usage_tiers_by_plan(spark, sf_medium).collect()
    low, high = rows[0].light_below_mb, rows[0].heavy_above_mb
    con = duck(sf_medium)
    per_user = con.execute(
        "SELECT s.plan, CAST(SUM(CAST(u.usage_mb AS DECIMAL(18,6))) AS DOUBLE) t FROM usage_raw u "
        "JOIN subscribers s USING (user_id) WHERE u.usage_mb > 0 AND CAST(u.usage_mb AS VARCHAR) NOT IN "
        "('nan', '-nan') AND u.event_time IS NOT NULL AND NOT contains(u.event_time, 'FORMAT_SALAH') "
        "GROUP BY u.user_id, s.plan").fetchall()
    expected = {}
    for plan, t in per_user:
        tier = "light" if t < low else "heavy" if t > high else "medium"
        expected[(plan, tier)] = expected.get((plan, tier), 0) + 1
    assert {(r.plan, r.tier): r.subscribers for r in rows} == expected
    totals = sorted(t for _, t in per_user)
    for cut, share in ((low, 1 / 3), (high, 2 / 3)):
        assert abs(sum(t <= cut for t in totals) / len(totals) - share) < 0.001 + 1 / len(totals)


def test_enrichment_on_both_join_plans(spark, odd_dir):
    expected = duck_rows(duck(odd_dir), R.USAGE_WITH_SUBSCRIBER_SQL)
    for max_rows in (500_000, 0):
        assert_same_rows(spark_rows(R.usage_with_subscriber(spark, odd_dir, max_broadcast_rows=max_rows)), expected)


def test_mart_keeps_names_with_line_breaks(spark, tmp_path):
    # Made-up subscriber whose name holds a line break and a quote.
    mart = spark.createDataFrame([('A\n"B"', "Kota", "Premium", 5.0), ("C", None, "Premium", 4.0)], schemas.MART)
    assert [tuple(r) for r in R.export_mart(spark, mart, str(tmp_path / "mart")).collect()] == [
        ('A\n"B"', "Kota", "Premium", 5.0), ("C", None, "Premium", 4.0)]

