"""Reports on small tables built here with heavy skew and odd rows: one
subscriber holds a third of all usage rows, one record is delivered many
times, and values include NULL, NaN, markers, namesakes and odd spacing.
All values are made up for the test."""

from __future__ import annotations

import random

import pytest

from comparing import assert_same_rows, duck, duck_rows, spark_rows
from usagelake import schemas
from usagelake.plans import quality_reports as Q
from usagelake.plans import skew_jobs as S
from usagelake.plans import usage_reports as R


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    rnd = random.Random(11)
    folder = tmp_path_factory.mktemp("skewed")
    subs = [(f"U{i:08d}", f"Name {i % 40}", rnd.choice(["Kota A", "Kota B", None, "kota a", "Kota A "]),
             rnd.choice(["Premium", "Basic", "Pro", "premium", "Premium ", None])) for i in range(1, 301)]
    subs.append(("U99999999", ' "Quoted, name" ', "Kota A", "Premium"))
    times = [f"2026-03-{d:02d} {h:02d}:{m:02d}:00" for d in (1, 2, 15, 30) for h in (0, 9, 23) for m in (0, 30)]
    odd_times = ["FORMAT_SALAH_2026", "ERR_FORMAT_SALAH_03", "format_salah_2026", "2026-02-30 10:15:00",
                 "2026-03-07 24:00:00", "", " 2026-03-05 10:00:00", None, "2026-02-27 08:00:00"]
    odd_usage = [None, float("nan"), -150.0, 0.0, 0.01, 450.0, 450.01, 12.345678, 1e6]
    usage = []
    n = 6000
    for i in range(n):
        hot = i % 3 == 0
        user = "U00000007" if hot else rnd.choice([s[0] for s in subs] + ["u00000010", " U00000011", None, "U77777777"])
        t = rnd.choice(times) if rnd.random() > 0.1 else rnd.choice(odd_times)
        u = round(rnd.lognormvariate(5.6, 0.6), 2) if rnd.random() > 0.1 else rnd.choice(odd_usage)
        usage.append((f"TRX{i:010d}", user, t, u, rnd.choice(["4G", "5G", "3G", None])))
    usage += [("TRX9999999999", "U00000021", "2026-03-02 09:00:00", 77.5, "4G")] * 500
    spark.createDataFrame(subs, schemas.SUBSCRIBERS).coalesce(2).write.parquet(str(folder / "subscribers.parquet"))
    spark.createDataFrame(usage, schemas.USAGE_RAW).repartition(5).write.parquet(str(folder / "usage_raw.parquet"))
    return str(folder)


def _duck(folder):
    con = duck(folder)
    for t in ("subscribers", "usage_raw"):
        con.execute(f"CREATE OR REPLACE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet/*.parquet')")
    return con


CASES = [
    (R.clean_row_count, R.CLEAN_ROW_COUNT_SQL, False),
    (R.top_premium_from_raw, R.TOP_PREMIUM_FROM_RAW_SQL, True),
    (R.heavy_users_top_k, R.HEAVY_USERS_TOP_K_SQL, True),
    (R.premium_top_by_city, R.PREMIUM_TOP_BY_CITY_SQL, False),
    (R.usage_by_city_plan, R.USAGE_BY_CITY_PLAN_SQL, False),
    (R.daily_usage_by_city, R.DAILY_USAGE_BY_CITY_SQL, False),
    (R.user_period_summary, R.USER_PERIOD_SUMMARY_SQL, False),
    (R.orphan_usage, R.ORPHAN_USAGE_SQL, False),
    (R.usage_with_subscriber, R.USAGE_WITH_SUBSCRIBER_SQL, False),
    (Q.defect_summary, Q.DEFECT_SUMMARY_SQL, False),
    (Q.hot_event_times, Q.HOT_EVENT_TIMES_SQL, True),
    (Q.duplicate_usage_rows, Q.DUPLICATE_USAGE_ROWS_SQL, False),
    (S.salted_minute_totals, S.SALTED_MINUTE_TOTALS_SQL, False),
]


@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_skewed_report_matches_oracle(spark, skewed_dir, fn, sql, ordered):
    assert_same_rows(spark_rows(fn(spark, skewed_dir)), duck_rows(_duck(skewed_dir), sql), ordered)


def test_hot_subscriber_leads(spark, skewed_dir):
    top = R.heavy_users_top_k(spark, skewed_dir, k=1).first()
    assert top.user_id == "U00000007" and top.rank == 1


def test_top_premium_export_keeps_odd_names(spark, skewed_dir, tmp_path):
    got = spark_rows(R.top_premium(spark, skewed_dir, out_dir=str(tmp_path / "mart")))
    assert got == duck_rows(_duck(skewed_dir), R.TOP_PREMIUM_SQL)
