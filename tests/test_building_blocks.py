"""Small building blocks: gates, caching, subscriber generation, cleaning
steps and time parsing, on rows built here (some of them deliberately odd)."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from usagelake.functions.timefmt import minutes_between_floor, parse_event_time
from usagelake.operators import cleaning as C
from usagelake.operators.generate import generate_subscribers
from usagelake.operators.joins import fits_broadcast
from usagelake.plans.skew_jobs import cached_clean_counts, salted_keys
from usagelake.sources.tables import read_table
from usagelake.streaming import jobs as J


def test_cached_counts_agree_with_the_salted_rows(spark, sf_small, odd_dir):
    for data_dir in (sf_small, odd_dir):
        first, second = cached_clean_counts(spark, data_dir).orderBy("pass").collect()
        assert first.rows == second.rows == salted_keys(spark, data_dir).count() > 0
        assert (first["pass"], second["pass"]) == (1, 2) and min(first.seconds, second.seconds) >= 0


def test_generate_subscribers(spark):
    subs = generate_subscribers(spark, 12_000, seed=5, partitions=4)
    rows = sorted(subs.collect())
    assert [tuple(r)[:2] for r in rows[:2]] == [("U00001", "Pelanggan_1"), ("U00002", "Pelanggan_2")]
    pairs = Counter((r.city, r.plan) for r in rows)
    assert len(rows) == 12_000 and len(pairs) == 15
    assert all(abs(n / 12_000 - 1 / 15) < 0.015 for n in pairs.values())
    again = generate_subscribers(spark, 12_000, seed=5, partitions=9)
    assert subs.exceptAll(again).count() == 0
    assert generate_subscribers(spark, 12_000, seed=6).exceptAll(subs).count() > 0


def test_broadcast_is_bounded_by_rows_and_bytes(spark):
    long_names = spark.range(10).selectExpr("cast(id as string) as user_id", "repeat('n', 1000) as name")
    assert fits_broadcast(long_names, max_rows=10, max_bytes=10_010)
    assert not fits_broadcast(long_names, max_rows=10, max_bytes=10_009)
    assert not fits_broadcast(long_names, max_rows=9)
    assert fits_broadcast(long_names.limit(0), max_rows=0, max_bytes=0)


def test_cleaning_steps_on_odd_values(spark):
    # Made-up usage rows with deliberately bad values.
    rows = [("T1", None, "2026-03-01 00:00:00", None), ("T2", "U", "2026-03-01 00:00:00", float("nan")),
            ("T3", "U", "2026-03-01 00:00:00", -150.0), ("T4", "U", "2026-03-01 00:00:00", 0.0),
            ("T5", "U", "2026-03-01 00:00:00", 0.01), ("T6", "U", None, 5.0),
            ("T7", "U", "FORMAT_SALAH_2026", 5.0), ("T8", "U", "format_salah_2026", 5.0),
            ("FORMAT_SALAH", "U", "2026-02-30 10:15:00", 5.0)]
    df = spark.createDataFrame(rows, "trx_id string, user_id string, event_time string, usage_mb double")
    assert sorted(r.trx_id for r in C.filter_positive(df).collect()) == \
        ["FORMAT_SALAH", "T5", "T6", "T7", "T8"]
    assert sorted(r.trx_id for r in C.clean_usage(df).collect()) == ["FORMAT_SALAH", "T5", "T8"]
    assert sorted(r.trx_id for r in C.drop_missing(df, ["usage_mb"]).collect()) == \
        ["FORMAT_SALAH", "T3", "T4", "T5", "T6", "T7", "T8"]
    assert sorted(r.trx_id for r in C.drop_missing(df).collect()) == ["FORMAT_SALAH", "T3", "T4", "T5", "T7", "T8"]
    good, bad = C.split_valid_times(C.clean_usage(df))
    assert [r.trx_id for r in good.collect()] == ["T5"]
    assert sorted(r.event_time for r in bad.collect()) == ["2026-02-30 10:15:00", "format_salah_2026"]


def test_time_parsing_rules(spark):
    # Made-up event-time texts, most of them deliberately malformed.
    texts = ["2026-03-08 02:30:00", "2026-02-30 10:15:00", "2026-03-07 24:00:00", "2026",
             " 2026-03-05 10:00:00", "2026-03-05T10:00:00", "2026/03/07 10:15:00", "", None,
             "2024-02-29 23:59:59"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_event_time("t")).collect()]
    assert got[0] == dt.datetime(2026, 3, 8, 2, 30)
    assert got[1:9] == [None] * 8
    assert got[9] == dt.datetime(2024, 2, 29, 23, 59, 59)


def test_minutes_rounded_down(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 2), dt.datetime(2026, 3, 2, 0, 0, 59)),
                                (dt.datetime(2026, 3, 2), dt.datetime(2026, 3, 1, 23, 59, 59)),
                                (dt.datetime(2026, 3, 2), dt.datetime(2026, 3, 3, 0, 1))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(minutes_between_floor("a", "b")).collect()] == [0, -1, 1441]


def test_publish_stream_to_files(spark, tmp_path):
    src = tmp_path / "usage"
    src.mkdir()
    # Made-up usage rows written as the stream's input files.
    spark.createDataFrame([("T1", "U1", "2026-03-01 00:00:00", 12.5, "4G")],
                          "trx_id string, user_id string, event_time string, usage_mb double, network string") \
        .write.parquet(str(src / "batch1"))
    stream = spark.readStream.schema("trx_id string, user_id string, event_time string, usage_mb double, "
                                     "network string").parquet(str(src / "batch1"))
    q = J.start_publish_stream(stream, str(tmp_path / "ckpt"), path=str(tmp_path / "topic"), available_now=True)
    J.run_to_end(q)
    values = [bytes(r.value).decode() for r in spark.read.parquet(str(tmp_path / "topic")).collect()]
    assert values == ['{"trx_id":"T1","user_id":"U1","event_time":"2026-03-01 00:00:00","usage_mb":12.5}']


def test_command_line_report_and_gated_etl(spark, sf_small, tmp_path, capsys):
    from usagelake.__main__ import main
    assert main(["report", "heavy_users_top_k", "--data", sf_small, "--out", str(tmp_path / "heavy")]) == 0
    assert spark.read.parquet(str(tmp_path / "heavy")).count() == 10
    assert main(["gated-etl", "--data", sf_small, "--out", str(tmp_path / "gb")]) == 0
    assert '"job": "gated-etl"' in capsys.readouterr().out


def test_audit_and_quarantine_of_text_files(spark, tmp_path):
    from usagelake.sources.files import audit_text_files, quarantine_text
    # Made-up landing files: a full one without a final newline, an empty
    # one, a header-only one, and a name that does not exist.
    full = tmp_path / "cdr_a.csv"
    full.write_text("trx_id,user_id,event_time,usage_mb,network\nT1,U1,FORMAT_SALAH_2026,5,4G\n\nT2,U2,x,1,5G")
    empty = tmp_path / "cdr_b.csv"
    empty.write_text("")
    header = tmp_path / "cdr_c.csv"
    header.write_text("trx_id,user_id,event_time,usage_mb,network\n")
    missing = tmp_path / "cdr_d.csv"
    paths = [str(full), str(empty), str(header), str(missing)]
    got = {r.input: (r.present, r.line_count) for r in audit_text_files(spark, paths).collect()}
    assert got == {str(full): (True, 4), str(empty): (True, 0), str(header): (True, 1),
                   str(missing): (False, None)}
    out = str(tmp_path / "errors")
    assert quarantine_text(spark, paths[:3], "FORMAT_SALAH", out) == 1
    assert [r.value for r in spark.read.text(out).collect()] == ["T1,U1,FORMAT_SALAH_2026,5,4G"]
    assert quarantine_text(spark, paths[:3], "NOT THERE", out) == 0
    assert spark.read.text(out).count() == 0


def test_csv_round_trip_keeps_strings(spark, tmp_path):
    from usagelake.sources.files import read_csv, write_csv
    # Made-up names with the characters CSV writers tend to alter.
    names = [' outer spaces ', 'comma, inside', 'quote " inside', '""', '', None, 'Ünïcödé – ok',
             'x' * 5000, 'line\\nlike', "tab\tinside"]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "id int, name string")
    write_csv(df, str(tmp_path / "csv"))
    back = read_csv(spark, str(tmp_path / "csv"), schema=df.schema)
    assert sorted(back.collect(), key=lambda r: r.id) == sorted(df.collect(), key=lambda r: r.id)


def test_strict_time_parse_raises_on_bad_text(spark):
    import pytest
    from usagelake.functions.timefmt import parse_event_time_strict
    good = spark.createDataFrame([("2026-03-08 02:30:00",)], "t string")
    assert good.select(parse_event_time_strict("t")).first()[0] == dt.datetime(2026, 3, 8, 2, 30)
    # Made-up impossible date: a warehouse load of unchecked times must fail on it.
    bad = spark.createDataFrame([("2026-02-30 00:00:00",)], "t string")
    with pytest.raises(Exception):
        bad.select(parse_event_time_strict("t")).collect()


def test_command_line_daily_load_for_one_day(spark, sf_small, tmp_path, capsys):
    from usagelake.__main__ import main
    out = str(tmp_path / "daily")
    assert main(["daily-load", "--data", sf_small, "--out", out, "--business-date", "2026-03-05"]) == 0
    assert '"job": "daily-load"' in capsys.readouterr().out
    audit = spark.read.parquet(f"{out}/audit").collect()
    assert audit and all(r.file_name.endswith("_20260305.csv") for r in audit)


def test_command_line_backfill_is_idempotent(spark, sf_small, tmp_path, capsys):
    from usagelake.__main__ import main
    out = str(tmp_path / "fact")
    args = ["backfill", "--data", sf_small, "--out", out, "--first-day", "2026-03-01", "--last-day", "2026-03-30"]
    assert main(args) == 0
    first = spark.read.parquet(out).count()
    assert main(args) == 0
    assert spark.read.parquet(out).count() == first > 0
    assert capsys.readouterr().out.count('"job": "backfill"') == 2


def test_command_line_daily_load_from_text_files(spark, tmp_path, capsys):
    from usagelake.__main__ import main
    # Made-up listing, subscribers and one landing file.
    data = tmp_path / "data"
    spark.createDataFrame([("cdr_S1_20260301.csv", "S1", dt.date(2026, 3, 1), dt.datetime(2026, 3, 2))],
                          "file_name string, switch_code string, business_date date, arrived_at timestamp_ntz") \
        .write.parquet(str(data / "landing_files.parquet"))
    spark.createDataFrame([("U1", "Ana", "Kota A", "Premium")], "user_id string, name string, city string, plan string") \
        .write.parquet(str(data / "subscribers.parquet"))
    text = tmp_path / "text"
    text.mkdir()
    (text / "cdr_S1_20260301.csv").write_text("trx_id,user_id,event_time,usage_mb,network\nT1,U1,2026-03-01 01:00:00,9.5,4G\n")
    out = str(tmp_path / "run")
    assert main(["daily-load", "--data", str(data), "--out", out, "--landing-text", str(text),
                 "--business-date", "2026-03-01"]) == 0
    assert '"rows_loaded": 1' in capsys.readouterr().out


def test_minutes_do_not_follow_daylight_saving(spark):
    # The test session runs in a zone whose clocks jump from 02:00 to 03:00 that day.
    row = spark.createDataFrame([(dt.datetime(2026, 3, 8, 1, 14), dt.datetime(2026, 3, 8, 2, 30, 59))], "a timestamp_ntz, b timestamp_ntz")
    assert row.select(minutes_between_floor("a", "b"), minutes_between_floor("b", "a")).first() == (76, -77)

