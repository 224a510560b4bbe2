"""Message decoding and the alert streams, checked against a plain-Python
JSON decoding of every payload, including a stop and restart."""

from __future__ import annotations

import datetime as dt
import json
import math
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from comparing import assert_same_rows, duck, duck_rows, spark_rows
from usagelake.functions.messages import with_decoded_usage
from usagelake.sources.tables import table_path
from usagelake.streaming import alerts as S
from usagelake.streaming import jobs as J


def decode_by_hand(value: bytes):
    """(trx_id, user_id, event_time, usage_mb, valid) as the JSON library sees it."""
    none = (None, None, None, None, False)
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return none
    try:
        obj = json.loads(text)
    except ValueError:
        return none
    if not isinstance(obj, dict):
        return none

    def text_of(k):
        v = obj.get(k)
        return v if isinstance(v, str) else None

    u = obj.get("usage_mb")
    number = isinstance(u, (int, float)) and not isinstance(u, bool)
    usage = float(u) if number else None
    user = text_of("user_id")
    return (text_of("trx_id"), user, text_of("event_time"), usage, user is not None and number)


def status_of(usage):
    return "ALERT" if usage > 450 and not math.isnan(usage) else "NORMAL"


def messages(con):
    return con.execute("SELECT topic_partition, msg_offset, value FROM usage_messages").fetchall()


@pytest.mark.parametrize("which", ["sf_small", "sf_medium", "odd_dir"])
def test_batch_decode_matches_json_library(spark, request, which):
    data_dir = request.getfixturevalue(which)
    expected = [(p, o, *decode_by_hand(v)) for p, o, v in messages(duck(data_dir))]
    assert_same_rows(spark_rows(J.decode_usage_messages(spark, data_dir)), expected)


def test_decode_edge_payloads(spark):
    # Made-up payloads, one per rule of the decoder.
    payloads = [b'{"user_id": "U1", "usage_mb": NaN}', b'{"user_id": "U1", "usage_mb": "12"}',
                b'{"user_id": "U1", "usage_mb": null}', b'{"user_id": "U1"}', b"{}", b"{bad",
                b'{"user_id": 7, "usage_mb": 1}', b"\xff\xfe", b"[1]", b'{"user_id": "U1", "usage_mb": true}',
                b' {"user_id": "U1", "usage_mb": -3, "x": {"y": 1}} ', b'{"user_id": "U1", "usage_mb": 1} x',
                b'{"user_id": "U1", "usage_mb": +INF}', b'{"user_id": "U1", "usage_mb": 1, "x": [-INF]}',
                b'{"user_id": "U1", "usage_mb": +Infinity}', b'{"user_id": "+INF \\" INF", "usage_mb": 2}',
                b'{"user_id": "U1", "usage_mb": "x", "usage_mb": 3}', b'{"user_id": "U1", "usage_mb": 3, "usage_mb": "x"}']
    df = spark.createDataFrame([(p,) for p in payloads], "value binary")
    rows = with_decoded_usage(df).collect()
    got = [(r.valid, r.reason is None) for r in rows]
    assert [g[0] for g in got] == [True, False, False, False, False, False, False, False, False, False,
                                   True, False, False, False, False, True, True, False]
    assert all(v == ok for v, ok in got)
    reasons = [r.reason for r in rows]
    assert reasons[7].startswith("invalid UTF-8") and reasons[5].startswith("invalid JSON")
    assert reasons[6].startswith("user_id") and reasons[1].startswith("usage_mb")


def _expected_alerts(con):
    out, rejects = [], []
    for p, o, v in messages(con):
        trx, user, t, usage, valid = decode_by_hand(v)
        if valid:
            out.append((p, o, trx, user, t, usage, status_of(usage)))
        else:
            rejects.append((p, o, bytes(v)))
    return out, rejects


def test_stream_alerts_and_rejects(spark, sf_medium, tmp_path):
    expected, rejects = _expected_alerts(duck(sf_medium))
    alerts = J.stream_usage_alerts(spark, sf_medium, root=str(tmp_path / "a"))
    got = [r[:7] for r in spark_rows(alerts)]
    assert_same_rows(got, expected)
    assert all(r.message and r.user_id in r.message for r in alerts.collect())
    got_rejects = J.stream_message_rejects(spark, sf_medium, root=str(tmp_path / "r"))
    assert_same_rows([r[:3] for r in spark_rows(got_rejects)], rejects)
    assert len(got) + len(got_rejects.collect()) == len(messages(duck(sf_medium)))


def _split_source(data_dir, folder, parts):
    table = pq.read_table(table_path(data_dir, "usage_messages"))
    folder.mkdir()
    step = math.ceil(table.num_rows / parts)
    return [(folder / f"part-{i:03d}.parquet", table.slice(i * step, step)) for i in range(parts)]


def test_alert_stream_restart_loses_and_repeats_nothing(spark, odd_dir, tmp_path):
    chunks = _split_source(odd_dir, tmp_path / "src", 4)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for path, chunk in chunks[:2]:
        pq.write_table(chunk, path)
    J.run_to_end(S.start_alert_stream(S.file_source(spark, str(tmp_path / "src")), out, ckpt))
    first = S.read_alerts(spark, out).count()
    for path, chunk in chunks[2:]:
        pq.write_table(chunk, path)
    J.run_to_end(S.start_alert_stream(S.file_source(spark, str(tmp_path / "src")), out, ckpt))
    expected, rejects = _expected_alerts(duck(odd_dir))
    got = [r[:7] for r in spark_rows(S.read_alerts(spark, out))]
    assert 0 < first < len(got)
    assert_same_rows(got, expected)
    assert S.read_rejects(spark, out).count() == len(rejects)


def _user_counts(con):
    counts = {}
    for _, _, v in messages(con):
        trx, user, t, usage, valid = decode_by_hand(v)
        if not valid:
            continue
        e, a, s = counts.get(user, (0, 0, Decimal(0)))
        alert = status_of(usage) == "ALERT"
        counts[user] = (e + 1, a + alert, s + (Decimal(repr(usage)) if alert else 0))
    return [(u, e, a, float(s)) for u, (e, a, s) in counts.items()]


def _daily(con):
    totals = {}
    for _, _, v in messages(con):
        trx, user, t, usage, valid = decode_by_hand(v)
        if not valid:
            continue
        day = None
        if t is not None and len(t) == 19:
            try:
                day = dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S").date()
            except ValueError:
                day = None
        key = (day, status_of(usage))
        totals[key] = totals.get(key, 0) + 1
    return [(d, s, n) for (d, s), n in totals.items()]


def test_running_counts_survive_restart(spark, odd_dir, tmp_path):
    chunks = _split_source(odd_dir, tmp_path / "src", 3)
    src = str(tmp_path / "src")
    for path, chunk in chunks[:1]:
        pq.write_table(chunk, path)
    J.run_to_end(S.start_user_counts(S.file_source(spark, src), str(tmp_path / "u"), str(tmp_path / "uc")))
    J.run_to_end(S.start_daily_totals(S.file_source(spark, src), str(tmp_path / "d"), str(tmp_path / "dc")))
    for path, chunk in chunks[1:]:
        pq.write_table(chunk, path)
    J.run_to_end(S.start_user_counts(S.file_source(spark, src), str(tmp_path / "u"), str(tmp_path / "uc")))
    J.run_to_end(S.start_daily_totals(S.file_source(spark, src), str(tmp_path / "d"), str(tmp_path / "dc")))
    con = duck(odd_dir)
    assert_same_rows(spark_rows(S.read_user_counts(spark, str(tmp_path / "u"))), _user_counts(con))
    assert_same_rows(spark_rows(S.read_daily_totals(spark, str(tmp_path / "d"))), _daily(con))


def test_registered_running_counts(spark, sf_small):
    con = duck(sf_small)
    assert_same_rows(spark_rows(J.stream_alert_counts_per_user(spark, sf_small)), _user_counts(con))
    assert_same_rows(spark_rows(J.stream_daily_alert_totals(spark, sf_small)), _daily(con))


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_broker_time_matches_oracle(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(spark_rows(J.format_broker_time(spark, data_dir)),
                     duck_rows(duck(data_dir), J.FORMAT_BROKER_TIME_SQL))


def test_broker_time_in_a_daylight_saving_gap(spark):
    # The session zone of the tests is America/Halifax, where 02:30 on
    # 2026-03-08 does not exist; the zoneless value must print unchanged.
    df = spark.createDataFrame([(dt.datetime(2026, 3, 8, 2, 30, 15, 999999),)], "t timestamp_ntz")
    from usagelake.functions.timefmt import format_seconds
    assert df.select(format_seconds("t")).first()[0] == "2026-03-08 02:30:15"


def test_published_messages_decode_back(spark, odd_dir, tmp_path):
    published = J.stream_publish_usage(spark, odd_dir, path=str(tmp_path / "topic"))
    decoded = [decode_by_hand(bytes(r.value)) for r in published.collect()]
    expected = duck(odd_dir).execute(
        "SELECT trx_id, user_id, event_time, usage_mb FROM usage_raw WHERE usage_mb IS NOT NULL "
        "AND CAST(usage_mb AS VARCHAR) NOT IN ('nan', '-nan') AND usage_mb > 0 AND event_time IS NOT NULL "
        "AND NOT contains(event_time, 'FORMAT_SALAH')").fetchall()
    assert sorted(d[:4] for d in decoded if d[4] or d[1] is None) == sorted(expected) or \
        sorted(d[:4] for d in decoded) == sorted(tuple(e) for e in expected)
    for r in published.limit(20).collect():
        assert set(json.loads(bytes(r.value).decode("utf-8"))) == {"trx_id", "user_id", "event_time", "usage_mb"}


def test_running_counts_with_snapshots_over_many_batches(spark, odd_dir, tmp_path):
    chunks = _split_source(odd_dir, tmp_path / "src", 7)
    for path, chunk in chunks:
        pq.write_table(chunk, path)
    src = str(tmp_path / "src")
    q = S.start_user_counts(S.file_source(spark, src, max_files_per_trigger=1), str(tmp_path / "u"),
                            str(tmp_path / "uc"), snapshot_every=3)
    J.run_to_end(q)
    snapshots = sorted(p.name for p in (tmp_path / "u" / "snapshots").iterdir() if p.name.startswith("upto="))
    assert snapshots == ["upto=2", "upto=5"]
    assert_same_rows(spark_rows(S.read_user_counts(spark, str(tmp_path / "u"))), _user_counts(duck(odd_dir)))


@pytest.mark.parametrize("which", ["sf_medium", "odd_dir"])
def test_message_delivery_lag_by_hand(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = duck(data_dir).execute("SELECT topic_partition, broker_ts, value FROM usage_messages").fetchall()
    groups = {}
    for p, broker, v in rows:
        trx, user, t, usage, valid = decode_by_hand(v)
        if not valid or t is None or len(t) != 19:
            continue
        try:
            ts = dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            continue
        lag = (broker - ts).total_seconds()
        groups.setdefault((p, ts.date()), []).append(int(math.floor(lag)) if lag >= 0 else -int(math.floor(-lag)))
    got = {(r.topic_partition, r.day): r for r in J.message_delivery_lag(spark, data_dir).collect()}
    assert set(got) == set(groups)
    for key, lags in groups.items():
        r = got[key]
        lags.sort()
        n = len(lags)
        assert r.messages == n
        assert abs(r.late_share - sum(1 for x in lags if x > 3600) / n) < 1e-9
        for q, v in ((0.5, r.p50_lag_seconds), (0.95, r.p95_lag_seconds)):
            lo, hi = lags.index(v) + 1, n - lags[::-1].index(v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
