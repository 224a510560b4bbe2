"""The stream into the usage fact and the publishing report: every event
once, whatever is redelivered, and nothing lost or repeated by a restart."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from comparing import assert_same_rows, duck, spark_rows
from test_streaming import _split_source, decode_by_hand
from usagelake import schemas
from usagelake.plans.usage_reports import CLEAN_ROW_COUNT_SQL
from usagelake.sources.tables import read_table, table_path
from usagelake.streaming import alerts as S
from usagelake.streaming import fact as E
from usagelake.streaming import jobs as J


def _time(text):
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S") if text and len(text) == 19 else None
    except ValueError:
        return None


def _expected(values):
    events, rejected = set(), 0
    for value in values:
        trx, user, text, usage, valid = decode_by_hand(value)
        at = _time(text)
        rejected += not valid or at is None
        if valid and at and usage > 0:
            events.add((at.date(), trx, user, at, usage))
    return sorted(events, key=str), rejected


def _values(data_dir):
    return [r[0] for r in duck(data_dir).execute("SELECT value FROM usage_messages").fetchall()]


@pytest.mark.parametrize("which", ["sf_medium", "odd_dir"])
def test_fact_holds_each_event_once(spark, request, which, tmp_path):
    data_dir = request.getfixturevalue(which)
    events, rejected = _expected(_values(data_dir))
    assert_same_rows(spark_rows(J.stream_load_usage_fact(spark, data_dir, str(tmp_path / "f"))), events)
    rejects = E.read_event_rejects(spark, str(tmp_path / "f"))
    assert rejects.count() == rejected and rejects.where("value is null or reason is null").count() == 0


def _run(spark, folder, root, per_batch=1):
    J.run_to_end(E.start_fact_load(S.file_source(spark, str(folder), max_files_per_trigger=per_batch),
                                   str(root), f"{root}/checkpoint"))


def test_redeliveries_in_later_batches_and_runs_change_nothing(spark, odd_dir, tmp_path):
    events, _ = _expected(_values(odd_dir))
    source, root = tmp_path / "src", tmp_path / "fact"
    chunks = _split_source(odd_dir, source, 4)
    for path, chunk in chunks:
        pq.write_table(chunk, path)
        _run(spark, source, root)
    assert_same_rows(spark_rows(E.read_event_fact(spark, str(root))), events)
    for i, (_, chunk) in enumerate(chunks):
        pq.write_table(chunk, source / f"again-{i}.parquet")
    _run(spark, source, root, per_batch=3)
    assert_same_rows(spark_rows(E.read_event_fact(spark, str(root))), events)


def test_a_batch_that_died_after_its_write_is_not_loaded_twice(spark, odd_dir, tmp_path, monkeypatch):
    events, rejected = _expected(_values(odd_dir))
    source, root = tmp_path / "src", tmp_path / "fact"
    for path, chunk in _split_source(odd_dir, source, 3):
        pq.write_table(chunk, path)
    load = E.load_events

    def dies(decoded, where, batch_id):
        load(decoded, where, batch_id)
        if batch_id == 1:
            raise RuntimeError("made-up failure after the write")

    monkeypatch.setattr(E, "load_events", dies)
    with pytest.raises(Exception, match="made-up failure"):
        _run(spark, source, root)
    monkeypatch.setattr(E, "load_events", load)
    _run(spark, source, root)
    assert_same_rows(spark_rows(E.read_event_fact(spark, str(root))), events)
    assert E.read_event_rejects(spark, str(root)).count() == rejected


def test_events_differ_by_any_field_and_nulls_are_equal(spark, tmp_path):
    # Made-up messages: the same event in another order and form, and near misses.
    base = {"trx_id": None, "user_id": "U1", "event_time": "2026-03-01 10:00:00", "usage_mb": 5.0}
    texts = [json.dumps(base), '{"usage_mb":5,"user_id":"U1","event_time":"2026-03-01 10:00:00","x":1}',
             json.dumps(base | {"trx_id": "T"}), json.dumps(base | {"usage_mb": 5.01}), json.dumps(base | {"user_id": "u1"}),
             json.dumps(base | {"usage_mb": 0})]
    source = tmp_path / "src"
    source.mkdir()
    for i, text in enumerate(texts + texts):
        row = {"topic_partition": pa.array([i % 3], pa.int32()), "msg_offset": [i], "broker_ts": [dt.datetime(2026, 3, 1)],
               "value": [text.encode()]}
        pq.write_table(pa.table(row), source / f"{i:02d}.parquet")
    _run(spark, source, tmp_path / "fact", per_batch=5)
    assert E.read_event_fact(spark, str(tmp_path / "fact")).count() == 4


def _publish(spark, source, root, **options):
    usage = spark.readStream.schema(schemas.USAGE_RAW).option("maxFilesPerTrigger", 1).parquet(str(source))
    J.run_to_end(E.start_reported_publishing(usage, str(root), f"{root}/checkpoint", **options))


def test_publish_report_adds_up_after_a_failed_delivery(spark, odd_dir, tmp_path):
    source, root = tmp_path / "src", tmp_path / "out"
    source.mkdir()
    table = pq.read_table(table_path(odd_dir, "usage_raw"))
    step = table.num_rows // 3 + 1
    for i in range(3):
        pq.write_table(table.slice(i * step, step), source / f"{i}.parquet")
    deliver = E.deliver_to_files(str(root))

    def refuses(messages, batch_id):
        if batch_id == 1:
            raise OSError("made-up refusal of the topic")
        deliver(messages, batch_id)

    with pytest.raises(Exception, match="made-up refusal"):
        _publish(spark, source, root, deliver=refuses)
    _publish(spark, source, root)
    report = E.read_publish_report(spark, str(root)).orderBy("batch_id").collect()
    clean = duck(odd_dir).execute(CLEAN_ROW_COUNT_SQL).fetchone()[0]
    assert [r.batch_id for r in report] == [0, 1, 2]
    assert sum(r.rows_read for r in report) == table.num_rows and sum(r.published for r in report) == clean
    assert spark.read.parquet(f"{root}/messages").select(F.col("value")).count() == clean


def test_publish_report_of_a_table(spark, sf_small, tmp_path):
    report = J.stream_publish_report(spark, sf_small, str(tmp_path / "p")).collect()
    assert sum(r.rows_read for r in report) == read_table(spark, sf_small, "usage_raw").count()
    assert all(0 < r.published <= r.rows_read for r in report)


@pytest.mark.parametrize("which, quiet", [("sf_medium", 24), ("odd_dir", 24), ("sf_medium", 2)])
def test_episodes_match_a_plain_loop(spark, request, which, quiet, tmp_path):
    data_dir = request.getfixturevalue(which)
    users = defaultdict(list)
    for _, _, user, at, usage in _expected(_values(data_dir))[0]:
        if usage > 450:
            users[user].append((at, Decimal(repr(usage))))
    expected = []
    for user, alerts in users.items():
        alerts.sort()
        episodes = [[alerts[0]]]
        for before, alert in zip(alerts, alerts[1:]):
            if alert[0] - before[0] > dt.timedelta(hours=quiet):
                episodes.append([])
            episodes[-1].append(alert)
        expected += [(user, e[0][0], e[-1][0], len(e), float(sum(mb for _, mb in e))) for e in episodes]
    assert any(r[3] > 1 for r in expected)
    assert_same_rows(spark_rows(J.stream_alert_episodes(spark, data_dir, quiet, str(tmp_path / "e"))), expected)
