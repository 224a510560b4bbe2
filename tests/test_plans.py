"""Plan checks: the physical plans keep the shape the jobs are designed for."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

import pytest

from usagelake.operators.aggregates import salted_sum
from usagelake.operators.cleaning import clean_usage
from usagelake.plans import  skew_jobs, usage_reports
from usagelake.plans import warehouse as W
from usagelake.sources.tables import read_table
from usagelake.streaming import jobs as stream_jobs

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def nodes(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.M))


def test_salted_sum_has_no_python(spark, sf_small):
    plan = plan_of(salted_sum(skew_jobs.salted_input(spark, sf_small), "event_time", buckets=10, rows="rows"))
    assert "HashAggregate" in plan and not [n for n in PYTHON_NODES if n in plan]


def test_cleaning_is_one_pushed_filter_without_shuffle(spark, sf_small):
    plan = plan_of(clean_usage(read_table(spark, sf_small, "usage_raw")))
    assert nodes(plan, "Exchange") == 0
    pushed = re.search(r"PushedFilters: \[(.*)\]", plan).group(1)
    assert "GreaterThan(usage_mb,0.0)" in pushed and "StringContains(event_time,FORMAT_SALAH)" in pushed


def test_flagship_shape_with_a_small_dimension(spark, sf_small):
    plan = plan_of(usage_reports.top_premium_mart(spark, sf_small))
    assert nodes(plan, "TakeOrderedAndProject") == 1
    # Usage joins the broadcast Premium subscribers inside each task; the only
    # shuffle carries partial totals per (name, city, plan).
    assert nodes(plan, "Exchange") == 1
    assert nodes(plan, "BroadcastHashJoin") == 1
    assert "EqualTo(plan,Premium)" in plan
    assert re.search(r"ReadSchema: struct<user_id:string,event_time:string,usage_mb:double>", plan)


def test_flagship_shape_with_a_large_dimension(spark, sf_small):
    plan = plan_of(usage_reports.top_premium_mart(spark, sf_small, max_broadcast_rows=0))
    assert nodes(plan, "TakeOrderedAndProject") == 1
    # Usage is totalled per subscriber id before any join.
    first_agg_keys = re.findall(r"Keys \[1\]: \[user_id#\d+\]", plan)
    assert first_agg_keys


def test_enrichment_never_sorts_usage_rows(spark, sf_small):
    for max_rows, join in ((500_000, "BroadcastHashJoin"), (0, "ShuffledHashJoin")):
        plan = plan_of(usage_reports.usage_with_subscriber(spark, sf_small, max_broadcast_rows=max_rows))
        assert nodes(plan, join) == 1 and nodes(plan, "Sort") == 0


def test_top_k_per_city_limits_before_the_shuffle(spark, sf_small):
    plan = plan_of(usage_reports.premium_top_by_city(spark, sf_small))
    first_limit = plan.index("WindowGroupLimit")
    last_exchange = max(m.start() for m in re.finditer(r"\(\d+\) Exchange", plan))
    assert first_limit < last_exchange


def test_interval_on_day_fact_prunes_partitions(spark, sf_small, tmp_path):
    table = str(tmp_path / "fact")
    W.daily_backfill(spark, sf_small, target=table)
    sliced = W.in_interval(W.read_day_fact(spark, table), dt.datetime(2026, 3, 8), dt.datetime(2026, 3, 9))
    plan = plan_of(sliced)
    assert re.search(r"PartitionFilters: \[.*day.*\]", plan)


def test_decode_parses_json_once(spark, sf_small):
    plan = plan_of(stream_jobs.decode_usage_messages(spark, sf_small))
    assert plan.count("from_json(") == 1
