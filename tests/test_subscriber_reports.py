"""Per-subscriber reports and forecasts against SQL and plain loops."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from usagelake import schemas
from usagelake.plans import forecasting as FC

BOTH = pytest.mark.parametrize("which", ["sf_medium", "odd_dir"])


def _stored(spark, tmp_path, rows):
    """Made-up usage rows as a table in a folder of their own."""
    df = spark.createDataFrame([(f"T{i}" if trx is None else trx, user, at, mb, "4G")
                                for i, (trx, user, at, mb) in enumerate(rows)], schemas.USAGE_RAW)
    df.write.parquet(str(tmp_path / "usage_raw.parquet"))
    return str(tmp_path)


# --------------------------------------------------------------- forecasts

def test_weekly_pattern_is_repeated(spark):
    # Made-up totals: one network repeats each week exactly, one starts late, one has no name.
    last = dt.date(2026, 3, 23)
    week = [100.0, 220.0, 90.0, 400.0, 50.0, 70.0, 310.0]
    rows = [(name, last - dt.timedelta(days=d), week[(last - dt.timedelta(days=d)).weekday()])
            for name, days in (("4G", 23), ("late", 14), (None, 16)) for d in range(days)]
    got = FC.forecast_daily(spark.createDataFrame(rows, "network string, day date, mb double"), last, 9).collect()
    assert len(got) == 27 and {r.day for r in got} == {last + dt.timedelta(days=d) for d in range(1, 10)}
    assert all(abs(r.forecast_mb - week[r.day.weekday()]) <= 0.1 * week[r.day.weekday()] for r in got)


def test_repeated_last_week_wins_after_a_change_of_level(spark):
    # Made-up totals that rise tenfold for the last two weeks.
    last = dt.date(2026, 3, 28)
    rows = [("4G", last - dt.timedelta(days=d), (10.0 if d < 14 else 1.0) * (1 + (last - dt.timedelta(days=d)).weekday()))
            for d in range(28)]
    got = FC.forecast_daily(spark.createDataFrame(rows, "network string, day date, mb double"), last, 7).collect()
    assert all(abs(r.forecast_mb - 10.0 * (1 + r.day.weekday())) < 1e-6 for r in got)


def test_forecast_error_and_blindness_to_the_future(spark, sf_medium):
    forecast = {(r.network, r.day): r.forecast_mb for r in FC.forecast_daily_usage(spark, sf_medium).collect()}
    assert len(forecast) == 4 * 7 and min(forecast.values()) >= 0
    raw = spark.read.parquet(f"{sf_medium}/usage_raw.parquet")
    first, last = FC.HISTORY_FIRST_DAY, FC.HISTORY_LAST_DAY

    def totals(a, b):
        return {(r.network, r.day): r.mb for r in FC.daily_totals(raw, a, b).collect()}

    truth, history = totals(last + dt.timedelta(days=1), last + dt.timedelta(days=7)), totals(first, last)
    mean = defaultdict(float)
    for (network, _), mb in history.items():
        mean[network] += mb / 23
    error = sum(abs(forecast[k] - truth.get(k, 0)) for k in forecast)
    assert error <= 1.5 * sum(abs(mean[k[0]] - truth.get(k, 0)) for k in forecast)
    known = raw.where(F.col("event_time") < "2026-03-24")
    again = FC.forecast_daily(FC.daily_totals(known, first, last), last, 7).collect()
    assert {(r.network, r.day): round(r.forecast_mb, 6) for r in again} == {k: round(v, 6) for k, v in forecast.items()}
