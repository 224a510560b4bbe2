"""Forecasting daily usage per network type for capacity planning.

The model is a weekly profile with empirical-Bayes shrinkage: a weekday's
forecast lies between the network's mean day and that weekday's own mean,
the closer to the latter the more weekdays differ compared with the scatter
within them.  Where repeating the last week would have foretold the last
known week far better (after a change of level, say), that is done instead.
Everything after the daily totals has one row per network and day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagelake.functions.measures import exact_sum
from usagelake.functions.predicates import positive
from usagelake.functions.timefmt import event_day
from usagelake.sources.tables import read_table

HISTORY_FIRST_DAY = dt.date(2026, 3, 1)
HISTORY_LAST_DAY = dt.date(2026, 3, 23)
WEEK = 7


def daily_totals(usage: DataFrame, first_day: dt.date, last_day: dt.date, group: str = "network") -> DataFrame:
    """Exact usage ``mb`` per ``group`` and day of the range."""
    rows = usage.where(positive("usage_mb")).withColumn("day", event_day("event_time"))
    return (rows.where(F.col("day").between(F.lit(first_day), F.lit(last_day)))
            .groupBy(group, "day").agg(exact_sum("usage_mb").alias("mb")))


def _with_fit(days: DataFrame, group: str, last_known: dt.date, profile: str, repeat: str) -> DataFrame:
    """``days`` plus two forecasts for every day, learned up to ``last_known``:
    the shrunken weekday mean and the last known value of the weekday."""
    known = F.col("day") <= F.lit(last_known)
    everything, weekday = Window.partitionBy(group), Window.partitionBy(group, "weekday")
    value = F.when(known, F.col("mb"))
    fitted = (days.withColumn("_mean", F.avg(value).over(everything))
              .withColumn("_own", F.coalesce(F.avg(value).over(weekday), F.col("_mean")))
              .withColumn("_seen", F.count(value).over(weekday))
              .withColumn("_n", F.count(value).over(everything))
              .withColumn("_within", F.avg(F.pow(value - F.col("_own"), 2)).over(everything))
              .withColumn("_between", F.avg(F.when(known, F.pow(F.col("_own") - F.col("_mean"), 2))).over(everything)))
    # Variance of one day around its weekday's mean, and of the true weekday means.
    scatter = F.col("_within") * F.col("_n") / F.greatest(F.col("_n") - WEEK, F.lit(1))
    spread = F.greatest(F.col("_between") - scatter * (WEEK - 1) / F.greatest("_n", F.lit(1)), F.lit(0.0))
    noise = scatter / F.greatest("_seen", F.lit(1))
    trust = F.when(spread + noise > 0, spread / (spread + noise)).otherwise(1.0)
    return (fitted.withColumn(profile, F.col("_mean") + trust * (F.col("_own") - F.col("_mean")))
            .withColumn(repeat, F.coalesce(F.max_by(value, F.when(value.isNotNull(), F.col("day"))).over(weekday), F.col("_mean")))
            .drop("_mean", "_own", "_seen", "_n", "_within", "_between"))


def forecast_daily(totals: DataFrame, last_day: dt.date, horizon: int, group: str = "network") -> DataFrame:
    """Forecast ``forecast_mb`` for the ``horizon`` days after ``last_day``
    from daily totals ``(group, day, mb)``.  Days without a total count as 0
    from the group's first day on; NULL is a group of its own."""
    end = last_day + dt.timedelta(days=horizon)
    per_group = totals.groupBy(group).agg(
        F.min("day").alias("_start"), F.map_from_entries(F.collect_list(F.struct("day", "mb"))).alias("_known"))
    days = per_group.select(group, "_known", F.explode(F.sequence("_start", F.lit(end))).alias("day")).select(
        group, "day", F.pmod(F.unix_date("day"), F.lit(WEEK)).alias("weekday"),
        F.when(F.col("day") <= F.lit(last_day),
               F.coalesce(F.try_element_at("_known", "day"), F.lit(0.0))).alias("mb"))
    week_before = last_day - dt.timedelta(days=WEEK)
    tried = _with_fit(_with_fit(days, group, week_before, "_old_profile", "_old_repeat"),
                      group, last_day, "_profile", "_repeat")
    last_week = F.col("day").between(F.lit(week_before + dt.timedelta(days=1)), F.lit(last_day))

    def error(column: str):
        return F.avg(F.when(last_week, F.abs(F.col(column) - F.col("mb")))).over(Window.partitionBy(group))

    judged = tried.withColumn("_repeat_wins", F.coalesce(error("_old_repeat") * 2 < error("_old_profile"), F.lit(False)))
    best = F.when(F.col("_repeat_wins"), F.col("_repeat")).otherwise(F.col("_profile"))
    return judged.where(F.col("day") > F.lit(last_day)).select(
        group, "day", F.greatest(best, F.lit(0.0)).alias("forecast_mb"))


def forecast_daily_usage(spark: SparkSession, data_dir: str, first_day: dt.date = HISTORY_FIRST_DAY,
                         last_day: dt.date = HISTORY_LAST_DAY, horizon: int = 7) -> DataFrame:
    """Forecast each network type's daily usage for the ``horizon`` days
    after the history ``first_day..last_day``."""
    totals = daily_totals(read_table(spark, data_dir, "usage_raw"), first_day, last_day)
    return forecast_daily(totals, last_day, horizon)
