"""Data-quality and skew reports over raw usage and subscribers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelake.functions import predicates as P
from usagelake.functions.timefmt import valid_event_time
from usagelake.operators import aggregates as A
from usagelake.operators.joins import MAX_BROADCAST_ROWS, fits_broadcast
from usagelake.sources.tables import read_table, row_count

#: Defect names of the quality report, in report order.
DEFECTS = ("null_usage", "nan_usage", "non_positive_usage", "null_event_time",
           "marker_event_time", "invalid_event_time", "null_user_id", "unknown_user_id",
           "repeated_row")

DEFECT_SUMMARY_SQL = """WITH flags AS (
  SELECT
    count(*) FILTER (WHERE usage_mb IS NULL) AS null_usage,
    count(*) FILTER (WHERE CAST(usage_mb AS VARCHAR) IN ('nan', '-nan')) AS nan_usage,
    count(*) FILTER (WHERE usage_mb <= 0) AS non_positive_usage,
    count(*) FILTER (WHERE event_time IS NULL) AS null_event_time,
    count(*) FILTER (WHERE contains(event_time, 'FORMAT_SALAH')) AS marker_event_time,
    count(*) FILTER (WHERE event_time IS NOT NULL AND NOT contains(event_time, 'FORMAT_SALAH')
      AND NOT coalesce(regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        AND try_strptime(event_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)) AS invalid_event_time,
    count(*) FILTER (WHERE user_id IS NULL) AS null_user_id,
    count(*) FILTER (WHERE user_id IS NOT NULL
      AND user_id NOT IN (SELECT user_id FROM subscribers WHERE user_id IS NOT NULL)) AS unknown_user_id
  FROM usage_raw),
dups AS (SELECT coalesce(sum(n - 1), 0) AS repeated_row FROM (
  SELECT count(*) AS n FROM usage_raw GROUP BY trx_id, user_id, event_time, usage_mb, network))
UNPIVOT (SELECT * FROM flags, dups) ON COLUMNS(*) INTO NAME defect VALUE rows"""


def _flag(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def _row_defects(usage: DataFrame) -> list:
    """Per-row defect counts that need no other table."""
    u, t = F.col("usage_mb"), F.col("event_time")
    return [_flag(u.isNull()).alias("null_usage"),
            _flag(F.isnan(u)).alias("nan_usage"),
            _flag(u <= 0).alias("non_positive_usage"),
            _flag(t.isNull()).alias("null_event_time"),
            _flag(P.has_marker(t)).alias("marker_event_time"),
            _flag(P.free_of_marker(t) & ~valid_event_time(t)).alias("invalid_event_time")]


def defect_summary(spark: SparkSession, data_dir: str,
                   max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """How many raw usage rows show each kind of defect (a row counts under
    every defect it has; defects without rows show 0).

    Plan: with a subscriber list proven small, each row looks its user id up
    in a broadcast copy and all flags are summed in one global aggregation
    (no shuffle besides one partial row per task); otherwise the flags are
    summed per user id first so the lookup joins one row per distinct id.
    Copies beyond the first are counted per transaction id."""
    usage = read_table(spark, data_dir, "usage_raw")
    known = (read_table(spark, data_dir, "subscribers").where(F.col("user_id").isNotNull())
             .select("user_id").withColumn("_known", F.lit(True)))
    user = F.col("user_id")
    if fits_broadcast(known, max_broadcast_rows):
        looked_up = usage.join(F.broadcast(known), "user_id", "left")
        totals = looked_up.agg(
            *_row_defects(looked_up),
            _flag(user.isNull()).alias("null_user_id"),
            _flag(user.isNotNull() & F.col("_known").isNull()).alias("unknown_user_id"))
    else:
        per_user = usage.groupBy("user_id").agg(F.count(F.lit(1)).alias("_rows"), *_row_defects(usage))
        flagged = per_user.join(known, "user_id", "left")
        totals = flagged.agg(
            *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in DEFECTS[:6]],
            F.coalesce(F.sum(F.when(user.isNull(), F.col("_rows"))), F.lit(0)).cast("long")
             .alias("null_user_id"),
            F.coalesce(F.sum(F.when(user.isNotNull() & F.col("_known").isNull(), F.col("_rows"))),
                       F.lit(0)).cast("long").alias("unknown_user_id"))
    # Rows with equal trx_id are copies of one record, so copies are counted
    # per trx_id: the shuffle carries one short key per row, not whole rows.
    copies = (usage.groupBy("trx_id").agg(F.count(F.lit(1)).alias("_n"))
              .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("repeated_row")))
    # Two one-row results side by side: stack them and take each column's value.
    one = (totals.unionByName(copies, allowMissingColumns=True)
           .agg(*[F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c) for c in DEFECTS]))
    stacked = ", ".join(f"'{d}', {d}" for d in DEFECTS)
    return one.selectExpr(f"stack({len(DEFECTS)}, {stacked}) AS (defect, rows)")


HOT_EVENT_TIMES_SQL = """SELECT event_time, count(*) AS rows,
  count(*) / (SELECT count(*) FROM usage_raw) AS share
FROM usage_raw WHERE event_time IS NOT NULL GROUP BY event_time
ORDER BY rows DESC, event_time LIMIT 20"""


def hot_event_times(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` event-time texts holding the most raw usage rows (markers
    included), with their share of all rows.  Counting per text collapses
    hot keys in the partial aggregation before the shuffle."""
    usage = read_table(spark, data_dir, "usage_raw")
    total = row_count(spark, data_dir, "usage_raw")
    counts = (usage.where(F.col("event_time").isNotNull()).groupBy("event_time")
              .agg(F.count(F.lit(1)).alias("rows")))
    top = A.top_k(counts, "rows", k, ["event_time"])
    return top.select("event_time", "rows", (F.col("rows") / F.lit(total)).alias("share"))


DUPLICATE_USAGE_ROWS_SQL = """SELECT trx_id, count(*) AS copies FROM usage_raw
GROUP BY trx_id HAVING count(*) > 1"""


def duplicate_usage_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction id delivered more than once, with its number of rows."""
    usage = read_table(spark, data_dir, "usage_raw")
    return (usage.groupBy("trx_id").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


NAMESAKE_GROUPS_SQL = """SELECT name, city, count(*) AS subscribers,
  count(*) FILTER (WHERE plan = 'Premium') AS premium
FROM subscribers GROUP BY name, city HAVING count(*) > 1"""


def namesake_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """(name, city) groups shared by several subscribers - the groups the
    Premium ranking merges - with how many of them are Premium."""
    subs = read_table(spark, data_dir, "subscribers")
    return (subs.groupBy("name", "city")
            .agg(F.count(F.lit(1)).alias("subscribers"),
                 F.count(F.when(F.col("plan") == "Premium", 1)).alias("premium"))
            .where(F.col("subscribers") > 1))


SUBSCRIBER_PLAN_MIX_SQL = """SELECT city, plan, count(*) AS subscribers FROM subscribers GROUP BY city, plan"""


def subscriber_plan_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriber counts per (city, plan) as stored."""
    subs = read_table(spark, data_dir, "subscribers")
    return subs.groupBy("city", "plan").agg(F.count(F.lit(1)).alias("subscribers"))
