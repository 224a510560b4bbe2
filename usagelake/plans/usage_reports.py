"""Reports over clean usage records and the subscriber dimension.

Every report reads ``usage_raw`` (and ``subscribers`` where it needs
subscriber attributes) from a data folder, cleans with the same rule and
aggregates with exact decimal sums.  Reports that group by subscriber
attributes join usage to a broadcast copy of the dimension when a bounded
count proves it small; otherwise, and whenever distinct subscribers are
counted, they first total usage per subscriber id (a partial aggregation
that collapses hot subscribers before any shuffle) and join that result to
the dimension one row per subscriber.

Each ``*_SQL`` constant states the same result in SQL over tables registered
under their own names; the test suite runs it in DuckDB as an oracle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelake.functions.labels import alert_status
from usagelake.functions.measures import exact_sum, mb_to_gb
from usagelake.functions.timefmt import parse_event_time
from usagelake.operators import aggregates as A
from usagelake.operators.cleaning import clean_usage as clean_rows
from usagelake.operators.joins import MAX_BROADCAST_ROWS, fits_broadcast, join_subscribers, without_subscriber
from usagelake.session import run_dir
from usagelake.sources import files
from usagelake.sources.tables import read_table, register_views

PREMIUM = "Premium"

# Shared SQL pieces of the oracles.
_CLEAN = """clean AS (
  SELECT * FROM usage_raw
  WHERE usage_mb IS NOT NULL AND CAST(usage_mb AS VARCHAR) NOT IN ('nan', '-nan') AND usage_mb > 0
    AND event_time IS NOT NULL AND NOT contains(event_time, 'FORMAT_SALAH'))"""
_VALID_TS = ("CASE WHEN regexp_full_match(event_time, "
             "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
             "THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S') END")
_SUM = "CAST(SUM(CAST(usage_mb AS DECIMAL(18,6))) AS DOUBLE)"


def _usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "usage_raw")


def _subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscribers")


def _clean_timed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows whose event time is valid, with ``event_ts`` added."""
    return (clean_rows(_usage(spark, data_dir))
            .withColumn("event_ts", parse_event_time("event_time"))
            .where(F.col("event_ts").isNotNull()))


# --------------------------------------------------------------- cleaning

CLEAN_USAGE_SQL = f"WITH {_CLEAN} SELECT * FROM clean"


def clean_usage(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean usage rows, exported as CSV with one header per part file.

    Returns the rows themselves, so texts with line breaks stay whole."""
    out = out_dir or run_dir(spark, "clean_usage")
    clean = clean_rows(_usage(spark, data_dir))
    files.write_csv(clean, out)
    return clean


CLEAN_ROW_COUNT_SQL = f"WITH {_CLEAN} SELECT count(*) AS rows FROM clean"


def clean_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the number of clean usage rows, repeats counted each time."""
    return A.row_count(clean_rows(_usage(spark, data_dir)))


def usage_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """A few clean rows for inspection, in no defined order."""
    return clean_rows(_usage(spark, data_dir)).limit(n)


# ---------------------------------------------------------------- ranking

TOP_PREMIUM_SQL = f"""WITH {_CLEAN}
SELECT name, city, plan, {_SUM} AS total_usage_mb
FROM clean JOIN subscribers USING (user_id)
WHERE plan = 'Premium'
GROUP BY name, city, plan
ORDER BY total_usage_mb DESC, name ASC NULLS FIRST, city ASC NULLS FIRST
LIMIT 10"""


def totals_by_subscriber_attributes(clean: DataFrame, dim: DataFrame, keys: list[str],
                                    max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Exact total usage (``total_usage_mb``) per ``keys``, attributes of the
    subscriber dimension ``dim`` (which holds ``user_id`` and the keys).

    Two plans, chosen by a bounded row count of ``dim``:

    * small dimension: usage rows join its broadcast copy inside each task
      and are totalled per group; only partial group totals are shuffled,
      and a hot subscriber costs nothing extra;
    * large dimension: usage is totalled per subscriber id first (partial
      aggregation collapses hot subscribers), the per-subscriber totals join
      the dimension one row per subscriber, and are totalled per group.
    """
    clean = clean.where(F.col("user_id").isNotNull())
    dim = dim.where(F.col("user_id").isNotNull()).select("user_id", *keys)
    if fits_broadcast(dim, max_broadcast_rows):
        joined = clean.select("user_id", "usage_mb").join(F.broadcast(dim), "user_id")
        return joined.groupBy(*keys).agg(exact_sum("usage_mb").alias("total_usage_mb"))
    per_user = A.partial_totals(clean, ["user_id"])
    return (per_user.join(dim, "user_id").groupBy(*keys)
            .agg(F.sum("_total").cast("double").alias("total_usage_mb")))


def rank_plan_groups(clean: DataFrame, subscribers: DataFrame, plan: str = PREMIUM,
                     k: int = 10, with_plan: bool = True,
                     max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """The ``k`` (name, city) groups of ``plan`` subscribers with the highest
    exact total usage; namesakes in one city merge, ties go by name then city
    ascending with NULL first.  Totals come from
    :func:`totals_by_subscriber_attributes`; the top-k keeps at most ``k``
    rows per task."""
    dim = subscribers.where(F.col("plan") == F.lit(plan))
    keys = ["name", "city", "plan"] if with_plan else ["name", "city"]
    groups = totals_by_subscriber_attributes(clean, dim, keys, max_broadcast_rows)
    return A.top_k(groups, "total_usage_mb", k, ["name", "city"])


def top_premium_mart(spark: SparkSession, data_dir: str, k: int = 10,
                     max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """The top-``k`` Premium mart as a lazy DataFrame."""
    return rank_plan_groups(clean_rows(_usage(spark, data_dir)), _subscribers(spark, data_dir), k=k,
                            max_broadcast_rows=max_broadcast_rows)


def export_mart(spark: SparkSession, mart: DataFrame, out_dir: str) -> DataFrame:
    """Write a ranked mart as one CSV file with a header, rows in rank order,
    and return it as read back from that file."""
    files.write_single_csv(mart, out_dir)
    return files.read_csv(spark, out_dir, schema=mart.schema, multi_line=True)


def top_premium(spark: SparkSession, data_dir: str, k: int = 10,
                out_dir: str | None = None) -> DataFrame:
    """Flagship mart: the ten Premium name-and-city groups with the highest
    total clean usage, exported as one ranked CSV file."""
    mart = top_premium_mart(spark, data_dir, k)
    return export_mart(spark, mart, out_dir or run_dir(spark, "top_premium"))


TOP_PREMIUM_FROM_RAW_SQL = f"""WITH {_CLEAN}
SELECT name, city, {_SUM} AS total_usage_mb
FROM clean JOIN subscribers USING (user_id)
WHERE plan = 'Premium'
GROUP BY name, city
ORDER BY total_usage_mb DESC, name ASC NULLS FIRST, city ASC NULLS FIRST
LIMIT 10"""


#: The mart as Spark SQL over the registered views, with the plan and the
#: number of groups as named parameters.
TOP_PLAN_GROUPS_SPARK_SQL = """
SELECT s.name, s.city, s.plan,
       CAST(SUM(CAST(u.usage_mb AS DECIMAL(18,6))) AS DOUBLE) AS total_usage_mb
FROM usage_raw u JOIN subscribers s ON u.user_id = s.user_id
WHERE u.usage_mb > 0 AND NOT isnan(u.usage_mb)
  AND u.event_time IS NOT NULL AND NOT contains(u.event_time, 'FORMAT_SALAH')
  AND s.plan = :plan
GROUP BY s.name, s.city, s.plan
ORDER BY total_usage_mb DESC, s.name ASC NULLS FIRST, s.city ASC NULLS FIRST
LIMIT :k"""


def top_plan_groups_sql(spark: SparkSession, data_dir: str, plan: str = PREMIUM, k: int = 10) -> DataFrame:
    """The mart through Spark SQL: the tables are registered as views and the
    query binds ``plan`` and ``k`` as parameters (never spliced into the
    text).  Catalyst plans it like the DataFrame version: filters pushed into
    both scans, a size-checked broadcast join, partial aggregation and a
    top-k."""
    register_views(spark, data_dir, ["usage_raw", "subscribers"])
    return spark.sql(TOP_PLAN_GROUPS_SPARK_SQL, args={"plan": plan, "k": k})


def top_premium_from_raw(spark: SparkSession, data_dir: str, k: int = 10,
                         max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """The same ranking straight from raw usage, without the plan column."""
    return rank_plan_groups(clean_rows(_usage(spark, data_dir)), _subscribers(spark, data_dir),
                            k=k, with_plan=False, max_broadcast_rows=max_broadcast_rows)


HEAVY_USERS_TOP_K_SQL = f"""WITH {_CLEAN}, per_user AS (
  SELECT user_id, count(*) AS rows, {_SUM} AS total_usage_mb
  FROM clean WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY total_usage_mb DESC, user_id) AS INTEGER) AS rank,
       user_id, rows, total_usage_mb
FROM per_user ORDER BY total_usage_mb DESC, user_id LIMIT 10"""


def heavy_users_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` subscriber ids with the highest total clean usage, any plan,
    ranked 1..k (ties by user id)."""
    clean = clean_rows(_usage(spark, data_dir)).where(F.col("user_id").isNotNull())
    per_user = A.grouped_sum(clean, ["user_id"])
    top = A.top_k(per_user, "total_usage_mb", k, ["user_id"])
    ranked = A.ranked(top, [F.col("total_usage_mb").desc(), F.col("user_id").asc()])
    return ranked.select("rank", "user_id", "rows", "total_usage_mb")


PREMIUM_TOP_BY_CITY_SQL = f"""WITH {_CLEAN}, g AS (
  SELECT city, name, {_SUM} AS total_usage_mb
  FROM clean JOIN subscribers USING (user_id) WHERE plan = 'Premium'
  GROUP BY city, name),
r AS (SELECT city, CAST(row_number() OVER (PARTITION BY city
        ORDER BY total_usage_mb DESC, name ASC NULLS FIRST) AS INTEGER) AS rank, name, total_usage_mb FROM g)
SELECT * FROM r WHERE rank <= 3"""


def premium_top_by_city(spark: SparkSession, data_dir: str, k: int = 3,
                        max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Within each city, the ``k`` Premium name groups with the highest total
    clean usage, ranked 1..k (ties by name)."""
    dim = _subscribers(spark, data_dir).where(F.col("plan") == F.lit(PREMIUM))
    groups = totals_by_subscriber_attributes(clean_rows(_usage(spark, data_dir)), dim, ["city", "name"],
                                             max_broadcast_rows)
    top = A.top_k_per_group(groups, ["city"], "total_usage_mb", k, ["name"])
    return top.select("city", "rank", "name", "total_usage_mb")


# --------------------------------------------------------- grouped totals

USAGE_BY_NETWORK_SQL = f"""WITH {_CLEAN}
SELECT network, count(*) AS rows, {_SUM} AS total_usage_mb FROM clean GROUP BY network"""


def usage_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean usage totals per network type (NULL is its own group)."""
    return A.grouped_sum(clean_rows(_usage(spark, data_dir)), ["network"])


USER_PERIOD_SUMMARY_SQL = f"""WITH {_CLEAN}, t AS (SELECT *, {_VALID_TS} AS ts FROM clean)
SELECT user_id, count(*) AS rows, {_SUM} AS total_usage_mb,
       min(ts) AS first_event, max(ts) AS last_event
FROM t WHERE user_id IS NOT NULL GROUP BY user_id"""


def user_period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subscriber id: clean rows, exact total usage, and the first and
    last valid event time (NULL when none is valid)."""
    clean = (clean_rows(_usage(spark, data_dir)).where(F.col("user_id").isNotNull())
             .withColumn("event_ts", parse_event_time("event_time")))
    return clean.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"), exact_sum("usage_mb").alias("total_usage_mb"),
        F.min("event_ts").alias("first_event"), F.max("event_ts").alias("last_event"))


USER_DAILY_USAGE_SQL = f"""WITH {_CLEAN}, t AS (SELECT *, {_VALID_TS} AS ts FROM clean)
SELECT user_id, CAST(ts AS DATE) AS day, count(*) AS rows, {_SUM} AS total_usage_mb
FROM t WHERE ts IS NOT NULL AND user_id IS NOT NULL GROUP BY user_id, CAST(ts AS DATE)"""


def user_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subscriber id and calendar day of a valid event time: clean rows
    and exact total usage, the basis of daily usage statements."""
    t = _clean_timed(spark, data_dir).where(F.col("user_id").isNotNull())
    return A.grouped_sum(t.withColumn("day", F.to_date("event_ts")), ["user_id", "day"])


HOURLY_USAGE_PROFILE_SQL = f"""WITH {_CLEAN}, t AS (SELECT *, {_VALID_TS} AS ts FROM clean)
SELECT CAST(hour(ts) AS INTEGER) AS hour, count(*) AS rows, {_SUM} AS total_usage_mb
FROM t WHERE ts IS NOT NULL GROUP BY hour(ts)"""


def hourly_usage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean usage by hour of day (0-23) of valid event times."""
    t = _clean_timed(spark, data_dir).withColumn("hour", F.hour("event_ts").cast("int"))
    return A.grouped_sum(t, ["hour"])


USAGE_BY_CITY_PLAN_SQL = f"""WITH {_CLEAN}
SELECT city, plan, count(*) AS rows, count(DISTINCT user_id) AS users, {_SUM} AS total_usage_mb
FROM clean JOIN subscribers USING (user_id) GROUP BY city, plan"""


def usage_by_city_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean usage totals and active subscribers per city and plan as stored."""
    per_user = A.partial_totals(clean_rows(_usage(spark, data_dir)).where(F.col("user_id").isNotNull()),
                                ["user_id"])
    joined = per_user.join(_subscribers(spark, data_dir).select("user_id", "city", "plan"), "user_id")
    return joined.groupBy("city", "plan").agg(
        F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("users"),
        F.sum("_total").cast("double").alias("total_usage_mb"))


DAILY_USAGE_BY_CITY_SQL = f"""WITH {_CLEAN}, t AS (SELECT *, {_VALID_TS} AS ts FROM clean)
SELECT CAST(ts AS DATE) AS day, city, count(*) AS rows, count(DISTINCT user_id) AS users,
       {_SUM} AS total_usage_mb
FROM t JOIN subscribers USING (user_id) WHERE ts IS NOT NULL GROUP BY CAST(ts AS DATE), city"""


def daily_usage_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean usage per calendar day of event time and subscriber city."""
    t = _clean_timed(spark, data_dir).where(F.col("user_id").isNotNull())
    per_user_day = A.partial_totals(t.withColumn("day", F.to_date("event_ts")), ["user_id", "day"])
    joined = per_user_day.join(_subscribers(spark, data_dir).select("user_id", "city"), "user_id")
    return joined.groupBy("day", "city").agg(
        F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("users"),
        F.sum("_total").cast("double").alias("total_usage_mb"))


ORPHAN_USAGE_SQL = f"""WITH {_CLEAN}
SELECT user_id, count(*) AS rows, {_SUM} AS total_usage_mb
FROM clean WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM subscribers WHERE user_id IS NOT NULL)
GROUP BY user_id"""


def orphan_usage(spark: SparkSession, data_dir: str,
                 max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Clean usage whose user id is NULL or matches no subscriber exactly,
    per unmatched id.

    With a subscriber list proven small, usage rows are anti-joined to its
    broadcast copy inside each task, so only orphan rows reach the shuffle;
    otherwise usage is totalled per user id first and the per-user totals
    are anti-joined."""
    clean = clean_rows(_usage(spark, data_dir))
    known = _subscribers(spark, data_dir).where(F.col("user_id").isNotNull()).select("user_id")
    if fits_broadcast(known, max_broadcast_rows):
        orphans = clean.select("user_id", "usage_mb").join(F.broadcast(known), "user_id", "left_anti")
        return A.grouped_sum(orphans, ["user_id"])
    per_user = A.partial_totals(clean, ["user_id"])
    orphans = without_subscriber(per_user, known)
    return orphans.select("user_id", F.col("_rows").alias("rows"),
                          F.col("_total").cast("double").alias("total_usage_mb"))


USAGE_WITH_SUBSCRIBER_SQL = f"""WITH {_CLEAN}
SELECT trx_id, user_id, event_time, usage_mb, network, name, city, plan
FROM clean JOIN subscribers USING (user_id)"""


def usage_with_subscriber(spark: SparkSession, data_dir: str,
                          max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Clean usage rows enriched with the subscriber's name, city and plan:
    a broadcast join when the dimension is proven small, else a shuffled hash
    join that keeps subscribers in memory, never the usage rows."""
    joined = join_subscribers(clean_rows(_usage(spark, data_dir)), _subscribers(spark, data_dir),
                              max_broadcast_rows=max_broadcast_rows)
    return joined.select("trx_id", "user_id", "event_time", "usage_mb", "network", "name", "city", "plan")


QUANTILE_RANKS = (0.5, 0.95)


def plan_quantiles_by_sketch(clean: DataFrame, dim: DataFrame, k: int = 1000) -> DataFrame:
    """Quantiles by plan without joining usage rows: each subscriber's usage
    is summarised in a KLL sketch (bounded size, partial aggregation keeps
    a hot subscriber to one sketch per task), the sketches join the
    dimension one row per subscriber, and are merged per plan.  With
    ``k`` 1000 the rank error stays near 0.3%, and every quantile returned is
    a retained usage value."""
    per_user = clean.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.kll_sketch_agg_double("usage_mb", k).alias("_sketch"))
    per_plan = per_user.join(dim, "user_id").groupBy("plan").agg(
        F.sum("_rows").alias("rows"), F.kll_merge_agg_double("_sketch", k).alias("_sketch"))
    return per_plan.select(
        "plan", "rows",
        F.kll_sketch_get_quantile_double("_sketch", F.lit(QUANTILE_RANKS[0])).alias("p50_usage_mb"),
        F.kll_sketch_get_quantile_double("_sketch", F.lit(QUANTILE_RANKS[1])).alias("p95_usage_mb"))


def approx_usage_quantiles_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subscriber plan: exact row count and approximate median and 95th
    percentile of clean record usage.

    Per-subscriber sketches are merged per plan, so no usage row is shuffled
    for a join, and the result does not depend on the number of subscribers."""
    clean = clean_rows(_usage(spark, data_dir))
    dim = _subscribers(spark, data_dir).where(F.col("user_id").isNotNull()).select("user_id", "plan")
    return plan_quantiles_by_sketch(clean, dim)


def approx_distinct_users_per_day(spark: SparkSession, data_dir: str,
                                  rsd: float = 0.01) -> DataFrame:
    """Per calendar day of valid clean usage: exact rows and an approximate
    count of distinct subscriber ids (HyperLogLog++, relative error ``rsd``).
    Rows with a NULL user id are left out."""
    t = _clean_timed(spark, data_dir).where(F.col("user_id").isNotNull())
    return (t.withColumn("day", F.to_date("event_ts")).groupBy("day")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("user_id", rsd).alias("users")))


def usage_tiers_by_plan(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Subscribers per plan in three usage tiers, to judge whether plans fit
    how subscribers use them.

    Each subscriber's exact total clean usage is placed against the
    approximate 1/3 and 2/3 quantiles of all subscribers' totals: ``light``
    below the first, ``heavy`` above the second, ``medium`` between.  The
    totals are computed once and stored for both steps; the two cut points
    are the only values brought to the driver.  One row per
    (plan, tier) with subscribers, their total usage and the cut points."""
    clean = clean_rows(_usage(spark, data_dir)).where(F.col("user_id").isNotNull())
    per_user = A.partial_totals(clean, ["user_id"]).select(
        "user_id", F.col("_total").cast("double").alias("total_usage_mb"))
    dim = _subscribers(spark, data_dir).where(F.col("user_id").isNotNull()).select("user_id", "plan")
    totals = run_dir(spark, "subscriber-totals")
    per_user.join(dim, "user_id").write.parquet(totals)
    subscribed = spark.read.parquet(totals)
    cuts = subscribed.agg(F.percentile_approx("total_usage_mb", [1 / 3, 2 / 3], accuracy)).first()[0]
    low, high = (cuts or [None, None])
    total = F.col("total_usage_mb")
    tier = (F.when(total < F.lit(low), F.lit("light")).when(total > F.lit(high), F.lit("heavy"))
            .otherwise(F.lit("medium")))
    tiered = subscribed.withColumn("tier", tier)
    return (tiered.groupBy("plan", "tier")
            .agg(F.count(F.lit(1)).alias("subscribers"),
                 F.sum(F.col("total_usage_mb").cast("decimal(28,6)")).cast("double").alias("total_usage_mb"))
            .withColumn("light_below_mb", F.lit(low).cast("double"))
            .withColumn("heavy_above_mb", F.lit(high).cast("double")))


# ------------------------------------------------------- per-row derivations

USAGE_GB_CONVERSION_SQL = f"""WITH {_CLEAN}
SELECT trx_id, usage_mb, round_even(usage_mb / 1024, 2) AS usage_gb FROM clean"""


def usage_gb_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean usage converted from MB to GB, half-even to two decimals."""
    clean = clean_rows(_usage(spark, data_dir))
    return clean.select("trx_id", "usage_mb", mb_to_gb("usage_mb").alias("usage_gb"))


USAGE_ALERT_LABELS_SQL = """SELECT trx_id, user_id, usage_mb,
  CASE WHEN usage_mb > 450 AND CAST(usage_mb AS VARCHAR) NOT IN ('nan', '-nan') THEN 'ALERT' ELSE 'NORMAL' END AS status
FROM usage_raw WHERE usage_mb IS NOT NULL"""


def usage_alert_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usage record with usage present, labelled with the stream's
    threshold rule; no other cleaning."""
    rows = _usage(spark, data_dir).where(F.col("usage_mb").isNotNull())
    return rows.select("trx_id", "user_id", "usage_mb", alert_status("usage_mb").alias("status"))


PARSE_EVENT_TIME_SQL = f"""SELECT trx_id, event_time, {_VALID_TS} AS event_ts,
  ({_VALID_TS}) IS NOT NULL AS valid
FROM usage_raw WHERE event_time IS NOT NULL"""


def parse_event_time_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-NULL event time parsed to a zoneless timestamp, with a flag
    for text that is not an exact ``yyyy-MM-dd HH:mm:ss`` time."""
    rows = _usage(spark, data_dir).where(F.col("event_time").isNotNull())
    ts = parse_event_time("event_time")
    return rows.select("trx_id", "event_time", ts.alias("event_ts"), ts.isNotNull().alias("valid"))
