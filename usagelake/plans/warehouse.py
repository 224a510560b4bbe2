"""Warehouse loads: the subscriber dimension, the usage fact (appended or
by day), interval slices and the daily CDR batch job.

The fact table is Parquet partitioned by ``day``, the calendar date of the
zoneless event time, so a daily load replaces exactly the days it loads and
a slice of one interval reads only the partitions it needs.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelake import schemas
from usagelake.functions.timefmt import parse_event_time
from usagelake.operators import landing as LD
from usagelake.operators.cleaning import clean_usage, split_valid_times
from usagelake.plans.landing_jobs import AUDIT_FIRST_DAY, AUDIT_LAST_DAY
from usagelake.plans.usage_reports import rank_plan_groups
from usagelake.session import run_concurrently, run_dir
from usagelake.sources import files
from usagelake.sources.tables import read_table

#: Day-partitioned usage fact: the partition column first, then the fact.
DAY_FACT = T.StructType([T.StructField("day", T.DateType())] + schemas.USAGE_FACT.fields)
FACT_COLUMNS = [f.name for f in DAY_FACT.fields]

log = logging.getLogger(__name__)


# ------------------------------------------------------------- dimension

LOAD_SUBSCRIBER_DIM_SQL = "SELECT user_id, name, city, plan FROM subscribers"


def load_subscriber_dim(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Replace the subscriber dimension with the current subscribers, values
    unchanged; returns the table as stored."""
    out = target or run_dir(spark, "dim_subscriber")
    files.replace_table(read_table(spark, data_dir, "subscribers"), out)
    return spark.read.schema(schemas.SUBSCRIBERS).parquet(out)


# ------------------------------------------------------------ usage fact

@dataclass
class FactLoad:
    """Outcome of an append load of the usage fact."""

    table: DataFrame
    rejects: DataFrame
    rows_written: int


#: Rows of an appended fact as stored: rejected ones keep their time as text.
APPENDED = T.StructType([*schemas.USAGE_FACT.fields, T.StructField("event_text", T.StringType()),
                         T.StructField("outcome", T.StringType())])


def append_usage_fact(usage: DataFrame, root: str) -> FactLoad:
    """Parse clean usage times and append the rows to the table at ``root``
    (created when absent), reporting rows written.  Clean rows with invalid
    times go to its rejects part with their text.  Nothing is merged or
    deduplicated: loading the same input twice doubles it.

    Both parts are partitions (``outcome``) of one write, so the input is
    read and parsed once and a load that fails leaves neither part behind."""
    parsed = clean_usage(usage).withColumn("_ts", parse_event_time("event_time"))
    loaded = F.col("_ts").isNotNull()
    rows = parsed.select("trx_id", "user_id", F.col("_ts").alias("event_time"), "usage_mb", "network",
                         F.when(~loaded, F.col("event_time")).alias("event_text"),
                         F.when(loaded, F.lit("loaded")).otherwise(F.lit("rejected")).alias("outcome"))
    obs = Observation("rows_written")
    (rows.observe(obs, F.count(F.when(F.col("outcome") == "loaded", 1)).alias("rows"))
     .write.mode("append").partitionBy("outcome").parquet(root))
    written = int(obs.get["rows"])
    log.info("appended %d usage rows to %s", written, root)
    stored = usage.sparkSession.read.schema(APPENDED).parquet(root)
    return FactLoad(stored.where(F.col("outcome") == "loaded").select(*schemas.USAGE_FACT.fieldNames()),
                    stored.where(F.col("outcome") == "rejected")
                    .select("trx_id", "user_id", F.col("event_text").alias("event_time"), "usage_mb", "network"), written)


LOAD_USAGE_FACT_SQL = """WITH clean AS (
  SELECT * FROM usage_raw
  WHERE usage_mb IS NOT NULL AND CAST(usage_mb AS VARCHAR) NOT IN ('nan', '-nan') AND usage_mb > 0
    AND event_time IS NOT NULL AND NOT contains(event_time, 'FORMAT_SALAH')),
t AS (SELECT *, CASE WHEN regexp_full_match(event_time,
        '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S') END AS ts FROM clean)
SELECT trx_id, user_id, ts AS event_time, usage_mb, network FROM t WHERE ts IS NOT NULL"""


def load_usage_fact(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Append clean usage with parsed times to a usage fact table; returns
    the table (a fresh one unless ``target`` names an existing table)."""
    return append_usage_fact(read_table(spark, data_dir, "usage_raw"), target or run_dir(spark, "fact_usage")).table


def with_day(fact_rows: DataFrame, source_zone: str | None = None,
             day_zone: str | None = None) -> DataFrame:
    """Add ``day``, the calendar date of the zoneless ``event_time``.

    Event times are wall-clock values; when they were recorded in
    ``source_zone`` but days are counted in ``day_zone`` (both IANA names),
    the time is converted first, so a day keeps its 23 or 25 hours across a
    daylight-saving change.  The session time zone is never used."""
    ts = F.col("event_time")
    if source_zone and day_zone:
        ts = F.convert_timezone(F.lit(source_zone), F.lit(day_zone), ts)
    return fact_rows.withColumn("day", F.to_date(ts)).select(*FACT_COLUMNS, *(c for c in fact_rows.columns if c == "business_date"))


def _empty_like(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def by_day(rows: DataFrame) -> DataFrame:
    """Group rows of a day into few write tasks before a day-partitioned
    write.  The rebalance lets adaptive execution split a hot day over
    several tasks and merge small days, so each day gets a handful of
    right-sized files instead of one small file per input task."""
    return rows.hint("rebalance", "day")


def replace_days(spark: SparkSession, rows: DataFrame, table: str,
                 first_day: dt.date, last_day: dt.date) -> int:
    """Replace the ``day`` partitions ``first_day..last_day`` of ``table``
    with ``rows`` (which must hold whole days and only days in that range).

    Days with rows are replaced in one dynamic-overwrite write; the days
    written are observed during that write. A day of the range that got no
    rows but still holds some is overwritten with an empty partition, so a
    rerun leaves the table unchanged and days outside the range are never
    touched."""
    obs = Observation("days_written")
    observed = by_day(rows).observe(obs, F.count(F.lit(1)).alias("rows"),
                                    F.collect_set("day").alias("days"))
    (observed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(table))
    metrics = obs.get
    stored = (read_day_fact(spark, table).where(F.col("day").between(first_day, last_day))
              .select("day").distinct().collect())
    body = T.StructType([f for f in DAY_FACT.fields if f.name != "day"])
    for day in sorted({r.day for r in stored} - set(metrics["days"])):
        _empty_like(spark, body).write.mode("overwrite").parquet(f"{table}/day={day.isoformat()}")
    return int(metrics["rows"])


def read_day_fact(spark: SparkSession, table: str) -> DataFrame:
    """A fact partitioned by day, with or without business dates above them."""
    schema = T.StructType([*DAY_FACT.fields, T.StructField("business_date", T.DateType())])
    return spark.read.schema(schema).parquet(table).select(*FACT_COLUMNS)


DAILY_BACKFILL_SQL = """WITH clean AS (
  SELECT * FROM usage_raw
  WHERE usage_mb IS NOT NULL AND CAST(usage_mb AS VARCHAR) NOT IN ('nan', '-nan') AND usage_mb > 0
    AND event_time IS NOT NULL AND NOT contains(event_time, 'FORMAT_SALAH')),
t AS (SELECT *, CASE WHEN regexp_full_match(event_time,
        '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S') END AS ts FROM clean)
SELECT CAST(ts AS DATE) AS day, trx_id, user_id, ts AS event_time, usage_mb, network
FROM t WHERE ts IS NOT NULL AND CAST(ts AS DATE) BETWEEN DATE '2026-03-01' AND DATE '2026-03-30'"""


def daily_backfill(spark: SparkSession, data_dir: str,
                   first_day: dt.date = AUDIT_FIRST_DAY, last_day: dt.date = AUDIT_LAST_DAY,
                   target: str | None = None, source_zone: str | None = None,
                   day_zone: str | None = None) -> DataFrame:
    """Load every day from ``first_day`` to ``last_day`` (inclusive) into day
    partitions of the usage fact, replacing those days; late rows go to
    their own event day.  Returns the loaded range as stored.  Days are the
    calendar dates of the wall-clock event times unless ``source_zone`` and
    ``day_zone`` say how to convert them (see :func:`with_day`)."""
    table = target or run_dir(spark, "fact_by_day")
    good, _ = split_valid_times(clean_usage(read_table(spark, data_dir, "usage_raw")))
    rows = with_day(good, source_zone, day_zone).where(F.col("day").between(F.lit(first_day), F.lit(last_day)))
    replace_days(spark, rows, table, first_day, last_day)
    return read_day_fact(spark, table).where(F.col("day").between(F.lit(first_day), F.lit(last_day)))


# -------------------------------------------------------------- intervals

INTERVAL_START = dt.datetime(2026, 3, 8)
INTERVAL_END = dt.datetime(2026, 3, 9)

INTERVAL_SLICE_SQL = """WITH clean AS (
  SELECT * FROM usage_raw
  WHERE usage_mb IS NOT NULL AND CAST(usage_mb AS VARCHAR) NOT IN ('nan', '-nan') AND usage_mb > 0
    AND event_time IS NOT NULL AND NOT contains(event_time, 'FORMAT_SALAH')),
t AS (SELECT *, CASE WHEN regexp_full_match(event_time,
        '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S') END AS ts FROM clean)
SELECT trx_id, user_id, ts AS event_time, usage_mb, network FROM t
WHERE ts >= TIMESTAMP '2026-03-08 00:00:00' AND ts < TIMESTAMP '2026-03-09 00:00:00'"""


def in_interval(fact_rows: DataFrame, start: dt.datetime, end: dt.datetime,
                column: str = "event_time") -> DataFrame:
    """Rows with ``start <= column < end`` (zoneless).  On a day-partitioned
    fact the matching ``day`` range is added too, so the scan prunes
    partitions."""
    ts = F.col(column)
    lo, hi = (F.lit(t.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz") for t in (start, end))
    cond = (ts >= lo) & (ts < hi)
    if "day" in fact_rows.columns:
        cond = cond & F.col("day").between(F.lit(start.date()), F.lit((end - dt.timedelta(microseconds=1)).date()))
    return fact_rows.where(cond)


def interval_slice(spark: SparkSession, data_dir: str, start: dt.datetime = INTERVAL_START,
                   end: dt.datetime = INTERVAL_END) -> DataFrame:
    """Clean usage rows of one data interval, start included, end excluded,
    with the event time as a zoneless timestamp."""
    good, _ = split_valid_times(clean_usage(read_table(spark, data_dir, "usage_raw")))
    return in_interval(good, start, end).select(*schemas.USAGE_FACT.fieldNames())


def fact_interval_from_table(spark: SparkSession, data_dir: str, start: dt.datetime = INTERVAL_START,
                             end: dt.datetime = INTERVAL_END, target: str | None = None) -> DataFrame:
    """Store the usage fact by event day, then read one data interval from
    it, start included, end excluded; only the interval's days are scanned."""
    table = target or run_dir(spark, "fact_intervals")
    good, _ = split_valid_times(clean_usage(read_table(spark, data_dir, "usage_raw")))
    by_day(with_day(good)).write.mode("overwrite").partitionBy("day").parquet(table)
    return in_interval(read_day_fact(spark, table), start, end).select(*schemas.USAGE_FACT.fieldNames())


# -------------------------------------------------------- daily CDR load

@dataclass
class DailyLoad:
    """Where each output of :func:`run_daily_cdr_load` went."""

    root: str
    audit: str
    quarantine: str
    clean_csv: str
    dimension: str
    fact: str
    rejects: str
    mart: str
    rows_loaded: int
    mart_file: str = ""


def run_daily_cdr_load(spark: SparkSession, landing_files: DataFrame, landing_lines: DataFrame,
                       subscribers: DataFrame, root: str,
                       first_day: dt.date = AUDIT_FIRST_DAY, last_day: dt.date = AUDIT_LAST_DAY,
                       marker: str = "FORMAT_SALAH", k: int = 10,
                       business_dates: list[dt.date] | None = None) -> DailyLoad:
    """Run the daily batch over every listed landing file, or only over the
    files of ``business_dates`` (a scheduled daily run passes its own day;
    the fact then replaces just the rows of those files, so late lines of
    other days stay).  The
    lines may come from a line listing or straight from the CDR text files
    (``sources.files.read_landing_text``).

    Steps, each writing its own output below ``root``:

    1. audit: per expected file, present flag and line count;
    2. quarantine: every line containing the marker, replaced each run;
    3. parse the listed files' lines once into a staging table, so the
       later steps do not re-read or re-parse the text;
    4. clean usage written as CSV with one header per part file;
    5. subscriber dimension replaced;
    6. fact rows with valid times written by business date and day, replacing
       the business dates of this run, or everything in a full run;
       unparseable lines and clean rows with invalid times go to rejects;
    7. the top-``k`` Premium mart, from the loaded fact and dimension,
       written as one CSV file in rank order.
    """
    out = DailyLoad(root, f"{root}/audit", f"{root}/quarantine", f"{root}/clean_csv",
                    f"{root}/dim_subscriber", f"{root}/fact_usage", f"{root}/rejects",
                    f"{root}/mart_top_premium", 0)
    if "line_no" not in landing_lines.columns:
        # Lines read straight from text files carry no line number.
        landing_lines = landing_lines.withColumn("line_no", F.lit(None).cast("long"))
    # The switches come from the whole listing: one that sent nothing today is missing, not unknown.
    expected = LD.expected_file_names(landing_files, first_day, last_day)
    if business_dates:
        landing_files = landing_files.where(F.col("business_date").isin(*business_dates))
        landing_lines = landing_lines.join(landing_files.select("file_name"), "file_name", "left_semi")
    listed = landing_lines.join(landing_files.select("file_name"), "file_name", "left_semi")
    staging = f"{root}/_parsed"
    # Independent outputs run as concurrent Spark jobs, so small jobs share
    # the cluster instead of waiting for each other.
    run_concurrently(
        lambda: LD.audit_files(expected, landing_files, landing_lines)
        .write.mode("overwrite").parquet(out.audit),
        lambda: LD.quarantine_lines(landing_lines, marker).write.mode("overwrite").parquet(out.quarantine),
        lambda: LD.parse_lines(listed).write.mode("overwrite").parquet(staging),
        lambda: files.replace_table(subscribers, out.dimension))
    parsed = spark.read.parquet(staging).join(landing_files.select("file_name", "business_date"), "file_name")

    unparsed = parsed.where(~F.col("ok")).select(
        "file_name", "line_no", "line", F.lit("malformed line").alias("reason"))
    usage = parsed.where(F.col("ok")).select("file_name", "line_no", "line", "business_date",
                                             *schemas.USAGE_RAW.fieldNames())
    clean = clean_usage(usage, marker)
    good, bad_time = split_valid_times(clean)
    bad = bad_time.select("file_name", "line_no", "line", F.lit("invalid event time").alias("reason"))
    fact_rows = with_day(good.select("business_date", *schemas.USAGE_FACT.fieldNames()))
    counts = []

    def replace(rows: DataFrame, path: str, *keys: str) -> None:
        counts.append(Observation())
        (by_day(rows).observe(counts[-1], F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
         .option("partitionOverwriteMode", "static").partitionBy(*keys).parquet(path))

    def write_fact() -> None:
        if not business_dates:
            replace(fact_rows, out.fact, "business_date", "day")
        for date in business_dates or []:
            rows = fact_rows.where(F.col("business_date") == F.lit(date)).drop("business_date")
            replace(rows, f"{out.fact}/business_date={date}", "day")

    run_concurrently(
        lambda: files.write_csv(clean.select(*schemas.USAGE_RAW.fieldNames()), out.clean_csv),
        lambda: unparsed.unionByName(bad).write.mode("overwrite").parquet(out.rejects),
        write_fact)
    out.rows_loaded = sum(int(c.get["rows"]) for c in counts)
    log.info("daily load wrote %d fact rows to %s", out.rows_loaded, out.fact)

    fact = read_day_fact(spark, out.fact)
    dim = spark.read.schema(schemas.SUBSCRIBERS).parquet(out.dimension)
    mart = rank_plan_groups(fact, dim, k=k)
    files.write_single_csv(mart, out.mart)
    out.mart_file = next(iter(spark.read.text(out.mart).inputFiles()), "")
    return out



def daily_cdr_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Daily batch job over the landing files; returns the exported mart
    (top-ten Premium name-and-city groups) as read back from its CSV file."""
    base = root or run_dir(spark, "daily_cdr_load")
    run = run_daily_cdr_load(spark, read_table(spark, data_dir, "landing_files"),
                             read_table(spark, data_dir, "landing_lines"),
                             read_table(spark, data_dir, "subscribers"), base)
    return files.read_csv(spark, run.mart, schema=schemas.MART, multi_line=True)
