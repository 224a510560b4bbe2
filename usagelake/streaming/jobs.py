"""Stream and message jobs over the ``usage_messages`` table of a data folder.

The stream jobs read the table's Parquet files as a file stream from the
beginning, run to the end of the available input (``availableNow``) and
return their output as stored, so a restart of the same job with the same
folders resumes after the last processed offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelake import schemas
from usagelake.functions.messages import encode_usage, with_decoded_usage
from usagelake.functions.predicates import alert_condition
from usagelake.functions.timefmt import format_seconds, micros_between, parse_event_time
from usagelake.operators.cleaning import clean_usage
from usagelake.session import run_dir
from usagelake.sources.tables import read_table
from usagelake.streaming import alerts as S
from usagelake.streaming import fact


def _source(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.file_source(spark, _stream_path(data_dir, "usage_messages"))


def _stream_path(data_dir: str, table: str) -> str:
    # A pattern that matches only its own name: a stream of a path without one
    # must be a folder, and the table may be a folder of part files or one file.
    return f"{data_dir.rstrip('/')}/{table}.parque[t]"


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_usage_alerts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream job: decode each message, reject bad ones and label every
    accepted event ``ALERT`` or ``NORMAL``; returns the accepted events."""
    base = root or run_dir(spark, "usage_alerts")
    run_to_end(S.start_alert_stream(_source(spark, data_dir), f"{base}/out", f"{base}/checkpoint"))
    return S.read_alerts(spark, f"{base}/out")


def stream_message_rejects(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The rejects output of the alert stream: messages that cannot be
    decoded into a user and numeric usage, with their raw bytes and reason."""
    base = root or run_dir(spark, "usage_alerts")
    run_to_end(S.start_alert_stream(_source(spark, data_dir), f"{base}/out", f"{base}/checkpoint"))
    return S.read_rejects(spark, f"{base}/out")


def stream_alert_counts_per_user(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Running per-user counts of accepted and alerting events."""
    base = root or run_dir(spark, "user_alert_counts")
    run_to_end(S.start_user_counts(_source(spark, data_dir), f"{base}/out", f"{base}/checkpoint"))
    return S.read_user_counts(spark, f"{base}/out")


def stream_daily_alert_totals(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Running counts of ``ALERT`` and ``NORMAL`` events per event day."""
    base = root or run_dir(spark, "daily_alert_totals")
    run_to_end(S.start_daily_totals(_source(spark, data_dir), f"{base}/out", f"{base}/checkpoint"))
    return S.read_daily_totals(spark, f"{base}/out")


def stream_load_usage_fact(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the usage events into a day-partitioned fact, each event once
    however often and late it was delivered; returns the fact as stored."""
    base = root or run_dir(spark, "event_fact")
    run_to_end(fact.start_fact_load(_source(spark, data_dir), base, f"{base}/checkpoint"))
    return fact.read_event_fact(spark, base)


def stream_alert_episodes(spark: SparkSession, data_dir: str, quiet_hours: float = 24, root: str | None = None) -> DataFrame:
    """Gather each user's alerts into episodes, so that the fraud team gets
    one case instead of many alerts.  The stream keeps a table of alerts, each
    once; episodes follow from it, so a late alert may join or link them."""
    base = root or run_dir(spark, "alert_episodes")
    run_to_end(fact.start_fact_load(_source(spark, data_dir), base, f"{base}/checkpoint", wanted=alert_condition()))
    return fact.alert_episodes(fact.read_event_fact(spark, base), quiet_hours)


DECODE_USAGE_MESSAGES_FIELDS = ("topic_partition", "msg_offset", "trx_id", "user_id",
                                "event_time", "usage_mb", "valid")


def decode_usage_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-decode every message into typed fields with a validity flag."""
    decoded = S.decode_messages(read_table(spark, data_dir, "usage_messages"))
    return decoded.select(*DECODE_USAGE_MESSAGES_FIELDS)


FORMAT_BROKER_TIME_SQL = """SELECT topic_partition, msg_offset,
  strftime(broker_ts, '%Y-%m-%d %H:%M:%S') AS broker_time FROM usage_messages"""


def format_broker_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's broker time as ``yyyy-MM-dd HH:mm:ss`` text, fractions
    cut off, without any zone conversion."""
    messages = read_table(spark, data_dir, "usage_messages")
    return messages.select("topic_partition", "msg_offset",
                           format_seconds("broker_ts").alias("broker_time"))


def message_delivery_lag(spark: SparkSession, data_dir: str, late_after_seconds: int = 3600,
                         accuracy: int = 10_000) -> DataFrame:
    """Per topic partition and event day: accepted messages with a valid
    event time, the approximate median and 95th percentile of how many
    seconds the broker stored them after their event time, and the share
    that arrived more than ``late_after_seconds`` late - how late stream
    events arrive, for sizing watermarks and alert delays.

    Rejected messages and invalid times are skipped by conditional
    aggregates (a filter on decoded fields would repeat the JSON parse), and
    groups left empty are dropped after the aggregation."""
    messages = read_table(spark, data_dir, "usage_messages").select("topic_partition", "broker_ts", "value")
    timed = with_decoded_usage(messages).withColumn(
        "_ts", F.when(F.col("valid"), parse_event_time("event_time")))
    lag = (micros_between("_ts", "broker_ts") / 1_000_000).cast("long")
    grouped = timed.withColumn("_lag", lag).groupBy("topic_partition", F.to_date("_ts").alias("day")).agg(
        F.count("_lag").alias("messages"),
        F.percentile_approx("_lag", [0.5, 0.95], accuracy).alias("_q"),
        F.avg(F.when(F.col("_lag").isNotNull(), (F.col("_lag") > late_after_seconds).cast("double")))
         .alias("late_share"))
    return (grouped.where(F.col("messages") > 0)
            .select("topic_partition", "day", "messages",
                    F.col("_q")[0].alias("p50_lag_seconds"), F.col("_q")[1].alias("p95_lag_seconds"),
                    "late_share"))


# ----------------------------------------------------------------- publish

def usage_messages_of(clean: DataFrame) -> DataFrame:
    """Keyless message values (UTF-8 JSON of the four usage fields)."""
    return clean.select(encode_usage().alias("value"))


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write keyless messages to a Kafka topic.  A failed delivery fails the
    write (and the job) instead of being dropped."""
    (messages.select("value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())


def publish_to_files(messages: DataFrame, path: str) -> None:
    """Append keyless messages as Parquet files a file stream can consume."""
    messages.select("value").write.mode("append").parquet(path)


def stream_publish_usage(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Publish clean usage rows as keyless UTF-8 JSON messages; returns the
    published values as stored."""
    out = path or run_dir(spark, "published_usage")
    publish_to_files(usage_messages_of(clean_usage(read_table(spark, data_dir, "usage_raw"))), out)
    return spark.read.parquet(out)


def stream_publish_report(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish the usage rows as a stream and return its delivery report:
    rows taken up and messages delivered per batch."""
    base = root or run_dir(spark, "reported_publishing")
    usage = spark.readStream.schema(schemas.USAGE_RAW).parquet(_stream_path(data_dir, "usage_raw"))
    run_to_end(fact.start_reported_publishing(usage, base, f"{base}/checkpoint"))
    return fact.read_publish_report(spark, base)


def start_publish_stream(clean_usage_stream: DataFrame, checkpoint: str, path: str | None = None,
                         bootstrap_servers: str | None = None, topic: str | None = None,
                         available_now: bool = False):
    """Continuously publish a stream of clean usage rows as keyless JSON
    messages, to Kafka when ``bootstrap_servers`` and ``topic`` are given,
    else as Parquet files under ``path``.  Progress is checkpointed, and a
    delivery failure stops the query with the error rather than dropping
    messages."""
    writer = (usage_messages_of(clean_usage_stream).writeStream
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    if bootstrap_servers and topic:
        return (writer.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
                .option("topic", topic).start())
    if not path:
        raise ValueError("give a path, or Kafka servers and a topic")
    return writer.format("parquet").option("path", path).start()
