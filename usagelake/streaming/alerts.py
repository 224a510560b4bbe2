"""The usage-message stream: decode, reject, label and count.

Messages come from a Kafka topic in production (:func:`kafka_source`) or
from Parquet files of messages (:func:`file_source`), both giving
``topic_partition, msg_offset, broker_ts, value``.  Decoding and labelling
are the same column expressions as in batch (``functions.messages`` and
``functions.labels``), so a stream and a batch over the same messages agree.

Outputs and guarantees:

* :func:`start_alert_stream` writes accepted and rejected messages through
  one stateless query into a Parquet file sink partitioned by ``outcome``.
  The file sink commits each micro-batch in its metadata log, so after a
  stop and restart from the checkpoint no message is lost or written twice.
* :func:`start_user_counts` and :func:`start_daily_totals` keep running
  counts in the state store and write the rows each micro-batch changed
  (update mode) into a folder per batch id; a replayed batch overwrites its
  own folder.  Every few batches the latest row per key is folded into a
  snapshot, and readers take each key's row from the newest snapshot and
  the batches after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.utils import AnalysisException

from usagelake import schemas
from usagelake.functions.labels import ALERT, alert_message, alert_status
from usagelake.functions.messages import with_decoded_usage
from usagelake.functions.timefmt import event_day

ACCEPTED = "accepted"
REJECTED = "rejected"


# ----------------------------------------------------------------- sources

def file_source(spark: SparkSession, path: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of messages stored as Parquet files in the folder ``path``
    (only names matching ``file_glob`` when given); new files are picked up
    as they land."""
    reader = spark.readStream.schema(schemas.USAGE_MESSAGES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def kafka_source(spark: SparkSession, bootstrap_servers: str, topic: str,
                 starting_offsets: str = "earliest", **options: str) -> DataFrame:
    """Stream of a Kafka topic from the earliest offset, in the message
    layout of this package.  Needs the Spark Kafka connector on the class
    path.  Offsets live in the query's checkpoint, not a consumer group."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for key, value in options.items():
        reader = reader.option(key, value)
    raw = reader.load()
    return raw.select(F.col("partition").alias("topic_partition"),
                      F.col("offset").alias("msg_offset"),
                      F.col("timestamp").cast("timestamp_ntz").alias("broker_ts"),
                      F.col("value"))


# --------------------------------------------------------- transformations

def decode_messages(messages: DataFrame) -> DataFrame:
    """Every message with its decoded fields, ``valid`` and a reject
    ``reason`` (NULL when accepted).  Stateless; works on batch and stream."""
    base = messages.select("topic_partition", "msg_offset", "value")
    return with_decoded_usage(base).select(
        "topic_partition", "msg_offset", "value", "trx_id", "user_id", "event_time",
        "usage_mb", "valid", "reason")


def with_status(decoded: DataFrame) -> DataFrame:
    """Every decoded message with ``status`` (NULL for rejected messages).

    Aggregations read this rather than filtering on ``valid``: such a filter
    would be pushed below the decoding projections and repeat the JSON parse
    inside it, while a status that is NULL for rejects lets the aggregates
    skip them at no extra cost."""
    return decoded.withColumn("status", F.when(F.col("valid"), alert_status("usage_mb")))


def _outcomes(messages: DataFrame) -> DataFrame:
    d = decode_messages(messages)
    valid = F.col("valid")
    status = F.when(valid, alert_status("usage_mb"))
    return d.select(
        "topic_partition", "msg_offset",
        F.when(valid, F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)).alias("outcome"),
        "trx_id", "user_id", "event_time", "usage_mb", status.alias("status"),
        F.when(valid, alert_message(status, "user_id", "usage_mb")).alias("message"),
        F.when(~valid, F.col("value")).alias("value"), "reason")


def _start(df: DataFrame, checkpoint: str, available_now: bool) -> DataStreamWriter:
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer


# ----------------------------------------------------------- alert stream

def start_alert_stream(messages: DataFrame, output: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Decode, reject and label every message into a Parquet sink at
    ``output`` (partitioned by ``outcome``); rejects never stop the query."""
    writer = _start(_outcomes(messages), checkpoint, available_now)
    return (writer.format("parquet").option("path", output).partitionBy("outcome")
            .outputMode("append").start())


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Accepted, labelled messages written by :func:`start_alert_stream`."""
    return (spark.read.parquet(output).where(F.col("outcome") == ACCEPTED)
            .select("topic_partition", "msg_offset", "trx_id", "user_id", "event_time",
                    "usage_mb", "status", "message"))


def read_rejects(spark: SparkSession, output: str) -> DataFrame:
    """Rejected messages (raw bytes and reason) written by :func:`start_alert_stream`."""
    return (spark.read.parquet(output).where(F.col("outcome") == REJECTED)
            .select("topic_partition", "msg_offset", "value", "reason"))


# ------------------------------------------------------- running counts

def _alert_flag() -> Column:
    return F.col("status") == F.lit(ALERT)


def user_alert_counts(statused: DataFrame) -> DataFrame:
    """Running per-user counts of accepted and alerting events, with the
    exact total usage of the alerts (kept as a decimal in the state).
    Input rows with a NULL ``status`` (rejected messages) are not counted;
    users seen only in rejects are dropped after the aggregation."""
    alert_usage = F.when(_alert_flag(), F.col("usage_mb").try_cast("decimal(28,6)"))
    counts = statused.groupBy("user_id").agg(
        F.count("status").alias("events"),
        F.count(F.when(_alert_flag(), 1)).alias("alerts"),
        F.sum(alert_usage).alias("alert_usage"))
    return counts.where(F.col("events") > 0)


def daily_status_counts(statused: DataFrame) -> DataFrame:
    """Running counts of accepted events per (event day, status); text that
    is not a valid time gives a NULL day."""
    counts = (statused.withColumn("day", event_day("event_time"))
              .groupBy("day", "status").agg(F.count("status").alias("events")))
    # Filtered on the aggregate, not the key, so the filter stays above the
    # aggregation instead of being pushed into the decoding.
    return counts.where(F.col("events") > 0)


USER_COUNTS_SCHEMA = "user_id string, events bigint, alerts bigint, alert_usage decimal(38,6)"
DAILY_TOTALS_SCHEMA = "day date, status string, events bigint"
USER_KEYS = ["user_id"]
DAY_KEYS = ["day", "status"]

#: Every this many micro-batches the running counts are folded into a
#: snapshot, so readers scan one snapshot and the batches after it.
SNAPSHOT_EVERY = 20


def read_or_none(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written yet."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # nothing written yet
            return None
        raise


def _latest(rows: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values, "batch_id"), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values + ["batch_id"]])


def _current_rows(spark: SparkSession, output: str, before: int | None = None) -> DataFrame | None:
    """The newest snapshot (older than batch ``before`` when given) and the
    change folders after it (older change folders are pruned by their
    ``batch_id`` partition), or None."""
    changes = read_or_none(spark, f"{output}/changes")
    snapshots = read_or_none(spark, f"{output}/snapshots")
    if snapshots is not None and before is not None:
        snapshots = snapshots.where(F.col("upto") < before)
    upto = snapshots.agg(F.max("upto")).first()[0] if snapshots is not None else None
    parts = []
    if upto is not None:
        parts.append(snapshots.where(F.col("upto") == upto).drop("upto"))
    if changes is not None:
        if upto is not None:
            changes = changes.where(F.col("batch_id") > upto)
        if before is not None:
            changes = changes.where(F.col("batch_id") <= before)
        parts.append(changes)
    if not parts:
        return None
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def latest_per_key(spark: SparkSession, output: str, keys: list[str], empty_schema: str) -> DataFrame:
    """Each key's row from the latest micro-batch that changed it (empty when
    nothing has been written yet).  The read covers one snapshot and the
    batches after it, so it does not grow with the stream's history."""
    rows = _current_rows(spark, output)
    if rows is None:
        return spark.createDataFrame([], empty_schema)
    return _latest(rows, keys).drop("batch_id")


def _upsert_writer(output: str, keys: list[str], snapshot_every: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch overwrites its own folder: idempotent output.
        batch.write.mode("overwrite").parquet(f"{output}/changes/batch_id={batch_id}")
        if snapshot_every and (batch_id + 1) % snapshot_every == 0:
            # Built from older snapshots only, so a replayed batch never reads
            # the snapshot folder it is replacing.
            rows = _current_rows(batch.sparkSession, output, before=batch_id)
            _latest(rows, keys).write.mode("overwrite").parquet(f"{output}/snapshots/upto={batch_id}")
    return write


def _start_running(counts: DataFrame, output: str, checkpoint: str, available_now: bool,
                   keys: list[str], snapshot_every: int) -> StreamingQuery:
    writer = _start(counts, checkpoint, available_now)
    return (writer.outputMode("update")
            .foreachBatch(_upsert_writer(output, keys, snapshot_every)).start())


def start_user_counts(messages: DataFrame, output: str, checkpoint: str,
                      available_now: bool = True, snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    return _start_running(user_alert_counts(with_status(decode_messages(messages))),
                          output, checkpoint, available_now, USER_KEYS, snapshot_every)


def start_daily_totals(messages: DataFrame, output: str, checkpoint: str,
                       available_now: bool = True, snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    return _start_running(daily_status_counts(with_status(decode_messages(messages))),
                          output, checkpoint, available_now, DAY_KEYS, snapshot_every)


def read_user_counts(spark: SparkSession, output: str) -> DataFrame:
    rows = latest_per_key(spark, output, USER_KEYS, USER_COUNTS_SCHEMA)
    return rows.select("user_id", "events", "alerts",
                       F.coalesce(F.col("alert_usage"), F.lit(0)).cast("double").alias("alert_usage_mb"))


def read_daily_totals(spark: SparkSession, output: str) -> DataFrame:
    return latest_per_key(spark, output, DAY_KEYS, DAILY_TOTALS_SCHEMA).select("day", "status", "events")
