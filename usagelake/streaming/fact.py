"""Loading the message stream into the usage fact, and publishing usage
with a delivery report.

Both streams process micro-batches that Spark may run again after a stop,
so each step gives the same tables when repeated:

* The fact load compares events by content with what the table holds for
  their days.  A repeated batch, like a redelivered message, finds its
  events stored and adds nothing, however much later it comes.  No state is
  kept besides the table itself.
* Rejects, published messages and report rows are written per batch id, and
  a repeated batch replaces its own.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from usagelake.functions.measures import as_exact
from usagelake.functions.messages import encode_usage
from usagelake.functions.predicates import positive
from usagelake.functions.timefmt import parse_event_time, second_number
from usagelake.operators.cleaning import clean_usage
from usagelake.operators.quality import cached
from usagelake.streaming.alerts import decode_messages, read_or_none

EVENT_FIELDS = ("trx_id", "user_id", "event_time", "usage_mb")
EVENT_FACT = "day date, trx_id string, user_id string, event_time timestamp_ntz, usage_mb double"
EVENT_REJECTS = "topic_partition int, msg_offset bigint, value binary, reason string, batch_id bigint"
PUBLISH_REPORT = "batch_id bigint, rows_read bigint, published bigint"
REASON_TIME = "event_time missing or not a valid time"

log = logging.getLogger(__name__)


# ------------------------------------------------------------ usage fact

def _same_event(a: DataFrame, b: DataFrame) -> Column:
    """All four fields and the day agree, NULL with NULL."""
    return reduce(lambda x, y: x & y, [a[c].eqNullSafe(b[c]) for c in ("day", *EVENT_FIELDS)])


def unseen_events(events: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct ``events`` that ``stored`` does not hold.

    The stored rows are first reduced to those that come again, so a small
    batch is sent to the stored days instead of shuffling them."""
    again = stored.join(events, _same_event(stored, events), "left_semi")
    return events.join(again, _same_event(events, again), "left_anti")


def load_events(decoded: DataFrame, root: str, batch_id: int, wanted: Column | None = None) -> None:
    """Add one micro-batch of decoded messages to the fact below ``root``:
    events with positive usage, or those that ``wanted`` picks."""
    spark = decoded.sparkSession
    timed = decoded.withColumn("_at", F.when(F.col("valid"), parse_event_time("event_time")))
    judged = timed.withColumn("reason", F.coalesce("reason", F.when(F.col("_at").isNull(), F.lit(REASON_TIME))))
    with cached(judged) as rows:
        (rows.where(F.col("reason").isNotNull()).select("topic_partition", "msg_offset", "value", "reason")
         .write.mode("overwrite").parquet(f"{root}/rejects/batch_id={batch_id}"))
        events = rows.where(F.col("reason").isNull() & (positive("usage_mb") if wanted is None else wanted)).select(
            F.to_date("_at").alias("day"), "trx_id", "user_id", F.col("_at").alias("event_time"), "usage_mb").distinct()
        with cached(events) as events:
            # One value per calendar day in the batch; only these days of the table are read.
            days = [r.day for r in events.select("day").distinct().collect()]
            stored = read_or_none(spark, f"{root}/fact", EVENT_FACT)
            fresh = events if stored is None else unseen_events(events, stored.where(F.col("day").isin(days)))
            fresh.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(f"{root}/fact")


def start_fact_load(messages: DataFrame, root: str, checkpoint: str, available_now: bool = True,
                    wanted: Column | None = None) -> StreamingQuery:
    """Load a message stream into the day-partitioned fact at ``root/fact``,
    each event once however often and late it is delivered.  Rejected
    messages and events without a valid time go to ``root/rejects`` with
    their raw value.  One query at a time may write to a ``root``."""
    writer = decode_messages(messages).writeStream.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    options = {} if wanted is None else {"wanted": wanted}
    return writer.foreachBatch(lambda batch, batch_id: load_events(batch, root, batch_id, **options)).start()


def read_event_fact(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(EVENT_FACT).parquet(f"{root}/fact").select("day", *EVENT_FIELDS)


def read_event_rejects(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(EVENT_REJECTS).parquet(f"{root}/rejects").drop("batch_id")


# --------------------------------------------------------------- episodes

def _joined(runs: DataFrame, within: list[str], quiet_seconds: int) -> DataFrame:
    """Runs of events (``started_at``, ``last_at``, ``alerts``, ``usage``) of
    one group joined where at most ``quiet_seconds`` lie between them."""
    in_order = Window.partitionBy(*within).orderBy("started_at")
    pause = second_number("started_at") - second_number(F.lag("last_at").over(in_order))
    numbered = (runs.withColumn("_new", F.coalesce(pause > quiet_seconds, F.lit(True)).cast("int"))
                .withColumn("_run", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    return numbered.groupBy(*within, "_run").agg(
        F.min("started_at").alias("started_at"), F.max("last_at").alias("last_at"),
        F.sum("alerts").alias("alerts"), F.sum("usage").cast("decimal(38,6)").alias("usage")).drop("_run")


def alert_episodes(alerts: DataFrame, quiet_hours: float = 24) -> DataFrame:
    """Alerts of each user gathered into episodes, between which more than
    ``quiet_hours`` pass.

    Alerts are totalled per second, then joined within each day, and only
    then over the days, so a user with very many alerts is ordered in pieces
    bounded by the clock."""
    quiet = round(quiet_hours * 3600)
    moments = alerts.groupBy("user_id", "day", F.col("event_time").alias("started_at")).agg(
        F.max("event_time").alias("last_at"), F.count(F.lit(1)).alias("alerts"), F.sum(as_exact("usage_mb")).alias("usage"))
    episodes = _joined(_joined(moments, ["user_id", "day"], quiet), ["user_id"], quiet)
    return episodes.select("user_id", "started_at", "last_at", "alerts", F.col("usage").cast("double").alias("total_usage_mb"))


# ------------------------------------------------------------- publishing

def deliver_to_files(root: str) -> Callable[[DataFrame, int], None]:
    """Deliver the messages of each batch as Parquet files of their own."""
    return lambda messages, batch_id: messages.write.mode("overwrite").parquet(f"{root}/messages/batch_id={batch_id}")


def publish_batch(usage: DataFrame, batch_id: int, deliver: Callable[[DataFrame, int], None], root: str) -> None:
    """Publish the clean rows of one micro-batch and store what was taken up
    and delivered, both counted while writing.  A failed delivery is logged
    and stops the query; its batch is published again after the restart."""
    taken, sent = Observation(), Observation()
    rows = F.count(F.lit(1)).alias("rows")
    messages = clean_usage(usage.observe(taken, rows)).select(encode_usage().alias("value")).observe(sent, rows)
    try:
        deliver(messages, batch_id)
    except Exception:
        log.exception("batch %d of the usage messages was not delivered", batch_id)
        raise
    report = usage.sparkSession.createDataFrame([(batch_id, taken.get["rows"], sent.get["rows"])], PUBLISH_REPORT)
    report.drop("batch_id").coalesce(1).write.mode("overwrite").parquet(f"{root}/report/batch_id={batch_id}")


def start_reported_publishing(usage: DataFrame, root: str, checkpoint: str,
                              deliver: Callable[[DataFrame, int], None] | None = None,
                              available_now: bool = True) -> StreamingQuery:
    """Publish a stream of usage rows as keyless JSON messages, with a report
    row per micro-batch below ``root``.  ``deliver(messages, batch_id)``
    sends them, by default to files below ``root``; with a topic, messages of
    a repeated batch are delivered again but reported once."""
    send = deliver or deliver_to_files(root)
    writer = usage.writeStream.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.foreachBatch(lambda batch, batch_id: publish_batch(batch, batch_id, send, root)).start()


def read_publish_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows taken up and messages delivered per batch that took up any."""
    stored = spark.read.schema(PUBLISH_REPORT).parquet(f"{root}/report")
    return stored.where(F.col("rows_read") > 0).select("batch_id", "rows_read", "published")
