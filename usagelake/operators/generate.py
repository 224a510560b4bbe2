"""Stand-in usage data at any scale, and defect injection.

Random draws are hashes of ``(seed, stream, row id)``, so the same seed
gives the same rows whatever the partitioning, and every row is computed
independently inside its task.  Subscribers are picked through a dense
index built without gathering the subscriber list anywhere.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagelake.functions.labels import format_id
from usagelake.functions.timefmt import format_seconds
from usagelake.operators.joins import broadcast_if_small
from usagelake.session import shared_dir

MINUTES_IN_30_DAYS = 43_200
_TWO_POW_53 = float(2 ** 53)


def uniform(seed: int, stream: int, key: Column) -> Column:
    """A uniform double in [0, 1) from a 64-bit hash of seed, stream and key."""
    h = F.xxhash64(F.lit(seed), F.lit(stream), key)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def standard_normal(seed: int, stream: int, key: Column) -> Column:
    """A standard normal draw by the Box-Muller transform of two uniforms."""
    u1 = F.lit(1.0) - uniform(seed, stream, key)          # (0, 1]
    u2 = uniform(seed, stream + 1, key)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def dense_index(df: DataFrame, order_by: str, index: str = "idx") -> DataFrame:
    """``df`` with ``index`` = 0-based rank in ``order_by`` order.

    Rows are range-partitioned and sorted within partitions; each row's
    position in its partition comes from ``monotonically_increasing_id`` and
    each partition's offset from a per-partition count (one row per
    partition, so that broadcast is bounded by the partition count).  The
    partitioned rows are checkpointed to the shared folder so both passes
    see the same layout."""
    shared_dir(df.sparkSession)
    ranged = (df.repartitionByRange(order_by).sortWithinPartitions(order_by)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(index, F.col("_off") + local)
            .drop("_pid", "_mid", "_off"))


def generate_usage(subscribers: DataFrame, n: int, start: dt.datetime = dt.datetime(2026, 3, 1),
                   seed: int = 42, partitions: int | None = None) -> DataFrame:
    """``n`` stand-in usage records over ``subscribers``.

    ``trx_id`` is ``TRX`` and the row number zero-padded to at least 6
    digits; ``user_id`` is drawn uniformly from the subscribers;
    ``event_time`` is ``start`` plus a uniform whole minute in 30 days, as
    ``yyyy-MM-dd HH:mm:ss`` text; ``usage_mb`` is Normal(500, 200)."""
    spark: SparkSession = subscribers.sparkSession
    ids = subscribers.select("user_id").where(F.col("user_id").isNotNull())
    m = ids.count()
    if m == 0:
        raise ValueError("cannot draw users from an empty subscriber table")
    indexed = broadcast_if_small(dense_index(ids, "user_id", "_user_idx"))
    rows = spark.range(1, n + 1, numPartitions=partitions or spark.sparkContext.defaultParallelism)
    key = F.col("id")
    minute = F.floor(uniform(seed, 2, key) * MINUTES_IN_30_DAYS).cast("int")
    base = F.lit(start.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    drawn = rows.select(
        "id",
        F.floor(uniform(seed, 1, key) * F.lit(m)).cast("long").alias("_user_idx"),
        format_seconds(base + F.make_dt_interval(mins=minute)).alias("event_time"),
        (F.lit(500.0) + F.lit(200.0) * standard_normal(seed, 3, key)).alias("usage_mb"))
    return (drawn.join(indexed, "_user_idx")
            .select(format_id("TRX", "id", 6).alias("trx_id"), "user_id", "event_time", "usage_mb"))


def mark_first_rows(df: DataFrame, order_by: str, k: int, column: str, value: str) -> DataFrame:
    """Set ``column`` to ``value`` on the first ``k`` rows in ``order_by``
    order (NULL keys last); other rows are unchanged.

    The ``k`` smallest keys come from a distributed top-k, so at most ``k``
    keys reach the driver.  Rows below the k-th key are marked by a filter.
    Rows tied at the k-th key get as many marks as the top-k holds of them:
    they are numbered per task by ``monotonically_increasing_id`` and the
    lowest numbers win; the set of numbers depends only on how many tied
    rows each task holds, so any re-evaluation marks the same count."""
    firsts = [r[0] for r in df.select(order_by).where(F.col(order_by).isNotNull())
              .orderBy(order_by).limit(k).collect()]
    key = F.col(order_by)
    if not firsts:
        return df
    last = firsts[-1]
    take = firsts.count(last)
    marked_value = F.lit(value)
    untied = df.where(key.isNull() | (key != F.lit(last))).withColumn(
        column, F.when(key < F.lit(last), marked_value).otherwise(F.col(column)))
    tied = df.where(key == F.lit(last)).withColumn("_mid", F.monotonically_increasing_id())
    winners = tied.select("_mid").orderBy("_mid").limit(take).withColumn("_win", F.lit(True))
    tied = (tied.join(F.broadcast(winners), "_mid", "left")
            .withColumn(column, F.when(F.col("_win"), marked_value).otherwise(F.col(column)))
            .drop("_mid", "_win"))
    return untied.unionByName(tied)


def inject_defects(usage: DataFrame, seed: int = 7, null_share: float = 0.05,
                   negative_share: float = 0.02, negative_value: float = -150.0,
                   marked_rows: int = 101, marker: str = "FORMAT_SALAH_2026") -> DataFrame:
    """Make clean usage dirty, in order: about ``null_share`` of usage
    becomes NULL, then about ``negative_share`` becomes ``negative_value``
    (winning overlaps), then the first ``marked_rows`` rows by ``trx_id`` get
    ``marker`` as event time.  Draws hash the ``trx_id``, so repeated
    deliveries of a record stay identical."""
    key = F.col("trx_id")
    usage_mb = (F.when(uniform(seed, 12, key) < negative_share, F.lit(negative_value))
                .when(uniform(seed, 11, key) < null_share, F.lit(None).cast("double"))
                .otherwise(F.col("usage_mb")))
    dirty = usage.withColumn("usage_mb", usage_mb)
    return mark_first_rows(dirty, "trx_id", marked_rows, "event_time", marker)


#: Cities and plans of stand-in subscribers, drawn uniformly.
STAND_IN_CITIES = ("Jakarta", "Bandung", "Surabaya", "Medan", "Makassar")
STAND_IN_PLANS = ("Basic", "Premium", "Pro")


def generate_subscribers(spark: SparkSession, n: int, seed: int = 42, partitions: int | None = None) -> DataFrame:
    """``n`` stand-in subscribers ``U00001..`` named ``Pelanggan_1..``, each
    with a city and, independently of it, a plan drawn uniformly."""
    made = spark.range(1, n + 1, numPartitions=partitions or spark.sparkContext.defaultParallelism)

    def draw(stream: int, values: tuple[str, ...]) -> Column:
        index = F.floor(uniform(seed, stream, F.col("id")) * len(values)).cast("int")
        return F.get(F.array(*map(F.lit, values)), index)

    return made.select(format_id("U", "id", 5).alias("user_id"), format_id("Pelanggan_", "id", 1).alias("name"),
                       draw(21, STAND_IN_CITIES).alias("city"), draw(22, STAND_IN_PLANS).alias("plan"))
