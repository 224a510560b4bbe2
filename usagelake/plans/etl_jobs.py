"""The gated usage ETL over extract batches, and the source-pull fan-in.

Gated ETL: every extract batch is checked for input first.  A batch with no
records raises a critical alert (a status row, not a job failure) and loads
nothing; otherwise its records with positive usage are converted from MB to
GB and appended to the warehouse table.  The gate looks at raw input, so a
batch whose records all have zero usage loads 0 rows without an alert.

Source pulls: integer lists pulled from the api, db and s3 systems are
scaled by their system's factor and loaded together in one write.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelake.functions import lists as L
from usagelake.functions.measures import mb_to_gb_exact
from usagelake.session import run_dir
from usagelake.sources import files
from usagelake.sources.tables import read_table

ALERT = "ALERT"
LOADED = "LOADED"

log = logging.getLogger(__name__)

_LOADABLE_SQL = "r.usage_mb IS NOT NULL AND r.usage_mb > 0"


def _loadable(records: DataFrame) -> DataFrame:
    return records.where(F.col("usage_mb").isNotNull() & (F.col("usage_mb") > 0))


def transform_usage(records: DataFrame) -> DataFrame:
    """Records with positive usage as ``(batch_id, user_id, usage_gb,
    network_type)``; usage is MB / 1024 rounded half-even to 2 places."""
    return _loadable(records).select(
        "batch_id", "user_id", mb_to_gb_exact("usage_mb").alias("usage_gb"),
        F.col("network").alias("network_type"))


def gate_status(batches: DataFrame, records: DataFrame) -> DataFrame:
    """One status row per batch: record count, loadable count and
    ``'ALERT'`` for an empty batch, else ``'LOADED'``.

    Records are counted per batch before the join, so the join sees one row
    per batch however many records a batch holds."""
    counts = records.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("usage_mb") > 0, 1)).alias("loaded"))
    joined = batches.select("batch_id").join(counts, "batch_id", "left")
    records_n = F.coalesce(F.col("records"), F.lit(0)).cast("long")
    return joined.select(
        "batch_id", records_n.alias("records"),
        F.coalesce(F.col("loaded"), F.lit(0)).cast("long").alias("loaded"),
        F.when(records_n == 0, F.lit(ALERT)).otherwise(F.lit(LOADED)).alias("status"))


BATCH_GATE_STATUS_SQL = f"""SELECT b.batch_id, count(r.batch_id) AS records,
  count(*) FILTER (WHERE {_LOADABLE_SQL}) AS loaded,
  CASE WHEN count(r.batch_id) = 0 THEN 'ALERT' ELSE 'LOADED' END AS status
FROM etl_batches b LEFT JOIN etl_records r USING (batch_id) GROUP BY b.batch_id"""


def batch_gate_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate outcome per extract batch: empty-input alert or loaded."""
    return gate_status(read_table(spark, data_dir, "etl_batches"),
                       read_table(spark, data_dir, "etl_records"))


GATED_USAGE_ETL_SQL = f"""SELECT r.batch_id, r.user_id,
  round_even(CAST(r.usage_mb AS DECIMAL(20,0)) / 1024, 2)::DOUBLE AS usage_gb, r.network AS network_type
FROM etl_records r SEMI JOIN etl_batches b USING (batch_id)
WHERE {_LOADABLE_SQL}"""


def batch_records(batches: DataFrame, records: DataFrame) -> DataFrame:
    """Records that belong to a listed batch.  The batch list is reduced to
    its ids before the semi-join, so a broadcast (when Spark picks one) is
    one long per batch."""
    return records.join(batches.select("batch_id"), "batch_id", "left_semi")


@dataclass
class GatedRun:
    """Outcome of :func:`run_gated_etl`."""

    warehouse: str
    status: DataFrame
    alerts: int
    rows_loaded: int


def run_gated_etl(spark: SparkSession, batches: DataFrame, records: DataFrame,
                  warehouse: str, status_table: str | None = None) -> GatedRun:
    """Run the gate for every batch, append the transformed rows of non-empty
    batches to ``warehouse`` and report alerts and rows loaded per batch.

    With ``status_table`` the per-batch status rows (``ALERT`` for an empty
    batch, ``LOADED`` otherwise, with record and loaded counts) are appended
    there, which is where alerting picks up empty extracts; an empty batch
    is a recorded status, never a job failure."""
    status = gate_status(batches, records)
    rows = transform_usage(batch_records(batches, records))
    loaded = files.append_counted(rows, warehouse)
    if status_table:
        status.write.mode("append").parquet(status_table)
    alerts = status.where(F.col("status") == ALERT).count()
    if alerts:
        log.critical("%d extract batches had no records; nothing was loaded for them", alerts)
    log.info("gated ETL loaded %d rows into %s", loaded, warehouse)
    return GatedRun(warehouse, status, int(alerts), loaded)


def gated_usage_etl(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Per extract batch: alert when the batch is empty, otherwise load its
    positive usage in GB.  Returns the warehouse table (a fresh one unless
    ``warehouse`` names an existing table)."""
    target = warehouse or run_dir(spark, "gated_usage_etl")
    run_gated_etl(spark, read_table(spark, data_dir, "etl_batches"),
                  read_table(spark, data_dir, "etl_records"), target, status_table=f"{target}_status")
    return spark.read.parquet(target)


DAILY_NETWORK_USAGE_SQL = f"""WITH loaded AS (
  SELECT b.logical_date, r.network AS network_type,
         round_even(CAST(r.usage_mb AS DECIMAL(20,0)) / 1024, 2) AS usage_gb
  FROM etl_records r JOIN etl_batches b USING (batch_id)
  WHERE {_LOADABLE_SQL})
SELECT logical_date, network_type, count(*) AS rows, CAST(sum(usage_gb) AS DOUBLE) AS total_usage_gb
FROM loaded GROUP BY logical_date, network_type"""


def daily_network_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded gated-ETL usage per logical date and network type, in GB.

    Rounded GB values are summed as decimals (exact), per batch first; the
    per-batch totals then join the batch list for its logical date."""
    records = read_table(spark, data_dir, "etl_records")
    batches = read_table(spark, data_dir, "etl_batches")
    rows = transform_usage(records)
    per_batch = rows.groupBy("batch_id", "network_type").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.col("usage_gb").cast("decimal(20,2)")).alias("_gb"))
    dated = per_batch.join(batches.select("batch_id", "logical_date"), "batch_id")
    return dated.groupBy("logical_date", "network_type").agg(
        F.sum("_rows").alias("rows"), F.sum("_gb").cast("double").alias("total_usage_gb"))


# ------------------------------------------------------------ source pulls

SCALE_PULL_VALUES_SQL = "SELECT pull_id, list_transform(\"values\", lambda x: x * 2) AS scaled FROM source_pulls"


def scale_pull_values(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Every pulled list with each element multiplied by ``k``."""
    pulls = read_table(spark, data_dir, "source_pulls")
    return pulls.select("pull_id", L.scale_values("values", k).alias("scaled"))


REPEAT_PULL_VALUES_SQL = """SELECT pull_id,
  CASE WHEN "values" IS NULL THEN NULL ELSE list_concat("values", "values") END AS repeated
FROM source_pulls"""


def repeat_pull_values(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Every pulled list repeated end to end ``n`` times."""
    pulls = read_table(spark, data_dir, "source_pulls")
    return pulls.select("pull_id", L.repeat_values("values", n).alias("repeated"))


_FACTOR_SQL = "CASE source WHEN 'api' THEN 10 WHEN 'db' THEN 100 WHEN 's3' THEN 1000 END"

SCALE_VALUES_BY_SOURCE_SQL = f"""SELECT pull_id, batch_id, source,
  CASE WHEN {_FACTOR_SQL} IS NULL THEN NULL
       ELSE list_transform("values", lambda x: x * {_FACTOR_SQL}) END AS scaled
FROM source_pulls"""


def scale_values_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pulled list scaled by its source system's factor (NULL for an
    unknown source)."""
    pulls = read_table(spark, data_dir, "source_pulls")
    return pulls.select("pull_id", "batch_id", "source",
                        L.scale_by_source("values", "source").alias("scaled"))


LOAD_SOURCE_PULLS_SQL = f"""SELECT pull_id, batch_id, source, CAST(pos AS INTEGER) AS position,
  "values"[pos] * {_FACTOR_SQL} AS value
FROM source_pulls, range(1, len("values") + 1) t(pos)
WHERE {_FACTOR_SQL} IS NOT NULL AND "values" IS NOT NULL"""


def pull_elements(pulls: DataFrame) -> DataFrame:
    """One row per element of every pull whose source has a factor:
    ``(pull_id, batch_id, source, position, value)`` with a 1-based position
    and the element times its factor.  This is the fan-in of all sources in
    a single pass: each row is tagged by its own source, so no per-source
    scan and union is needed."""
    factor = L.source_factor("source")
    kept = pulls.where(factor.isNotNull() & F.col("values").isNotNull())
    exploded = kept.select("pull_id", "batch_id", "source", factor.alias("_factor"),
                           F.posexplode("values").alias("_pos", "_value"))
    return exploded.select("pull_id", "batch_id", "source",
                           (F.col("_pos") + 1).cast("int").alias("position"),
                           (F.col("_value") * F.col("_factor")).alias("value"))


def union_sources(frames: dict[str, DataFrame], column: str = "source") -> DataFrame:
    """Gather per-source results into one table, tagging each row with its
    source name; duplicates are kept."""
    tagged = [df.withColumn(column, F.lit(name)) for name, df in frames.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def load_source_pulls(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Scale each source's pulled values by its factor and load all sources
    together, in one write, as a table of elements."""
    out = target or run_dir(spark, "load_source_pulls")
    files.replace_table(pull_elements(read_table(spark, data_dir, "source_pulls")), out)
    return spark.read.parquet(out)
