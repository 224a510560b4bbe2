"""Session settings and the shared working folder.

Jobs that must write intermediate or final tables put them below the folder
named by ``spark.checkpoint.dir`` (the shared, fault-tolerant location the
cluster provides).  Only a local-mode session without that setting gets a
private temporary folder, which keeps tests self-contained.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

#: Settings for large usage tables: adaptive execution re-plans joins and
#: coalesces or splits shuffle partitions at run time (skewed subscriber ids
#: are expected), the parquet reader keeps splits near 128 MiB, and stream
#: state (one entry per subscriber for the running counts) lives in RocksDB
#: on local disk instead of the executor heap.
SCALE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(app_name: str = "usagelake", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SCALE_SETTINGS)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The folder comes from ``SparkContext.setCheckpointDir`` or the
    ``spark.checkpoint.dir`` setting.  When neither is set and the session
    runs in local mode, a private temporary folder is registered instead; a
    cluster session without the setting is an error, because a machine-local
    folder is not visible to executors.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if folder:
        return folder
    folder = sc.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder")
        folder = tempfile.mkdtemp(prefix="usagelake-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/usagelake/{job}/{uuid.uuid4().hex}"


def run_concurrently(*jobs: Callable[[], object]) -> list[object]:
    """Run independent Spark actions from separate threads, so their jobs are
    scheduled side by side, and return their results in order.  The first
    failure is raised after all jobs have finished."""
    with ThreadPoolExecutor(max_workers=max(1, len(jobs))) as pool:
        futures = [pool.submit(job) for job in jobs]
    return [f.result() for f in futures]
