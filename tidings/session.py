"""Session helpers: a sensible local session, and where jobs keep state.

Jobs that write tables or run streams need a durable folder for outputs and
checkpoints. On a cluster that folder is the shared one named by
``spark.checkpoint.dir``; this module reads it from the session and never
invents a machine-local location.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

STATE_VERSION = 7


def build_session(master: str | None = "local[*]", app_name: str = "tidings",
                  shuffle_partitions: int = 8, conf: dict[str, str] | None = None) -> SparkSession:
    """A session tuned for these jobs: AQE on, UTC clock, Arrow on, no UI.

    ``master=None`` leaves the master to the submitting environment (a
    cluster). On a cluster, raise ``shuffle_partitions`` with the data:
    AQE coalesces small partitions, but cannot split too few large ones.
    """
    builder = SparkSession.builder
    if master:
        builder = builder.master(master)
    builder = (
        builder.appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Streaming state (windows, per-chat counts, account histories) lives
        # in RocksDB off the JVM heap, checkpointed as changelogs.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    )
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (session conf) or the context's
    checkpoint directory. Raises when neither is set: a job that keeps state
    must be told where, and guessing a local folder would lose it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for job state")
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over given inputs, under the checkpoint root.

    The same job over the same inputs maps to the same folder, so a rerun or a
    restarted driver resumes from its checkpoint instead of starting over.
    ``STATE_VERSION`` is part of the key: raise it when a change makes state
    written earlier unreadable or wrong; any other edit keeps the state.
    """
    key = "|".join([str(STATE_VERSION), *inputs])
    digest = hashlib.sha1(key.encode("utf-8")).hexdigest()[:16]
    return os.path.join(checkpoint_root(spark), "tidings", job, digest)


def has_checkpoint_root(spark: SparkSession) -> bool:
    return bool(spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir())


def use_checkpoint_root_if_unset(spark: SparkSession, folder: str) -> str:
    """Point job state at ``folder`` only when the session names no checkpoint root.

    For tests and single-machine runs. A configured folder always wins, and a
    cluster without one is left as it is, so that jobs with state say so.
    """
    if not has_checkpoint_root(spark):
        if not spark.sparkContext.master.startswith("local"):
            return ""
        spark.sparkContext.setCheckpointDir(folder)
    return checkpoint_root(spark)


def ship_with_tasks(module) -> None:
    """Send ``module``'s code to Python workers inside each task, by value.

    Functions that run on executors (``mapInPandas``, grouped state) then
    work even where the package is not installed on the workers.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)
