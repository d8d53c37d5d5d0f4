"""Session defaults and the shared work folder.

Every job that writes (ingest tables, prediction files, fold models, streaming checkpoints)
writes under the folder the cluster names in ``spark.checkpoint.dir``. On a cluster that must
be shared storage; only a local session without the setting gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Exact streaming de-duplication keeps one key per reading; RocksDB keeps it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "cellcast", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the defaults the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session (or the context's checkpoint folder).
    Only a local-mode session without it gets its own fresh temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; on a cluster it must name a shared folder"
            )
        root = tempfile.mkdtemp(prefix="cellcast-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job under the shared root.

    Jobs never overwrite or delete: each run writes into a folder of its own.
    """
    return f"{checkpoint_root(spark)}/cellcast/{name}/run-{uuid.uuid4().hex[:12]}"


def stable_folder(spark: SparkSession, name: str) -> str:
    """A folder that keeps its name across runs, for restartable streaming queries."""
    return f"{checkpoint_root(spark)}/cellcast/{name}"


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder of any file system Spark can reach, sorted; none if it doesn't exist."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(status.getPath().getName() for status in files.listStatus(target)) if files.exists(target) else []


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its success marker exists)."""
    return "_SUCCESS" in list_folder(spark, path)
