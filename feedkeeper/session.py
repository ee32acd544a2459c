"""Spark session helpers and the shared work folder.

Jobs that persist tables (the merged target, the quarantine, the ledger, the
raw archive) write below the folder the cluster names in
``spark.checkpoint.dir``.  On a cluster that folder must be shared storage; the
library never invents a machine-local one there.  Only a ``local[...]`` master
without the setting gets a fresh temporary folder, which is what tests use.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "feedkeeper", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    Timestamps are stored without zone, so the session zone is pinned to UTC.
    Adaptive execution stays on so that joins against tables that grow with
    the data (parents, targets) are re-planned from runtime sizes, and skewed
    partitions (one company can hold a large share of the rows) get split.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints written by the jobs."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        root = root.rstrip("/")
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(f"{root}/rdd-checkpoints")
        return root
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder on shared storage; "
            "jobs persist tables and checkpoints there")
    root = _LOCAL_ROOTS.get(spark.sparkContext.applicationId)
    if root is None:
        # The setting is fixed once the session exists, so a local session
        # without it gets one scratch folder for its lifetime.
        root = tempfile.mkdtemp(prefix="feedkeeper-")
        _LOCAL_ROOTS[spark.sparkContext.applicationId] = root
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


_LOCAL_ROOTS: dict[str, str] = {}


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, never used path below the work root, for one written version."""
    return f"{work_root(spark)}/{name}/{uuid.uuid4().hex}"


def materialize(df):
    """Cut ``df``'s lineage by checkpointing it to the shared work folder.

    Used where an expensive step (decoding documents) feeds many later
    joins; the reliable checkpoint survives lost executors, unlike a local
    one, and keeps later plans short.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def share_library(spark: SparkSession) -> None:
    """Let Python workers import this library from where the driver found it.

    For functions that keep state between tasks, which they lose when shipped by value.
    """
    home = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if home not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(p for p in (home, *paths) if p)
