"""Spark session helpers: building a session, and the shared folder jobs write into.

Jobs that cut lineage or write intermediate tables use the cluster's shared
checkpoint folder (``spark.checkpoint.dir``).  It is read from the session; only
a local session without one gets a private folder made for it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "wardline", shuffle_partitions: int | None = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    On a cluster pass the real master and size ``shuffle_partitions`` so that one
    shuffle partition holds roughly 128-256 MB of the largest table, or pass None to keep
    the submitted ``spark.sql.shuffle.partitions``.  Streaming
    state (seen change ids, key counts) lives in RocksDB on local disk and is
    checkpointed, so it can outgrow executor memory.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, made known to the SparkContext.

    A local session without ``spark.checkpoint.dir`` gets a fresh private folder;
    any other session without it is an error, because a machine-local folder is
    not visible to the executors of a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="wardline-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of a job, under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    path = os.path.join(base.rstrip("/"), "wardline-runs", f"{name}-{uuid.uuid4().hex[:12]}")
    return path
