"""Session helpers: scratch locations and a session builder for the command line.

Jobs that must write intermediate data (stream sinks, saved models,
checkpoints that cut lineage) write under the shared folder the cluster
names in ``spark.checkpoint.dir``. Only when that setting is absent and the
session runs in local mode does the library make a local folder itself.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def shared_root(spark: SparkSession) -> str:
    """The shared scratch root: ``spark.checkpoint.dir``, or a local folder in local mode."""
    root = _conf(spark, CHECKPOINT_CONF)
    if root is None:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="ratewise-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path for one run of one job, under the shared root."""
    root = shared_root(spark)
    sep = "" if root.endswith("/") else "/"
    return f"{root}{sep}ratewise/{name}-{uuid.uuid4().hex[:12]}"


# Streaming state (one row per product, user or hour-and-user) lives in
# RocksDB on local disk rather than on the JVM heap.
ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(app_name: str, master: str | None = None) -> SparkSession:
    """Session for the command-line jobs: adaptive execution on, UTC clock, RocksDB state, no UI."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE)
        .config("spark.ui.enabled", "false")
    )
    if master or os.environ.get("RATEWISE_MASTER"):
        builder = builder.master(master or os.environ["RATEWISE_MASTER"])
    return builder.getOrCreate()
