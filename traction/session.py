"""Session settings and shared scratch locations.

Jobs that must write (sinks, streams, upserts, lineage cuts) write under the
shared folder the cluster names in ``spark.checkpoint.dir``. Only a session that is
a single local process may leave it unset: on a cluster every executor must see
the path, so the library never invents a machine-local folder there.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for. AQE re-plans joins and coalesces shuffle
# partitions at run time; skew-join splitting handles hot keys.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let adaptive execution coalesce the partitions of cached (persisted) plans too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, app_name: str = "traction", conf: dict | None = None
) -> SparkSession:
    """A session with the recommended settings (existing settings win on a cluster)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def keep_stream_state_on_disk(spark: SparkSession) -> None:
    """Let streams started from now on keep their state in RocksDB, so memory does not bound it."""
    spark.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this application."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and re.match(r"local($|\[)", sc.master):
        root = tempfile.mkdtemp(prefix="traction-checkpoints-")  # one process: it sees its own folders
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/traction/{name}-{uuid.uuid4().hex}"
