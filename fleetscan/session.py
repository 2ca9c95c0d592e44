"""Session settings and shared scratch locations.

Jobs that cut lineage (``DataFrame.checkpoint``) or write intermediate tables
use the folder the cluster names in ``spark.checkpoint.dir``. On a cluster that
setting must point at shared storage; only a local-mode session without it
gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    # Stream state lives on disk beside each executor, so it may outgrow memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "fleetscan",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or return) a session with the settings the operators assume.

    UTC session time keeps ``timestamp_ntz`` arithmetic and casts stable; AQE
    re-plans joins and coalesces small shuffle partitions at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, making sure the context uses it.

    The value comes from ``spark.checkpoint.dir`` (or a folder already set on
    the context). A local-mode session without one gets a fresh temporary
    folder; a cluster session without one is an error, because a folder local
    to one machine is not visible to executors on other machines.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "visible to every executor")
        configured = tempfile.mkdtemp(prefix="fleetscan-ckpt-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
