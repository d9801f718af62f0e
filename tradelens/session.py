"""Session settings and the shared folder for checkpoints and job scratch."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every trade job relies on; cluster launchers may add their own.
RECOMMENDED_CONF = {
    # Re-plan at runtime: coalesce small shuffle partitions, split skewed ones.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Time windows and load days are calendar days in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Exact money: decimal overflow fails instead of silently turning null.
    "spark.sql.ansi.enabled": "true",
    # Sketches of a few thousand groups stay in a hash table instead of sorting the raw rows.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Jobs run unattended; no web UI is served.
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tradelens",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    When neither is set, a local-mode session (one machine, so nothing is
    shared) gets a fresh temporary folder set on the session; any other
    session raises, since jobs must never fall back to a machine-local
    folder that other executors cannot see.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
        root = tempfile.mkdtemp(prefix="tradelens-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"
