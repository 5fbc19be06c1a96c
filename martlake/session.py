"""Session helpers: building a session and finding shared storage.

Jobs take the caller's session.  The helpers here exist for command-line
runs and for deciding where jobs may write their own intermediate tables.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "martlake", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution and a UTC clock."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at storage every executor can
    reach; jobs keep intermediate tables and checkpoints under it.  Only a
    local-mode session without the setting gets a fresh folder of its own.
    Sessions without a SparkContext (Spark Connect) must have the setting.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:  # Spark Connect sessions expose no SparkContext
        if not configured:
            raise RuntimeError("spark.checkpoint.dir must name shared storage")
        return configured
    current = sc.getCheckpointDir()
    if current:
        # the context keeps a unique sub-folder; its parent is the configured root
        return current.rsplit("/", 1)[0] if "/" in current else current
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name shared storage on a cluster")
        configured = tempfile.mkdtemp(prefix="martlake-ckpt-")
    sc.setCheckpointDir(configured)
    return configured


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared checkpoint root."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
