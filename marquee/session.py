"""Session helpers: building a session and finding shared storage for intermediate data.

Jobs that cut lineage or write intermediate tables put them under the folder the cluster names in
``spark.checkpoint.dir``. That folder is shared by every executor, so a lost executor never takes
the only copy of a materialised stage with it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # A JSON object may repeat a key; the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str | None = None, app_name: str = "marquee",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with adaptive execution on and the time zone pinned to UTC."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**_DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads the session's checkpoint directory (``SparkContext.setCheckpointDir`` or the
    ``spark.checkpoint.dir`` setting). Only a local-mode session without one gets a private folder;
    on a cluster a missing setting is an error, because a machine-local folder would not survive
    the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="marquee-checkpoints-")
    sc.setCheckpointDir(configured)
    resolved = sc.getCheckpointDir() or configured
    return resolved.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root, for one job run's outputs."""
    root = checkpoint_root(spark)
    path = f"{root}/marquee-work/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1) if path.startswith("file:") else path,
                    exist_ok=True)
    return path
