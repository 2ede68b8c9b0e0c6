"""Session construction and the shared folder jobs write to."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Recommended settings for every job: adaptive execution (coalescing small
# shuffle partitions towards 128 MB and splitting skewed join partitions),
# UTC session time, Arrow for pandas exchange, and no web UI. On a cluster,
# set spark.sql.shuffle.partitions high (for example 4x the cores) and let
# adaptive execution coalesce it.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "voltframe", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs cut lineage and keep their stored tables below it. When the setting
    is missing on a local master (tests, a laptop) a fresh folder is created
    and registered; on a cluster a missing setting is an error, since a
    machine-local folder is not visible to the executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="voltframe-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path below :func:`shared_root` for a job's stored table or model."""
    return "/".join([shared_root(spark), "voltframe", *parts])


def root_tag(root: str) -> str:
    """A short folder name identifying a data folder, for outputs derived from it."""
    clean = os.path.basename(os.path.normpath(root)) or "root"
    digest = hashlib.sha1(os.path.normpath(root).encode("utf-8")).hexdigest()[:10]
    return f"{clean}-{digest}"
