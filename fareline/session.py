"""Spark session and shared working folders.

``build_session`` gives a session tuned for these reports: adaptive execution
with partition coalescing and skew-join splitting, the UTC time zone, and no
web UI. ``shared_dir`` finds the folder the cluster names in
``spark.checkpoint.dir``; jobs write intermediate tables and streaming
checkpoints under it so that lost executors can be recovered from.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "fareline", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults, overridden by ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh temporary folder; a
    cluster session without one is an error, because a machine-local folder
    would not survive the loss of that machine.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="fareline-checkpoints-")
        spark.sparkContext.setCheckpointDir(path)
        return path
    raise ValueError("spark.checkpoint.dir is not set; jobs need a shared folder for their tables")


def job_dir(spark: SparkSession, job: str, location: object) -> str:
    """A stable folder for the outputs of ``job`` run on the tables at ``location``.

    The same job on the same input always gets the same folder, so re-running
    replaces its earlier output instead of adding to it.
    """
    digest = hashlib.sha1(str(location).rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/fareline/{job}/{digest}"
