"""Spark session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall clock, adaptive execution with skew
# handling, and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # JSON with a repeated key is valid; the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str | None = None, app: str = "tablesync", conf: dict | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` applied (plus ``conf``)."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder in which jobs keep tables and stream checkpoints: the cluster's
    ``spark.checkpoint.dir``.

    A local session without one gets a temporary folder; on a cluster that would
    be out of the executors' reach, so there its absence is an error.
    """
    # The context's own folder is a new one in every session, so it comes second.
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tablesync-"))
        base = spark.sparkContext.getCheckpointDir()
    return base


def work_dir(spark: SparkSession, name: str, source: str | None = None) -> str:
    """The folder of the job ``name``, and of the landing folder ``source`` it reads."""
    if source is not None:
        source = source.rstrip("/") if "://" in source or source.startswith("file:") else os.path.abspath(source)
        name = f"{name}-{hashlib.sha1(source.encode()).hexdigest()[:12]}"
    return os.path.join(shared_folder(spark), "tablesync", name)
