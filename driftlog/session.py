"""Session helpers: table access and the shared work folder for job outputs."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def table(spark: SparkSession, folder: str, name: str, schema=None) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder`` (optionally with an explicit schema)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(os.path.join(folder, f"{name}.parquet"))


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def shared_root(spark: SparkSession) -> str:
    """The cluster-shared folder that jobs write their tables and checkpoints to.

    It is the folder named by ``spark.checkpoint.dir`` (or the SparkContext
    checkpoint dir).  Only a local-mode session without one gets a fresh
    temporary folder, which is also registered as its checkpoint dir; a
    cluster session without a shared folder is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get(_CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for their outputs"
        )
    root = tempfile.mkdtemp(prefix="driftlog-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, e.g. ``work_path(spark, 'reports', 'ad_funnel')``."""
    return os.path.join(shared_root(spark), "driftlog", *parts)


def result_path(spark: SparkSession, folder: str, *parts: str) -> str:
    """A path for what a job makes of the tables in ``folder``; other input folders have other paths."""
    return work_path(spark, *parts, hashlib.sha1(folder.encode()).hexdigest()[:16])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under the shared folder (for per-run checkpoints)."""
    return work_path(spark, *parts, uuid.uuid4().hex)


def session_zone(spark: SparkSession | None = None) -> str:
    spark = spark or SparkSession.active()
    return spark.conf.get("spark.sql.session.timeZone")
