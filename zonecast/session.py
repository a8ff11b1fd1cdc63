"""Spark session settings the jobs rely on, and where they keep work files.

All conversions between epoch seconds, timestamps and date text are defined
in UTC, so every job pins ``spark.sql.session.timeZone`` to UTC.

Jobs that publish tables or cut lineage write below the shared folder the
cluster names in ``spark.checkpoint.dir``.  When that setting is absent (a
local test session), a private folder is created once and registered as the
session's checkpoint folder; on a cluster an unset folder is an error,
because a machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Rows that a Python worker gets at once; by default it gets up to 10,000 rows or 64 MB.
BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_LOCAL_ROOTS: dict[int, str] = {}


def build_session(master: str = "local[*]", app_name: str = "zonecast", **conf: str) -> SparkSession:
    """A session with the settings the jobs expect (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def use_small_batches(spark: SparkSession) -> None:
    """Hand whole texts to Python workers in batches of about BATCH_BYTES, unless the session has a limit of its own.

    Both a worker and its executor hold every batch several times, and a worker keeps much of that memory between tasks.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and work tables."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    key = id(sc)
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="zonecast-")
        sc.setCheckpointDir(os.path.join(_LOCAL_ROOTS[key], "checkpoints"))
    return sc.getCheckpointDir() or _LOCAL_ROOTS[key]


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, below the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/zonecast-work/{label}-{uuid.uuid4().hex[:12]}"
