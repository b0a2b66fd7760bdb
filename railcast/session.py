"""Session-level settings shared by every job."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

#: Every instant in this library is interpreted and printed in UTC.
SESSION_TIME_ZONE = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, and read JSON objects that repeat a
    key by its last value, as most JSON readers do.

    Timestamps parsed from text without an offset, run stamps and
    millisecond truncation all depend on the session zone; the jobs define
    them in UTC, so each job entry point calls this first.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != SESSION_TIME_ZONE:
        spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder of the session.

    The folder comes from ``spark.checkpoint.dir`` (or one already set on the
    SparkContext).  Only a local-mode session without one gets a fresh
    private temporary folder; a cluster session without a shared folder is an
    error, because a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="railcast-checkpoints-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir() or folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set: iterative jobs need a shared, "
        "reliable folder to cut lineage"
    )


def state_path(spark: SparkSession, name: str) -> str:
    """A folder for what later sessions continue from: histories, stream
    checkpoints, station lists and cluster labels.

    It lies under ``spark.railcast.state.dir`` or else under
    ``spark.checkpoint.dir``, not in the sub-folder that Spark adds to the
    latter for each session.  Only a session that sets neither keeps its state
    in its own checkpoint folder.
    """
    conf = spark.sparkContext.getConf()
    base = (
        spark.conf.get("spark.railcast.state.dir", None)
        or spark.conf.get("spark.checkpoint.dir", None)
        or conf.get("spark.checkpoint.dir", None)
        or checkpoint_dir(spark)
    )
    return os.path.join(base.rstrip("/"), "railcast", name)
