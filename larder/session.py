"""Where jobs put intermediate tables: under the session's shared checkpoint folder.

A cluster names one shared folder in ``spark.checkpoint.dir``; every executor and the driver can
read it, so tables written there survive the loss of any executor. Nothing here falls back to a
machine-local temporary folder.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def context_checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder set on the session's context, or None (also for remote sessions)."""
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names; an error when it names none."""
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context_checkpoint_dir(spark)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_SETTING} is not set: name a folder every executor can reach, "
            "for example on the cluster's distributed file system"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder for one run's intermediate tables."""
    return f"{checkpoint_root(spark)}/larder-runs/{label}-{uuid.uuid4().hex[:12]}"


def run_time(at: dt.datetime | None = None) -> dt.datetime:
    """The one timestamp a publish run stamps on every row: ``at``, else now, in whole seconds UTC."""
    if at is None:
        at = dt.datetime.now(dt.timezone.utc)
    if at.tzinfo is None:
        at = at.replace(tzinfo=dt.timezone.utc)
    return at.astimezone(dt.timezone.utc).replace(microsecond=0)
