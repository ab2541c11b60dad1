"""Stored tables that are replaced as a whole by one switch.

A new version is written in full beside the table, and only then named in a list of switches. Adding a
line to that list makes one file appear, so a reader meets the old version or the new one, never a part,
wherever a run stops. Older versions stay as they are. Only one run may replace a table at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.sources.tables import read_if_present, write_snapshot

SWITCH = "number bigint, folder string"


def _switches(path: str) -> str:
    return f"{path.rstrip('/')}.versions/switches"


def _newest(spark: SparkSession, path: str):
    switches = read_if_present(spark, _switches(path), SWITCH)
    return None if switches is None else switches.orderBy(F.desc("number")).first()


def current_path(spark: SparkSession, path: str) -> str:
    """Where the newest version of the table at ``path`` lies: ``path`` itself until it is first replaced."""
    newest = _newest(spark, path)
    return path if newest is None else newest["folder"]


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of the table at ``path``."""
    return spark.read.parquet(current_path(spark, path))


def write_version(df: DataFrame, path: str) -> tuple[str, int]:
    """Write a new version without switching to it; return its folder and number of rows."""
    folder = f"{path.rstrip('/')}.versions/{uuid.uuid4().hex}"
    return folder, write_snapshot(df, folder)


def switch(spark: SparkSession, path: str, folder: str) -> None:
    """Make the version in ``folder`` the current one."""
    newest = _newest(spark, path)
    line = [(newest["number"] + 1 if newest else 1, folder)]
    spark.createDataFrame(line, SWITCH).coalesce(1).write.mode("append").parquet(_switches(path))


def replace_table(df: DataFrame, path: str) -> int:
    """Replace the table at ``path``, which ``df`` may be read from; return its number of rows."""
    folder, rows = write_version(df, path)
    switch(df.sparkSession, path, folder)
    return rows
