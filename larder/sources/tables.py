"""Parquet datasets: reading tables by name, choosing among candidate inputs, writing snapshots.

Paths may live on any file system Spark can reach; existence is learned from Spark's own reader
instead of the driver's local disk.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables, with the schema in its files."""
    return spark.read.parquet(table_path(root, name))


def _is_missing_path(error: AnalysisException) -> bool:
    condition = error.getCondition() or ""
    return condition == "PATH_NOT_FOUND" or "Path does not exist" in str(error)


def read_if_present(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame | None:
    """The dataset at ``path``, or None where nothing is; any other problem is an error."""
    try:
        return (spark.read.schema(schema) if schema is not None else spark.read).parquet(path)
    except AnalysisException as error:
        if not _is_missing_path(error):
            raise
        return None


def read_first_existing(
    spark: SparkSession, *candidates: str, required: bool = True
) -> tuple[DataFrame | None, str | None]:
    """Scan the first candidate dataset that exists; the others are never read or unioned.

    When none exists, a required read fails naming every candidate and an optional one returns
    ``(None, None)``.
    """
    for path in candidates:
        try:
            return spark.read.parquet(path), path
        except AnalysisException as error:
            if not _is_missing_path(error):
                raise
    if required:
        listing = "\n  - ".join(candidates)
        raise FileNotFoundError(f"no input dataset found; expected one of:\n  - {listing}")
    return None, None


def write_snapshot(df: DataFrame, path: str) -> int:
    """Replace the dataset at ``path`` with ``df`` and return the number of rows written.

    The count is observed during the write itself, so the input is scanned once. A frame with no
    rows still leaves a readable dataset carrying the full schema.
    """
    seen = Observation("snapshot")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return int(seen.get["rows"])


def append_rows(df: DataFrame, path: str) -> int:
    """Append ``df`` to the dataset at ``path`` (created when absent); return rows appended."""
    seen = Observation("append")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(path)
    return int(seen.get["rows"])


def write_empty(df: DataFrame, path: str) -> int:
    """Replace the dataset at ``path`` with zero rows that keep ``df``'s full schema."""
    return write_snapshot(df.limit(0), path)
