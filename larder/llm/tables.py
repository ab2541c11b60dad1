"""Intermediate tables and text columns shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.session import run_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read back.

    Later steps read the files instead of recomputing, and a lost executor costs only its own tasks.
    """
    path = f"{run_folder(df.sparkSession, label)}/{label}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8(name: str) -> Column:
    """A text column as its UTF-8 bytes, which Python steps split and hash without decoding."""
    return F.col(f"`{name}`").cast("binary")


def in_parts(batches: Iterator[pa.RecordBatch], rows: int = 2000) -> Iterator[pa.RecordBatch]:
    """The same rows, fewer at a time, so that what a step makes of them stays small."""
    for batch in batches:
        for start in range(0, max(batch.num_rows, 1), rows):
            yield batch.slice(start, rows)
