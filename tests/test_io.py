"""Parquet snapshots and candidate inputs; JDBC reads and appends against in-process Derby."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F
from larder.sources.tables import read_first_existing, write_empty, write_snapshot

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_first_existing_candidate_wins(spark, scratch_dir):
    spark.range(3).write.parquet(f"{scratch_dir}/second")
    spark.range(5).write.parquet(f"{scratch_dir}/third")
    df, path = read_first_existing(spark, f"{scratch_dir}/first", f"{scratch_dir}/second", f"{scratch_dir}/third")
    assert path.endswith("second") and df.count() == 3
    with pytest.raises(FileNotFoundError, match="first"):
        read_first_existing(spark, f"{scratch_dir}/first", f"{scratch_dir}/none")
    assert read_first_existing(spark, f"{scratch_dir}/none", required=False) == (None, None)


def test_snapshot_replaces_and_counts(spark, scratch_dir):
    path = f"{scratch_dir}/snap"
    assert write_snapshot(spark.range(10), path) == 10
    assert write_snapshot(spark.range(4), path) == 4
    assert spark.read.parquet(path).count() == 4
    assert write_empty(spark.range(4).withColumn("x", F.lit(1.5)), path) == 0
    assert spark.read.parquet(path).columns == ["id", "x"]


def _derby(spark):
    url = f"jdbc:derby:memory:larder_{uuid.uuid4().hex[:8]};create=true"
    jvm = spark.sparkContext._jvm
    conn = jvm.java.sql.DriverManager.getConnection(url)
    return url, conn
