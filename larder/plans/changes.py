"""Runs that touch only part of the products or of the history: uploads, lines without keys, faulty runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import history as hist
from larder.operators import imports as imp
from larder.operators import prepare as prep
from larder.operators import scoring
from larder.plans.common import log, scratch, written
from larder.plans.imports import PRODUCT_COLUMNS, merge_into_table
from larder.plans.publish import HISTORY_SCHEMA, publish_batch, run_rows
from larder.session import run_time
from larder.sources import versions
from larder.sources.models import CentroidModel
from larder.sources.tables import write_snapshot
from larder.spec import NUTRIENTS, FeatureSpec


def withdraw_run(spark: SparkSession, history_path: str, run: dt.datetime | None = None) -> DataFrame:
    """Take the publish run stamped ``run``, by default the latest, out of the history.

    Returns ``id, withdrawn_cluster, restored_cluster, restored_at`` per removed row, with the latest row its
    product has left. The history gets a new version by one switch (see :mod:`larder.sources.versions`), so a
    stop leaves it whole. A time that no row has changes nothing.
    """
    history = versions.read_current(spark, history_path)
    if run is None:
        stamp = history.agg(F.unix_micros(F.max("processed_at"))).first()[0]
        wanted = F.timestamp_micros(F.lit(stamp).cast("bigint"))
    else:
        wanted = F.lit(run_time(run)).cast("timestamp")
    rest, report = hist.without_run(history, wanted)
    folder = scratch(spark, "withdraw")
    removed = write_snapshot(report, f"{folder}/withdrawn")
    if removed:
        left = versions.replace_table(rest, history_path)
        log.info("withdrew %d rows from %s; %d are left", removed, history_path, left)
    return spark.read.schema(report.schema).parquet(f"{folder}/withdrawn")


def refresh_from_imports(spark: SparkSession, products_path: str, imports: DataFrame, model: CentroidModel,
                         history_path: str, at: dt.datetime | None = None, spec: FeatureSpec = NUTRIENTS) -> DataFrame:
    """Merge uploaded lines into the product table and publish the clusters that they change.

    Only products with an uploaded line are prepared and scored, and of these only the ones published that
    are new to the history or whose cluster differs from their latest. Running it again with the same lines
    publishes nothing. Returns the rows appended: ``id, cluster, processed_at``.
    """
    at = run_time(at)
    folder = scratch(spark, "import-refresh")
    latest = written(imp.latest_per_key(imports, spec), f"{folder}/latest")
    merge_into_table(spark, products_path, imports, spec)
    # A merged product has all its values from its latest line.
    touched = prep.prepare_features(latest.select(spec.key, *PRODUCT_COLUMNS), spec)
    scored = scoring.score_prepared(touched, spec, model)
    path = versions.current_path(spark, history_path)
    last = hist.latest_per_product(spark.read.schema(HISTORY_SCHEMA).parquet(path)).select(
        "id", F.struct("cluster").alias("published")
    )
    changed = scored.join(last, "id", "left").where(
        F.col("published").isNull() | ~F.col("cluster").eqNullSafe(F.col("published.cluster"))
    )
    report = publish_batch(spark, written(changed.select("id", "cluster"), f"{folder}/changed"), path, at)
    log.info("%d products have a new or changed cluster", report.appended)
    return run_rows(spark, path, at)


def publish_unkeyed(spark: SparkSession, lines: DataFrame, model: CentroidModel, history_path: str, scored_path: str,
                    at: dt.datetime | None = None, spec: FeatureSpec = NUTRIENTS) -> DataFrame:
    """Score and publish lines of nutrients that have no product key; return the rows appended.

    Every line that preparation keeps gets a made-up id. These are written with the clusters to
    ``scored_path`` once and published from there, so that both places hold the same pairs even if tasks
    are lost. They are negative, unlike product keys, and may recur in another run.
    """
    at = run_time(at)
    numbered = lines.drop(spec.key).withColumn(spec.key, -1 - F.monotonically_increasing_id())
    scored = scoring.score_prepared(prep.prepare_features(numbered, spec), spec, model)
    write_snapshot(scored, scored_path)
    path = versions.current_path(spark, history_path)
    publish_batch(spark, spark.read.parquet(scored_path), path, at)
    return run_rows(spark, path, at)
