"""Jobs that tell whether the default model still fits what is uploaded."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import monitoring, scoring
from larder.operators.prepare import prepare_features
from larder.plans.common import (
    ASSIGNMENT_HISTORY,
    default_model,
    default_model_saved_at,
    scratch,
    table,
    uploaded_lines,
    written,
)
from larder.session import run_time
from larder.spec import NUTRIENTS, FeatureSpec


def backtest_default_model(spark: SparkSession, root: str, spec: FeatureSpec = NUTRIENTS) -> DataFrame:
    """The history with the cluster the default model gives each product from the line known at each run.

    ``upload_id`` names that line, the newest one that preparation keeps; both are NULL without one.
    """
    lines = prepare_features(uploaded_lines(spark, root), spec, keep=("upload_id", "uploaded_at"))
    scored = scoring.score_prepared(lines, spec, default_model(spark, root), keep=("upload_id", "uploaded_at", "id"))
    history = table(spark, root, ASSIGNMENT_HISTORY).select("id", "processed_at", "cluster")
    return monitoring.with_newest_known(history, scored.withColumnRenamed("cluster", "model_cluster"), "model_cluster")


def upload_drift_since_training(spark: SparkSession, root: str, since: dt.datetime | None = None,
                                spec: FeatureSpec = NUTRIENTS) -> DataFrame:
    """How far each month's uploaded values lie from those known when the default model was saved.

    ``drift`` is the greatest difference between the two distribution functions: 0 for equal distributions, 1
    for separate ones, NULL without values from before ``since``.
    """
    start = default_model_saved_at(spark, root) if since is None else F.lit(run_time(since)).cast("timestamp")
    values = monitoring.dated_values(uploaded_lines(spark, root), spec, start)
    parts = written(monitoring.in_value_order(values), f"{scratch(spark, 'upload-drift')}/parts")
    return monitoring.greatest_share_gap(parts)
