"""Per-feature statistics of prepared products, each computed in a single scan.

Every statistic of every feature is one aggregate of one ``agg`` call, so Spark reads the data
once and combines partial results map-side; the one-row result is then turned into one row per
feature.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.spec import FeatureSpec


def _per_feature(totals: DataFrame, spec: FeatureSpec, fields: dict[str, str],
                 names: Sequence[str] | None = None) -> DataFrame:
    """Turn one row of ``<feature>__<stat>`` columns into one row per feature."""
    chosen = list(names) if names is not None else spec.names
    rows = F.array(
        *[
            F.struct(
                F.lit(n).alias("feature"),
                F.lit(spec.position(n)).alias("position"),
                *[F.col(f"{n}__{stat}").cast(kind).alias(stat) for stat, kind in fields.items()],
            )
            for n in chosen
        ]
    )
    return totals.select(F.inline(rows))


def summary(prepared: DataFrame, spec: FeatureSpec) -> DataFrame:
    """``feature, n, min, max, mean, stddev`` (sample deviation) ignoring NULLs."""
    aggs: list[Column] = []
    for n in spec.names:
        c = F.col(n)
        aggs += [
            F.count(c).alias(f"{n}__n"),
            F.min(c).alias(f"{n}__min"),
            F.max(c).alias(f"{n}__max"),
            F.avg(c).alias(f"{n}__mean"),
            F.stddev_samp(c).alias(f"{n}__stddev"),
        ]
    fields = {"n": "bigint", "min": "double", "max": "double", "mean": "double", "stddev": "double"}
    return _per_feature(prepared.agg(*aggs), spec, fields).drop("position")


def completeness(prepared: DataFrame, spec: FeatureSpec) -> DataFrame:
    """``feature, n_rows, n_null, null_share``; the share is NULL when there are no rows."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(F.col(n).isNull()).alias(f"{n}__n_null") for n in spec.names]
    totals = prepared.agg(*aggs).withColumns({f"{n}__n_rows": F.col("__rows") for n in spec.names})
    out = _per_feature(totals, spec, {"n_rows": "bigint", "n_null": "bigint"}).drop("position")
    share = F.when(F.col("n_rows") > 0, F.col("n_null") / F.col("n_rows"))
    return out.withColumn("null_share", share.cast("double"))


def feature_means(prepared: DataFrame, spec: FeatureSpec) -> DataFrame:
    """``feature, position, fill_value``: the mean of each feature, NULL when it has no value."""
    totals = prepared.agg(*[F.avg(n).alias(f"{n}__fill_value") for n in spec.names])
    return _per_feature(totals, spec, {"fill_value": "double"})


def filled_deviations(prepared: DataFrame, spec: FeatureSpec, fill: Sequence[float | None]) -> DataFrame:
    """``feature, position, scale``: sample standard deviation of each feature after filling.

    0 for a constant column, NULL with fewer than two rows.
    """
    aggs = []
    for n, f in zip(spec.names, fill, strict=True):
        x = F.col(n) if f is None else F.coalesce(F.col(n), F.lit(float(f)))
        aggs.append(F.stddev_samp(x).alias(f"{n}__scale"))
    return _per_feature(prepared.agg(*aggs), spec, {"scale": "double"})


def approx_quantiles(prepared: DataFrame, spec: FeatureSpec, probabilities: Sequence[float],
                     rank_error: float) -> DataFrame:
    """``feature, p, value`` from Spark's Greenwald-Khanna summaries, within ``rank_error``.

    Each summary has a bounded size, so the estimate is map-side combined at any scale. Features
    with no value are absent.
    """
    accuracy = max(int(2.0 / rank_error), 10_000)
    probs = [float(p) for p in probabilities]
    aggs = []
    for n in spec.names:
        aggs.append(F.percentile_approx(n, probs, accuracy).alias(f"{n}__q"))
    totals = prepared.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(n).alias("feature"), F.col(f"{n}__q").alias("q"))
            for n in spec.names
        ]
    )
    per_feature = totals.select(F.inline(rows)).where(F.col("q").isNotNull())
    return per_feature.select(
        "feature",
        F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("q").alias("value"))),
    )


def approx_medians(prepared: DataFrame, spec: FeatureSpec, rank_error: float = 0.001) -> DataFrame:
    """``feature, position, fill_value``: approximate medians, as a median-based imputer fits."""
    accuracy = max(int(2.0 / rank_error), 10_000)
    totals = prepared.agg(*[F.percentile_approx(n, 0.5, accuracy).alias(f"{n}__fill_value") for n in spec.names])
    return _per_feature(totals, spec, {"fill_value": "double"}).where(F.col("fill_value").isNotNull())
