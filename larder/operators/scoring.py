"""Assigning rows to the nearest centre of a saved model.

A pipeline model fills each missing feature with its fill value, divides by its scale and picks
the nearest centre; a centres-only model scores vectors assembled elsewhere. Both are row-wise
projections whose centres are literals in the plan, so scoring is a narrow transformation: no
shuffle, no Python, and Catalyst can still prune columns and push filters below it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from larder.functions.geometry import (
    EUCLIDEAN,
    centre_distances,
    nearest_centre,
    ranked_centres,
    squared_distance,
)
from larder.functions.parsing import to_key
from larder.sources.models import KMEANS_MODEL, PIPELINE_MODEL, CentroidModel
from larder.spec import FeatureSpec

# Reasons an assembled vector cannot be scored, in the order they are checked.
NULL_VECTOR = "null_vector"
WRONG_LENGTH = "wrong_length"
NULL_ELEMENT = "null_element"
NAN_ELEMENT = "nan_element"


def model_inputs(spec: FeatureSpec, model: CentroidModel) -> list[Column]:
    """The values a pipeline model compares with its centres: filled, then divided by the scale."""
    if model.kind != PIPELINE_MODEL:
        raise ValueError(f"model {model.name!r} is a {model.kind}; raw features need a {PIPELINE_MODEL}")
    if model.dim != len(spec):
        raise ValueError(f"model {model.name!r} has {model.dim} coordinates for {len(spec)} features")
    fill = model.fill or (None,) * len(spec)
    scale = model.scale or (1.0,) * len(spec)
    cols = []
    for name, f, s in zip(spec.names, fill, scale, strict=True):
        x = F.col(name) if f is None else F.coalesce(F.col(name), F.lit(float(f)))
        cols.append(x if s == 1.0 else x / F.lit(float(s)))
    return cols


def vector_elements(column: str, dim: int) -> list[Column]:
    """The first ``dim`` elements of an array column; out-of-range positions read as NULL."""
    return [F.get(F.col(column), i) for i in range(dim)]


def assemble(df: DataFrame, spec: FeatureSpec, model: CentroidModel, key: str = "id") -> DataFrame:
    """Rows ``key, features``: the filled and scaled contract features as one double array."""
    return df.select(key, F.array(*model_inputs(spec, model)).alias("features"))


def nearest(xs: Sequence[Column], model: CentroidModel) -> Column:
    """``struct(d, cluster)`` of the model's nearest centre; ``d`` is its squared or cosine distance."""
    return nearest_centre(centre_distances(xs, model.centres, model.distance))


def assign(df: DataFrame, xs: Sequence[Column], model: CentroidModel, keep: Sequence[str],
           name: str = "cluster") -> DataFrame:
    """``keep`` columns plus the index of the nearest centre, as int."""
    return df.select(*keep, nearest(xs, model)["cluster"].cast(IntegerType()).alias(name))


def score_prepared(df: DataFrame, spec: FeatureSpec, model: CentroidModel,
                   keep: Sequence[str] = ("id",)) -> DataFrame:
    """Score prepared rows with a pipeline model: ``keep`` columns and ``cluster``. None is dropped."""
    return assign(df, model_inputs(spec, model), model, keep)


def vector_problem(column: str, dim: int) -> Column:
    """Why an assembled vector cannot be scored, or NULL when it can."""
    v = F.col(column)
    return (
        F.when(v.isNull(), F.lit(NULL_VECTOR))
        .when(F.size(v) != dim, F.lit(WRONG_LENGTH))
        .when(F.exists(v, lambda x: x.isNull()), F.lit(NULL_ELEMENT))
        .when(F.exists(v, lambda x: F.isnan(x)), F.lit(NAN_ELEMENT))
    )


def invalid_vectors(df: DataFrame, dim: int, key: str = "id", column: str = "features") -> DataFrame:
    """Rows whose vector a ``dim``-coordinate model cannot score: ``key, reason``."""
    reason = vector_problem(column, dim)
    return df.select(key, reason.alias("reason")).where(F.col("reason").isNotNull())


def score_vectors(df: DataFrame, model: CentroidModel, key: str = "id", column: str = "features") -> DataFrame:
    """Score assembled vectors with a centres-only model; unusable vectors are left out.

    Every row is either scored here or listed by :func:`invalid_vectors`, never both.
    """
    if model.kind != KMEANS_MODEL:
        raise ValueError(f"model {model.name!r} is a {model.kind}; vectors need a {KMEANS_MODEL}")
    valid = df.where(vector_problem(column, model.dim).isNull())
    return assign(valid, vector_elements(column, model.dim), model, [key])


def score_with_spark_ml(df: DataFrame, model, kind: str, key: str = "id") -> DataFrame:
    """Score with a loaded Spark ML model: ``key`` as bigint (made up when absent), ``cluster`` as int.

    A k-means model reads the ``features`` column (arrays are converted to vectors); a pipeline
    reads whatever columns its stages need. Rows the model cannot score fail the job, as Spark
    ML decides.
    """
    from pyspark.ml.functions import array_to_vector

    if kind == KMEANS_MODEL and "features" in df.columns:
        feature_type = df.schema["features"].dataType.simpleString()
        if feature_type.startswith("array"):
            df = df.withColumn("features", array_to_vector(F.col("features")))
    last = model if kind == KMEANS_MODEL else model.stages[-1]
    out_col = last.getPredictionCol() if last.hasParam("predictionCol") else "prediction"
    # A column left from an earlier run must not stand in for the model's own output.
    scored = model.transform(df.drop(out_col))
    if key not in scored.columns:
        scored = scored.withColumn(key, F.monotonically_increasing_id())
    own_key = to_key(F.col(key), scored.schema[key].dataType).cast(LongType())
    return scored.select(own_key.alias(key), F.col(out_col).cast(IntegerType()).alias("cluster"))


def runner_up(df: DataFrame, xs: Sequence[Column], model: CentroidModel, keep: Sequence[str]) -> DataFrame:
    """Nearest and second-nearest centres with their Euclidean distances ``d1 <= d2``.

    With a single centre the runner-up and ``d2`` are NULL.
    """
    if model.distance != EUCLIDEAN:
        raise ValueError("runner-up distances are Euclidean; the model must be Euclidean")
    ranked = ranked_centres([squared_distance(xs, c) for c in model.centres])
    first, second = F.get(F.col("__ranked"), 0), F.get(F.col("__ranked"), 1)
    return df.select(*keep, ranked.alias("__ranked")).select(
        *keep,
        first["cluster"].cast(IntegerType()).alias("cluster"),
        second["cluster"].cast(IntegerType()).alias("runner_up"),
        F.sqrt(first["d"]).alias("d1"),
        F.sqrt(second["d"]).alias("d2"),
    )


def with_distance_to_own_centre(df: DataFrame, xs: Sequence[Column], model: CentroidModel,
                                keep: Sequence[str]) -> DataFrame:
    """``keep``, ``cluster`` and ``sqdist``: squared Euclidean distance to the assigned centre.

    The assignment follows the model's own measure; the spread is always measured Euclidean. For a
    Euclidean model the nearest centre's distance is that spread already.
    """
    near = nearest(xs, model)
    cluster = near["cluster"].cast(IntegerType()).alias("cluster")
    if model.distance == EUCLIDEAN:
        return df.select(*keep, cluster, near["d"].alias("sqdist"))
    staged = df.select(*keep, *[x.alias(f"__x{i}") for i, x in enumerate(xs)], cluster)
    own = [F.col(f"__x{i}") for i in range(len(xs))]
    spread = None
    for i, centre in enumerate(model.centres):
        d = squared_distance(own, centre)
        spread = F.when(F.col("cluster") == i, d) if spread is None else spread.when(F.col("cluster") == i, d)
    return staged.select(*keep, "cluster", spread.alias("sqdist"))
