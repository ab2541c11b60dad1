"""Saved clustering models: the registry of what is on storage, the lookup order, and loading.

A model is small (a few centres of a few coordinates, plus fill values and divisors for a
pipeline model), so loading it means bringing those numbers to the driver once, after checking
their size, and writing them into the scoring plan as literals. Two storage forms are read:

* a model registry table (``model_name, location, model_kind, is_directory, k,
  distance_measure, fill_values, scale``) with a centres table (``model_name, cluster, center``);
* a directory holding a centres dataset written by :func:`save_centroid_model`, or a k-means
  model saved by Spark ML.
"""

from __future__ import annotations

import datetime as dt
import json
import warnings
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

KMEANS_MODEL = "kmeans_model"
PIPELINE_MODEL = "pipeline_model"

# Bound on what a model may bring to the driver and into a plan: centres times coordinates.
MAX_MODEL_VALUES = 100_000


@dataclass(frozen=True)
class CentroidModel:
    """A fitted nearest-centre model.

    ``kind`` is ``kmeans_model`` (centres only, applied to assembled vectors) or
    ``pipeline_model`` (fill missing values, divide by ``scale``, then pick the nearest centre).
    """

    name: str
    kind: str
    centres: tuple[tuple[float, ...], ...]
    distance: str = "euclidean"
    fill: tuple[float | None, ...] | None = None
    scale: tuple[float, ...] | None = None
    location: str | None = None

    @property
    def k(self) -> int:
        return len(self.centres)

    @property
    def dim(self) -> int:
        return len(self.centres[0]) if self.centres else 0


@dataclass(frozen=True)
class ModelLookup:
    """The fixed order in which a scoring run looks for its model.

    First an explicit override, then the default locations in order, then the greatest
    ``<prefix>*`` directory directly under ``artifacts_root`` in plain character order.
    """

    # The default model locations, in lookup order, then the folder of numbered models and the
    # prefix of their directory names.
    defaults: tuple[str, ...] = ("data/out/kmeans_model_fast", "data/out/kmeans_model")
    artifacts_root: str = "artifacts/kmeans"
    prefix: str = "model_k"


def _check_size(k: int, dim: int, name: str) -> None:
    if k * max(dim, 1) > MAX_MODEL_VALUES:
        raise ValueError(f"model {name!r} has {k} centres of {dim} values; limit is {MAX_MODEL_VALUES}")


def selection_rank(registry: DataFrame, override: str = "", lookup: ModelLookup = ModelLookup()) -> DataFrame:
    """Registry entries that the lookup could pick, each with its precedence ``rank`` (1 first)."""
    location = F.col("location")
    under_root = F.regexp_extract(
        location, "^" + lookup.artifacts_root.rstrip("/").replace(".", r"\.") + r"/([^/]+)$", 1
    )
    branches = []
    wanted = override.strip()
    if wanted:
        branches.append(((location == F.lit(wanted)) & F.col("is_directory"), 1))
    for i, path in enumerate(lookup.defaults):
        branches.append((location == F.lit(path), 2 + i))
    branches.append(
        (F.col("is_directory") & under_root.startswith(lookup.prefix), 2 + len(lookup.defaults))
    )
    rank = None
    for condition, value in branches:
        rank = F.when(condition, F.lit(value)) if rank is None else rank.when(condition, F.lit(value))
    return registry.withColumn("rank", rank).where(F.col("rank").isNotNull())


def select_model(registry: DataFrame, override: str = "", lookup: ModelLookup = ModelLookup()) -> DataFrame:
    """The one registry entry a scoring run uses: ``model_name, location, model_kind``.

    Empty when nothing matches. Within the last step the greatest location wins, so
    ``model_k9`` beats ``model_k10``.
    """
    ranked = selection_rank(registry, override, lookup)
    return (
        ranked.orderBy(F.col("rank"), F.col("location").desc())
        .limit(1)
        .select("model_name", "location", "model_kind")
    )


def choose_model(registry: DataFrame, override: str = "", lookup: ModelLookup = ModelLookup()):
    """Resolve the lookup to one registry row, warning about an override that does not apply."""
    wanted = override.strip()
    if wanted:
        hit = registry.where((F.col("location") == wanted) & F.col("is_directory")).limit(1).collect()
        if not hit:
            warnings.warn(f"model override {wanted!r} is not a saved model directory; ignored", stacklevel=2)
    row = select_model(registry, override, lookup).first()
    if row is None:
        listing = "\n  - ".join(lookup.defaults)
        raise FileNotFoundError(f"no saved model found; expected one of:\n  - {listing}")
    return row


def load_registry_model(registry: DataFrame, centres: DataFrame, name: str,
                        kind: str | None = None) -> CentroidModel:
    """Load model ``name`` from the registry and centres tables.

    A location that is not a directory cannot be loaded, and ``kind``, when given, must match.
    """
    entries = registry.where(F.col("model_name") == name).limit(2).collect()
    if len(entries) != 1:
        raise LookupError(f"model {name!r} is not in the registry" if not entries
                          else f"model {name!r} is registered twice")
    entry = entries[0]
    if not entry["is_directory"]:
        raise ValueError(f"model {name!r} at {entry['location']!r} is a plain file and cannot be loaded")
    if kind is not None and entry["model_kind"] != kind:
        raise ValueError(f"model {name!r} is a {entry['model_kind']}, not a {kind}")
    k = int(entry["k"])
    _check_size(k, len(entry["fill_values"] or []) or 1, name)
    rows = (
        centres.where(F.col("model_name") == name)
        .select("cluster", "center")
        .dropDuplicates(["cluster"])
        .limit(k + 1)
        .collect()
    )
    by_index = {int(r["cluster"]): tuple(float(v) for v in r["center"]) for r in rows}
    if sorted(by_index) != list(range(k)):
        raise ValueError(f"model {name!r} declares {k} centres but stores clusters {sorted(by_index)}")
    ordered = tuple(by_index[i] for i in range(k))
    _check_size(k, len(ordered[0]), name)
    fill = tuple(entry["fill_values"]) if entry["fill_values"] is not None else None
    scale = tuple(float(s) for s in entry["scale"]) if entry["scale"] is not None else None
    if scale is not None and any(s == 0.0 for s in scale):
        raise ValueError(f"model {name!r} divides by zero at some position of its scale")
    return CentroidModel(
        name=name,
        kind=entry["model_kind"],
        centres=ordered,
        distance=entry["distance_measure"],
        fill=fill,
        scale=scale,
        location=entry["location"],
    )


def registry_check(registry: DataFrame, centres: DataFrame, dim: int) -> DataFrame:
    """Per registry entry: ``model_name, model_kind, k, n_centres, n_bad_centres, loadable``.

    ``n_centres`` counts the distinct stored cluster indexes inside ``0 .. k-1``;
    ``n_bad_centres`` those whose centre is not ``dim`` finite numbers. A model is loadable when
    its location is a directory, all ``k`` centres are stored and sound, and a pipeline model has
    ``dim`` fill values and ``dim`` non-zero divisors. Repeated centre rows count once.
    """
    stored = centres.dropDuplicates(["model_name", "cluster"])
    bad = (F.size("center") != dim) | F.exists("center", lambda x: x.isNull() | F.isnan(x))
    per_model = stored.groupBy("model_name").agg(
        F.collect_set("cluster").alias("__clusters"), F.count_if(bad).alias("n_bad_centres")
    )
    entries = registry.join(per_model, "model_name", "left")
    in_range = F.filter(F.coalesce("__clusters", F.array().cast("array<int>")),
                        lambda c: (c >= 0) & (c < F.col("k")))
    n_centres = F.size(in_range).cast("bigint")
    n_bad = F.coalesce(F.col("n_bad_centres"), F.lit(0)).cast("bigint")
    sound_pipeline = (
        (F.size("fill_values") == dim)
        & (F.size("scale") == dim)
        & ~F.exists("scale", lambda x: x.isNull() | (x == 0))
    )
    loadable = (
        F.col("is_directory")
        & (n_centres == F.col("k"))
        & (n_bad == 0)
        & ((F.col("model_kind") == KMEANS_MODEL) | ((F.col("model_kind") == PIPELINE_MODEL) & sound_pipeline))
    )
    return entries.select(
        "model_name", "model_kind", "k", n_centres.alias("n_centres"), n_bad.alias("n_bad_centres"),
        F.coalesce(loadable, F.lit(False)).alias("loadable"),
    )


def registered(registry: DataFrame, centres: DataFrame, model: CentroidModel,
               saved_at: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """The registry and centres tables with ``model`` in place of any at its location or with its name."""
    spark = registry.sparkSession
    gone = (F.col("location") == model.location) | (F.col("model_name") == model.name)
    names = [r[0] for r in registry.where(gone).select("model_name").collect()]
    entry = {
        "model_name": model.name, "location": model.location, "model_kind": model.kind, "is_directory": True,
        "k": model.k, "distance_measure": model.distance, "saved_at": saved_at,
        "fill_values": None if model.fill is None else list(model.fill),
        "scale": None if model.scale is None else list(model.scale),
    }
    added = spark.createDataFrame([tuple(entry[c] for c in registry.columns)], registry.schema)
    rows = [(model.name, i, list(c)) for i, c in enumerate(model.centres)]
    new_centres = spark.createDataFrame(rows, "model_name string, cluster int, center array<double>")
    others = centres.where(~F.col("model_name").isin([*names, model.name]))
    return registry.where(~gone).unionByName(added), others.select(*new_centres.columns).union(new_centres)


def pipeline_models(registry: DataFrame) -> list[str]:
    """Names of every loadable pipeline model in the registry, in name order."""
    names = registry.where((F.col("model_kind") == PIPELINE_MODEL) & F.col("is_directory")).select("model_name")
    return [r[0] for r in names.orderBy("model_name").collect()]


CENTRES_SCHEMA = StructType(
    [StructField("cluster", IntegerType(), False), StructField("center", ArrayType(DoubleType()), False)]
)
META_SCHEMA = StructType([StructField("key", StringType(), False), StructField("value", StringType(), True)])


def save_centroid_model(spark: SparkSession, path: str, model: CentroidModel) -> None:
    """Save a model as two small Parquet datasets under ``path``: ``centres`` and ``meta``."""
    centres = spark.createDataFrame(
        [(i, [float(v) for v in c]) for i, c in enumerate(model.centres)], CENTRES_SCHEMA
    )
    meta = {
        "model_name": model.name,
        "model_kind": model.kind,
        "k": str(model.k),
        "distance_measure": model.distance,
        "fill_values": json.dumps(list(model.fill)) if model.fill is not None else None,
        "scale": json.dumps(list(model.scale)) if model.scale is not None else None,
    }
    centres.coalesce(1).write.mode("overwrite").parquet(f"{path}/centres")
    spark.createDataFrame(list(meta.items()), META_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{path}/meta"
    )


def load_saved_model(spark: SparkSession, path: str) -> CentroidModel:
    """Load a model saved by :func:`save_centroid_model`, or a k-means model saved by Spark ML."""
    try:
        meta = {r["key"]: r["value"] for r in spark.read.parquet(f"{path}/meta").collect()}
    except Exception:
        meta = None
    if meta is not None:
        k = int(meta["k"])
        _check_size(k, 1, path)
        rows = spark.read.parquet(f"{path}/centres").limit(k + 1).collect()
        by_index = {int(r["cluster"]): tuple(float(v) for v in r["center"]) for r in rows}
        if sorted(by_index) != list(range(k)):
            raise ValueError(f"model at {path} declares {k} centres but stores clusters {sorted(by_index)}")
        _check_size(k, len(by_index.get(0, ())), path)
        return CentroidModel(
            name=meta.get("model_name") or path.rstrip("/").rsplit("/", 1)[-1],
            kind=meta["model_kind"],
            centres=tuple(by_index[i] for i in range(k)),
            distance=meta["distance_measure"],
            fill=tuple(json.loads(meta["fill_values"])) if meta.get("fill_values") else None,
            scale=tuple(json.loads(meta["scale"])) if meta.get("scale") else None,
            location=path,
        )
    from pyspark.ml.clustering import KMeansModel

    fitted = KMeansModel.load(path)
    centres = tuple(tuple(float(v) for v in c) for c in fitted.clusterCenters())
    _check_size(len(centres), len(centres[0]) if centres else 0, path)
    return CentroidModel(
        name=path.rstrip("/").rsplit("/", 1)[-1],
        kind=KMEANS_MODEL,
        centres=centres,
        distance=fitted.getDistanceMeasure(),
        location=path,
    )


SPARK_ML_KMEANS = "org.apache.spark.ml.clustering.KMeansModel"
SPARK_ML_PIPELINE = "org.apache.spark.ml.PipelineModel"


def spark_ml_class(spark: SparkSession, path: str) -> str:
    """The class named in the metadata of a model directory saved by Spark ML."""
    line = spark.read.text(f"{path}/metadata").first()
    if line is None:
        raise ValueError(f"{path} holds no Spark ML metadata")
    return json.loads(line[0])["class"]


def load_spark_ml(spark: SparkSession, path: str):
    """Load a saved Spark ML k-means model or pipeline, choosing the loader from its metadata.

    Returns ``(model, kind)`` with ``kind`` one of ``kmeans_model`` and ``pipeline_model``; any
    other class, or a failure to load, is reported as it is.
    """
    from pyspark.ml import PipelineModel
    from pyspark.ml.clustering import KMeansModel

    cls = spark_ml_class(spark, path)
    if cls == SPARK_ML_KMEANS:
        return KMeansModel.load(path), KMEANS_MODEL
    if cls == SPARK_ML_PIPELINE:
        return PipelineModel.load(path), PIPELINE_MODEL
    raise ValueError(f"{path} holds a {cls}, neither a k-means model nor a pipeline")
