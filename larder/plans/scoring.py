"""Jobs that choose a saved model, score products with it and examine its centres."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from larder.functions.parsing import to_key
from larder.operators import diagnostics
from larder.operators import prepare as prep
from larder.operators import scoring
from larder.operators.assignments import ensure_id
from larder.operators.imports import completed, newest_valid_values
from larder.operators.training import fit_held, fit_kmeans, held_for_training, training_cost
from larder.plans.common import (
    PRODUCT_VECTORS,
    RAW_PRODUCTS,
    centres,
    default_model,
    log,
    named_model,
    prepared_products,
    registry,
    scratch,
    table,
    uploaded_lines,
    written,
)
from larder.plans.features import prepare_features
from larder.sources import models as model_store
from larder.sources.models import KMEANS_MODEL, PIPELINE_MODEL, CentroidModel
from larder.sources.tables import read_first_existing, write_snapshot
from larder.spec import NUTRIENTS, FeatureSpec


# The feature datasets a scoring run looks for in its input folder, in the order it tries them.
FEATURE_DATASETS = ("features.parquet", "products_features.parquet", "products_sample.parquet")


def feature_candidates(folder: str) -> tuple[str, ...]:
    """The candidate feature datasets in ``folder``, in lookup order."""
    return tuple(f"{folder.rstrip('/')}/{name}" for name in FEATURE_DATASETS)


def dispatch_mode(columns: Sequence[str], model_kind: str | None, spec: FeatureSpec = NUTRIENTS,
                  case_sensitive: bool = False) -> str | None:
    """How a dataset with ``columns`` is scored by a model of ``model_kind``; None if it cannot be.

    Assembled ``features`` go to a centres-only model; any raw contract feature goes to a pipeline
    model. Names compare as ``case_sensitive`` says (Spark's default ignores case).
    """
    def fold(name: str) -> str:
        return name if case_sensitive else name.lower()

    present = {fold(c) for c in columns}
    if fold("features") in present and model_kind == KMEANS_MODEL:
        return KMEANS_MODEL
    if any(fold(n) in present for n in spec.names) and model_kind == PIPELINE_MODEL:
        return PIPELINE_MODEL
    return None


def _case_sensitive(spark: SparkSession) -> bool:
    return spark.conf.get("spark.sql.caseSensitive", "false").lower() == "true"


def score_auto(df: DataFrame, model: CentroidModel, spec: FeatureSpec = NUTRIENTS) -> tuple[DataFrame, str]:
    """Score ``df`` the way its columns and the model's kind allow; return rows and the mode."""
    mode = dispatch_mode(df.columns, model.kind, spec, _case_sensitive(df.sparkSession))
    if mode is None:
        raise ValueError(
            f"cannot score columns {df.columns} with {model.kind} {model.name!r}: expected 'features' "
            f"for a {KMEANS_MODEL} or any of {', '.join(spec.names)} for a {PIPELINE_MODEL}"
        )
    df = with_bigint_id(df)
    if mode == KMEANS_MODEL:
        return scoring.score_vectors(df, model), mode
    return scoring.score_prepared(as_contract(df, spec), spec, model), mode


def with_bigint_id(df: DataFrame) -> DataFrame:
    """``df`` with ``id`` as bigint, made up when there is none."""
    df = ensure_id(df)
    return df.withColumn("id", to_key(F.col("id"), df.schema["id"].dataType).cast("bigint"))


def as_contract(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """``df`` itself if it has every feature as a number, else its key and features conformed."""
    return prep.conform(df, spec) if set(spec.names) - set(df.columns) or prep.needs_parsing(df, spec) else df


def score_with_saved_model(spark: SparkSession, df: DataFrame, model_dir: str,
                           spec: FeatureSpec = NUTRIENTS) -> tuple[DataFrame, str]:
    """Score ``df`` with a model directory saved by Spark ML; return ``id, cluster`` and the mode.

    The loader follows the class in the saved metadata; the mode follows the input's columns as
    for registry models: ``features`` for a k-means model, raw contract features for a pipeline.
    """
    model, kind = model_store.load_spark_ml(spark, model_dir)
    mode = dispatch_mode(df.columns, kind, spec, _case_sensitive(spark))
    if mode is None:
        raise ValueError(
            f"cannot score columns {df.columns} with the {kind} at {model_dir}: expected 'features' for a "
            f"{KMEANS_MODEL} or any of {', '.join(spec.names)} for a {PIPELINE_MODEL}"
        )
    if mode == PIPELINE_MODEL and prep.needs_parsing(df, spec):
        df = prep.conform(ensure_id(df), spec)
    return scoring.score_with_spark_ml(df, model, kind), mode


def write_scores(spark: SparkSession, scored: DataFrame, path: str, mode: str) -> DataFrame:
    n = write_snapshot(scored, path)
    log.info("scored %d rows in mode %s into %s", n, mode, path)
    return spark.read.parquet(path)


def select_model(spark: SparkSession, root: str, override: str = "") -> DataFrame:
    """The saved model a scoring run uses, by the fixed lookup order: one row or an error."""
    model_store.choose_model(registry(spark, root), override)
    return model_store.select_model(registry(spark, root), override)


def score_dispatch_mode(spark: SparkSession, root: str, model: str | None = None,
                        datasets: Sequence[str] = (RAW_PRODUCTS, PRODUCT_VECTORS),
                        spec: FeatureSpec = NUTRIENTS) -> DataFrame:
    """For each dataset, the mode it is scored in with the chosen model, or NULL if it cannot be."""
    reg = registry(spark, root)
    if model is None:
        model = model_store.choose_model(reg)["model_name"]
    kind_row = reg.where(F.col("model_name") == model).select("model_kind").first()
    kind = kind_row[0] if kind_row else None
    rows = [(name, dispatch_mode(table(spark, root, name).columns, kind, spec, _case_sensitive(spark)))
            for name in datasets]
    schema = StructType([StructField("dataset", StringType(), False), StructField("mode", StringType(), True)])
    return spark.createDataFrame(rows, schema)


def score_features(spark: SparkSession, root: str, model: str | None = None,
                   features_candidates: Sequence[str] | None = None, scored_path: str | None = None,
                   spec: FeatureSpec = NUTRIENTS) -> DataFrame:
    """Assign every prepared product a cluster with a pipeline model and snapshot ``id, cluster``.

    The features dataset is the first of ``features_candidates`` that exists (see
    :func:`feature_candidates` for the usual order in an input folder; by default a fresh
    preparation of the product table); the model is the lookup's choice unless named.
    """
    if features_candidates is None:
        folder = scratch(spark, "score-features")
        prepare_features(spark, root, f"{folder}/features", spec)
        features_candidates = (f"{folder}/features",)
    features, path = read_first_existing(spark, *features_candidates)
    log.info("scoring features from %s", path)
    fitted = named_model(spark, root, model, PIPELINE_MODEL) if model else default_model(spark, root)
    scored, mode = score_auto(features, fitted, spec)
    out = scored_path or f"{scratch(spark, 'scores')}/scored"
    return write_scores(spark, scored, out, mode)


def score_completed_products(spark: SparkSession, root: str, model: str | None = None, scored_path: str | None = None,
                             spec: FeatureSpec = NUTRIENTS) -> DataFrame:
    """Prepared products, missing nutrients completed from uploaded lines, with their cluster.

    Each missing value is the newest valid one uploaded for the product. ``id, cluster`` replace the scored
    snapshot.
    """
    values = newest_valid_values(uploaded_lines(spark, root), spec)
    products = written(completed(prepared_products(spark, root, spec), values, spec), f"{scratch(spark, 'completed')}/products")
    fitted = named_model(spark, root, model, PIPELINE_MODEL) if model else default_model(spark, root)
    scored = scoring.score_prepared(products, spec, fitted, keep=("id", *spec.names))
    out = scored_path or f"{scratch(spark, 'completed-scores')}/scored"
    write_scores(spark, scored.select("id", "cluster"), out, PIPELINE_MODEL)
    return scored


def score_vectors(spark: SparkSession, root: str, model: str = "model_k9", scored_path: str | None = None) -> DataFrame:
    """Assign each valid pre-assembled vector the nearest centre of a centres-only model."""
    fitted = named_model(spark, root, model, KMEANS_MODEL)
    scored, mode = score_auto(table(spark, root, PRODUCT_VECTORS), fitted)
    out = scored_path or f"{scratch(spark, 'vector-scores')}/scored"
    return write_scores(spark, scored, out, mode)


def invalid_vectors(spark: SparkSession, root: str, dim: int = 7) -> DataFrame:
    """Assembled vectors a ``dim``-coordinate model cannot score, with the first reason found."""
    return scoring.invalid_vectors(table(spark, root, PRODUCT_VECTORS), dim)


def score_import_features(spark: SparkSession, root: str, model: str | None = None,
                          scored_path: str | None = None, spec: FeatureSpec = NUTRIENTS) -> DataFrame:
    """Prepare every uploaded line and score each kept one: ``upload_id, id, cluster``."""
    prepared = prep.prepare_features(uploaded_lines(spark, root), spec, keep=("upload_id",))
    fitted = named_model(spark, root, model, PIPELINE_MODEL) if model else default_model(spark, root)
    scored = scoring.score_prepared(prepared, spec, fitted, keep=("upload_id", "id"))
    out = scored_path or f"{scratch(spark, 'import-scores')}/scored"
    return write_scores(spark, scored, out, PIPELINE_MODEL)


def vectorize_features(spark: SparkSession, root: str, model: str = "kmeans_model",
                       spec: FeatureSpec = NUTRIENTS) -> DataFrame:
    """Prepared products as filled, scaled arrays in contract order: ``id, features``."""
    fitted = named_model(spark, root, model, PIPELINE_MODEL)
    return scoring.assemble(prepared_products(spark, root, spec), spec, fitted)


def cluster_sizes_by_model(spark: SparkSession, root: str, spec: FeatureSpec = NUTRIENTS) -> DataFrame:
    """Rows per cluster under every loadable pipeline model, from one scan of the products."""
    reg = registry(spark, root)
    fitted = [named_model(spark, root, name, PIPELINE_MODEL) for name in model_store.pipeline_models(reg)]
    return diagnostics.sizes_by_model(prepared_products(spark, root, spec), spec, fitted)


def model_agreement(spark: SparkSession, root: str, model_a: str = "kmeans_model", model_b: str = "legacy_k6",
                    spec: FeatureSpec = NUTRIENTS) -> DataFrame:
    """Cross-tabulation of the clusters two pipeline models give the same products."""
    a = named_model(spark, root, model_a, PIPELINE_MODEL)
    b = named_model(spark, root, model_b, PIPELINE_MODEL)
    return diagnostics.agreement(prepared_products(spark, root, spec), spec, a, b)


def model_registry_check(spark: SparkSession, root: str, spec: FeatureSpec = NUTRIENTS) -> DataFrame:
    """Whether each registered model can be loaded and applied to the feature contract."""
    return model_store.registry_check(registry(spark, root), centres(spark, root), len(spec))


def centre_distances(spark: SparkSession, root: str) -> DataFrame:
    """Euclidean distance between every pair of centres of each saved model."""
    return diagnostics.centre_pairs(centres(spark, root))


def ambiguous_assignments(spark: SparkSession, root: str, margin: float = 0.05, model: str | None = None,
                          spec: FeatureSpec = NUTRIENTS) -> DataFrame:
    """Products almost as close to a second centre as to their own."""
    fitted = named_model(spark, root, model, PIPELINE_MODEL) if model else default_model(spark, root)
    return diagnostics.ambiguous(prepared_products(spark, root, spec), spec, fitted, margin)


def within_cluster_cost(spark: SparkSession, root: str, model: str | None = None,
                        spec: FeatureSpec = NUTRIENTS) -> DataFrame:
    """Rows and summed squared distance to the centre, per cluster."""
    fitted = named_model(spark, root, model, PIPELINE_MODEL) if model else default_model(spark, root)
    return diagnostics.cluster_cost(prepared_products(spark, root, spec), spec, fitted)


def nearest_products_per_cluster(spark: SparkSession, root: str, n: int = 10, model: str | None = None,
                                 spec: FeatureSpec = NUTRIENTS) -> DataFrame:
    """The ``n`` products nearest each centre, as typical members."""
    fitted = named_model(spark, root, model, PIPELINE_MODEL) if model else default_model(spark, root)
    return diagnostics.nearest_members(prepared_products(spark, root, spec), spec, fitted, n)


def cluster_feature_profile(spark: SparkSession, root: str, model: str | None = None,
                            features: Sequence[str] = ("energy_100g", "fat_100g", "sugars_100g"),
                            spec: FeatureSpec = NUTRIENTS) -> DataFrame:
    """Rows and mean prepared nutrient values per cluster."""
    fitted = named_model(spark, root, model, PIPELINE_MODEL) if model else default_model(spark, root)
    return diagnostics.profile(prepared_products(spark, root, spec), spec, fitted, features)


def silhouette_score(spark: SparkSession, root: str, model: str | None = None,
                     spec: FeatureSpec = NUTRIENTS) -> DataFrame:
    """Mean silhouette of the prepared products under the model, squared Euclidean distance."""
    fitted = named_model(spark, root, model, PIPELINE_MODEL) if model else default_model(spark, root)
    xs = scoring.model_inputs(spec, fitted)
    vectors = prepared_products(spark, root, spec).select(
        *[x.alias(f"x{i}") for i, x in enumerate(xs)],
        scoring.nearest(xs, fitted)["cluster"].cast(IntegerType()).alias("cluster"),
    )
    return diagnostics.silhouette(vectors, len(xs))


def _training_vectors(spark: SparkSession, root: str, model: str, spec: FeatureSpec) -> DataFrame:
    return vectorize_features(spark, root, model, spec)


def train_kmeans(spark: SparkSession, root: str, k: int = 4, models_root: str | None = None,
                 seed: int = 1, fill_model: str = "kmeans_model", spec: FeatureSpec = NUTRIENTS) -> DataFrame:
    """Fit ``k`` centres to the filled, scaled products and save them as a centres-only model.

    The model goes to ``<models_root>/artifacts/kmeans/model_k<k>``. Output: ``cluster, center,
    n`` per centre.
    """
    vectors = _training_vectors(spark, root, fill_model, spec)
    fitted, table_ = fit_kmeans(vectors, k, seed)
    base = models_root or scratch(spark, "models")
    model_store.save_centroid_model(spark, f"{base}/artifacts/kmeans/model_k{k}", fitted)
    return table_


def choose_k_cost_curve(spark: SparkSession, root: str, ks: Sequence[int] = tuple(range(2, 9)),
                        seed: int = 1, fill_model: str = "kmeans_model", spec: FeatureSpec = NUTRIENTS) -> DataFrame:
    """Within-cluster cost (summed squared distance) of a k-means fit for each ``k``."""
    rows = []
    with held_for_training(_training_vectors(spark, root, fill_model, spec)) as vectors:
        for k in ks:
            fitted, _ = fit_held(vectors, k, seed)
            cost = training_cost(vectors, fitted).first()["cost"]
            rows.append((int(k), float(cost) if cost is not None else None))
    return spark.createDataFrame(rows, "k int, cost double")


def train_and_score(spark: SparkSession, root: str, k: int = 4, models_root: str | None = None,
                    seed: int = 1, fill_model: str = "kmeans_model", spec: FeatureSpec = NUTRIENTS) -> DataFrame:
    """Train a centres-only model, save it, reload it and assign every product: ``id, cluster``."""
    base = models_root or scratch(spark, "models")
    train_kmeans(spark, root, k, base, seed, fill_model, spec)
    saved = model_store.load_saved_model(spark, f"{base}/artifacts/kmeans/model_k{k}")
    vectors = _training_vectors(spark, root, fill_model, spec)
    return scoring.score_vectors(vectors, saved)
