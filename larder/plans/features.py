"""Jobs that prepare products and measure the data before it reaches a model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.parsing import parse_key_text
from larder.operators import prepare as prep
from larder.operators import quality
from larder.plans.common import (
    RAW_PRODUCTS,
    log,
    prepared_products,
    registry,
    scratch,
    table,
    uploaded_lines,
)
from larder.sources.tables import write_snapshot
from larder.spec import NUTRIENTS, FeatureSpec


def write_features(spark: SparkSession, prepared: DataFrame, path: str) -> DataFrame:
    """Replace the features snapshot at ``path`` and return it as written.

    When no row survives, the snapshot still holds zero rows with every column.
    """
    n = write_snapshot(prepared, path)
    if n == 0:
        log.warning("no row survived preparation; wrote an empty features snapshot to %s", path)
    log.info("wrote %d prepared rows to %s", n, path)
    return spark.read.parquet(path)


def prepare_features(spark: SparkSession, root: str, features_path: str | None = None,
                     spec: FeatureSpec = NUTRIENTS) -> DataFrame:
    """Conform the relational product table to the contract and snapshot the valid rows.

    Output: ``id`` and the seven features as doubles, one row per source row that passes the
    range check. The source is scanned once: the row count comes from the write itself.
    """
    path = features_path or f"{scratch(spark, 'features')}/features"
    return write_features(spark, prepared_products(spark, root, spec), path)


def prepare_import_features(spark: SparkSession, root: str, features_path: str | None = None,
                            spec: FeatureSpec = NUTRIENTS) -> DataFrame:
    """Conform uploaded text lines (every copy) to the contract and snapshot the valid ones."""
    prepared = prep.prepare_features(uploaded_lines(spark, root), spec)
    path = features_path or f"{scratch(spark, 'import-features')}/features"
    return write_features(spark, prepared, path)


def write_quarantine(spark: SparkSession, rejected: DataFrame, path: str) -> DataFrame:
    n = write_snapshot(rejected, path)
    log.info("quarantined %d rows in %s", n, path)
    return spark.read.parquet(path)


def rejected_feature_rows(spark: SparkSession, root: str, quarantine_path: str | None = None,
                          spec: FeatureSpec = NUTRIENTS) -> DataFrame:
    """Source products that preparation drops, with the features that failed; written aside."""
    rejected = prep.rejected_rows(table(spark, root, RAW_PRODUCTS), spec)
    path = quarantine_path or f"{scratch(spark, 'rejected-products')}/quarantine"
    return write_quarantine(spark, rejected, path)


def rejected_import_rows(spark: SparkSession, root: str, quarantine_path: str | None = None,
                         spec: FeatureSpec = NUTRIENTS) -> DataFrame:
    """Uploaded lines that preparation drops: ``upload_id``, the key text as given, ``failed``."""
    rejected = prep.rejected_rows(uploaded_lines(spark, root), spec, keep=("upload_id",), raw_key=True)
    path = quarantine_path or f"{scratch(spark, 'rejected-imports')}/quarantine"
    return write_quarantine(spark, rejected, path)


def feature_check_counts(spark: SparkSession, root: str, spec: FeatureSpec = NUTRIENTS) -> DataFrame:
    """Per nutrient: uploaded values that are NULL, unparseable, out of range or valid."""
    return prep.check_counts(uploaded_lines(spark, root), spec)


def product_check_counts(spark: SparkSession, root: str, spec: FeatureSpec = NUTRIENTS) -> DataFrame:
    """Per nutrient of the relational product table: values NULL, out of range or valid.

    Features the table lacks count as NULL on every row.
    """
    return prep.check_counts(table(spark, root, RAW_PRODUCTS), spec)


def import_source_quality(spark: SparkSession, root: str, spec: FeatureSpec = NUTRIENTS) -> DataFrame:
    """Per upload channel: lines, lines kept and rejected by preparation, lines without a usable key.

    Every line counts, re-delivered copies included, as preparation sees them.
    """
    return prep.quality_by(uploaded_lines(spark, root), spec, "source")


def malformed_import_keys(spark: SparkSession, root: str) -> DataFrame:
    """Uploaded lines whose key text cannot become a 64-bit key: ``upload_id, id`` as given."""
    imports = uploaded_lines(spark, root)
    return imports.where(parse_key_text(F.col("id")).isNull()).select("upload_id", "id")


def feature_completeness(spark: SparkSession, root: str, spec: FeatureSpec = NUTRIENTS) -> DataFrame:
    """How often each feature is missing after preparation, which a model must fill."""
    return quality.completeness(prepared_products(spark, root, spec), spec)


def feature_summary(spark: SparkSession, root: str, spec: FeatureSpec = NUTRIENTS) -> DataFrame:
    """Count, minimum, maximum, mean and sample standard deviation of each prepared feature."""
    return quality.summary(prepared_products(spark, root, spec), spec)


def fit_imputer(spark: SparkSession, root: str, spec: FeatureSpec = NUTRIENTS) -> DataFrame:
    """Mean fill values per feature; NULL where a feature has no value to fit on."""
    return quality.feature_means(prepared_products(spark, root, spec), spec)


def fit_scaler(spark: SparkSession, root: str, fill: Sequence[float | None] | None = None,
               model: str = "kmeans_model", spec: FeatureSpec = NUTRIENTS) -> DataFrame:
    """Per-feature divisors: the sample standard deviation of each feature after filling.

    ``fill`` defaults to the fill values of the registry's ``model``.
    """
    if fill is None:
        row = registry(spark, root).where(F.col("model_name") == model).select("fill_values").first()
        if row is None or row[0] is None:
            raise LookupError(f"model {model!r} has no fill values in the registry")
        fill = list(row[0])
    return quality.filled_deviations(prepared_products(spark, root, spec), spec, fill)


def approx_feature_quantiles(spark: SparkSession, root: str, probabilities: Sequence[float] = (0.25, 0.5, 0.75),
                             rank_error: float = 0.01, spec: FeatureSpec = NUTRIENTS) -> DataFrame:
    """Quartiles of each prepared feature within a rank error."""
    return quality.approx_quantiles(prepared_products(spark, root, spec), spec, probabilities, rank_error)


def approx_median_fill_values(spark: SparkSession, root: str, rank_error: float = 0.001,
                              spec: FeatureSpec = NUTRIENTS) -> DataFrame:
    """Approximate median fill values, as a median-based imputer fits them."""
    return quality.approx_medians(prepared_products(spark, root, spec), spec, rank_error)


__all__ = [
    "approx_feature_quantiles",
    "approx_median_fill_values",
    "feature_check_counts",
    "feature_completeness",
    "feature_summary",
    "import_source_quality",
    "fit_imputer",
    "fit_scaler",
    "malformed_import_keys",
    "prepare_features",
    "product_check_counts",
    "prepare_import_features",
    "rejected_feature_rows",
    "rejected_import_rows",
]
