"""Jobs over uploaded product lines: de-duplication, latest state per product, upserts, volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators import imports as imp
from larder.plans.common import RAW_PRODUCTS, log, scratch, table, uploaded_lines
from larder.sources import versions
from larder.sources.tables import write_snapshot
from larder.spec import NUTRIENTS, FeatureSpec

# The columns of the relational product table that an upload updates.
PRODUCT_COLUMNS = ("name", "energy_100g", "fat_100g", "sugars_100g")


def imports_latest_per_product(spark: SparkSession, root: str, spec: FeatureSpec = NUTRIENTS) -> DataFrame:
    """The most recent uploaded line per product key, with parsed (unchecked) nutrient values."""
    return imp.latest_per_key(uploaded_lines(spark, root), spec)


def dedupe_import_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct uploaded line once: re-delivered copies collapse."""
    return imp.distinct_lines(uploaded_lines(spark, root))


def late_import_counts(spark: SparkSession, root: str, lateness_hours: float = 24.0) -> DataFrame:
    """Per channel: lines, lines later than ``lateness_hours`` after recording, longest delay."""
    return imp.late_counts(uploaded_lines(spark, root), lateness_hours)


def import_volume_by_day(spark: SparkSession, root: str, spec: FeatureSpec = NUTRIENTS) -> DataFrame:
    """Lines and distinct product keys per UTC day of recording and channel."""
    return imp.volume_by_day(uploaded_lines(spark, root), spec)


def merged_products(products: DataFrame, imports: DataFrame, spec: FeatureSpec = NUTRIENTS) -> DataFrame:
    """The product table after upserting the latest uploaded line of every key."""
    latest = imp.latest_per_key(imports, spec)
    return imp.merge_latest(products, latest, PRODUCT_COLUMNS, key=spec.key)


def merge_into_table(spark: SparkSession, products_path: str, imports: DataFrame,
                     spec: FeatureSpec = NUTRIENTS) -> int:
    """Upsert uploaded lines into the product table stored at ``products_path``.

    The merged table becomes its new version (see :mod:`larder.sources.versions`), so readers of
    ``versions.read_current`` meet the old table or the whole new one. Repeating the merge with the same
    lines leaves the table's rows unchanged. Returns the number of products afterwards.
    """
    n = versions.replace_table(merged_products(versions.read_current(spark, products_path), imports, spec), products_path)
    log.info("product table %s now holds %d products", products_path, n)
    return n


def merge_imports_into_raw_products(spark: SparkSession, root: str, target_path: str | None = None,
                                    spec: FeatureSpec = NUTRIENTS) -> DataFrame:
    """Upsert each product's latest uploaded line into the product table.

    The merged table is written to ``target_path`` (by default a fresh folder) and returned as
    written: ``id, name, energy_100g, fat_100g, sugars_100g``, one row per product.
    """
    merged = merged_products(table(spark, root, RAW_PRODUCTS), uploaded_lines(spark, root), spec)
    path = target_path or f"{scratch(spark, 'merged-products')}/raw_products"
    n = write_snapshot(merged, path)
    log.info("merged product table holds %d products", n)
    return spark.read.parquet(path)
