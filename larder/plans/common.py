"""Shared steps of the jobs: reading the warehouse folder, preparing products, loading models.

Jobs read their inputs from a folder of Parquet tables (``<root>/<table>.parquet``), so the
same code runs against any copy of the warehouse.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import assignments as asg
from larder.operators import prepare as prep
from larder.session import run_folder
from larder.sources.models import (
    PIPELINE_MODEL,
    CentroidModel,
    choose_model,
    load_registry_model,
)
from larder.sources.tables import read_table
from larder.spec import NUTRIENTS, FeatureSpec

log = logging.getLogger("larder")

RAW_PRODUCTS = "raw_products"
PRODUCT_IMPORTS = "product_imports"
PRODUCT_VECTORS = "product_vectors"
SCORED_PRODUCTS = "scored_products"
ASSIGNMENT_HISTORY = "assignment_history"
MODEL_REGISTRY = "model_registry"
KMEANS_CENTRES = "kmeans_centres"


def scratch(spark: SparkSession, label: str) -> str:
    """A fresh folder for one job's outputs under the session's shared checkpoint folder."""
    return run_folder(spark, label)


def accepted_and_rejected(spark: SparkSession, scored: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """The scored rows that the history accepts, and the others with their ``problem``.

    Rows without an id column get made-up ids; these are written to ``folder`` first, since made
    again they could differ. So are the counts by id, from which both parts are read.
    """
    rows = asg.assignments(scored)
    if prep.find_column(scored, "id") is None:
        rows = written(rows, f"{folder}/numbered")
    ids = written(asg.counted_ids(rows), f"{folder}/ids")
    return asg.publishable(rows, ids), asg.quarantined(rows, ids)


def written(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def uploaded_lines(spark: SparkSession, root: str) -> DataFrame:
    """The uploaded product lines, every re-delivered copy included."""
    return table(spark, root, PRODUCT_IMPORTS)


def prepared_products(spark: SparkSession, root: str, spec: FeatureSpec = NUTRIENTS) -> DataFrame:
    """The relational product table conformed to the contract, invalid rows dropped."""
    return prep.prepare_features(table(spark, root, RAW_PRODUCTS), spec)


def registry(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, MODEL_REGISTRY)


def centres(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, KMEANS_CENTRES)


def named_model(spark: SparkSession, root: str, name: str, kind: str | None = None) -> CentroidModel:
    return load_registry_model(registry(spark, root), centres(spark, root), name, kind)


def default_model(spark: SparkSession, root: str, override: str = "",
                  kind: str | None = PIPELINE_MODEL) -> CentroidModel:
    """The model the lookup order picks, loaded; ``kind`` (when given) must match."""
    entry = choose_model(registry(spark, root), override)
    return named_model(spark, root, entry["model_name"], kind)


def default_model_saved_at(spark: SparkSession, root: str, override: str = "") -> Column:
    """When the model that the lookup order picks was saved."""
    name = choose_model(registry(spark, root), override)["model_name"]
    saved = registry(spark, root).where(F.col("model_name") == name).select(F.unix_micros("saved_at")).first()[0]
    return F.timestamp_micros(F.lit(saved))
