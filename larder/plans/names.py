"""Jobs that read product names: what clusters hold, what names tell of products, and products recorded twice."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.names import plain_name
from larder.operators import duplicates, estimates, names, prepare, scoring
from larder.plans.common import RAW_PRODUCTS, default_model, scratch, table, uploaded_lines, written
from larder.sources.models import CentroidModel
from larder.spec import NUTRIENTS, FeatureSpec


def named_clusters(spark: SparkSession, root: str, model: CentroidModel, spec: FeatureSpec) -> DataFrame:
    """``id, plain, cluster`` of every prepared product."""
    kept = prepare.prepare_features(table(spark, root, RAW_PRODUCTS), spec, keep=("name",))
    scored = scoring.score_prepared(kept, spec, model, keep=("id", "name"))
    return scored.select("id", plain_name("name").alias("plain"), "cluster")


def cluster_name_words(spark: SparkSession, root: str, n: int = 10, spec: FeatureSpec = NUTRIENTS) -> DataFrame:
    """The ``n`` words that most set the names of each cluster's products apart from all others."""
    named = named_clusters(spark, root, default_model(spark, root), spec)
    counts = written(names.word_counts(named), f"{scratch(spark, 'cluster-name-words')}/counts")
    return names.telling_words(counts, n)


def classify_rejected_products(spark: SparkSession, root: str, spec: FeatureSpec = NUTRIENTS) -> DataFrame:
    """A cluster, judged by name alone, for every product that preparation drops: ``id, held_out, cluster``.

    The names of the prepared products teach which words point to which cluster. Those whose id has the tens
    digit 0 teach nothing; they are judged too, with ``held_out`` true, to measure how often names are right.
    """
    folder = scratch(spark, "classify-rejected")
    model = default_model(spark, root)
    held_out = F.expr("coalesce(id div 10 % 10 = 0, false)")
    kept = written(named_clusters(spark, root, model, spec).withColumn("held_out", held_out), f"{folder}/kept")
    dropped = prepare.rejected_rows(table(spark, root, RAW_PRODUCTS), spec, keep=("name",))
    rows = dropped.select("id", F.lit(False).alias("held_out"), plain_name("name").alias("plain")).union(
        kept.where("held_out").select("id", "held_out", "plain")
    )
    counts = written(names.word_counts(kept.where("not held_out")), f"{folder}/counts")
    judged = names.clusters_by_name(written(rows, f"{folder}/rows"), counts, model.k)
    return judged.select("id", "held_out", "cluster")


def estimate_missing_nutrients(spark: SparkSession, root: str, spec: FeatureSpec = NUTRIENTS) -> DataFrame:
    """Prepared products, each missing nutrient estimated from uploaded lines with similar names.

    Lines whose ``upload_id`` ends in 0 teach nothing, so that estimates can be compared with them.
    """
    folder = scratch(spark, "estimate-nutrients")
    lines = prepare.prepare_features(uploaded_lines(spark, root), spec, keep=("upload_id", "name"))
    learnt = lines.where("upload_id % 10 <> 0").dropDuplicates(["upload_id"])
    kept = prepare.prepare_features(table(spark, root, RAW_PRODUCTS), spec, keep=("name",))
    return estimates.estimated(
        written(kept.withColumn("plain", plain_name("name")), f"{folder}/products"),
        written(learnt.select(plain_name("name").alias("plain"), *spec.names), f"{folder}/lines"), spec,
    )


def group_duplicate_products(spark: SparkSession, root: str, tolerance: float = 0.05,
                             features: Sequence[str] = ("energy_100g", "fat_100g", "sugars_100g"),
                             spec: FeatureSpec = NUTRIENTS) -> DataFrame:
    """Prepared products recorded under several keys: equal names, and ``features`` equal within ``tolerance``."""
    folder, steps = scratch(spark, "duplicate-products"), count()
    kept = prepare.prepare_features(table(spark, root, RAW_PRODUCTS), spec, keep=("name",))
    products = written(kept.select("id", plain_name("name").alias("plain"), *features), f"{folder}/products")
    return duplicates.duplicate_groups(
        products, features, tolerance, lambda df: written(df, f"{folder}/step{next(steps)}")
    )
