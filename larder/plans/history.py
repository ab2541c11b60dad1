"""Jobs that report on the published assignment history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import assignments
from larder.operators import history as hist
from larder.operators import prepare as prep
from larder.operators import scoring
from larder.plans.common import (
    ASSIGNMENT_HISTORY,
    RAW_PRODUCTS,
    SCORED_PRODUCTS,
    accepted_and_rejected,
    default_model,
    default_model_saved_at,
    named_model,
    prepared_products,
    scratch,
    table,
)
from larder.session import run_time
from larder.sources.models import PIPELINE_MODEL
from larder.spec import NUTRIENTS, FeatureSpec


def _history(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, ASSIGNMENT_HISTORY)


def report_cluster_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Published assignments per cluster over the whole history, in cluster order."""
    return hist.cluster_report(_history(spark, root))


def count_assignments(spark: SparkSession, root: str) -> DataFrame:
    """The number of rows of the whole history."""
    return hist.row_count(_history(spark, root))


def latest_cluster_per_product(spark: SparkSession, root: str) -> DataFrame:
    """Each published product's cluster from its most recent publish run."""
    return hist.latest_per_product(_history(spark, root))


def cluster_sizes_latest_batch(spark: SparkSession, root: str) -> DataFrame:
    """Assignments per cluster within the most recent publish run, in cluster order."""
    return hist.latest_run_sizes(_history(spark, root))


def cluster_sizes_per_batch(spark: SparkSession, root: str) -> DataFrame:
    """Assignments per publish run and cluster."""
    return hist.sizes_per_run(_history(spark, root))


def publish_batch_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Rows appended and clusters used by every publish run."""
    return hist.run_sizes(_history(spark, root))


def cluster_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How products move between clusters from one publish to the next."""
    return hist.transitions(_history(spark, root))


def products_changed_cluster(spark: SparkSession, root: str) -> DataFrame:
    """Products whose cluster changed between consecutive publishes at least once."""
    return hist.changed_products(_history(spark, root))


def distinct_products_per_cluster(spark: SparkSession, root: str) -> DataFrame:
    """Distinct products ever published in each cluster."""
    return hist.distinct_products(_history(spark, root))


def approx_distinct_products_per_cluster(spark: SparkSession, root: str, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct products per cluster (HyperLogLog++), for very large histories."""
    return hist.approx_distinct_products(_history(spark, root), relative_error)


def product_publish_span(spark: SparkSession, root: str) -> DataFrame:
    """Each product's number of publishes and its first and last publish times."""
    return hist.publish_span(_history(spark, root))


def unpublished_products(spark: SparkSession, root: str, spec: FeatureSpec = NUTRIENTS) -> DataFrame:
    """Valid prepared products that have never been published."""
    return hist.never_published(prepared_products(spark, root, spec), _history(spark, root))


def latest_run_coverage(spark: SparkSession, root: str, spec: FeatureSpec = NUTRIENTS) -> DataFrame:
    """How many valid prepared products the most recent publish run assigned, and their share."""
    return hist.latest_run_coverage(prepared_products(spark, root, spec), _history(spark, root))


def orphan_assignments(spark: SparkSession, root: str) -> DataFrame:
    """Published ids that no longer exist in the product table."""
    return hist.orphans(_history(spark, root), table(spark, root, RAW_PRODUCTS))


def monthly_cluster_counts(spark: SparkSession, root: str) -> DataFrame:
    """Published assignments per UTC calendar month and cluster."""
    return hist.monthly_counts(_history(spark, root))


def cluster_share_drift(spark: SparkSession, root: str) -> DataFrame:
    """Each cluster's share of rows in the latest and the previous publish run."""
    return hist.share_drift(_history(spark, root))


def history_with_features(spark: SparkSession, root: str, spec: FeatureSpec = NUTRIENTS) -> DataFrame:
    """Every published assignment with its product's prepared nutrient values."""
    prepared = prepared_products(spark, root, spec).where(F.col("id").isNotNull())
    return hist.with_features(_history(spark, root), prepared).select(
        "id", "cluster", "processed_at", *spec.names
    )


def history_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    """Rows, rows with NULLs, repeated (id, processed_at) keys and fractional run times."""
    return hist.integrity(_history(spark, root))


def pending_cluster_changes(spark: SparkSession, root: str, model: str | None = None,
                            spec: FeatureSpec = NUTRIENTS) -> DataFrame:
    """Products whose fresh cluster differs from the one they were last published with."""
    fitted = named_model(spark, root, model, PIPELINE_MODEL) if model else default_model(spark, root)
    fresh = scoring.score_prepared(prepared_products(spark, root, spec), spec, fitted)
    return hist.pending_changes(fresh.where(F.col("id").isNotNull()), _history(spark, root))


def duplicate_scored_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids that occur more than once in the scored dataset, which one publish run cannot hold."""
    scored = table(spark, root, SCORED_PRODUCTS)
    label = "cluster" if "cluster" in scored.columns else "prediction"
    per_label = scored.where(F.col("id").isNotNull()).groupBy("id", label).agg(F.count(F.lit(1)).alias("c"))
    per_id = per_label.groupBy("id").agg(F.sum("c").alias("n"), F.count(label).alias("n_clusters"))
    return per_id.where(F.col("n") > 1).select("id", "n", "n_clusters")


def stage_row_counts(spark: SparkSession, root: str, model: str | None = None,
                     spec: FeatureSpec = NUTRIENTS) -> DataFrame:
    """Row counts from source to history: source, prepared, rejected, scored, history.

    The product table is scanned once: every stage up to scoring is a conditional count over
    the same conformed rows.
    """
    fitted = named_model(spark, root, model, PIPELINE_MODEL) if model else default_model(spark, root)
    conformed = prep.conform(table(spark, root, RAW_PRODUCTS), spec)
    valid = prep.valid_condition(spec)
    cluster = scoring.nearest(scoring.model_inputs(spec, fitted), fitted)["cluster"]
    counts = conformed.select(valid.alias("valid"), cluster.alias("cluster")).agg(
        F.count(F.lit(1)).alias("source"),
        F.count_if("valid").alias("prepared"),
        F.count_if(F.col("valid") & F.col("cluster").isNotNull()).alias("scored"),
    )
    stages = counts.select(
        F.inline(
            F.array(
                F.struct(F.lit("source").alias("stage"), F.col("source").alias("n")),
                F.struct(F.lit("prepared").alias("stage"), F.col("prepared").alias("n")),
                F.struct(F.lit("rejected").alias("stage"), (F.col("source") - F.col("prepared")).alias("n")),
                F.struct(F.lit("scored").alias("stage"), F.col("scored").alias("n")),
            )
        )
    )
    history_rows = hist.row_count(_history(spark, root)).select(F.lit("history").alias("stage"), "n")
    return stages.unionByName(history_rows)


def quarantined_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scored rows a publish run would set aside, with why: ``id, cluster, problem``.

    ``problem`` is ``null_id``, ``repeated_id`` (every row of an id that occurs more than once)
    or ``null_cluster``, checked in that order.
    """
    scored = table(spark, root, SCORED_PRODUCTS)
    return accepted_and_rejected(spark, scored, scratch(spark, "quarantined"))[1]


def preview_assignments(spark: SparkSession, root: str, at=None, n: int = 5) -> DataFrame:
    """The first ``n`` rows, by id, of the batch a publish run would append at ``at``."""
    batch = assignments.batch(table(spark, root, SCORED_PRODUCTS), run_time(at))
    return hist.preview(batch, n, "id")


def cluster_periods(spark: SparkSession, root: str) -> DataFrame:
    """Validity periods of each product's cluster: ``id, cluster, valid_from, valid_to, n_publishes``."""
    return hist.periods(table(spark, root, ASSIGNMENT_HISTORY))


def restate_history_clusters(spark: SparkSession, root: str, switch: dt.datetime | None = None) -> DataFrame:
    """Every published assignment with its cluster in the numbers of the current model.

    Rows from before ``switch``, by default when the model that scoring picks was saved, are translated as
    most products moved.
    """
    if switch is not None:
        since = F.lit(run_time(switch)).cast("timestamp")
    else:
        since = default_model_saved_at(spark, root)
    return hist.translated(table(spark, root, ASSIGNMENT_HISTORY), since)
