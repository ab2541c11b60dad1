"""Replacing the default model by one trained on today's products."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from larder.operators import scoring
from larder.operators.numbering import most_kept
from larder.operators.training import fit_kmeans
from larder.plans.common import (
    KMEANS_CENTRES,
    MODEL_REGISTRY,
    centres,
    default_model,
    log,
    prepared_products,
    registry,
    scratch,
    written,
)
from larder.session import run_time
from larder.sources import models as model_store
from larder.sources.models import PIPELINE_MODEL, CentroidModel, ModelLookup
from larder.sources.tables import table_path, write_snapshot
from larder.spec import NUTRIENTS, FeatureSpec


def cluster_overlap(vectors: DataFrame, old: CentroidModel, new: CentroidModel) -> list[list[int]]:
    """How many vectors each new cluster takes from each old one."""
    xs = scoring.vector_elements("features", old.dim)
    pairs = vectors.select(scoring.nearest(xs, new)["cluster"].alias("new"), scoring.nearest(xs, old)["cluster"].alias("old"))
    counts = [[0] * old.k for _ in range(new.k)]
    for row in pairs.groupBy("new", "old").count().collect():
        counts[row["new"]][row["old"]] = row["count"]
    return counts


def replace_default_model(spark: SparkSession, root: str, models_root: str | None = None, seed: int = 1,
                          at: dt.datetime | None = None, spec: FeatureSpec = NUTRIENTS) -> DataFrame:
    """Train the successor of the default model and save it where scoring looks first.

    It has as many centres as the old model and keeps its fill values and scale. Centres are numbered so
    that no other numbering lets more products keep their cluster. The model is saved in
    ``models_root`` at the first default location, replacing any there, with a registry and centres table that
    name it beside all other models. Returns ``cluster, center, n, n_kept``.
    """
    old = default_model(spark, root)
    folder = scratch(spark, "succession")
    vectors = written(scoring.assemble(prepared_products(spark, root, spec), spec, old), f"{folder}/vectors")
    fitted, _ = fit_kmeans(vectors, old.k, seed)
    overlap = cluster_overlap(vectors, old, fitted)
    order = sorted(zip(most_kept(overlap), fitted.centres, overlap))

    location = ModelLookup().defaults[0]
    model = replace(
        fitted, name=location.rsplit("/", 1)[-1], kind=PIPELINE_MODEL, centres=tuple(c for _, c, _ in order),
        fill=old.fill, scale=old.scale, location=location,
    )
    base = models_root or f"{folder}/models"
    models, all_centres = model_store.registered(registry(spark, root), centres(spark, root), model, run_time(at))
    # Read in full before anything is replaced, in case both lie in the same folder.
    models, all_centres = written(models, f"{folder}/registry"), written(all_centres, f"{folder}/centres")
    model_store.save_centroid_model(spark, f"{base}/{location}", model)
    write_snapshot(all_centres, table_path(base, KMEANS_CENTRES))
    write_snapshot(models, table_path(base, MODEL_REGISTRY))
    rows = [(number, list(centre), sum(taken), taken[number]) for number, centre, taken in order]
    log.info("%d of %d products keep their cluster", sum(r[3] for r in rows), sum(r[2] for r in rows))
    return spark.createDataFrame(rows, "cluster int, center array<double>, n bigint, n_kept bigint")
