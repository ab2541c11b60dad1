"""Suggesting substitutes: the products whose nutrients are most alike."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import neighbours as near
from larder.operators import scoring
from larder.plans.common import default_model, log, prepared_products, scratch, written
from larder.spec import NUTRIENTS, FeatureSpec


def nearest_products(vectors: DataFrame, folder: str, n: int = 5, cell_size: int = 2000, most_cells: int = 1 << 16,
                     sample_a_cell: int = 32) -> DataFrame:
    """``id, rank, similar_id, distance``: the ``n`` other rows nearest to each row of ``id, features``.

    Rows without an id or vector are left out, and of rows that share an id the one with the smallest
    vector counts. The index is cut on at most ``sample_a_cell`` distinct vectors for each cell, and has one
    cell for each ``cell_size`` distinct vectors, ``most_cells`` at most; beyond that cells grow. Its tables
    are written to ``folder``.
    """
    spark = vectors.sparkSession
    rows = written(
        vectors.where("id is not null and features is not null").groupBy("id").agg(F.min("features").alias("features")),
        f"{folder}/rows",
    )
    # One more than asked for, since a row's own place is among them.
    points = written(near.distinct_vectors(rows, n + 1), f"{folder}/points")
    total = points.count()
    if not total:
        return spark.createDataFrame([], "id bigint, rank int, similar_id bigint, distance double")
    cells = min(max(total // cell_size, 1), most_cells)
    wanted = cells * sample_a_cell
    share = points.where(F.pmod(F.xxhash64("features"), F.lit(1 << 20)) < int(-(-(wanted << 20) // total)))
    sample = np.array([row.features for row in share.select("features").limit(wanted).collect()], float)
    tree, found = near.cut_cells(sample, cells) if cells > 1 and len(sample) else (0, 1)
    log.info("%d distinct vectors in %d cells", total, found)

    placed = written(near.in_cells(points, tree), f"{folder}/cells")
    own = written(near.search_own_cell(placed, n + 1), f"{folder}/own")
    away = near.search_other_cells(own, placed, tree, n + 1)
    nearest = near.nearest_rows(own.select(*away.columns).union(away), placed, n + 1)
    others = F.slice(F.filter("near", lambda x: x.key != F.col("id")), 1, n)
    listed = rows.join(nearest, "features").select("id", F.posexplode(others).alias("place", "other"))
    return listed.select(
        "id", (F.col("place") + 1).alias("rank"), F.col("other.key").alias("similar_id"), "other.distance"
    )


def similar_products(spark: SparkSession, root: str, n: int = 5, spec: FeatureSpec = NUTRIENTS) -> DataFrame:
    """For every prepared product, the ``n`` others with the most similar nutrients, as the default model sees them."""
    vectors = scoring.assemble(prepared_products(spark, root, spec), spec, default_model(spark, root))
    return nearest_products(vectors, scratch(spark, "similar-products"), n)
