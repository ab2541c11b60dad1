"""Fitting new k-means centres on prepared, assembled products.

Spark ML's ``KMeans`` (k-means|| seeding, distributed Lloyd iterations) does the heavy lifting.
Its result is then refined with a few Lloyd steps written as DataFrame aggregations until it is a
fixed point under the scoring rule used everywhere else (nearest centre, ties to the smaller
index): every centre is the mean of the vectors that the saved model assigns to it, within
``TOLERANCE``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from larder.operators.scoring import nearest, vector_elements
from larder.sources.models import KMEANS_MODEL, CentroidModel

#: How far a centre may lie from the mean of its vectors, relative to each coordinate. Asking for more
#: can take very many passes over a large table and moves hardly any vector.
TOLERANCE = 1e-5

CENTRES_OUTPUT = StructType(
    [
        StructField("cluster", IntegerType(), False),
        StructField("center", ArrayType(DoubleType()), False),
        StructField("n", LongType(), False),
    ]
)


def _lloyd_step(vectors: DataFrame, model: CentroidModel):
    """Assign every vector and return per-cluster ``(n, mean, farthest vector)``; k rows."""
    xs = vector_elements("features", model.dim)
    near = nearest(xs, model)
    assigned = vectors.select(
        near["cluster"].alias("cluster"), near["d"].alias("d"), *[x.alias(f"x{i}") for i, x in enumerate(xs)]
    )
    rows = (
        assigned.groupBy("cluster")
        .agg(
            F.count(F.lit(1)).alias("n"),
            *[F.avg(f"x{i}").alias(f"m{i}") for i in range(model.dim)],
            F.max_by(F.array(*[F.col(f"x{i}") for i in range(model.dim)]), F.col("d")).alias("far"),
            F.max("d").alias("far_d"),
        )
        .collect()
    )
    return {int(r["cluster"]): r for r in rows}


def _settled(before: Sequence[Sequence[float]], after: Sequence[Sequence[float]]) -> bool:
    """Whether no centre moved by more than the tolerance (near zero, a hundredth of it)."""
    pairs = [(a, b) for x, y in zip(before, after) for a, b in zip(x, y)]
    return all(abs(a - b) <= TOLERANCE * max(0.01, abs(b)) for a, b in pairs)


def refine(vectors: DataFrame, centres: Sequence[Sequence[float]]) -> tuple[list[list[float]], dict]:
    """Lloyd steps until the centres settle; an emptied centre is re-seeded at the farthest vector.

    The counts returned are those of the centres returned. Needs at least as many distinct vectors
    as centres; every step then lowers the cost, so it ends.
    """
    current = [list(map(float, c)) for c in centres]
    stats: dict = {}
    while True:
        model = CentroidModel("refine", KMEANS_MODEL, tuple(tuple(c) for c in current))
        stats = _lloyd_step(vectors, model)
        updated = []
        for i, c in enumerate(current):
            r = stats.get(i)
            updated.append([float(r[f"m{j}"]) for j in range(len(c))] if r is not None else c)
        empty = [i for i in range(len(current)) if i not in stats]
        if empty:
            spare = max(stats.values(), key=lambda r: float(r["far_d"]))
            updated[empty[0]] = [float(v) for v in spare["far"]]
        if not empty and _settled(current, updated):
            return current, stats
        current = updated


def distinct_up_to(data: DataFrame, k: int) -> int:
    """How many distinct ``features`` there are, counted no further than ``k``."""
    present = data.select("features").dropna()
    # The first rows nearly always hold enough; only if they don't are all rows compared.
    among_first = present.limit(100 * k).distinct().limit(k).count()
    return among_first if among_first == k else present.distinct().limit(k).count()


@contextmanager
def held_for_training(vectors: DataFrame) -> Iterator[DataFrame]:
    """The ``features`` arrays, cached once for every fit in the block."""
    data = vectors.select("features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield data
    finally:
        data.unpersist()


def fit_kmeans(vectors: DataFrame, k: int, seed: int = 1, max_iter: int = 100) -> tuple[CentroidModel, DataFrame]:
    """Fit ``k`` Euclidean centres to ``features`` arrays; return the model and its centres table.

    The centres table has ``cluster, center, n`` with ``n`` the vectors assigned to each centre.
    """
    with held_for_training(vectors) as data:
        return fit_held(data, k, seed, max_iter)


def fit_held(data: DataFrame, k: int, seed: int = 1, max_iter: int = 100) -> tuple[CentroidModel, DataFrame]:
    """:func:`fit_kmeans` on vectors that :func:`held_for_training` holds."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    if k < 1:
        raise ValueError("k must be at least 1")
    distinct = distinct_up_to(data, k)
    if not distinct:
        raise ValueError("no vectors to fit")
    if distinct < k:
        raise ValueError(f"{k} clusters need as many distinct vectors; there are {distinct}")
    if k == 1:
        first = data.where(F.col("features").isNotNull()).first()
        seeds = [[0.0] * len(first["features"])]
    else:
        # Spark ML reads its input in every pass. It keeps vectors ready for that, unless it is given a cached table,
        # whose rows it would then decode each time.
        points = data.select(array_to_vector("features").alias("vec"))
        fitted = KMeans(k=k, seed=seed, maxIter=max_iter, tol=TOLERANCE, featuresCol="vec", predictionCol="p").fit(points)
        seeds = [list(map(float, c)) for c in fitted.clusterCenters()]
    while len(seeds) < k:
        seeds.append(list(seeds[-1]))
    centres, stats = refine(data, seeds)
    model = CentroidModel(f"model_k{k}", KMEANS_MODEL, tuple(tuple(c) for c in centres))
    table = data.sparkSession.createDataFrame(
        [(i, [float(v) for v in c], int(stats[i]["n"]) if i in stats else 0) for i, c in enumerate(centres)],
        CENTRES_OUTPUT,
    )
    return model, table


def training_cost(vectors: DataFrame, model: CentroidModel) -> DataFrame:
    """One row ``cost``: summed squared distance of every vector to its nearest centre."""
    xs = vector_elements("features", model.dim)
    return vectors.select(nearest(xs, model)["d"].alias("d")).agg(F.sum("d").alias("cost"))
