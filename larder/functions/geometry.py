"""Distance expressions between a row's feature values and a fixed set of cluster centres.

Centres of a saved model are a handful of small vectors, so they are written into the plan as
literals: every distance is ordinary arithmetic that Catalyst folds and code-generates, and
scoring a row needs no join, no shuffle and no Python.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

EUCLIDEAN = "euclidean"
COSINE = "cosine"


def squared_distance(xs: Sequence[Column], centre: Sequence[float]) -> Column:
    """Squared Euclidean distance from the values ``xs`` to one centre."""
    terms = [(x - F.lit(float(c))) * (x - F.lit(float(c))) for x, c in zip(xs, centre, strict=True)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def dot(xs: Sequence[Column], centre: Sequence[float]) -> Column:
    total = xs[0] * F.lit(float(centre[0]))
    for x, c in zip(xs[1:], centre[1:], strict=True):
        total = total + x * F.lit(float(c))
    return total


def norm(xs: Sequence[Column]) -> Column:
    total = xs[0] * xs[0]
    for x in xs[1:]:
        total = total + x * x
    return F.sqrt(total)


def cosine_distance(xs: Sequence[Column], centre: Sequence[float], x_norm: Column) -> Column:
    """One minus the cosine of the angle to a centre; 1 when either vector has length zero."""
    c_norm = math.sqrt(sum(float(c) * float(c) for c in centre))
    if c_norm == 0.0:
        return F.lit(1.0)
    return F.when(x_norm == 0.0, F.lit(1.0)).otherwise(
        F.lit(1.0) - dot(xs, centre) / (x_norm * F.lit(c_norm))
    )


def centre_distances(
    xs: Sequence[Column], centres: Sequence[Sequence[float]], measure: str = EUCLIDEAN
) -> list[Column]:
    """One distance column per centre, in centre order.

    Euclidean models give squared distances (same order as the distances themselves, one square
    root fewer); cosine models give cosine distances.
    """
    if measure == EUCLIDEAN:
        return [squared_distance(xs, c) for c in centres]
    if measure == COSINE:
        x_norm = norm(xs)
        return [cosine_distance(xs, c, x_norm) for c in centres]
    raise ValueError(f"unknown distance measure {measure!r}; expected {EUCLIDEAN!r} or {COSINE!r}")


def ranked_centres(distances: Sequence[Column]) -> Column:
    """All centres as ``struct(d, cluster)`` sorted by distance, ties to the smaller index."""
    return F.array_sort(
        F.array(*[F.struct(d.alias("d"), F.lit(i).alias("cluster")) for i, d in enumerate(distances)])
    )


def nearest_centre(distances: Sequence[Column]) -> Column:
    """``struct(d, cluster)`` of the nearest centre, ties to the smaller index.

    The minimum is a ``least`` over plain doubles and the index is the first centre at that
    minimum; both read the same distance expressions, which code generation computes once.
    This compiles to far less code than comparing ``(d, index)`` structs.
    """
    if len(distances) == 1:
        return F.struct(distances[0].alias("d"), F.lit(0).alias("cluster"))
    closest = F.least(*distances)
    index = None
    for i, d in enumerate(distances):
        index = F.when(d == closest, F.lit(i)) if index is None else index.when(d == closest, F.lit(i))
    return F.struct(closest.alias("d"), index.alias("cluster"))
