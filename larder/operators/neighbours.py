"""The nearest neighbours of every row, by a vector index of cells.

A bounded sample of the distinct vectors is cut in two at its median again and again, which gives cells of
about equal size where the data is dense and where it is thin. Every vector is searched for in its own cell
first. How far its neighbours there lie tells which other cells can hold nearer ones, and only those are
probed. The result is exact.

Rows with equal vectors are neighbours at distance zero, and many rows may share one. The index holds every
distinct vector once, with the few rows that its own and other vectors can name, so such a group never lands in
one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors compared at once inside a cell.
BLOCK = 256
#: Fewest vectors of the sample on either side of a cut.
LEAST_SIDE = 8


@dataclass(frozen=True)
class Cut:
    """Vectors below ``at`` in coordinate ``axis`` lie in ``below``, others in ``above``; either may be a cell's number."""

    axis: int
    at: float
    below: Cut | int
    above: Cut | int


def cut_cells(sample: np.ndarray, cells: int) -> tuple[Cut | int, int]:
    """At most ``cells`` cells of about equal shares of the sample, as nested cuts, and their number."""

    def cut(part: np.ndarray, share: int, first: int) -> tuple[Cut | int, int]:
        if share > 1 and len(part) >= 2 * LEAST_SIDE:
            for axis in np.argsort(-part.std(axis=0), kind="stable"):
                at = float(np.median(part[:, axis]))
                low = part[:, axis] < at
                if LEAST_SIDE <= low.sum() <= len(part) - LEAST_SIDE:
                    below, following = cut(part[low], share // 2, first)
                    above, following = cut(part[~low], share - share // 2, following)
                    return Cut(int(axis), at, below, above), following
        return first, first + 1

    return cut(sample, cells, 0)


def cells_within(tree: Cut | int, points: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's number with every cell that has room within its ``reach``; its own cell for a reach of zero."""
    which, cells = [], []
    open_ = [(tree, np.arange(len(points)))]
    while open_:
        node, inside = open_.pop()
        if not len(inside):
            continue
        if isinstance(node, Cut):
            beyond = points[inside, node.axis] - node.at
            open_.append((node.below, inside[(beyond < 0) | (beyond < reach[inside])]))
            open_.append((node.above, inside[(beyond >= 0) | (-beyond < reach[inside])]))
        else:
            which.append(inside)
            cells.append(np.full(len(inside), node))
    if not which:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(which), np.concatenate(cells)


def vectors_of(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """An Arrow column of equally long arrays as one table."""
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(whole.flatten(), float).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def closest(queries: np.ndarray, points: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query the places of its ``n`` nearest points and their distances, nearest first."""
    n = min(n, len(points))
    places, distances = np.empty((len(queries), n), np.int64), np.empty((len(queries), n))
    for start in range(0, len(queries), BLOCK):
        some = queries[start : start + BLOCK]
        squares = np.zeros((len(some), len(points)))
        for axis in range(points.shape[1]):
            squares += (some[:, axis, None] - points[None, :, axis]) ** 2
        near = np.argpartition(squares, n - 1, axis=1)[:, :n]
        found = np.take_along_axis(squares, near, 1)
        order = np.argsort(found, axis=1, kind="stable")
        places[start : start + BLOCK] = np.take_along_axis(near, order, 1)
        distances[start : start + BLOCK] = np.sqrt(np.take_along_axis(found, order, 1))
    return places, distances


def distinct_vectors(rows: DataFrame, n: int, key: str = "id", column: str = "features") -> DataFrame:
    """``(features, members)``: every distinct vector with the keys of at most ``n`` of its rows, the smallest.

    Spark keeps the first ``n`` of each vector inside every map task already.
    """
    order = Window.partitionBy(column).orderBy(key)
    few = rows.select(column, key).withColumn("place", F.row_number().over(order)).where(F.col("place") <= n)
    return few.groupBy(F.col(column).alias("features")).agg(F.sort_array(F.collect_list(key)).alias("members"))


def in_cells(points: DataFrame, tree: Cut | int) -> DataFrame:
    """``points`` with the number of the ``cell`` of each vector."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = vectors_of(batch.column(0))
            which, cells = cells_within(tree, vectors, np.zeros(len(vectors)))
            own = np.empty(len(vectors), np.int32)
            own[which] = cells
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own)], [*batch.schema.names, "cell"])

    return points.select("features", "members").mapInArrow(place, "features array<double>, members array<bigint>, cell int")


FOUND = "point bigint, others array<bigint>, distances array<double>"


def lists(values: np.ndarray) -> pa.Array:
    """A table of equally long rows as an Arrow column of arrays."""
    bounds = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(values.ravel()))


def first_members(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The number of each vector, which is its first member, and how many members it has."""
    members = table.column("members").combine_chunks()
    bounds = np.asarray(members.offsets)
    return np.asarray(members.values)[bounds[:-1]], np.diff(bounds)


def search_own_cell(cells: DataFrame, n: int) -> DataFrame:
    """Each vector's nearest vectors in its own cell, and the ``reach`` within which ``n`` rows lie."""

    def search(table: pa.Table) -> pa.Table:
        numbers, sizes = first_members(table)
        vectors = vectors_of(table.column("features"))
        places, distances = closest(vectors, vectors, n)
        enough = np.cumsum(sizes[places], axis=1) >= n
        last = np.where(enough.any(axis=1), enough.argmax(axis=1), 0)
        reach = np.where(enough.any(axis=1), distances[np.arange(len(places)), last], np.inf)
        return pa.table({
            "point": numbers, "others": lists(numbers[places]), "distances": lists(distances),
            "features": table.column("features"), "cell": table.column("cell"), "reach": reach,
        })

    return cells.groupBy("cell").applyInArrow(search, f"{FOUND}, features array<double>, cell int, reach double")


def search_other_cells(own: DataFrame, cells: DataFrame, tree: Cut | int, n: int) -> DataFrame:
    """Each vector's nearest vectors in the other cells that its reach touches."""

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            which, visited = cells_within(tree, vectors_of(batch.column(1)), np.asarray(batch.column(3)))
            away = visited != np.asarray(batch.column(2))[which]
            rows = pa.array(which[away])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(visited[away].astype(np.int32))],
                ["point", "features", "cell"],
            )

    def search(visitors: pa.Table, table: pa.Table) -> pa.Table:
        names = ["point", "others", "distances"]
        if not len(visitors) or not len(table):
            return pa.table([pa.array([], pa.int64()), pa.array([], pa.list_(pa.int64())), pa.array([], pa.list_(pa.float64()))], names)
        numbers, _ = first_members(table)
        places, distances = closest(vectors_of(visitors.column("features")), vectors_of(table.column("features")), n)
        return pa.table([visitors.column("point"), lists(numbers[places]), lists(distances)], names)

    visits = own.where("reach > 0").select("point", "features", "cell", "reach").mapInArrow(
        visit, "point bigint, features array<double>, cell int"
    )
    return visits.groupBy("cell").cogroup(cells.groupBy("cell")).applyInArrow(search, FOUND)


def nearest_rows(found: DataFrame, cells: DataFrame, n: int) -> DataFrame:
    """``(features, near)``: each vector's ``n`` nearest rows, itself included, as ``(distance, key)``."""
    pairs = found.select("point", F.inline(F.arrays_zip("others", "distances"))).toDF("point", "other", "distance")
    order = Window.partitionBy("point").orderBy("distance", "other")
    pairs = pairs.withColumn("place", F.row_number().over(order)).where(F.col("place") <= n).drop("place")
    named = cells.select(F.get("members", 0).alias("other"), "members")
    rows = pairs.join(named, "other").select("point", "distance", F.explode("members").alias("key"))
    near = rows.groupBy("point").agg(F.slice(F.sort_array(F.collect_list(F.struct("distance", "key"))), 1, n).alias("near"))
    return cells.select("features", F.get("members", 0).alias("point")).join(near, "point").select("features", "near")
