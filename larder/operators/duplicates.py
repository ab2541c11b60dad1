"""Products recorded under several keys: equal names and nearly equal features, chained into groups.

Features are laid on a logarithmic grid whose cells are so narrow that all products in one match. What is
left is to tell which neighbouring cells hold a matching pair. Their bounds usually settle it; where they
don't, both cells are cut finer, down to single products. So products of one name are never all compared
with each other, however many there are.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cells are narrower than the tolerance by this share, far more than doubles are rounded by.
SLACK = 1e-6
# The place of a zero on the grid, below that of any positive number.
ZERO_PLACE = -float(1 << 40)
# Cells along each side of a block in which neighbours are looked for.
BLOCK = 4
# Into how many pieces a side of a cell is cut where its bounds don't settle a match, step by step.
CUTS = (8, 64)


def agree(a: Column, b: Column, tolerance: float) -> Column:
    """True if two numbers differ by at most ``tolerance`` times the greater."""
    return F.greatest(a, b) - F.least(a, b) <= F.lit(tolerance) * F.greatest(a, b)


def bounded(points: DataFrame, features: Sequence[str], by: Sequence[str], *more: Column) -> DataFrame:
    """Groups of ``points`` with the ``lows`` and ``highs`` of their features."""
    lows, highs = F.array(*[F.min(f) for f in features]), F.array(*[F.max(f) for f in features])
    return points.groupBy(*by).agg(lows.alias("lows"), highs.alias("highs"), *more)


def side(parts: DataFrame, name: str) -> DataFrame:
    """``parts`` with every column named for one side of a pair."""
    return parts.select(*[F.col(c).alias(f"{name}_{c}") for c in parts.columns])


def judged(pairs: DataFrame, size: int, tolerance: float) -> DataFrame:
    """``pairs`` with ``sure`` (all their products match) and ``possible`` (some may), read from the bounds."""
    sure, possible = F.lit(True), F.lit(True)
    for i in range(size):
        low_a, high_a, low_b, high_b = (F.col(c)[i] for c in ("a_lows", "a_highs", "b_lows", "b_highs"))
        sure = sure & agree(low_a, high_b, tolerance) & agree(low_b, high_a, tolerance)
        inner_high, inner_low = F.least(high_a, high_b), F.greatest(low_a, low_b)
        possible = possible & ((inner_high >= inner_low) | agree(inner_high, inner_low, tolerance))
    return pairs.withColumns({"sure": sure, "possible": possible})


def joined(a: DataFrame, b: DataFrame, on: str | Sequence[str] | Column, how: str = "inner") -> DataFrame:
    """``a`` and ``b`` joined without sending either of them whole to every task.

    Spark takes rows that were multiplied, and tables that compress well, for far smaller than they are.
    """
    return a.join(b.hint("merge"), on, how)


def neighbours(cells: DataFrame, size: int) -> DataFrame:
    """Pairs of cells of one name that lie at most two steps apart on every side, each pair once.

    Cells meet in blocks. Two steps either way lead into one more block at most, so a cell goes to few of them.
    """
    several = cells.groupBy("plain").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("plain")
    near = joined(cells, several, "plain")
    a, b, close = side(near, "a"), side(near, "b"), F.col("b_cell") > F.col("a_cell")
    for i in range(size):
        reach = F.array(*[F.floor((F.col("a_cell")[i] + step) / BLOCK) for step in (-2, 2)])
        a = a.withColumn(f"block{i}", F.explode(F.array_distinct(reach)))
        b = b.withColumn(f"block{i}", F.floor(F.col("b_cell")[i] / BLOCK))
        close = close & (F.abs(F.col("b_cell")[i] - F.col("a_cell")[i]) <= 2)
    blocks = ["plain", *[f"block{i}" for i in range(size)]]
    return joined(a.withColumnRenamed("a_plain", "plain"), b.withColumnRenamed("b_plain", "plain"), blocks).where(close)


def matching_cells(points: DataFrame, cells: DataFrame, features: Sequence[str], tolerance: float, store) -> DataFrame:
    """``a, b``: the cells, by ``node``, of which some products match. ``store`` writes a table and reads it back."""
    size = len(features)
    pairs = store(judged(neighbours(cells, size), size, tolerance).where("possible").select(
        "a_node", "b_node", F.col("a_cell").alias("a_part"), F.col("b_cell").alias("b_part"), "sure"))
    links = pairs.where("sure").select("a_node", "b_node")
    for cut in (*CUTS, None):
        unsettled = joined(pairs.where("not sure"), links, ["a_node", "b_node"], "left_anti").drop("sure")
        before = 1 if cut == CUTS[0] else CUTS[-1] if cut is None else cut // 8
        whole = F.array(*[F.floor(F.col("places")[i] * before) for i in range(size)])
        # In the end each distinct product is a part of its own, and its bounds settle every pair.
        part = F.array(*features) if cut is None else F.array(*[F.floor(F.col("places")[i] * cut) for i in range(size)])
        parts = bounded(points.withColumns({"whole": whole, "part": part}), features, ["node", "whole", "part"])
        a = side(parts, "a").withColumnRenamed("a_part", "a_next").withColumnRenamed("a_whole", "a_part")
        b = side(parts, "b").withColumnRenamed("b_part", "b_next").withColumnRenamed("b_whole", "b_part")
        both = joined(joined(unsettled, a, ["a_node", "a_part"]), b, ["b_node", "b_part"])
        finer = judged(both, size, tolerance)
        pairs = store(finer.where("possible").select(
            "a_node", "b_node", F.col("a_next").alias("a_part"), F.col("b_next").alias("b_part"), "sure"))
        links = links.union(pairs.where("sure").select("a_node", "b_node"))
    return links.distinct().toDF("a", "b")


def least_reachable(links: DataFrame, store) -> DataFrame:
    """``node, root``: for each node of ``links(a, b)`` the smallest one that links lead to.

    Every pass takes the smallest root among a node's neighbours and then that root's own, so that long
    chains shorten quickly. It ends when a pass changes nothing.
    """
    both = store(links.union(links.select("b", "a")))
    roots = store(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("root")))
    while True:
        around = joined(both, roots, both.b == roots.node).groupBy("a").agg(F.min("root").alias("around"))
        nearer = store(joined(roots, around, roots.node == around.a).select(
            "node", F.least("root", "around").alias("next"), "root"))
        own = nearer.select(F.col("node").alias("next"), F.col("next").alias("further"))
        passed = store(joined(nearer, own, "next").select("node", F.least("next", "further").alias("next"), "root"))
        roots = passed.select("node", F.col("next").alias("root"))
        if passed.where("next <> root").isEmpty():
            return roots


def duplicate_groups(products: DataFrame, features: Sequence[str], tolerance: float, store) -> DataFrame:
    """``id, group_id, group_size`` of the products that match at least one other, directly or by a chain.

    Two products match if their ``plain`` names are equal and each of ``features`` (never negative) differs by at
    most ``tolerance`` times the greater value. A missing value or name matches nothing. ``tolerance`` is at least
    1e-6 and below 1. ``group_id`` is the smallest id of the group.
    """
    if not SLACK <= tolerance < 1:
        raise ValueError(f"tolerance must be at least {SLACK} and below 1, not {tolerance}")
    width = -math.log1p(-tolerance) * (1 - SLACK)
    places = F.array(*[F.when(F.col(f) > 0, F.ln(f) / F.lit(width)).otherwise(F.lit(ZERO_PLACE)) for f in features])
    usable = products.where("plain <> ''").dropna(subset=list(features)).withColumn("places", places)
    placed = usable.withColumn("cell", F.transform("places", lambda x: F.floor(x)))
    cells = store(bounded(placed, features, ["plain", "cell"], F.min("id").alias("node"), F.count(F.lit(1)).alias("n")))
    points = store(joined(placed, cells.select("plain", "cell", "node"), ["plain", "cell"]).select(
        "id", "node", "places", *features))
    roots = least_reachable(matching_cells(points, cells, features, tolerance, store), store)
    grouped = store(joined(cells.select("node", "n"), roots, "node", "left").select(
        "node", "n", F.coalesce("root", "node").alias("group_id")))
    sizes = grouped.groupBy("group_id").agg(F.sum("n").alias("group_size")).where("group_size > 1")
    members = joined(points.select("id", "node"), joined(grouped, sizes, "group_id"), "node")
    return members.select("id", "group_id", "group_size")
