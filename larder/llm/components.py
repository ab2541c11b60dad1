"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.tables import stored


def _towards_least(edges: DataFrame, keep_above: bool) -> DataFrame:
    """Link each node's neighbours to the least node of its neighbourhood.

    With ``keep_above`` only neighbours greater than the node move (the large-star step);
    otherwise the smaller neighbours and the node itself move (the small-star step).
    """
    if keep_above:
        edges = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high")
    if keep_above:
        moved = moved.where("low > high").select(
            F.col("low").alias("high"), F.least("high", "least").alias("low")
        )
    else:
        moved = moved.select(F.col("low").alias("high"), F.col("least").alias("low")).union(
            least.select("high", F.col("least").alias("low"))
        )
    return moved.where("high > low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; the root is the component's least node.

    Large-star and small-star steps alternate until nothing changes, which takes a number of
    passes logarithmic in the longest chain. A node with very many links is reduced by a map-side
    minimum and its links are joined as plain rows, so no neighbour list is ever gathered. Rows
    with a null end are ignored; links of a node to itself name no component.
    """
    edges = stored(
        links.where("a != b")
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct(),
        "links",
    )
    signature = None
    while True:
        found = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if tuple(found) == signature or found[0] == 0:
            break
        signature = tuple(found)
        edges = stored(_towards_least(_towards_least(edges, True), False), "links")
    roots = edges.select("low").distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
        roots.select("low", "low")
    )
