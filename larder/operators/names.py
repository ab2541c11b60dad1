"""What product names say about clusters: their telling words, and a cluster for a name alone."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.names import name_words

# Log-likelihoods are added as whole millionths, so that sums don't depend on the order of rows.
LOG_UNIT = 1_000_000


def word_counts(named: DataFrame) -> DataFrame:
    """``cluster, word, n``: products of ``plain, cluster`` whose name has the word.

    The row of a cluster whose word is NULL counts all its products.
    """
    words = F.array_append(name_words(F.col("plain")), F.lit(None).cast("string"))
    return named.select("cluster", F.explode(words).alias("word")).groupBy("cluster", "word").agg(
        F.count(F.lit(1)).alias("n")
    )


def telling_words(counts: DataFrame, n: int = 10) -> DataFrame:
    """``cluster, rank, word, share, share_others``: the ``n`` words most typical of each cluster.

    ``counts`` comes from :func:`word_counts`. Words rank by the difference of the two shares, which whole
    numbers compare exactly; equal ones by code points.
    """
    totals = counts.withColumn("n_all", F.sum("n").over(Window.partitionBy("word")))
    sizes = totals.where("word is null").select(
        "cluster", F.col("n").alias("size"), (F.col("n_all") - F.col("n")).alias("size_others")
    )
    shares = totals.where("word is not null").join(sizes, "cluster").withColumn("n_others", F.col("n_all") - F.col("n"))

    def whole(name: str):
        return F.col(name).cast("decimal(19, 0)")

    # Within a cluster both sizes are fixed, so this orders as n / size - n_others / size_others does.
    lead = whole("n") * F.greatest(whole("size_others"), F.lit(1)) - whole("n_others") * whole("size")
    order = Window.partitionBy("cluster").orderBy(F.desc("lead"), "word")
    ranked = shares.withColumn("lead", lead).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    others = F.when(F.col("size_others") > 0, F.col("n_others") / F.col("size_others")).otherwise(F.lit(0.0))
    return ranked.select("cluster", "rank", "word", (F.col("n") / F.col("size")).alias("share"), others.alias("share_others"))


def word_weights(counts: DataFrame, k: int) -> tuple[DataFrame, list[int]]:
    """``word, weights`` and the weights of a name without known words, in millionths for each of ``k`` clusters.

    A weight is the logarithm of the share of the cluster's products that have the word, with one more
    product that has it and one that hasn't. ``counts`` comes from :func:`word_counts`.
    """
    sizes = {row["cluster"]: row["n"] for row in counts.where("word is null").collect()}
    start = [round(math.log(sizes.get(c, 0) + 1) * LOG_UNIT) for c in range(k)]
    seen = counts.where("word is not null").groupBy("word").agg(
        F.map_from_entries(F.collect_list(F.struct("cluster", "n"))).alias("seen")
    )

    def weight(c: int):
        share = (F.coalesce(F.try_element_at("seen", F.lit(c)), F.lit(0)) + 1) / F.lit(sizes.get(c, 0) + 2)
        return F.round(F.log(share) * LOG_UNIT).cast("bigint")

    return seen.select("word", F.array(*[weight(c) for c in range(k)]).alias("weights")), start


def clusters_by_name(rows: DataFrame, counts: DataFrame, k: int) -> DataFrame:
    """``rows`` with the ``cluster`` (0 to ``k - 1``) that the words of their ``plain`` name speak for.

    Each distinct name is judged once. Names without a known word, NULL included, get the largest cluster;
    equally likely clusters give the smallest number.
    """
    weights, start = word_weights(counts, k)
    words = rows.select("plain").distinct().select("plain", F.explode(name_words(F.col("plain"))).alias("word"))
    sums = [(F.sum(F.col("weights")[c]) + F.lit(start[c])).alias(f"sum{c}") for c in range(k)]
    scores = F.array(*[f"sum{c}" for c in range(k)])
    judged = words.join(weights, "word").groupBy("plain").agg(*sums).select(
        "plain", (F.array_position(scores, F.array_max(scores)) - 1).cast("int").alias("judged")
    )
    largest = F.lit(start.index(max(start)))
    return rows.join(judged, "plain", "left").withColumn("cluster", F.coalesce("judged", largest)).drop("judged")
