"""Reports over the assignment history: one row per product per publish run.

Aggregations are written so that Spark combines map-side before shuffling (counts, extremes and
two-level distinct counts), and the only per-product window is partitioned by product id, whose
group size is bounded by the number of publish runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.time import is_whole_second, utc_month


def row_count(df: DataFrame, name: str = "n") -> DataFrame:
    """One row holding the number of rows of ``df``; 0 when it is empty."""
    return df.agg(F.count(F.lit(1)).alias(name))


def cluster_sizes(history: DataFrame) -> DataFrame:
    """``cluster, cnt`` over every row: a product published in several runs counts once per run."""
    return history.groupBy("cluster").agg(F.count(F.lit(1)).alias("cnt"))


def cluster_report(history: DataFrame) -> DataFrame:
    """Cluster sizes in ascending cluster order."""
    return cluster_sizes(history).orderBy("cluster")


def preview(df: DataFrame, n: int = 5, order_by: str | None = "id") -> DataFrame:
    """The first ``n`` rows by ``order_by`` (a top-n, not a full sort), or any ``n`` rows."""
    return (df.orderBy(order_by) if order_by else df).limit(n)


def recent_runs(history: DataFrame, n: int) -> DataFrame:
    """``processed_at, cluster, cnt, run`` for the ``n`` most recent runs (``run`` 1 is the latest).

    The run times are found from that one column; only the rows of the wanted runs are then read and
    counted, so the ranking sees at most ``n`` runs.
    """
    runs = history.select("processed_at").distinct().orderBy(F.col("processed_at").desc()).limit(n)
    oldest = runs.agg(F.min("processed_at")).scalar()
    newest_first = Window.orderBy(F.col("processed_at").desc())
    counts = sizes_per_run(history.where(F.col("processed_at") >= oldest))
    return counts.withColumn("run", F.dense_rank().over(newest_first))


def latest_run_sizes(history: DataFrame) -> DataFrame:
    """``cluster, cnt`` within the most recent publish run, in cluster order."""
    return recent_runs(history, 1).select("cluster", "cnt").orderBy("cluster")


def latest_per_product(history: DataFrame) -> DataFrame:
    """``id, cluster, processed_at`` of each product's most recent row.

    ``max_by`` keeps fixed-width buffers, so Spark combines per id in a hash aggregate map-side
    before the shuffle. ``(id, processed_at)`` never repeats in a history, so there are no ties.
    """
    return history.groupBy("id").agg(
        F.max_by("cluster", "processed_at").alias("cluster"), F.max("processed_at").alias("processed_at")
    )


def sizes_per_run(history: DataFrame) -> DataFrame:
    """``processed_at, cluster, cnt`` for every run and cluster present."""
    return history.groupBy("processed_at", "cluster").agg(F.count(F.lit(1)).alias("cnt"))


def run_sizes(history: DataFrame) -> DataFrame:
    """``processed_at, n_rows, n_clusters`` per run, as two map-side-combined aggregations."""
    return (
        sizes_per_run(history)
        .groupBy("processed_at")
        .agg(F.sum("cnt").alias("n_rows"), F.count("cluster").alias("n_clusters"))
    )


def consecutive_pairs(history: DataFrame) -> DataFrame:
    """Each product's rows with the cluster of its previous publish (``prev_cluster``)."""
    order = Window.partitionBy("id").orderBy("processed_at")
    return history.select(
        "id", "processed_at", "cluster", F.lag("cluster").over(order).alias("prev_cluster"),
        F.lag("processed_at").over(order).alias("prev_at"),
    )


def transitions(history: DataFrame) -> DataFrame:
    """``from_cluster, to_cluster, cnt`` over consecutive publishes of each product."""
    pairs = consecutive_pairs(history).where(F.col("prev_at").isNotNull())
    return pairs.groupBy(F.col("prev_cluster").alias("from_cluster"), F.col("cluster").alias("to_cluster")).agg(
        F.count(F.lit(1)).alias("cnt")
    )


def changed_products(history: DataFrame) -> DataFrame:
    """Products whose cluster changed at least once between consecutive publishes."""
    pairs = consecutive_pairs(history)
    changed = F.col("prev_at").isNotNull() & ~F.col("cluster").eqNullSafe(F.col("prev_cluster"))
    per_id = pairs.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_publishes"),
        F.count_if(changed).alias("n_changes"),
        F.max_by("cluster", "processed_at").alias("last_cluster"),
    )
    return per_id.where(F.col("n_changes") > 0).select("id", "n_publishes", "n_changes", "last_cluster")


def distinct_products(history: DataFrame) -> DataFrame:
    """``cluster, n_products``: distinct ids per cluster, as a two-level aggregation."""
    return (
        history.select("cluster", "id").distinct()
        .groupBy("cluster")
        .agg(F.count("id").alias("n_products"))
    )


def approx_distinct_products(history: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """``cluster, n_products`` estimated with HyperLogLog++ at the given relative standard error."""
    return history.groupBy("cluster").agg(
        F.approx_count_distinct("id", rsd=relative_error).cast("bigint").alias("n_products")
    )


def publish_span(history: DataFrame) -> DataFrame:
    """``id, n_publishes, first_at, last_at`` per product."""
    return history.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_publishes"),
        F.min("processed_at").alias("first_at"),
        F.max("processed_at").alias("last_at"),
    )


def monthly_counts(history: DataFrame) -> DataFrame:
    """``month, cluster, cnt`` with months as the first day of the UTC calendar month."""
    return history.groupBy(utc_month(F.col("processed_at")).alias("month"), "cluster").agg(
        F.count(F.lit(1)).alias("cnt")
    )


def share_drift(history: DataFrame) -> DataFrame:
    """Each cluster's share of the latest and the previous run, and their difference.

    A cluster absent from one of the two runs has share 0 there. With a single run the previous
    share and the difference are NULL.
    """
    recent = recent_runs(history, 2)
    share = F.col("cnt") / F.sum("cnt").over(Window.partitionBy("run"))
    recent = recent.withColumn("share", share).withColumn("n_runs", F.max("run").over(Window.partitionBy()))
    latest = F.coalesce(F.sum(F.when(F.col("run") == 1, F.col("share"))), F.lit(0.0))
    previous = F.when(
        F.max("n_runs") > 1, F.coalesce(F.sum(F.when(F.col("run") == 2, F.col("share"))), F.lit(0.0))
    )
    per_cluster = recent.groupBy("cluster").agg(latest.alias("share_latest"), previous.alias("share_previous"))
    return per_cluster.withColumn("delta", F.col("share_latest") - F.col("share_previous"))


def integrity(history: DataFrame) -> DataFrame:
    """``n_rows, n_null, n_repeated_keys, n_fractional`` in one shuffle on ``(id, processed_at)``."""
    has_null = F.col("id").isNull() | F.col("cluster").isNull() | F.col("processed_at").isNull()
    per_key = history.groupBy("id", "processed_at").agg(
        F.count(F.lit(1)).alias("c"),
        F.count_if(has_null).alias("nulls"),
        F.count_if(F.col("processed_at").isNotNull() & ~is_whole_second(F.col("processed_at"))).alias("frac"),
    )
    keyed = F.col("id").isNotNull() & F.col("processed_at").isNotNull()
    return per_key.agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum("nulls"), F.lit(0)).cast("bigint").alias("n_null"),
        F.coalesce(F.sum(F.when(keyed, F.col("c") - 1).otherwise(0)), F.lit(0)).cast("bigint").alias(
            "n_repeated_keys"
        ),
        F.coalesce(F.sum("frac"), F.lit(0)).cast("bigint").alias("n_fractional"),
    )


def latest_run_coverage(prepared: DataFrame, history: DataFrame) -> DataFrame:
    """``processed_at, n_prepared, n_published, share_published`` for the most recent run.

    ``n_published`` counts the non-NULL prepared ids that the run assigned; the share is NULL
    when nothing is prepared. The run time comes from a scalar subquery that reads only the
    ``processed_at`` column.
    """
    newest = history.select(F.max("processed_at")).scalar()
    ran = history.where(F.col("processed_at") == newest).select("id").distinct().withColumn("ran", F.lit(True))
    ids = prepared.select("id").where(F.col("id").isNotNull())
    flagged = ids.join(ran, "id", "left")
    return flagged.agg(
        F.count(F.lit(1)).alias("n_prepared"), F.count_if(F.col("ran").isNotNull()).alias("n_published")
    ).select(
        newest.alias("processed_at"),
        "n_prepared",
        "n_published",
        F.when(F.col("n_prepared") > 0, F.col("n_published") / F.col("n_prepared")).alias("share_published"),
    )


def orphans(history: DataFrame, products: DataFrame) -> DataFrame:
    """History ids absent from ``products``: ``id, n_rows, last_at``.

    The history is reduced to one row per id before the anti join, and both sides are then
    partitioned by id, so the join adds no shuffle of the aggregate.
    """
    per_id = history.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("processed_at").alias("last_at")
    )
    return per_id.join(products.select("id"), "id", "left_anti")


def never_published(prepared: DataFrame, history: DataFrame) -> DataFrame:
    """Non-NULL prepared ids without any history row."""
    return (
        prepared.select("id").where(F.col("id").isNotNull())
        .join(history.select("id"), "id", "left_anti")
    )


def with_features(history: DataFrame, prepared: DataFrame) -> DataFrame:
    """Every history row with the prepared features of its id (NULL when the id has none)."""
    return history.join(prepared, "id", "left")


def pending_changes(scored: DataFrame, history: DataFrame) -> DataFrame:
    """Scored ids whose fresh cluster differs from the cluster they were last published with."""
    latest = latest_per_product(history)
    return (
        scored.join(latest.withColumnRenamed("cluster", "published_cluster"), "id", "inner")
        .where(~F.col("cluster").eqNullSafe(F.col("published_cluster")))
        .select(
            "id",
            "published_cluster",
            F.col("cluster").alias("new_cluster"),
            F.col("processed_at").alias("published_at"),
        )
    )


def periods(history: DataFrame) -> DataFrame:
    """``id, cluster, valid_from, valid_to, n_publishes`` per unbroken stretch of one cluster.

    A period lasts until the product's next one begins; the last has no end. All steps are partitioned by
    product, so the history is shuffled once.
    """
    order = Window.partitionBy("id").orderBy("processed_at")
    begins = F.lag("processed_at").over(order).isNull() | ~F.col("cluster").eqNullSafe(F.lag("cluster").over(order))
    numbered = history.select("id", "cluster", "processed_at", begins.cast("int").alias("begins")).select(
        "id", "cluster", "processed_at", F.sum("begins").over(order).alias("period")
    )
    stretches = numbered.groupBy("id", "period", "cluster").agg(
        F.min("processed_at").alias("valid_from"), F.count(F.lit(1)).alias("n_publishes")
    )
    following = F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from"))
    return stretches.select("id", "cluster", "valid_from", following.alias("valid_to"), "n_publishes")


def translated(history: DataFrame, switch: Column) -> DataFrame:
    """``id, processed_at, cluster, current_cluster``: rows from before ``switch`` in the numbers used since.

    Every product published before and since votes for a translation, from its last cluster before to its
    first since. A number takes the translation with most votes, the smallest of equal ones; without votes
    it has none.
    """
    old = F.col("processed_at") < switch
    votes = history.groupBy("id").agg(
        F.max_by("cluster", F.when(old, F.col("processed_at"))).alias("cluster"),
        F.min_by("cluster", F.when(~old, F.col("processed_at"))).alias("current"),
    )
    counts = votes.where("cluster is not null and current is not null").groupBy("cluster", "current").count()
    winners = counts.groupBy("cluster").agg(F.max_by("current", F.struct("count", -F.col("current"))).alias("current"))
    current = F.when(old, F.col("current")).otherwise(F.col("cluster"))
    return history.join(winners, "cluster", "left").select("id", "processed_at", "cluster", current.alias("current_cluster"))


def without_run(history: DataFrame, run: Column) -> tuple[DataFrame, DataFrame]:
    """The history without the rows stamped ``run``, and what that means for their products.

    The second is ``id, withdrawn_cluster, restored_cluster, restored_at``, with the latest row that each
    product has left.
    """
    of_run = F.col("processed_at").eqNullSafe(run)
    rest = history.where(~of_run)
    removed = history.where(of_run).select("id", F.col("cluster").alias("withdrawn_cluster"))
    left = latest_per_product(rest).withColumnsRenamed({"cluster": "restored_cluster", "processed_at": "restored_at"})
    return rest, removed.join(left, "id", "left")
