"""Whether a saved model still fits: what it would have said in the past, and how far its inputs have moved."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.time import utc_month
from larder.operators.prepare import feature_columns, materialized
from larder.spec import FeatureSpec


def with_newest_known(history: DataFrame, lines: DataFrame, value: str, spread: int = 16) -> DataFrame:
    """``history`` with ``upload_id`` and ``value`` of the product's newest line known at ``processed_at``.

    ``lines`` has ``id, uploaded_at, upload_id`` and ``value``; of lines that arrived together the greatest
    ``upload_id`` counts. Each line is kept for the product's first run that knew it, and a run without lines of
    its own takes those of the run before. Lines of one product are spread over ``spread`` tasks and reduced
    there, so one with very many lines never lands whole in one task.
    """
    runs = history.groupBy("id").agg(F.collect_set("processed_at").alias("runs"))
    copies = runs.select("id", "runs", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("part"))
    parted = lines.withColumn("part", F.pmod(F.xxhash64("upload_id"), F.lit(spread)).cast("int"))
    first_run = F.array_min(F.filter("runs", lambda at: at >= F.col("uploaded_at")))
    line = F.struct("uploaded_at", "upload_id", value)
    known = parted.join(copies, ["id", "part"]).select("id", first_run.alias("processed_at"), line.alias("line"))
    newest = known.where("processed_at is not null").groupBy("id", "processed_at").agg(F.max("line").alias("line"))
    until_then = Window.partitionBy("id").orderBy("processed_at")
    found = history.join(newest, ["id", "processed_at"], "left").withColumn(
        "line", F.last("line", ignorenulls=True).over(until_then)
    )
    return found.select(*history.columns, "line.upload_id", f"line.{value}")


def dated_values(imports: DataFrame, spec: FeatureSpec, since: Column) -> DataFrame:
    """``feature, month, value, n``: how often each valid value was uploaded in each UTC month.

    ``month`` is NULL for values from before ``since``. Every ``upload_id`` counts once, and each value by
    itself, whatever the line's other values are.
    """
    parsed = materialized(imports, F.col("upload_id"), F.col("uploaded_at"), *feature_columns(imports, spec))
    lines = parsed.dropDuplicates(["upload_id"])
    month = F.when(F.col("uploaded_at") >= since, utc_month(F.col("uploaded_at")))
    values = F.array(*[
        F.struct(F.lit(f.name).alias("feature"), F.when(F.col(f.name).between(f.low, f.high), F.col(f.name)).alias("value"))
        for f in spec.features
    ])
    each = lines.select(month.alias("month"), F.inline(values)).where("value is not null")
    return each.groupBy("feature", "month", "value").agg(F.count(F.lit(1)).alias("n"))


def in_value_order(values: DataFrame) -> DataFrame:
    """``values`` sorted into parts of about equal size: ``part`` grows with ``feature, value``.

    Equal values share a part. Write the result before use: made again, the parts could be cut elsewhere.
    """
    return values.repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id())


def greatest_share_gap(parts: DataFrame) -> DataFrame:
    """``feature, month, n, n_baseline, drift`` from the written result of :func:`in_value_order`.

    ``drift`` is the greatest difference between the shares of the month's and of the baseline's values up
    to any number. It is reached at one of the month's values or just below one, so only these are compared.
    Running counts are taken within a part and start from the sums of the parts before.
    """
    sums = parts.groupBy("feature", "month", "part").agg(F.sum("n").alias("n"))
    before = Window.partitionBy("feature", "month").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("feature", "month", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    sizes = sums.groupBy("feature", "month").agg(F.sum("n").alias("size"))

    of_feature = Window.partitionBy("feature")
    parts_before = of_feature.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    base = sums.groupBy("feature", "part").agg(F.sum(F.when(F.col("month").isNull(), F.col("n")).otherwise(0)).alias("n"))
    base_starts = base.select(
        "feature", "part", F.coalesce(F.sum("n").over(parts_before), F.lit(0)).alias("base_start"),
        F.sum("n").over(of_feature).alias("n_baseline"),
    )

    base_n = F.when(F.col("month").isNull(), F.col("n")).otherwise(F.lit(0))
    by_value = Window.partitionBy("part", "feature").orderBy("value")
    in_month = Window.partitionBy("part", "feature", "month").orderBy("value")
    running = parts.select(
        "feature", "month", "part", "n",
        F.sum("n").over(in_month).alias("up_to"),
        F.sum(base_n).over(by_value).alias("base_up_to"),
        F.sum(base_n).over(Window.partitionBy("part", "feature", "value")).alias("base_here"),
    )
    new = running.where("month is not null").join(starts, ["feature", "month", "part"]).join(
        sizes, ["feature", "month"]).join(base_starts, ["feature", "part"])
    up_to, base_up_to = F.col("start") + F.col("up_to"), F.col("base_start") + F.col("base_up_to")

    def gap(count: Column, base_count: Column) -> Column:
        return F.abs(count / F.col("size") - F.try_divide(base_count, F.col("n_baseline")))

    widest = F.greatest(gap(up_to, base_up_to), gap(up_to - F.col("n"), base_up_to - F.col("base_here")))
    return new.groupBy("feature", "month").agg(
        F.first("size").alias("n"), F.first("n_baseline").alias("n_baseline"), F.max(widest).alias("drift")
    )
