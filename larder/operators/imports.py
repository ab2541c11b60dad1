"""Uploaded product lines: text-typed records that arrive with copies, late lines and a hot key.

One product key may carry a large share of all lines (a product scanned over and over), so every
per-key reduction here is an aggregation that Spark combines map-side before the shuffle; no
per-key window or per-key collection is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.parsing import parse_key_text, parse_number_text
from larder.functions.time import hours_between, utc_date
from larder.operators.prepare import feature_columns, find_column, materialized
from larder.spec import FeatureSpec


def latest_per_key(imports: DataFrame, spec: FeatureSpec, extra: tuple[str, ...] = ("name",)) -> DataFrame:
    """Each key's line with the greatest ``uploaded_at``, ties to the greater ``upload_id``.

    Lines whose key does not parse are skipped. Values are parsed but not range-checked. The
    winner is a per-key maximum of a struct ordered by ``(uploaded_at, upload_id)``, reduced
    inside each map task before the shuffle, so a hot key never lands whole in one task. The
    winner depends only on those two columns, so the nutrient text is reduced as it is and only
    the winning line of each key is parsed.
    """
    texts = []
    for i, name in enumerate(spec.names):
        source = find_column(imports, name)
        text = F.col(f"`{source}`").cast("string") if source else F.lit(None).cast("string")
        texts.append(text.alias(f"__text{i}"))
    keyed = materialized(
        imports, F.col("uploaded_at"), F.col("upload_id"), *[F.col(c) for c in extra], *texts,
        parse_key_text(F.col(spec.key)).alias(spec.key),
    )
    line = F.struct("uploaded_at", "upload_id", *extra, *[f"__text{i}" for i in range(len(spec))])
    latest = keyed.where(F.col(spec.key).isNotNull()).groupBy(spec.key).agg(F.max(line).alias("line"))
    return latest.select(
        spec.key, "line.upload_id", "line.uploaded_at", *[f"line.{c}" for c in extra],
        *[parse_number_text(F.col(f"line.__text{i}")).alias(n) for i, n in enumerate(spec.names)],
    )


def distinct_lines(imports: DataFrame) -> DataFrame:
    """Each distinct line once; NULLs compare equal, so re-delivered copies collapse."""
    return imports.distinct()


def late_counts(imports: DataFrame, lateness_hours: float = 24.0) -> DataFrame:
    """Per channel: distinct lines, lines that arrived later than ``lateness_hours`` after
    recording, and the longest delay in hours.

    Copies are collapsed by ``(source, upload_id)`` first, a map-side-combined aggregation.
    """
    delay = hours_between(F.col("uploaded_at"), F.col("scanned_at"))
    lines = imports.groupBy("source", "upload_id").agg(F.max(delay).alias("delay"))
    return lines.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("delay") > lateness_hours).alias("n_late"),
        F.max("delay").alias("max_delay_hours"),
    )


def volume_by_day(imports: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Per UTC day of recording and channel: distinct lines and distinct parsed product keys."""
    keyed = imports.select(
        utc_date(F.col("scanned_at")).alias("day"), "source", "upload_id",
        parse_key_text(F.col(spec.key)).alias("key"),
    )
    return keyed.groupBy("day", "source").agg(
        F.count_distinct("upload_id").alias("n_lines"),
        F.count_distinct("key").alias("n_products"),
    )


def merge_latest(products: DataFrame, latest: DataFrame, columns: tuple[str, ...],
                 key: str = "id", name_limit: int = 255) -> DataFrame:
    """Upsert ``latest`` (one row per key) into ``products`` and return the merged table.

    A key present in both takes every column from ``latest``, NULLs included; a new key is
    inserted; other products keep their row. ``name`` is cut to ``name_limit`` characters.
    Merging the same lines again changes nothing.
    """
    incoming = latest.select(
        key,
        F.lit(True).alias("__incoming"),
        *[
            (F.substring(F.col(c), 1, name_limit) if c == "name" else F.col(c)).alias(f"__new_{c}")
            for c in columns
        ],
    )
    merged = products.select(key, *columns).join(incoming, key, "full_outer")
    return merged.select(
        key,
        *[
            F.when(F.col("__incoming"), F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c)
            for c in columns
        ],
    )


def newest_valid_values(imports: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Per key and feature the newest uploaded value within its range: ``id`` and the features.

    Each feature is looked up by itself: by ``uploaded_at``, ties to the greater ``upload_id``. All are
    maxima of one aggregation, reduced inside each map task first.
    """
    parsed = materialized(
        imports, F.col("uploaded_at"), F.col("upload_id"), parse_key_text(F.col(spec.key)).alias(spec.key),
        F.array(*feature_columns(imports, spec)).alias("__features"),
    )
    newest = []
    for i, feature in enumerate(spec.features):
        value = F.col("__features")[i]
        dated = F.struct("uploaded_at", "upload_id", value.alias("value"))
        newest.append(F.max(F.when(value.between(feature.low, feature.high), dated))["value"].alias(feature.name))
    return parsed.where(F.col(spec.key).isNotNull()).groupBy(spec.key).agg(*newest)


def completed(prepared: DataFrame, values: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Prepared products whose missing features take the value that ``values`` has for their key."""
    given = values.select(spec.key, *[F.col(n).alias(f"__{n}") for n in spec.names])
    return prepared.join(given, spec.key, "left").select(
        spec.key, *[F.coalesce(n, f"__{n}").alias(n) for n in spec.names]
    )
