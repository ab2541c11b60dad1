"""Estimating a product's missing features from its name, as learnt from other records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.names import name_words
from larder.spec import FeatureSpec


def word_medians(lines: DataFrame, spec: FeatureSpec, least: int = 20) -> DataFrame:
    """Per word of the ``plain`` names: each feature's ``(spread, word, median)`` over the lines that have the word.

    ``spread`` is the distance between the quartiles. A feature with fewer than ``least`` values is NULL.
    """
    words = lines.select(F.explode(name_words(F.col("plain"))).alias("word"), *spec.names)
    quartiles = [F.percentile_approx(n, [0.25, 0.5, 0.75]).alias(n) for n in spec.names]
    counts = [F.count(n).alias(f"n_{n}") for n in spec.names]
    return words.groupBy("word").agg(*quartiles, *counts).select("word", *[
        F.when(
            F.col(f"n_{n}") >= least,
            F.struct((F.col(n)[2] - F.col(n)[0]).alias("spread"), "word", F.col(n)[1].alias("median")),
        ).alias(n)
        for n in spec.names
    ])


def estimated(products: DataFrame, lines: DataFrame, spec: FeatureSpec, least: int = 20) -> DataFrame:
    """``products`` with each missing feature taken from ``lines`` whose names share a telling word.

    The word of the product's name whose lines agree best on a feature gives its median. Without such a word it
    is the median of all lines, and NULL if none has the feature. Both tables have ``plain`` names.
    """
    overall = lines.agg(*[F.percentile_approx(n, 0.5).alias(n) for n in spec.names]).first()
    words = products.select(spec.key, F.explode(name_words(F.col("plain"))).alias("word"))
    best = words.join(word_medians(lines, spec, least), "word").groupBy(spec.key).agg(
        *[F.min(n)["median"].alias(f"__{n}") for n in spec.names]
    )
    return products.join(best, spec.key, "left").select(
        spec.key, *[F.coalesce(n, f"__{n}", F.lit(overall[n]).cast("double")).alias(n) for n in spec.names]
    )
