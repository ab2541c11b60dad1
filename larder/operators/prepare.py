"""Conforming product tables to a feature contract and quarantining what does not conform.

Preparation is one projection and one filter over the source, so it never shuffles: the key is
coerced to bigint, every contract feature is parsed (commas are decimal points) or added as NULL,
other columns are dropped, and a row survives only if each feature is NULL or inside its closed
range. Rows are never clamped, filled or de-duplicated here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from larder.functions.parsing import INTEGRAL_TYPES, number_status, to_feature, to_key
from larder.spec import FeatureSpec


def _case_sensitive(df: DataFrame) -> bool:
    return df.sparkSession.conf.get("spark.sql.caseSensitive", "false").lower() == "true"


def find_column(df: DataFrame, name: str) -> str | None:
    """The column of ``df`` called ``name``, matched as the session compares names; None if absent."""
    if _case_sensitive(df):
        return name if name in df.columns else None
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    return None


def key_column(df: DataFrame, spec: FeatureSpec) -> Column:
    """The key coerced to bigint; a malformed or overflowing key is NULL. A missing key is an error."""
    source = find_column(df, spec.key)
    if source is None:
        raise ValueError(f"input has no key column {spec.key!r}; columns are {df.columns}")
    return to_key(F.col(f"`{source}`"), df.schema[source].dataType)


def feature_columns(df: DataFrame, spec: FeatureSpec) -> list[Column]:
    """Each contract feature as a double, in contract order; absent features are NULL."""
    cols = []
    for name in spec.names:
        source = find_column(df, name)
        if source is None:
            cols.append(F.lit(None).cast(DoubleType()).alias(name))
        else:
            cols.append(to_feature(F.col(f"`{source}`"), df.schema[source].dataType).alias(name))
    return cols


def cast_key(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Replace the key with its bigint form; rows with a malformed key stay, with a NULL key."""
    source = find_column(df, spec.key)
    key = key_column(df, spec)
    return df.withColumn(source, key).withColumnRenamed(source, spec.key)


def parse_decimal_comma(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each named column as a double, reading commas as decimal points; junk becomes NULL."""
    return df.withColumns(
        {c: to_feature(F.col(f"`{c}`"), df.schema[c].dataType) for c in columns}
    )


def add_missing_columns(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Add each contract feature the input lacks as a NULL double; nothing is imputed."""
    missing = {n: F.lit(None).cast(DoubleType()) for n in spec.names if find_column(df, n) is None}
    return df.withColumns(missing) if missing else df


def valid_condition(spec: FeatureSpec) -> Column:
    """True when every feature is NULL or within its closed range (NaN and infinities fail)."""
    condition = None
    for f in spec.features:
        check = F.col(f.name).isNull() | F.col(f.name).between(f.low, f.high)
        condition = check if condition is None else condition & check
    return condition


def filter_valid_ranges(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Keep rows whose every feature is NULL or inside its range; whole rows are dropped."""
    return df.where(valid_condition(spec))


def select_features(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Keep the key and the contract features in order; drop every other column."""
    return df.select(spec.key, *spec.names)


def conform(df: DataFrame, spec: FeatureSpec, keep: Sequence[str] = ()) -> DataFrame:
    """Key, then the contract features as doubles, in one projection; ``keep`` columns go first."""
    return df.select(*keep, key_column(df, spec).alias(spec.key), *feature_columns(df, spec))


def needs_parsing(df: DataFrame, spec: FeatureSpec) -> bool:
    """True when some present feature is neither a double nor an integer column."""
    for name in spec.names:
        source = find_column(df, name)
        if source is not None and not isinstance(df.schema[source].dataType, (DoubleType, *INTEGRAL_TYPES)):
            return True
    return False


def in_range(values: Column, spec: FeatureSpec) -> Column:
    """True when every element of an array of feature values is NULL or inside its range."""
    lows = F.array(*[F.lit(f.low) for f in spec.features]).alias("low")
    highs = F.array(*[F.lit(f.high) for f in spec.features]).alias("high")
    bounded = F.arrays_zip(values.alias("x"), lows, highs)
    return F.forall(bounded, lambda z: z["x"].isNull() | z["x"].between(z["low"], z["high"]))


def materialized(df: DataFrame, *columns: Column) -> DataFrame:
    """Project ``columns`` so that filters above cannot re-evaluate them.

    Catalyst pushes a filter below the projection that computes its inputs by copying those
    expressions into the filter, so an expensive expression (a text parse) would run twice per
    row. The projection is routed through a one-row generator instead: a filter on generated
    columns stays above the generator, and each expression is evaluated once.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))


def prepare_features(df: DataFrame, spec: FeatureSpec, keep: Sequence[str] = ()) -> DataFrame:
    """Conform a product table to the contract and keep only rows that pass the range check.

    Numeric sources are filtered column by column, so the range check reaches the Parquet scan.
    Text sources are parsed once into an array that the range check reads as a whole.
    Running it on its own output returns the same rows.
    """
    if not needs_parsing(df, spec):
        return filter_valid_ranges(conform(df, spec, keep), spec)
    parsed = materialized(
        df, *[F.col(k) for k in keep], key_column(df, spec).alias(spec.key),
        F.array(*feature_columns(df, spec)).alias("__features"),
    )
    return parsed.where(in_range(F.col("__features"), spec)).select(
        *keep, spec.key, *[F.col("__features")[i].alias(n) for i, n in enumerate(spec.names)]
    )


def rejected_rows(df: DataFrame, spec: FeatureSpec, keep: Sequence[str] = (),
                  raw_key: bool = False) -> DataFrame:
    """The rows preparation drops, with ``failed``: the features that failed, never empty.

    With ``raw_key`` the key is reported exactly as given instead of as its bigint form. The
    rejected rows and the prepared rows together cover every input row exactly once.
    """
    source = find_column(df, spec.key)
    if source is None:
        raise ValueError(f"input has no key column {spec.key!r}; columns are {df.columns}")
    key = F.col(f"`{source}`") if raw_key else key_column(df, spec)
    parsed = materialized(
        df, *[F.col(k) for k in keep], key.alias(spec.key), F.array(*feature_columns(df, spec)).alias("__features")
    )
    rejected = parsed.where(~in_range(F.col("__features"), spec))
    return rejected.select(*keep, spec.key, failed_names(F.col("__features"), spec).alias("failed"))


def failed_names(values: Column, spec: FeatureSpec) -> Column:
    """Names of the features in an array of values that fail the range check, in order."""
    flagged = F.array(
        *[
            F.when(values[i].isNotNull() & ~values[i].between(f.low, f.high), F.lit(f.name))
            for i, f in enumerate(spec.features)
        ]
    )
    return F.filter(flagged, lambda x: x.isNotNull())


def quality_by(df: DataFrame, spec: FeatureSpec, by: str) -> DataFrame:
    """Per value of ``by``: lines, lines kept and rejected by preparation, lines without a usable key.

    One scan; each field is parsed once and the range check reads the parsed array.
    """
    parsed = materialized(
        df, F.col(by), key_column(df, spec).alias(spec.key), F.array(*feature_columns(df, spec)).alias("__features")
    )
    flags = parsed.select(by, in_range(F.col("__features"), spec).alias("kept"), F.col(spec.key).isNull().alias("bad"))
    return flags.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if("kept").alias("n_kept"),
        F.count_if(~F.col("kept")).alias("n_rejected"),
        F.count_if("bad").alias("n_bad_key"),
    )


def check_counts(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Per feature, how many values are NULL, unparseable text, out of range or valid.

    One scan: each field is parsed once (behind the generator of :func:`materialized`, so the
    optimizer cannot copy the parse into every comparison), classified, and all counters are
    conditional counts of one aggregation. The four counts of a feature add up to the number of
    input rows.
    """
    given, parsed = [], []
    for i, f in enumerate(spec.features):
        source = find_column(df, f.name)
        if source is None:
            given.append(F.lit(False).alias(f"__given{i}"))
            parsed.append(F.lit(None).cast(DoubleType()).alias(f"__parsed{i}"))
        else:
            raw = F.col(f"`{source}`")
            given.append(raw.isNotNull().alias(f"__given{i}"))
            parsed.append(to_feature(raw, df.schema[source].dataType).alias(f"__parsed{i}"))
    values = materialized(df, *given, *parsed)
    statuses = [
        number_status(F.col(f"__given{i}"), F.col(f"__parsed{i}"), f.low, f.high).alias(f.name)
        for i, f in enumerate(spec.features)
    ]
    aggs = [
        F.count_if(F.col(f.name) == s).alias(f"{f.name}__{s}")
        for f in spec.features
        for s in ("null", "unparseable", "out_of_range", "valid")
    ]
    totals = values.select(*statuses).agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("feature"),
                *[F.col(f"{f.name}__{s}").alias(f"n_{s}") for s in ("null", "unparseable", "out_of_range", "valid")],
            )
            for f in spec.features
        ]
    )
    return totals.select(F.inline(rows))
