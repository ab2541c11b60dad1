"""Parsing typed-in numbers and keys, and conforming product tables to the feature contract."""

from __future__ import annotations

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, LongType, StringType, StructField, StructType

from larder.functions.parsing import parse_key_text, parse_number_text
from larder.operators import prepare as prep
from larder.spec import NUTRIENTS

# Typed-in numbers made up for the test, with the value each must parse to.
NUMBER_CASES = [
    ("12,5", 12.5), ("12.5", 12.5), (" 7,25 ", 7.25), ("1,234", 1.234), (",5", 0.5), ("5,", 5.0),
    ("+3", 3.0), ("1,5e1", 15.0), ("1,234.5", None), ("1.234,5", None), ("1 234", None), ("", None),
    ("abc", None), ("<0,5", None), ("5 g", None), ("n/a", None), ("-", None), ("k.A.", None), ("?", None),
    ("0x10", None), ("1d", None), ("2f", None), ("0x1p3", None), ("1_0", None), (None, None),
    ("NaN", math.nan), ("Infinity", math.inf), ("-inf", -math.inf), ("1e999", math.inf), ("\t4\n", 4.0),
]

# Typed-in product keys made up for the test, with the key each must give.
KEY_CASES = [
    ("12", 12), (" 12 ", 12), ("12.7", 12), ("-12.7", -12), (".5", 0), ("12.0", 12), ("-3.9", -3),
    ("4000000000006.0", 4000000000006), ("1e2", None), ("abc", None), ("", None), (None, None),
    ("9223372036854775808", None), ("9223372036854775807", 9223372036854775807), ("12.7.3", None),
    ("EAN?", None), ("-.5", 0), ("+7", 7), ("+.5", 0), (".", None), ("5.", 5), ("1-2", None), ("--1", None),
    ("0x10", None), ("12d", None), ("Infinity", None), ("NaN", None), ("\t42\n", 42), ("-0", 0),
]


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is b
    if math.isnan(b):
        return math.isnan(a)
    return a == b


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_number_text(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(t,) for t, _ in NUMBER_CASES], "t string")
        got = [r[0] for r in df.select(parse_number_text(F.col("t"))).collect()]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    for (text, want), value in zip(NUMBER_CASES, got, strict=True):
        assert _same(value, want), (text, value, want)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_key_text(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(t,) for t, _ in KEY_CASES], "t string")
        got = [r[0] for r in df.select(parse_key_text(F.col("t"))).collect()]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert got == [k for _, k in KEY_CASES]


def test_numeric_keys_truncate_and_reject_nan(spark):
    schema = StructType([StructField("id", DoubleType()), StructField("energy_100g", DoubleType())])
    df = spark.createDataFrame([(1.9, 1.0), (float("nan"), 1.0), (-2.5, 1.0), (1e30, 1.0)], schema)
    got = [r["id"] for r in prep.prepare_features(df, NUTRIENTS).collect()]
    assert got == [1, None, -2, None]


# Products made up for the test: a kept row, inclusive bounds, all-NULL and junk rows, NaN and
# infinity.
BOUNDARY_ROWS = [
    (1, "250,5", "3,2"), (2, "4000", "100"), (3, "0", "0"), (4, "4000,1", "1"), (5, "10", "-0,1"),
    (6, None, None), (7, "n/a", ""), (8, "1,234.5", "<0,5"), (9, "NaN", "1"), (10, "1", "Infinity"),
    (11, " 7,25 ", "1e2"), (12, "1,234", "5,"),
]


def test_boundaries(spark):
    df = spark.createDataFrame(BOUNDARY_ROWS, "id bigint, energy_100g string, fat_100g string")
    kept = prep.prepare_features(df, NUTRIENTS)
    assert kept.columns == ["id", *NUTRIENTS.names]
    rows = {r["id"]: r for r in kept.collect()}
    assert sorted(rows) == [1, 2, 3, 6, 7, 8, 11, 12]
    assert rows[1]["energy_100g"] == 250.5 and rows[1]["fat_100g"] == 3.2
    assert rows[11]["energy_100g"] == 7.25 and rows[11]["fat_100g"] == 100.0
    assert rows[12]["energy_100g"] == 1.234 and rows[12]["fat_100g"] == 5.0
    assert all(rows[i]["proteins_100g"] is None for i in rows)
    rejected = {r["id"]: r["failed"] for r in prep.rejected_rows(df, NUTRIENTS).collect()}
    assert rejected == {4: ["energy_100g"], 5: ["fat_100g"], 9: ["energy_100g"], 10: ["fat_100g"]}


def test_everything_filtered_keeps_schema(spark, scratch_dir):
    from larder.sources.tables import write_snapshot

    df = spark.createDataFrame([r for r in BOUNDARY_ROWS if r[0] in (4, 5, 9, 10)],
                               "id bigint, energy_100g string, fat_100g string")
    path = f"{scratch_dir}/features"
    assert write_snapshot(prep.prepare_features(df, NUTRIENTS), path) == 0
    back = spark.read.parquet(path)
    assert back.count() == 0
    assert back.schema == NUTRIENTS.schema()


def test_float_columns_read_through_text(spark):
    schema = StructType([StructField("id", LongType()), StructField("salt_100g", FloatType())])
    row = prep.prepare_features(spark.createDataFrame([(1, 0.1)], schema), NUTRIENTS).first()
    assert row["salt_100g"] == 0.1


def test_column_names_match_without_case(spark):
    df = spark.createDataFrame([(1, "5,5")], "ID bigint, FAT_100G string")
    row = prep.prepare_features(df, NUTRIENTS).first()
    assert row["id"] == 1 and row["fat_100g"] == 5.5


def test_missing_key_is_an_error(spark):
    df = spark.createDataFrame([("5",)], "fat_100g string")
    with pytest.raises(ValueError, match="key column"):
        prep.prepare_features(df, NUTRIENTS)


def test_rejected_and_prepared_cover_every_row(spark, tables_odd):
    from larder.plans.common import table

    for name in ("raw_products", "product_imports"):
        source = table(spark, tables_odd, name)
        kept = prep.prepare_features(source, NUTRIENTS).count()
        dropped = prep.rejected_rows(source, NUTRIENTS).count()
        assert kept + dropped == source.count()


text_values = st.one_of(
    st.none(),
    st.floats(allow_nan=True, allow_infinity=True, width=64).map(repr),
    st.floats(min_value=-10, max_value=5000).map(lambda v: f"{v:.3f}".replace(".", ",")),
    st.sampled_from(["n/a", "", " 12 ", "1,234.5", "<0.5", "inf", "-0"]),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(text_values, text_values), min_size=1, max_size=30))
def test_prepared_rows_are_valid_and_stable(spark, values):
    schema = StructType([StructField("id", LongType()), StructField("energy_100g", StringType()),
                         StructField("sugars_100g", StringType())])
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(values)], schema)
    once = prep.prepare_features(df, NUTRIENTS)
    rows = once.collect()
    for r in rows:
        for f in NUTRIENTS.features:
            v = r[f.name]
            assert v is None or f.low <= v <= f.high
    twice = prep.prepare_features(once, NUTRIENTS).collect()
    assert sorted(map(tuple, twice), key=repr) == sorted(map(tuple, rows), key=repr)
    spread = prep.prepare_features(df.repartition(3), NUTRIENTS).collect()
    assert sorted(map(tuple, spread), key=repr) == sorted(map(tuple, rows), key=repr)


def test_case_sensitive_sessions_match_names_exactly(spark):
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        df = spark.createDataFrame([(1, "5,5", "7")], "id bigint, FAT_100G string, fat_100g string")
        row = prep.prepare_features(df, NUTRIENTS).first()
    finally:
        spark.conf.unset("spark.sql.caseSensitive")
    assert row["fat_100g"] == 7.0


def test_step_operators_compose_to_preparation(spark):
    # Products made up for the test, with a text key, text features and an extra column.
    df = spark.createDataFrame(
        [(" 12.7 ", "x", "250,5", "3,2"), ("abc", "y", "5000", "1"), ("7", "z", None, "n/a")],
        "id string, name string, energy_100g string, fat_100g string",
    )
    stepped = prep.select_features(
        prep.filter_valid_ranges(
            prep.add_missing_columns(prep.parse_decimal_comma(prep.cast_key(df, NUTRIENTS),
                                                              ["energy_100g", "fat_100g"]), NUTRIENTS),
            NUTRIENTS,
        ),
        NUTRIENTS,
    )
    assert stepped.columns == ["id", *NUTRIENTS.names]
    assert sorted(map(tuple, stepped.collect()), key=repr) == sorted(
        map(tuple, prep.prepare_features(df, NUTRIENTS).collect()), key=repr
    )
    assert {r["id"] for r in stepped.collect()} == {12, 7}
