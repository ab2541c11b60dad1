"""Publishing scored rows into the assignment history, resuming a stopped run, the full refresh."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import strategies as st
from larder.plans.common import table

T1 = dt.datetime(2027, 1, 1, 12, 0, 0, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2027, 1, 2, 12, 0, 0, tzinfo=dt.timezone.utc)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_merge_in_place_is_repeatable(spark, tables_small, scratch_dir):
    from larder.plans.imports import merge_into_table, merged_products
    from larder.sources.versions import read_current
    from tests.oracle import assert_same_rows

    products = f"{scratch_dir}/raw_products"
    table(spark, tables_small, "raw_products").write.parquet(products)
    uploads = table(spark, tables_small, "product_imports")
    expected = [tuple(r) for r in merged_products(table(spark, tables_small, "raw_products"), uploads).collect()]
    first = merge_into_table(spark, products, uploads)
    second = merge_into_table(spark, products, uploads)
    assert first == second == len(expected)
    merged = read_current(spark, products)
    assert merged.select("id").distinct().count() == merged.count()
    assert_same_rows([tuple(r) for r in merged.collect()], expected)


scored_rows = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(1, 6)), st.one_of(st.none(), st.integers(0, 3))),
    min_size=0, max_size=25,
)
