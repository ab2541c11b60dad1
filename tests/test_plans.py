"""The physical plans have the shape intended for large inputs."""

from __future__ import annotations

import re

from larder.operators import prepare as prep
from larder.plans import history, imports, scoring
from larder.plans.common import prepared_products, table
from larder.spec import NUTRIENTS


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_relational_preparation_prunes_pushes_and_never_shuffles(spark, tables_small):
    plan = physical(prepared_products(spark, tables_small))
    assert "Exchange" not in plan and "Python" not in plan
    assert "PushedFilters: [Or(IsNull(energy_100g)" in plan
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "name" not in scan.split("ReadSchema")[1]


def test_text_preparation_parses_once_without_shuffle(spark, tables_small):
    plan = physical(prep.prepare_features(table(spark, tables_small, "product_imports"), NUTRIENTS))
    assert "Exchange" not in plan and "Python" not in plan
    lines = plan.splitlines()
    filter_at = next(i for i, line in enumerate(lines) if "Filter" in line)
    generate_at = next(i for i, line in enumerate(lines) if "Generate" in line)
    assert filter_at < generate_at


def test_latest_line_per_key_combines_before_the_shuffle(spark, tables_small):
    plan = physical(imports.imports_latest_per_product(spark, tables_small))
    before_exchange = plan.split("Exchange")[1]
    assert "partial_max" in before_exchange


def test_nearest_members_limit_rows_before_the_shuffle(spark, tables_small):
    plan = physical(scoring.nearest_products_per_cluster(spark, tables_small))
    assert "WindowGroupLimit" in plan


def test_orphans_reduce_history_before_joining(spark, tables_small):
    plan = physical(history.orphan_assignments(spark, tables_small))
    assert "partial_count" in plan


def test_run_reports_filter_the_history_by_run_time_in_the_scan(spark, tables_small):
    for job in (history.cluster_sizes_latest_batch, history.cluster_share_drift):
        plan = physical(job(spark, tables_small))
        assert "ReadSchema: struct<processed_at:timestamp>" in plan
        rows = next(line for line in plan.splitlines() if "FileScan" in line and "cluster" in line)
        assert re.search(r"DataFilters: \[.*processed_at#\d+ >= .*subquery", rows)
