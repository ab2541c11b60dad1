"""Backtests and drift of the default model, against brute force over the same tables."""

from __future__ import annotations

import datetime as dt
from bisect import bisect_right
from collections import defaultdict

import pytest

from larder.functions.parsing import parse_number_text
from larder.operators.monitoring import greatest_share_gap, in_value_order, with_newest_known
from larder.plans import monitoring, scoring
from larder.plans.common import table, uploaded_lines, written
from larder.spec import NUTRIENTS
from tests.conftest import data_root

SCALES = pytest.mark.parametrize("scale", ["sf0.01", "odd"])


@SCALES
def test_backtest_uses_the_newest_line_known_at_each_run(spark, scale):
    root = f"{data_root()}/{scale}"
    arrived = {r["upload_id"]: r["uploaded_at"] for r in uploaded_lines(spark, root).select("upload_id", "uploaded_at").collect()}
    lines = defaultdict(set)
    for r in scoring.score_import_features(spark, root).collect():
        lines[r["id"]].add((arrived[r["upload_id"]], r["upload_id"], r["cluster"]))
    expected = []
    for r in table(spark, root, "assignment_history").collect():
        known = [line for line in lines[r["id"]] if line[0] <= r["processed_at"]]
        expected.append((r["id"], r["processed_at"], r["cluster"], *(max(known)[1:] if known else (None, None))))
    got = [tuple(r) for r in monitoring.backtest_default_model(spark, root).collect()]
    assert sorted(got, key=lambda r: r[:2]) == sorted(expected, key=lambda r: r[:2])


def test_lines_at_and_after_a_run(spark):
    # A history and lines made up for the test: one line arrives with the run, two together, one too late.
    day = [dt.datetime(2026, 1, d) for d in range(1, 6)]
    history = spark.createDataFrame([(1, day[0]), (1, day[2]), (1, day[3]), (2, day[3])], "id bigint, processed_at timestamp")
    lines = spark.createDataFrame(
        [(1, day[2], 7, "a"), (1, day[2], 8, "b"), (1, day[2], 8, "b"), (1, day[4], 9, "c"), (None, day[0], 1, "d")],
        "id bigint, uploaded_at timestamp, upload_id bigint, value string")
    got = sorted(map(tuple, with_newest_known(history, lines, "value").collect()))
    assert got == [(1, day[0], None, None), (1, day[2], 8, "b"), (1, day[3], 8, "b"), (2, day[3], None, None)]


@SCALES
def test_drift_matches_brute_force(spark, scale):
    root = f"{data_root()}/{scale}"
    since = dt.datetime(2026, 6, 1, 23, 15)
    lines = uploaded_lines(spark, root)
    parsed = lines.select("upload_id", "uploaded_at", *[parse_number_text(lines[n]).alias(n) for n in NUTRIENTS.names])
    values = defaultdict(list)
    for r in {r["upload_id"]: r for r in parsed.collect()}.values():
        at = r["uploaded_at"]
        month = None if at < since else dt.date(at.year, at.month, 1)
        for f in NUTRIENTS.features:
            if r[f.name] is not None and f.low <= r[f.name] <= f.high:
                values[f.name, month].append(r[f.name])
    for group in values.values():
        group.sort()
    got = {(r["feature"], r["month"]): r for r in monitoring.upload_drift_since_training(spark, root).collect()}
    assert got.keys() == {key for key in values if key[1]}
    for (feature, month), r in got.items():
        new, old = values[feature, month], values[feature, None]
        gap = max(abs(bisect_right(new, x) / len(new) - bisect_right(old, x) / len(old)) for x in {*new, *old})
        assert (r["n"], r["n_baseline"]) == (len(new), len(old)) and r["drift"] == pytest.approx(gap, abs=1e-12)


def test_drift_over_many_parts_and_without_a_baseline(spark, scratch_dir):
    # Counted values made up for the test: x moved up entirely, y has no earlier values, z stayed.
    month = dt.date(2026, 7, 1)
    rows = [("x", None, float(i), 1) for i in range(50)] + [("x", month, 100.0 + i, 2) for i in range(50)]
    rows += [("y", month, 1.0, 3)] + [("z", m, float(i), 5) for i in range(50) for m in (None, month)]
    counted = spark.createDataFrame(rows, "feature string, month date, value double, n bigint")
    parts = in_value_order(counted)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        parts = written(parts, f"{scratch_dir}/parts")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert parts.select("part").distinct().count() > 3
    got = sorted(map(tuple, greatest_share_gap(parts).collect()))
    assert got == [("x", month, 100, 50, 1.0), ("y", month, 3, 0, None), ("z", month, 250, 250, 0.0)]
