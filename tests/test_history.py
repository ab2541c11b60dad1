"""History reports on small histories built by the test, including edge cases."""

from __future__ import annotations

import datetime as dt

from larder.operators import history as hist

SCHEMA = "id bigint, cluster int, processed_at timestamp"
T1 = dt.datetime(2026, 1, 1)
T2 = dt.datetime(2026, 2, 1)
T3 = dt.datetime(2026, 3, 1)


def test_share_drift_with_one_run(spark):
    # A history made up for the test: one run.
    h = spark.createDataFrame([(1, 0, T1), (2, 0, T1), (3, 1, T1), (4, 2, T1)], SCHEMA)
    rows = {r["cluster"]: r for r in hist.share_drift(h).collect()}
    assert rows[0]["share_latest"] == 0.5 and rows[1]["share_latest"] == 0.25
    assert all(r["share_previous"] is None and r["delta"] is None for r in rows.values())


def test_share_drift_uses_the_two_latest_runs_and_fills_absent_clusters(spark):
    # A history made up for the test: three runs, clusters that appear and vanish.
    h = spark.createDataFrame(
        [(1, 5, T1), (1, 0, T2), (2, 1, T2), (1, 0, T3), (2, 0, T3), (3, 2, T3), (4, 2, T3)], SCHEMA
    )
    rows = {r["cluster"]: (r["share_latest"], r["share_previous"], r["delta"]) for r in hist.share_drift(h).collect()}
    assert rows == {0: (0.5, 0.5, 0.0), 1: (0.0, 0.5, -0.5), 2: (0.5, 0.0, 0.5)}


def test_transitions_and_changes(spark):
    # A history made up for the test.
    h = spark.createDataFrame(
        [(1, 0, T1), (1, 1, T2), (1, 1, T3), (2, 3, T2), (3, 2, T1), (3, 2, T3)], SCHEMA
    )
    moves = {(r["from_cluster"], r["to_cluster"]): r["cnt"] for r in hist.transitions(h).collect()}
    assert moves == {(0, 1): 1, (1, 1): 1, (2, 2): 1}
    changed = [tuple(r) for r in hist.changed_products(h).collect()]
    assert changed == [(1, 3, 1, 1)]


def test_empty_history(spark):
    h = spark.createDataFrame([], SCHEMA)
    assert hist.row_count(h).first()["n"] == 0
    assert hist.latest_run_sizes(h).count() == 0
    assert hist.share_drift(h).count() == 0
    check = hist.integrity(h).first()
    assert tuple(check) == (0, 0, 0, 0)


def test_integrity_counts_broken_rows(spark):
    # Rows made up for the test: a NULL cluster, a repeated key and a fractional run time.
    h = spark.createDataFrame(
        [(1, 0, T1), (1, 1, T1), (2, None, T1), (3, 0, dt.datetime(2026, 1, 1, 0, 0, 0, 500))], SCHEMA
    )
    assert tuple(hist.integrity(h).first()) == (4, 1, 1, 1)
