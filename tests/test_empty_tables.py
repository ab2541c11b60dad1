"""Every job runs on empty tables (the model tables keep their rows): no crash, sensible output."""

from __future__ import annotations

import inspect

import pytest

from larder.plans import features, history, names, scoring

DATA_TABLES = ["raw_products", "product_imports", "product_vectors", "scored_products", "assignment_history"]
MODEL_TABLES = ["model_registry", "kmeans_centres"]
NEED_VECTORS = {"train_kmeans", "choose_k_cost_curve", "train_and_score"}


@pytest.fixture(scope="module")
def empty_root(spark, tables_small, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for name in DATA_TABLES:
        spark.read.parquet(f"{tables_small}/{name}.parquet").limit(0).write.parquet(f"{root}/{name}.parquet")
    for name in MODEL_TABLES:
        spark.read.parquet(f"{tables_small}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    return root


def test_counts_on_empty_tables(spark, empty_root):
    assert [tuple(r) for r in history.count_assignments(spark, empty_root).collect()] == [(0,)]
    stages = {r["stage"]: r["n"] for r in history.stage_row_counts(spark, empty_root).collect()}
    assert stages == {"source": 0, "prepared": 0, "rejected": 0, "scored": 0, "history": 0}
    assert tuple(scoring.silhouette_score(spark, empty_root).first()) == (None, 0, 0)
    assert tuple(history.latest_run_coverage(spark, empty_root).first()) == (None, 0, 0, None)
    assert tuple(history.history_integrity_check(spark, empty_root).first()) == (0, 0, 0, 0)
    completeness = features.feature_completeness(spark, empty_root).collect()
    shares = {r["feature"]: (r["n_rows"], r["null_share"]) for r in completeness}
    assert set(shares.values()) == {(0, None)}
