"""Fitting centres, approximate statistics and their stated error bounds."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans

from larder.operators import training
from larder.plans import features, history, scoring
from larder.plans.common import prepared_products, table
from larder.spec import NUTRIENTS


def test_trained_centres_are_a_kmeans_fixed_point(spark, tables_small, scratch_dir):
    out = scoring.train_kmeans(spark, tables_small, k=4, models_root=scratch_dir).collect()
    assert sorted(r["cluster"] for r in out) == [0, 1, 2, 3]
    centres = np.array([r["center"] for r in sorted(out, key=lambda r: r["cluster"])])
    vectors = np.array([r["features"] for r in scoring.vectorize_features(spark, tables_small).collect()])
    nearest = ((vectors[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
    for r in out:
        members = vectors[nearest == r["cluster"]]
        assert len(members) == r["n"] >= 1
        mean = members.mean(axis=0)
        assert np.all(np.abs(mean - centres[r["cluster"]]) <= np.maximum(1e-4 * np.abs(mean), 1e-6))
    assert sum(r["n"] for r in out) == len(vectors)
    assert spark.read.parquet(f"{scratch_dir}/artifacts/kmeans/model_k4/centres").count() == 4


def test_train_and_score_assigns_every_product(spark, tables_small, scratch_dir):
    scored = scoring.train_and_score(spark, tables_small, k=3, models_root=scratch_dir)
    assert scored.count() == prepared_products(spark, tables_small).count()
    assert {r["cluster"] for r in scored.collect()} <= {0, 1, 2}


def test_cost_curve_falls_with_k(spark, tables_small):
    rows = scoring.choose_k_cost_curve(spark, tables_small, ks=(1, 2, 4)).collect()
    costs = [r["cost"] for r in sorted(rows, key=lambda r: r["k"])]
    assert costs[0] >= costs[1] >= costs[2] >= 0


def _ranks_ok(values, value, p, error):
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == value]
    return any(abs(r - p * n) <= error * n for r in ranks)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, scale):
    from tests.conftest import data_root

    root = f"{data_root()}/{scale}"
    prepared = prepared_products(spark, root).collect()
    out = features.approx_feature_quantiles(spark, root).collect()
    assert {r["feature"] for r in out} == {n for n in NUTRIENTS.names if any(p[n] is not None for p in prepared)}
    for r in out:
        values = [p[r["feature"]] for p in prepared if p[r["feature"]] is not None]
        assert _ranks_ok(values, r["value"], r["p"], 0.01)
    medians = features.approx_median_fill_values(spark, root).collect()
    for r in medians:
        values = [p[r["feature"]] for p in prepared if p[r["feature"]] is not None]
        assert _ranks_ok(values, r["fill_value"], 0.5, 0.001)
        assert r["position"] == NUTRIENTS.position(r["feature"])


def test_approximate_distinct_counts_within_five_percent(spark, tables_medium):
    exact = {r["cluster"]: r["n_products"] for r in history.distinct_products_per_cluster(spark, tables_medium).collect()}
    approx = {r["cluster"]: r["n_products"] for r in
              history.approx_distinct_products_per_cluster(spark, tables_medium).collect()}
    assert set(exact) == set(approx)
    for c, n in exact.items():
        assert abs(approx[c] - n) <= 0.05 * n


def test_silhouette_matches_pairwise_definition(spark, tables_small):
    out = scoring.silhouette_score(spark, tables_small).first()
    vectors = scoring.vectorize_features(spark, tables_small)
    labels = {r["id"]: r["cluster"] for r in scoring.score_features(spark, tables_small).collect()}
    rows = vectors.collect()
    x = np.array([r["features"] for r in rows])
    c = np.array([labels[r["id"]] for r in rows])
    d = ((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2)
    s = []
    for i in range(len(x)):
        own = c == c[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, c == k].mean() for k in set(c) if k != c[i])
        s.append((b - a) / max(a, b))
    assert out["n_rows"] == len(x) and out["n_clusters"] == len(set(c))
    assert out["silhouette"] == pytest.approx(np.mean(s), rel=1e-9)


def test_fit_statistics_have_one_row_per_feature(spark, tables_small):
    for job in (features.fit_imputer, features.fit_scaler, features.feature_summary, features.feature_completeness):
        rows = job(spark, tables_small).collect()
        assert [r["feature"] for r in rows] == NUTRIENTS.names
    means = {r["feature"]: r["fill_value"] for r in features.fit_imputer(spark, tables_small).collect()}
    assert means["proteins_100g"] is None and means["energy_100g"] is not None
    scale = {r["feature"]: r["scale"] for r in features.fit_scaler(spark, tables_small).collect()}
    assert scale["proteins_100g"] == 0.0


def test_tables_unchanged_by_jobs(spark, tables_small):
    before = table(spark, tables_small, "assignment_history").count()
    history.report_cluster_sizes(spark, tables_small).collect()
    assert table(spark, tables_small, "assignment_history").count() == before


def test_saved_model_scores_like_the_trained_centres(spark, tables_small, scratch_dir):
    trained = scoring.train_kmeans(spark, tables_small, k=3, models_root=scratch_dir).collect()
    centres = np.array([r["center"] for r in sorted(trained, key=lambda r: r["cluster"])])
    scored = {r["id"]: r["cluster"] for r in scoring.train_and_score(spark, tables_small, k=3,
                                                                      models_root=scratch_dir).collect()}
    rows = scoring.vectorize_features(spark, tables_small).collect()
    x = np.array([r["features"] for r in rows])
    want = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
    assert [scored[r["id"]] for r in rows] == want.tolist()


def test_passes_read_ready_vectors(spark, monkeypatch):
    given = []
    fit = KMeans.fit
    monkeypatch.setattr(KMeans, "fit", lambda self, data: given.append(data.storageLevel) or fit(self, data))
    vectors = spark.createDataFrame([([float(i % 5), 1.0],) for i in range(500)], "features array<double>")
    _, centres = training.fit_kmeans(vectors, 5)
    assert sorted((r.center[0], r.n) for r in centres.collect()) == [(float(i), 100) for i in range(5)]
    # Only for a table that isn't cached does the fit keep vectors in memory itself.
    assert [level.useMemory for level in given] == [False]


def test_distinct_vectors_after_many_copies_count(spark):
    rows = [([1.0],)] * 1000 + [([2.0],), (None,), ([3.0],)]
    vectors = spark.createDataFrame(rows, "features array<double>").coalesce(1)
    assert [training.distinct_up_to(vectors, k) for k in (1, 2, 3, 4)] == [1, 2, 3, 3]
