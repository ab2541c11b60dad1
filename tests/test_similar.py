"""Similar products against brute force over all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from larder.operators.neighbours import cells_within, cut_cells
from larder.plans import scoring
from larder.plans.similar import nearest_products, similar_products


def brute_force(ids, vectors, n=5):
    """The distances of the ``n`` nearest others of each id."""
    distances = np.sqrt(((vectors[:, None, :] - vectors[None, :, :]) ** 2).sum(axis=2))
    np.fill_diagonal(distances, np.inf)
    nearest = np.sort(distances, axis=1)[:, :n]
    return {i: [d for d in row if d < np.inf] for i, row in zip(ids, nearest)}


def check(rows, ids, vectors, n=5):
    """Every distance is the true one of its pair, and none is longer than need be."""
    place = {i: k for k, i in enumerate(ids)}
    found = {}
    for r in sorted(rows, key=lambda r: (r["id"], r["rank"])):
        assert r["similar_id"] != r["id"]
        assert r["distance"] == pytest.approx(np.linalg.norm(vectors[place[r["id"]]] - vectors[place[r["similar_id"]]]), abs=1e-9)
        found.setdefault(r["id"], []).append((r["rank"], r["similar_id"], r["distance"]))
    expected = brute_force(ids, vectors, n)
    assert set(found) == {i for i, row in expected.items() if row}
    for i, got in found.items():
        assert [rank for rank, _, _ in got] == list(range(1, len(expected[i]) + 1))
        assert len({other for _, other, _ in got}) == len(got)
        assert [d for _, _, d in got] == pytest.approx(expected[i], abs=1e-9)


@pytest.mark.parametrize("cell_size", [2000, 40])
def test_neighbours_are_those_of_brute_force(spark, scratch_dir, cell_size):
    """Vectors made up for the test: dense and thin areas, a far one, and one that a third of all rows share."""
    rng = np.random.default_rng(1)
    parts = [rng.normal(0, 1, (300, 3)), rng.normal(50, 20, (200, 3)), np.full((300, 3), 7.0), np.full((3, 3), -9.0), [[1e6, 0, 0]]]
    vectors = np.concatenate(parts)
    ids = rng.permutation(len(vectors)) - 5
    data = [(int(i), [float(x) for x in v]) for i, v in zip(ids, vectors)]
    table = spark.createDataFrame(data + [(None, [0.0] * 3), (9_999, None)], "id bigint, features array<double>")
    check(nearest_products(table, scratch_dir, cell_size=cell_size).collect(), ids.tolist(), vectors)


@pytest.mark.parametrize("count", [0, 1, 4, 6])
def test_few_products_have_few_neighbours(spark, scratch_dir, count):
    vectors = np.array([[float(i // 2), 0.0] for i in range(count)]).reshape(-1, 2)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id bigint, features array<double>")
    rows = nearest_products(table, scratch_dir).collect()
    assert len(rows) == count * min(max(count - 1, 0), 5)
    if count:
        check(rows, list(range(count)), vectors)


def test_every_prepared_product_has_its_true_neighbours(spark, tables_medium):
    given = scoring.vectorize_features(spark, tables_medium).collect()
    check(similar_products(spark, tables_medium).collect(), [r["id"] for r in given], np.array([r["features"] for r in given]))


def test_cells_within_reach():
    points = np.random.default_rng(2).normal(size=(2000, 3))
    tree, count = cut_cells(points, 32)
    assert count == 32
    which, own = cells_within(tree, points, np.zeros(len(points)))
    assert sorted(which) == list(range(len(points))) and np.bincount(own).min() >= 20
    cell_of = dict(zip(which, own))
    reach = np.full(len(points), 0.3)
    reached = set(zip(*cells_within(tree, points, reach)))
    for i in range(0, len(points), 50):
        inside = np.flatnonzero(np.linalg.norm(points - points[i], axis=1) <= 0.3)
        assert {(i, cell_of[j]) for j in inside} <= reached
