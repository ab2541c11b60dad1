"""Runs that change part of the products or of the history: repeats, stops and brute-force comparisons."""

from __future__ import annotations

import datetime as dt
import random
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from larder.operators import history as hist
from larder.operators.numbering import most_kept
from larder.plans import changes, history, imports, scoring
from larder.plans.common import default_model, table, uploaded_lines
from larder.plans.succession import replace_default_model
from larder.sources import versions
from larder.spec import NUTRIENTS

AT = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
HISTORY = "id bigint, cluster int, processed_at timestamp"


def copied(spark, root, name, folder):
    path = f"{folder}/{name}"
    table(spark, root, name).write.parquet(path)
    return path


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_best_numbering_is_that_of_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        size = rng.randint(1, 6)
        overlap = [[rng.choice([0, 0, rng.randint(0, 9)]) for _ in range(size)] for _ in range(size)]
        numbers = most_kept(overlap)
        assert sorted(numbers) == list(range(size))
        best = max(sum(overlap[i][p[i]] for i in range(size)) for p in permutations(range(size)))
        assert sum(overlap[i][n] for i, n in enumerate(numbers)) == best


def test_successor_is_found_first_and_scores_as_reported(spark, tables_small, scratch_dir):
    old = {r["id"]: r["cluster"] for r in scoring.score_features(spark, tables_small).collect()}
    copied(spark, tables_small, "raw_products", scratch_dir)
    spark.read.parquet(f"{scratch_dir}/raw_products").write.parquet(f"{scratch_dir}/raw_products.parquet")
    for seed in (1, 2):
        report = replace_default_model(spark, tables_small, scratch_dir, seed).collect()
        assert [r["cluster"] for r in report] == list(range(4))
        assert scoring.select_model(spark, scratch_dir).first()["location"] == "data/out/kmeans_model_fast"
        new = {r["id"]: r["cluster"] for r in scoring.score_features(spark, scratch_dir).collect()}
        for r in report:
            members = [i for i, c in new.items() if c == r["cluster"]]
            assert len(members) == r["n"] >= 1
            assert sum(old[i] == r["cluster"] for i in members) == r["n_kept"]
    # The successor can be succeeded where it lies.
    assert sum(r["n_kept"] for r in replace_default_model(spark, scratch_dir, scratch_dir, 2).collect()) == len(old)
    assert table(spark, scratch_dir, "model_registry").count() == table(spark, tables_small, "model_registry").count() + 1


def test_withdrawn_run_leaves_the_others(spark, tables_small, scratch_dir):
    path = copied(spark, tables_small, "assignment_history", scratch_dir)
    before = rows(spark.read.parquet(path))
    run = sorted({r[2] for r in before})[6]
    report = changes.withdraw_run(spark, path, run.replace(tzinfo=dt.timezone.utc)).collect()
    rest = [r for r in before if r[2] != run]
    assert rows(versions.read_current(spark, path)) == rest
    latest = {}
    for i, cluster, at in sorted(rest, key=lambda r: r[2]):
        latest[i] = (cluster, at)
    assert sorted(map(tuple, report), key=str) == sorted(
        ((i, c, *latest.get(i, (None, None))) for i, c, at in before if at == run), key=str
    )
    assert changes.withdraw_run(spark, path, run.replace(tzinfo=dt.timezone.utc)).count() == 0
    assert changes.withdraw_run(spark, path).count() > 0
    assert rows(versions.read_current(spark, path)) == [r for r in rest if r[2] != max(x[2] for x in rest)]


def test_a_stop_before_the_switch_leaves_the_old_table(spark, scratch_dir, monkeypatch):
    path = f"{scratch_dir}/t"
    spark.range(5).write.parquet(path)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(versions, "switch", stop)
        with pytest.raises(RuntimeError):
            versions.replace_table(versions.read_current(spark, path).where("id > 2"), path)
        assert versions.read_current(spark, path).count() == 5
    for least in (1, 2):
        assert versions.replace_table(versions.read_current(spark, path).where(f"id >= {least}"), path) == 5 - least
        assert versions.read_current(spark, path).count() == 5 - least


def test_refresh_publishes_changes_only(spark, tables_small, scratch_dir):
    products = copied(spark, tables_small, "raw_products", scratch_dir)
    path = copied(spark, tables_small, "assignment_history", scratch_dir)
    before, lines, model = rows(spark.read.parquet(path)), uploaded_lines(spark, tables_small), default_model(spark, tables_small)
    published = changes.refresh_from_imports(spark, products, lines, model, path, AT).collect()

    merged = imports.merge_imports_into_raw_products(spark, tables_small)
    assert str(rows(versions.read_current(spark, products))) == str(rows(merged))
    merged.write.parquet(f"{scratch_dir}/whole/raw_products.parquet")
    for name in ("model_registry", "kmeans_centres"):
        table(spark, tables_small, name).write.parquet(f"{scratch_dir}/whole/{name}.parquet")
    scored = {r["id"]: r["cluster"] for r in scoring.score_features(spark, f"{scratch_dir}/whole").collect()}
    named = {r["id"] for r in imports.imports_latest_per_product(spark, tables_small).select("id").collect()}
    last = {r["id"]: r["cluster"] for r in history.latest_cluster_per_product(spark, tables_small).collect()}
    expected = {(i, c) for i, c in scored.items() if i in named and last.get(i) != c}
    assert {(r["id"], r["cluster"]) for r in published} == expected and len(published) == len(expected)
    assert set(before) < set(rows(spark.read.parquet(path)))
    later = AT + dt.timedelta(days=1)
    assert changes.refresh_from_imports(spark, products, lines, model, path, later).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_lines_without_keys_are_all_published(spark, scratch_dir, scale):
    from tests.conftest import data_root

    root = f"{data_root()}/{scale}"
    lines = uploaded_lines(spark, root).select(*NUTRIENTS.names)
    published = changes.publish_unkeyed(
        spark, lines, default_model(spark, root), f"{scratch_dir}/history", f"{scratch_dir}/scored", AT
    )
    assert rows(published.select("id", "cluster")) == rows(spark.read.parquet(f"{scratch_dir}/scored").select("id", "cluster"))
    assert published.select("id").distinct().count() == published.count()
    assert rows(hist.cluster_sizes(published)) == rows(hist.cluster_sizes(scoring.score_import_features(spark, root)))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_missing_values_take_the_newest_valid_upload(spark, scale):
    from tests.conftest import data_root
    from larder.operators.imports import latest_per_key
    from larder.plans.common import prepared_products

    root = f"{data_root()}/{scale}"
    # Brute force: for every feature the latest among lines whose value for it is valid.
    lines, newest = uploaded_lines(spark, root), {}
    for feature in NUTRIENTS.features:
        valid = lines.withColumn("parsed", scoring.prep.feature_columns(lines, NUTRIENTS)[NUTRIENTS.names.index(feature.name)])
        valid = valid.where(F.col("parsed").between(feature.low, feature.high)).drop("parsed")
        newest[feature.name] = {r["id"]: r[feature.name] for r in latest_per_key(valid, NUTRIENTS).collect()}
    expected = [
        (p["id"], *(newest[n].get(p["id"]) if p[n] is None else p[n] for n in NUTRIENTS.names))
        for p in prepared_products(spark, root).collect()
    ]
    got = scoring.score_completed_products(spark, root)
    assert rows(got.drop("cluster")) == sorted(expected, key=str)
    assert got.where("cluster is null").count() == 0


def test_translation_of_cluster_numbers(spark):
    """Ties go to the smaller number, numbers without votes have none, and equal names mean nothing."""
    def day(n):
        return dt.datetime(2026, 1, n)

    # Made-up publishes: before day 10 the old numbers, since then the new ones.
    given = [(1, 0, day(1)), (1, 5, day(2)), (1, 2, day(11)), (1, 3, day(12)), (2, 5, day(1)), (2, 1, day(10)),
             (3, 2, day(3)), (4, 4, day(12)), (5, 0, day(9)), (5, 2, day(20)), (6, 0, day(9)), (6, 2, day(20)), (7, 0, day(9)), (7, 1, day(20))]
    found = hist.translated(spark.createDataFrame(given, HISTORY), F.lit(day(10)))
    current = {0: 2, 5: 1, 2: None}
    assert rows(found) == sorted(((i, at, c, current[c] if at < day(10) else c) for i, c, at in given), key=str)


def test_periods_answer_every_look_up(spark, tables_small):
    given = rows(history.table(spark, tables_small, "assignment_history"))
    periods = {}
    for r in history.cluster_periods(spark, tables_small).collect():
        periods.setdefault(r["id"], []).append(r)
    assert sum(r["n_publishes"] for p in periods.values() for r in p) == len(given)
    rng = random.Random(3)
    of_id = {}
    for i, cluster, at in given:
        of_id.setdefault(i, []).append((at, cluster))
    for i, published in of_id.items():
        when = rng.choice([rng.choice(published)[0], dt.datetime(2026, rng.randint(1, 12), rng.randint(1, 28))])
        latest = max((p for p in published if p[0] <= when), default=(None, None))[1]
        hits = [p["cluster"] for p in periods[i] if p["valid_from"] <= when and (p["valid_to"] is None or when < p["valid_to"])]
        assert hits == ([] if latest is None else [latest])
