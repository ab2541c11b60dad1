"""Choosing, loading and applying saved nearest-centre models."""

from __future__ import annotations

import datetime as dt
import warnings

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.operators import scoring
from larder.plans import scoring as scoring_jobs
from larder.plans.common import named_model, table
from larder.sources import models as store
from larder.sources.models import KMEANS_MODEL, PIPELINE_MODEL, CentroidModel

REGISTRY_SCHEMA = (
    "model_name string, location string, model_kind string, is_directory boolean, k int, "
    "distance_measure string, fill_values array<double>, scale array<double>, saved_at timestamp"
)


def registry(spark, *entries):
    """A registry listing made up for the test: (name, location, is_directory)."""
    at = dt.datetime(2026, 1, 1)
    rows = [(n, loc, KMEANS_MODEL, d, 2, "euclidean", None, None, at) for n, loc, d in entries]
    return spark.createDataFrame(rows, REGISTRY_SCHEMA)


def chosen(spark, entries, override=""):
    return store.choose_model(registry(spark, *entries), override)["location"]


def test_lookup_order(spark):
    fast = ("fast", "data/out/kmeans_model_fast", True)
    slow = ("slow", "data/out/kmeans_model", True)
    k2 = ("model_k2", "artifacts/kmeans/model_k2", True)
    k9 = ("model_k9", "artifacts/kmeans/model_k9", True)
    k10 = ("model_k10", "artifacts/kmeans/model_k10", True)
    other = ("mine", "models/mine", True)
    assert chosen(spark, [fast, slow, other], override="  models/mine ") == "models/mine"
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        assert chosen(spark, [fast, slow], override="models/absent") == "data/out/kmeans_model_fast"
    assert any("ignored" in str(w.message) for w in caught)
    assert chosen(spark, [slow, k9]) == "data/out/kmeans_model"
    assert chosen(spark, [k2, k9, k10]) == "artifacts/kmeans/model_k9"
    assert chosen(spark, [k2, ("model_k9", "artifacts/kmeans/model_k9", False)]) == "artifacts/kmeans/model_k2"
    assert chosen(spark, [("deep", "artifacts/kmeans/x/model_k5", True), k2]) == "artifacts/kmeans/model_k2"
    with pytest.raises(FileNotFoundError, match="kmeans_model_fast"):
        chosen(spark, [other])


def test_default_lookup_on_the_registry(spark, tables_small):
    row = scoring_jobs.select_model(spark, tables_small).first()
    assert (row["model_name"], row["model_kind"]) == ("kmeans_model", PIPELINE_MODEL)


def test_loading_refuses_plain_files_and_wrong_kinds(spark, tables_small):
    with pytest.raises(ValueError, match="plain file"):
        named_model(spark, tables_small, "model_k12")
    with pytest.raises(ValueError, match="kmeans_model, not a pipeline_model"):
        named_model(spark, tables_small, "model_k9", PIPELINE_MODEL)
    with pytest.raises(LookupError):
        named_model(spark, tables_small, "absent")


@pytest.mark.parametrize(
    ("columns", "kind", "mode"),
    [
        (["id", "features"], KMEANS_MODEL, KMEANS_MODEL),
        (["id", "features"], PIPELINE_MODEL, None),
        (["id", "features", "fat_100g"], KMEANS_MODEL, KMEANS_MODEL),
        (["id", "features", "fat_100g"], PIPELINE_MODEL, PIPELINE_MODEL),
        (["id", "fat_100g"], PIPELINE_MODEL, PIPELINE_MODEL),
        (["id", "fat_100g"], KMEANS_MODEL, None),
        (["id", "name"], PIPELINE_MODEL, None),
    ],
)
def test_dispatch(columns, kind, mode):
    assert scoring_jobs.dispatch_mode(columns, kind) == mode


def test_dispatch_on_the_tables(spark, tables_small):
    rows = {r["dataset"]: r["mode"] for r in scoring_jobs.score_dispatch_mode(spark, tables_small).collect()}
    assert rows == {"raw_products": PIPELINE_MODEL, "product_vectors": None}


def _brute_force(vectors: np.ndarray, centres: np.ndarray, measure: str) -> np.ndarray:
    if measure == "euclidean":
        d = ((vectors[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    else:
        vn = np.linalg.norm(vectors, axis=1)[:, None]
        cn = np.linalg.norm(centres, axis=1)[None, :]
        with np.errstate(invalid="ignore", divide="ignore"):
            d = 1.0 - (vectors @ centres.T) / (vn * cn)
        d[np.repeat(vn == 0, centres.shape[0], axis=1)] = 1.0
    return d.argmin(axis=1)


@pytest.mark.parametrize("model_name", ["model_k9", "model_k10", "model_k2"])
def test_vector_scoring_matches_brute_force(spark, tables_medium, model_name):
    model = named_model(spark, tables_medium, model_name, KMEANS_MODEL)
    vectors = table(spark, tables_medium, "product_vectors")
    scored = {r["id"]: r["cluster"] for r in scoring.score_vectors(vectors, model).collect()}
    invalid = {r["id"] for r in scoring.invalid_vectors(vectors, model.dim).collect()}
    every = vectors.collect()
    assert len(scored) + len(invalid) == len(every) and not set(scored) & invalid
    valid = [r for r in every if r["id"] not in invalid]
    arr = np.array([r["features"] for r in valid], dtype=float)
    want = _brute_force(arr, np.array(model.centres), model.distance)
    assert [scored[r["id"]] for r in valid] == want.tolist()


def test_invalid_vector_reasons(spark):
    # Vectors made up for the test, one per reason, plus one valid vector.
    rows = [(1, None), (2, [1.0] * 6), (3, [1.0] * 6 + [None]), (4, [1.0] * 6 + [float("nan")]), (5, [1.0] * 7)]
    df = spark.createDataFrame(rows, "id bigint, features array<double>")
    got = {r["id"]: r["reason"] for r in scoring.invalid_vectors(df, 7).collect()}
    assert got == {1: "null_vector", 2: "wrong_length", 3: "null_element", 4: "nan_element"}


def test_ties_go_to_the_smaller_index(spark):
    model = CentroidModel("tie", KMEANS_MODEL, ((0.0, 1.0), (0.0, -1.0), (5.0, 5.0)))
    df = spark.createDataFrame([(1, [0.0, 0.0])], "id bigint, features array<double>")
    assert scoring.score_vectors(df, model).first()["cluster"] == 0


def test_saved_model_round_trip(spark, scratch_dir, tables_small):
    model = named_model(spark, tables_small, "kmeans_model", PIPELINE_MODEL)
    store.save_centroid_model(spark, f"{scratch_dir}/m", model)
    back = store.load_saved_model(spark, f"{scratch_dir}/m")
    assert (back.centres, back.fill, back.scale, back.kind, back.distance) == (
        model.centres, model.fill, model.scale, model.kind, model.distance
    )


def test_spark_ml_kmeans_model_loads(spark, scratch_dir):
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.linalg import Vectors

    points = spark.createDataFrame([(Vectors.dense([0.0, 0.0]),), (Vectors.dense([10.0, 10.0]),)], ["features"])
    fitted = KMeans(k=2, seed=1).fit(points)
    fitted.write().overwrite().save(f"{scratch_dir}/ml")
    back = store.load_saved_model(spark, f"{scratch_dir}/ml")
    assert sorted(back.centres) == [(0.0, 0.0), (10.0, 10.0)]
    probe = spark.createDataFrame([(1, [9.0, 9.0])], "id bigint, features array<double>")
    centre = back.centres[scoring.score_vectors(probe, back).first()["cluster"]]
    assert centre == (10.0, 10.0)


def test_pipeline_scoring_matches_brute_force(spark, tables_medium):
    from larder.plans.common import prepared_products
    from larder.spec import NUTRIENTS

    model = named_model(spark, tables_medium, "legacy_k6", PIPELINE_MODEL)
    prepared = prepared_products(spark, tables_medium)
    got = {r["id"]: r["cluster"] for r in scoring.score_prepared(prepared, NUTRIENTS, model).collect()}
    rows = prepared.collect()
    fill = np.array(model.fill, dtype=float)
    x = np.array([[fill[i] if r[n] is None else r[n] for i, n in enumerate(NUTRIENTS.names)] for r in rows])
    want = _brute_force(x / np.array(model.scale), np.array(model.centres), "euclidean")
    assert [got[r["id"]] for r in rows] == want.tolist()


def test_scoring_plan_has_no_shuffle_or_python(spark, tables_small):
    from larder.plans.common import default_model, prepared_products
    from larder.spec import NUTRIENTS

    model = default_model(spark, tables_small)
    plan = scoring.score_prepared(prepared_products(spark, tables_small), NUTRIENTS, model)
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in text and "Python" not in text
    assert "WholeStageCodegen" in text or "*(" in text


def test_score_features_reports_and_writes(spark, tables_small, scratch_dir):
    out = scoring_jobs.score_features(spark, tables_small, scored_path=f"{scratch_dir}/scored")
    assert out.columns == ["id", "cluster"]
    assert spark.read.parquet(f"{scratch_dir}/scored").count() == out.count() > 0
    assert out.where(F.col("cluster").isNull()).count() == 0


def _spark_ml_pipeline(spark, model, spec, path):
    """Save a Spark ML pipeline equal to a registry pipeline model: fill, assemble, scale, centres."""
    from pyspark.ml import PipelineModel
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
    from pyspark.ml.linalg import Vectors

    names = spec.names
    filled = [f"{n}_filled" for n in names]
    one_row = spark.createDataFrame([tuple(float(v) for v in model.fill)], ", ".join(f"{n} double" for n in names))
    imputer = Imputer(inputCols=names, outputCols=filled, strategy="mean").fit(one_row)
    assembler = VectorAssembler(inputCols=filled, outputCol="raw_vector")
    v = list(model.scale)
    spread = spark.createDataFrame(
        [(Vectors.dense([-x for x in v]),), (Vectors.dense([0.0] * len(v)),), (Vectors.dense(v),)], ["raw_vector"]
    )
    scaler = StandardScaler(inputCol="raw_vector", outputCol="features", withMean=False, withStd=True).fit(spread)
    points = spark.createDataFrame([(Vectors.dense(c),) for c in model.centres], ["features"])
    kmeans = KMeans(k=model.k, seed=1, maxIter=5).fit(points)
    PipelineModel(stages=[imputer, assembler, scaler, kmeans]).write().overwrite().save(path)
    return [tuple(c) for c in kmeans.clusterCenters()]


def test_spark_ml_pipeline_agrees_with_literal_scoring(spark, tables_medium, scratch_dir):
    from larder.plans.common import prepared_products
    from larder.spec import NUTRIENTS

    model = named_model(spark, tables_medium, "kmeans_model", PIPELINE_MODEL)
    centres = _spark_ml_pipeline(spark, model, NUTRIENTS, f"{scratch_dir}/pipeline")
    index = {c: i for i, c in enumerate(model.centres)}
    rename = {i: index[min(index, key=lambda m: sum((a - b) ** 2 for a, b in zip(m, c)))] for i, c in enumerate(centres)}
    loaded, kind = store.load_spark_ml(spark, f"{scratch_dir}/pipeline")
    assert kind == PIPELINE_MODEL
    prepared = prepared_products(spark, tables_medium)
    theirs = {r["id"]: rename[r["cluster"]] for r in scoring.score_with_spark_ml(prepared, loaded, kind).collect()}
    ours = {r["id"]: r["cluster"] for r in scoring.score_prepared(prepared, NUTRIENTS, model).collect()}
    assert theirs == ours


def test_spark_ml_kmeans_scores_vectors(spark, tables_medium, scratch_dir):
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    vectors = table(spark, tables_medium, "product_vectors")
    model = named_model(spark, tables_medium, "model_k9", KMEANS_MODEL)
    valid = vectors.join(scoring.invalid_vectors(vectors, 7), "id", "left_anti")
    fitted = KMeans(k=3, seed=7, maxIter=10).fit(valid.select(array_to_vector("features").alias("features")))
    fitted.write().overwrite().save(f"{scratch_dir}/km")
    loaded, kind = store.load_spark_ml(spark, f"{scratch_dir}/km")
    assert kind == KMEANS_MODEL and model.k == 9
    theirs = {r["id"]: r["cluster"] for r in scoring.score_with_spark_ml(valid, loaded, kind).collect()}
    ours = {r["id"]: r["cluster"] for r in scoring.score_vectors(valid, store.load_saved_model(spark, f"{scratch_dir}/km")).collect()}
    assert theirs == ours
    with pytest.raises(ValueError, match="neither"):
        spark.range(1).write.parquet(f"{scratch_dir}/other/data")
        spark.createDataFrame([('{"class": "org.example.Other"}',)], "value string").write.text(f"{scratch_dir}/other/metadata")
        store.load_spark_ml(spark, f"{scratch_dir}/other")


def test_saved_pipeline_job_dispatch(spark, tables_small, scratch_dir):
    from larder.plans.common import prepared_products
    from larder.spec import NUTRIENTS

    model = named_model(spark, tables_small, "kmeans_model", PIPELINE_MODEL)
    _spark_ml_pipeline(spark, model, NUTRIENTS, f"{scratch_dir}/pipeline")
    prepared = prepared_products(spark, tables_small)
    scored, mode = scoring_jobs.score_with_saved_model(spark, prepared, f"{scratch_dir}/pipeline")
    assert mode == PIPELINE_MODEL and scored.count() == prepared.count()
    with pytest.raises(ValueError, match="expected 'features'"):
        scoring_jobs.score_with_saved_model(spark, table(spark, tables_small, "product_vectors"),
                                            f"{scratch_dir}/pipeline")


def test_spread_is_euclidean_under_a_cosine_model(spark):
    model = CentroidModel("angles", KMEANS_MODEL, ((1.0, 0.0), (0.0, 1.0)), distance="cosine")
    df = spark.createDataFrame([(1, 3.0, 1.0), (2, 0.0, 2.0)], "id bigint, a double, b double")
    out = {r["id"]: (r["cluster"], r["sqdist"]) for r in
           scoring.with_distance_to_own_centre(df, [F.col("a"), F.col("b")], model, ["id"]).collect()}
    assert out == {1: (0, 5.0), 2: (1, 1.0)}


def test_fresh_scores_win_over_a_stale_cluster_column(spark, tables_small):
    from larder.plans.common import prepared_products

    model = named_model(spark, tables_small, "kmeans_model", PIPELINE_MODEL)
    prepared = prepared_products(spark, tables_small)
    stale = prepared.withColumn("cluster", F.lit(99))
    fresh, mode = scoring_jobs.score_auto(stale, model)
    assert mode == PIPELINE_MODEL
    assert fresh.where(F.col("cluster") == 99).count() == 0
    assert fresh.count() == prepared.count()


def test_runner_up_of_a_single_centre_is_null(spark):
    model = CentroidModel("one", KMEANS_MODEL, ((0.0, 0.0),))
    df = spark.createDataFrame([(1, 3.0, 4.0)], "id bigint, a double, b double")
    row = scoring.runner_up(df, [F.col("a"), F.col("b")], model, ["id"]).first()
    assert (row["cluster"], row["runner_up"], row["d1"], row["d2"]) == (0, None, 5.0, None)


def test_scoring_takes_the_first_feature_dataset_present(spark, tables_small, scratch_dir):
    from larder.plans.common import prepared_products

    folder = f"{scratch_dir}/clean"
    names = scoring_jobs.feature_candidates(folder)
    prepared = prepared_products(spark, tables_small)
    prepared.limit(7).write.parquet(names[1])
    prepared.write.parquet(names[2])
    out = scoring_jobs.score_features(spark, tables_small, features_candidates=names,
                                      scored_path=f"{scratch_dir}/scored")
    assert out.count() == 7
    with pytest.raises(FileNotFoundError, match="products_sample"):
        scoring_jobs.score_features(spark, tables_small, features_candidates=scoring_jobs.feature_candidates(
            f"{scratch_dir}/none"))


def test_a_saved_pipeline_may_name_its_output_cluster(spark, scratch_dir):
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    rows = [(str(i), *[float(i % 2) * 50] * 7, 9) for i in range(20)]
    names = list(scoring_jobs.NUTRIENTS.names)
    df = spark.createDataFrame(rows, "id string, " + ", ".join(f"{n} double" for n in names) + ", cluster int")
    stages = [VectorAssembler(inputCols=names, outputCol="v"), KMeans(k=2, featuresCol="v", predictionCol="cluster")]
    Pipeline(stages=stages).fit(df.drop("cluster")).write().save(f"{scratch_dir}/model")
    as_text = df.select("id", *[F.col(n).cast("string").alias(n) for n in names], "cluster")
    for given in (df, df.drop("id"), as_text):
        scored, _ = scoring_jobs.score_with_saved_model(spark, given, f"{scratch_dir}/model")
        assert scored.dtypes == [("id", "bigint"), ("cluster", "int")]
        assert {r.cluster for r in scored.collect()} == {0, 1}
