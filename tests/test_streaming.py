"""Continuous jobs: restarting over newly landed files neither skips nor repeats a line."""

from __future__ import annotations

from pyspark.sql import functions as F

from larder.operators import imports as imp
from larder.operators import prepare as prep
from larder.operators import scoring
from larder.plans.common import default_model, table
from larder.spec import NUTRIENTS
from larder.streaming import jobs
from tests.oracle import assert_same_rows


def land(spark, source, folder, parts):
    """Split a table into ``parts`` files in file order, as uploads would land one after another."""
    ordered = source.withColumn("__pos", F.monotonically_increasing_id())
    cuts = ordered.select(F.percentile_approx("__pos", [i / parts for i in range(1, parts)], 100000)).first()[0]
    bounds = [None, *cuts, None]
    files = []
    for i in range(parts):
        piece = ordered
        if bounds[i] is not None:
            piece = piece.where(F.col("__pos") > bounds[i])
        if bounds[i + 1] is not None:
            piece = piece.where(F.col("__pos") <= bounds[i + 1])
        path = f"{folder}/product_imports-{i:03d}.parquet"
        piece.drop("__pos").coalesce(1).write.parquet(path)
        files.append(path)
    return files


def same(actual, expected):
    assert_same_rows([tuple(r) for r in actual.collect()], [tuple(r) for r in expected.collect()])


def test_prepare_and_reject_survive_restarts(spark, tables_small, scratch_dir):
    source = table(spark, tables_small, "product_imports")
    staging = f"{scratch_dir}/staging"
    land(spark, source, staging, 3)
    landing = f"{scratch_dir}/landing"
    files = jobs.table_files(landing, "product_imports")
    spark.read.parquet(f"{staging}/product_imports-000.parquet").write.parquet(f"{landing}/product_imports-000.parquet")
    out, ck = f"{scratch_dir}/features", f"{scratch_dir}/ck"
    rout, rck = f"{scratch_dir}/rejected", f"{scratch_dir}/rck"
    jobs.prepare_imports_stream(spark, files, out, ck)
    jobs.reject_imports_stream(spark, files, rout, rck)
    for i in (1, 2):
        spark.read.parquet(f"{staging}/product_imports-{i:03d}.parquet").write.parquet(
            f"{landing}/product_imports-{i:03d}.parquet")
        jobs.prepare_imports_stream(spark, files, out, ck, max_files_per_trigger=1)
        jobs.reject_imports_stream(spark, files, rout, rck)
    jobs.prepare_imports_stream(spark, files, out, ck)
    same(spark.read.parquet(out), prep.prepare_features(source, NUTRIENTS))
    expected = prep.rejected_rows(source, NUTRIENTS, keep=("upload_id",), raw_key=True)
    same(spark.read.parquet(rout), expected)


def test_latest_table_and_scores_survive_restarts(spark, tables_small, scratch_dir):
    source = table(spark, tables_small, "product_imports")
    staging = f"{scratch_dir}/staging"
    land(spark, source, staging, 4)
    landing = f"{scratch_dir}/landing"
    files = jobs.table_files(landing, "product_imports")
    model = default_model(spark, tables_small)
    latest, lck = f"{scratch_dir}/latest", f"{scratch_dir}/lck"
    scored, sck = f"{scratch_dir}/scored", f"{scratch_dir}/sck"
    # Files land out of order: the newest lines first.
    for i in (3, 1, 0, 2):
        spark.read.parquet(f"{staging}/product_imports-{i:03d}.parquet").write.parquet(
            f"{landing}/product_imports-{i:03d}.parquet")
        jobs.latest_per_product_stream(spark, files, latest, lck)
        jobs.score_imports_stream(spark, files, model, scored, sck)
        if i == 1:
            assert jobs.compact_latest(spark, latest) is not None
    same(jobs.latest_table(spark, latest), imp.latest_per_key(source, NUTRIENTS))
    jobs.compact_latest(spark, latest)
    same(jobs.latest_table(spark, latest), imp.latest_per_key(source, NUTRIENTS))
    want = scoring.score_prepared(prep.prepare_features(source, NUTRIENTS, keep=("upload_id",)), NUTRIENTS, model,
                                  keep=("upload_id", "id"))
    same(spark.read.parquet(scored), want)


def test_volume_windows_count_each_line_once(spark, tables_small):
    out = jobs.stream_import_volume_windows(spark, tables_small, lateness="1 hour")
    assert out.columns == ["window_start", "window_end", "source", "n_lines"]
    lines = table(spark, tables_small, "product_imports").select("upload_id").distinct().count()
    closed = out.agg(F.sum("n_lines")).first()[0]
    assert 0 < closed <= lines


def test_closed_windows_match_a_brute_force_count(spark, tables_small):
    import datetime as dt

    lines = table(spark, tables_small, "product_imports").select("upload_id", "scanned_at", "source").distinct()
    rows = lines.collect()
    newest = max(r["scanned_at"] for r in rows)
    watermark = newest - dt.timedelta(hours=6)
    expected: dict = {}
    for r in rows:
        start = r["scanned_at"].replace(minute=0, second=0, microsecond=0)
        if start + dt.timedelta(hours=1) < watermark:
            expected[(start, r["source"])] = expected.get((start, r["source"]), 0) + 1
    out = jobs.stream_import_volume_windows(spark, tables_small, lateness="6 hours").collect()
    got = {(r["window_start"], r["source"]): r["n_lines"] for r in out
           if r["window_end"] < watermark}
    assert got == expected
    assert all(r["window_end"] <= watermark for r in out)


def test_micro_batches_in_one_second_get_distinct_run_times(spark, tables_small, scratch_dir):
    scored = table(spark, tables_small, "scored_products")
    history, state = f"{scratch_dir}/history", f"{scratch_dir}/state"
    jobs.publish_increment(spark, scored, 0, history, state)
    jobs.publish_increment(spark, scored, 1, history, state)
    published = spark.read.parquet(history)
    runs = published.select("processed_at").distinct().count()
    assert runs == 2
    from larder.operators import history as hist

    assert hist.integrity(published).first()["n_repeated_keys"] == 0


def test_back_filled_old_files_still_count(spark, tables_small, scratch_dir):
    import os
    import time

    source = table(spark, tables_small, "product_imports")
    staging = f"{scratch_dir}/staging"
    land(spark, source, staging, 2)
    landing = f"{scratch_dir}/landing"
    files = jobs.table_files(landing, "product_imports")
    out, ck = f"{scratch_dir}/features", f"{scratch_dir}/ck"
    spark.read.parquet(f"{staging}/product_imports-001.parquet").write.parquet(f"{landing}/product_imports-001.parquet")
    jobs.prepare_imports_stream(spark, files, out, ck)
    old = f"{landing}/product_imports-000.parquet"
    spark.read.parquet(f"{staging}/product_imports-000.parquet").write.parquet(old)
    month_ago = time.time() - 30 * 86400
    for folder, _, names in os.walk(old):
        for name in names:
            os.utime(os.path.join(folder, name), (month_ago, month_ago))
    jobs.prepare_imports_stream(spark, files, out, ck)
    same(spark.read.parquet(out), prep.prepare_features(source, NUTRIENTS))


def test_streams_start_on_an_empty_folder_and_read_only_their_own_table(spark, tables_small, scratch_dir):
    import os

    source = table(spark, tables_small, "product_imports")
    landing = f"{scratch_dir}/landing"
    os.mkdir(landing)
    files = jobs.table_files(landing, "product_imports")
    out, ck = f"{scratch_dir}/features", f"{scratch_dir}/ck"
    jobs.prepare_imports_stream(spark, files, out, ck, schema=source.schema, max_file_age="30d")
    source.write.parquet(f"{landing}/product_imports_old.parquet")
    source.write.parquet(f"{landing}/product_imports.parquet")
    jobs.prepare_imports_stream(spark, files, out, ck, schema=source.schema, max_file_age="30d")
    same(spark.read.parquet(out), prep.prepare_features(source, NUTRIENTS))
