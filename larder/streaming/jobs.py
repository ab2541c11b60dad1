"""Continuous jobs over files that land in a folder, on Structured Streaming.

Each job reads a table as a stream of files, in arrival order, and keeps its progress in a
checkpoint folder, so a stop and restart at any point neither skips nor repeats a line:

* stateless jobs (prepare, reject, score) write to Spark's Parquet file sink, which commits each
  micro-batch exactly once through its own log;
* the publish job stamps each micro-batch with one run time, remembered before anything is
  appended, and on a replay appends only the rows of that run the history still lacks;
* the latest line per product lives in the state store of a streaming aggregation; each
  micro-batch writes only the keys it changed, under its batch id, and readers merge them;
* cluster counts are a streaming aggregation whose state lives in the checkpoint; every
  micro-batch replaces the small counts table.

Paths are parameters; by default every job works under a fresh folder of the session's shared
checkpoint folder. Keyword arguments that a job does not name itself (``schema``, ``max_file_age``,
``max_files_per_trigger``) go to :func:`read_stream`. Producers must make each landing file appear complete (write elsewhere, then
move it in), as Spark's file source reads a file as soon as it is listed.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from larder.operators import assignments as asg
from larder.operators import imports as imp
from larder.operators import prepare as prep
from larder.operators import scoring
from larder.plans.common import (
    ASSIGNMENT_HISTORY,
    PRODUCT_IMPORTS,
    SCORED_PRODUCTS,
    accepted_and_rejected,
    default_model,
    scratch,
)
from larder.plans.publish import HISTORY_SCHEMA, write_rejected
from larder.session import run_time
from larder.sources.models import CentroidModel
from larder.sources.tables import append_rows, read_if_present, write_snapshot
from larder.spec import NUTRIENTS, FeatureSpec

log = logging.getLogger("larder.streaming")

RUN_TIME = StructType([StructField("at", TimestampType(), False)])


def table_files(root: str, name: str) -> str:
    """Every file of table ``name`` in a landing folder: ``<name>.parquet`` and ``<name>-<part>.parquet``."""
    return f"{root.rstrip('/')}/{name}{{,-*}}.parquet"


def read_stream(spark: SparkSession, files: str, max_files_per_trigger: int | None = None,
                schema: StructType | None = None, max_file_age: str = "3650d") -> DataFrame:
    """A stream over the Parquet files matching ``files``, oldest first.

    Without ``schema`` the schema is read from the files present at start; pass it for a
    landing folder that is still empty, or too large to list up front. A file landing with a modification time more
    than ``max_file_age`` older than the newest file seen is skipped by Spark's file source; the
    long default keeps back-filled uploads, at the cost of remembering every file name seen
    within that age.
    """
    schema = schema or spark.read.parquet(files).schema
    reader = spark.readStream.schema(schema).option("latestFirst", "false").option("maxFileAge", max_file_age)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(files)


def _run(writer, available_now: bool = True, timeout_s: float | None = None):
    """Start a stream; with ``available_now`` process what exists now and wait until done."""
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination(timeout_s)
    return query


def _sink(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return _run(writer.outputMode("append"), available_now)


def _paths(spark: SparkSession, label: str, out: str | None, checkpoint: str | None) -> tuple[str, str]:
    if out and checkpoint:
        return out, checkpoint
    folder = scratch(spark, label)
    return out or f"{folder}/out", checkpoint or f"{folder}/checkpoint"


def prepare_imports_stream(spark: SparkSession, files: str, out: str | None = None, checkpoint: str | None = None,
                           spec: FeatureSpec = NUTRIENTS, available_now: bool = True, **reading) -> str:
    """Conform landing lines continuously and append them to the features table at ``out``."""
    out, checkpoint = _paths(spark, "stream-prepare", out, checkpoint)
    prepared = prep.prepare_features(read_stream(spark, files, **reading), spec)
    _sink(prepared, out, checkpoint, available_now)
    return out


def reject_imports_stream(spark: SparkSession, files: str, out: str | None = None, checkpoint: str | None = None,
                          spec: FeatureSpec = NUTRIENTS, available_now: bool = True, **reading) -> str:
    """Quarantine landing lines that fail the range check: ``upload_id, id, failed``."""
    out, checkpoint = _paths(spark, "stream-reject", out, checkpoint)
    lines = read_stream(spark, files, **reading)
    rejected = prep.rejected_rows(lines, spec, keep=("upload_id",), raw_key=True)
    _sink(rejected, out, checkpoint, available_now)
    return out


def score_imports_stream(spark: SparkSession, files: str, model: CentroidModel, out: str | None = None,
                         checkpoint: str | None = None, spec: FeatureSpec = NUTRIENTS, available_now: bool = True, **reading) -> str:
    """Prepare and score landing lines continuously: ``upload_id, id, cluster``."""
    out, checkpoint = _paths(spark, "stream-score", out, checkpoint)
    lines = read_stream(spark, files, **reading)
    prepared = prep.prepare_features(lines, spec, keep=("upload_id",))
    _sink(scoring.score_prepared(prepared, spec, model, keep=("upload_id", "id")), out, checkpoint, available_now)
    return out


def _utc(at: dt.datetime) -> dt.datetime:
    return at.replace(tzinfo=dt.timezone.utc) if at.tzinfo is None else at


def recorded_run_time(spark: SparkSession, state: str, batch_id: int) -> dt.datetime | None:
    """The run time that a micro-batch was given, or None; each has a folder of its own."""
    known = read_if_present(spark, f"{state}/run_times/{batch_id}", RUN_TIME)
    row = known.first() if known is not None else None
    return _utc(row["at"]) if row is not None else None


def publish_increment(spark: SparkSession, batch: DataFrame, batch_id: int, history: str, state: str) -> int:
    """Publish one micro-batch as one run; safe to repeat for the same ``batch_id``.

    The run time is looked up in ``<state>/run_times/<batch_id>`` and recorded there before any row is
    appended, so a replay after a failure stamps the same time and appends only the rows of
    that run the history lacks. Rows that the history forbids go to ``<state>/quarantine``, a folder
    per micro-batch. Returns the number of rows appended.
    """
    at = recorded_run_time(spark, state, batch_id)
    if at is None:
        at, last = run_time(), recorded_run_time(spark, state, batch_id - 1)
        if last is not None and at <= last:
            # Run times are whole seconds; two micro-batches within one second must not share one.
            at = last + dt.timedelta(seconds=1)
        write_snapshot(spark.createDataFrame([(at,)], RUN_TIME), f"{state}/run_times/{batch_id}")
    accepted, rejected = accepted_and_rejected(spark, batch, f"{state}/batches/{batch_id}")
    write_rejected(rejected, at, f"{state}/quarantine/batch_id={batch_id}")
    rows = asg.stamp(accepted, at).checkpoint(eager=True)
    existing = read_if_present(spark, history, HISTORY_SCHEMA)
    missing = rows if existing is None else asg.missing_from_run(rows, existing, at)
    appended = append_rows(missing, history)
    log.info("micro-batch %d published %d rows at %s", batch_id, appended, at.isoformat())
    return appended


def publish_stream(spark: SparkSession, files: str, history: str, state: str | None = None,
                   checkpoint: str | None = None, available_now: bool = True, **reading):
    """Publish scored rows continuously: each micro-batch is one run with one run time."""
    state, checkpoint = _paths(spark, "stream-publish", state, checkpoint)

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_increment(spark, batch, batch_id, history, state)

    writer = (
        read_stream(spark, files, **reading)
        .writeStream.foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, available_now)


def latest_table(spark: SparkSession, table: str, spec: FeatureSpec = NUTRIENTS) -> DataFrame | None:
    """The current latest-line-per-key table, or None before any change.

    The newest compacted snapshot (if any) is merged with the changes written after it, with the
    same ordering as the stream, ``(uploaded_at, upload_id)``, so the result does not depend on
    the order changes were written in.
    """
    snapshots = read_if_present(spark, f"{table}/snapshots")
    upto = snapshots.select(F.max("upto")).first()[0] if snapshots is not None else None
    changes = read_if_present(spark, f"{table}/changes")
    parts = []
    if upto is not None:
        parts.append(snapshots.where(F.col("upto") == upto).drop("upto"))
    if changes is not None:
        newer = changes if upto is None else changes.where(F.col("batch") > upto)
        parts.append(newer.drop("batch"))
    if not parts:
        return None
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return _merge_latest(rows, spec)


def compact_latest(spark: SparkSession, table: str, spec: FeatureSpec = NUTRIENTS) -> int | None:
    """Fold every change written so far into one snapshot, ``<table>/snapshots/upto=<batch>``.

    Later reads start from the snapshot and merge only newer changes. Nothing is deleted; the
    snapshot of a given batch is rewritten identically if compaction runs again. Returns the
    batch id the snapshot covers, or None when there is nothing to compact.
    """
    changes = read_if_present(spark, f"{table}/changes")
    if changes is None:
        return None
    upto = changes.select(F.max("batch")).first()[0]
    snapshots = read_if_present(spark, f"{table}/snapshots")
    base = None
    if snapshots is not None:
        done = snapshots.where(F.col("upto") <= upto).select(F.max("upto")).first()[0]
        if done is not None:
            base = snapshots.where(F.col("upto") == done).drop("upto")
            changes = changes.where(F.col("batch") > done)
    rows = changes.drop("batch") if base is None else base.unionByName(changes.drop("batch"))
    write_snapshot(_merge_latest(rows, spec), f"{table}/snapshots/upto={upto}")
    return int(upto)


def _merge_latest(rows: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Keep one row per key: the greatest by ``(uploaded_at, upload_id)``."""
    cols = [c for c in rows.columns if c != spec.key]
    ordered = ["uploaded_at", "upload_id", *[c for c in cols if c not in ("uploaded_at", "upload_id")]]
    best = rows.groupBy(spec.key).agg(F.max(F.struct(*ordered)).alias("r"))
    return best.select(spec.key, *[F.col(f"r.{c}").alias(c) for c in cols])


def latest_per_product_stream(spark: SparkSession, files: str, table: str | None = None,
                              checkpoint: str | None = None, spec: FeatureSpec = NUTRIENTS,
                              available_now: bool = True, **reading):
    """Maintain the latest uploaded line per product key as lines arrive, in any order.

    A line replaces the stored one only if it is later by ``uploaded_at``, ties to the greater
    ``upload_id``. The streaming aggregation keeps every key's latest line in the checkpoint's
    state store (one entry per product, however many lines arrive), and in update mode each
    micro-batch emits only the keys it changed. Those rows are written to
    ``<table>/changes/batch=<id>``, so a replayed micro-batch rewrites the same folder and a
    micro-batch never rewrites rows it did not change; :func:`latest_table` reads the result.
    """
    table, checkpoint = _paths(spark, "stream-latest", table, checkpoint)
    latest = imp.latest_per_key(read_stream(spark, files, **reading), spec)

    def record(changed: DataFrame, batch_id: int) -> None:
        write_snapshot(changed, f"{table}/changes/batch={batch_id}")

    writer = (
        latest.writeStream.outputMode("update")
        .foreachBatch(record)
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, available_now), table


def cluster_counts_stream(spark: SparkSession, files: str, table: str | None = None, checkpoint: str | None = None,
                          available_now: bool = True, **reading):
    """Running per-cluster counts of the assignment history; no row is dropped for lateness."""
    table, checkpoint = _paths(spark, "stream-counts", table, checkpoint)
    counts = read_stream(spark, files, **reading).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("cnt")
    )

    def replace(batch: DataFrame, batch_id: int) -> None:
        write_snapshot(batch.select("cluster", "cnt"), table)

    writer = counts.writeStream.outputMode("complete").foreachBatch(replace).option("checkpointLocation", checkpoint)
    return _run(writer, available_now), table


def volume_windows_stream(spark: SparkSession, files: str, out: str | None = None, checkpoint: str | None = None,
                          window: str = "1 hour", lateness: str = "61 days", available_now: bool = True, **reading) -> str:
    """Lines per hour of recording and channel; a window closes once the watermark (latest
    recording time seen minus ``lateness``) passes its end, and is then appended once.

    Re-delivered copies are dropped within the watermark, so each line counts once.
    """
    out, checkpoint = _paths(spark, "stream-windows", out, checkpoint)
    lines = (
        read_stream(spark, files, **reading)
        .withWatermark("scanned_at", lateness)
        .dropDuplicatesWithinWatermark(["upload_id"])
    )
    counts = lines.groupBy(F.window("scanned_at", window), "source").agg(F.count(F.lit(1)).alias("n_lines"))
    shaped = counts.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "source", "n_lines"
    )
    _sink(shaped, out, checkpoint, available_now)
    return out


# Jobs over a folder of tables, reading each table's files as a stream until none is left.


def stream_prepare_imports(spark: SparkSession, root: str) -> DataFrame:
    """Uploaded lines prepared as they arrive; the final features table."""
    return spark.read.parquet(prepare_imports_stream(spark, table_files(root, PRODUCT_IMPORTS)))


def stream_reject_imports(spark: SparkSession, root: str) -> DataFrame:
    """Uploaded lines quarantined as they arrive; the final quarantine table."""
    return spark.read.parquet(reject_imports_stream(spark, table_files(root, PRODUCT_IMPORTS)))


def stream_score_imports(spark: SparkSession, root: str) -> DataFrame:
    """Uploaded lines prepared and scored with the default model as they arrive."""
    model = default_model(spark, root)
    return spark.read.parquet(score_imports_stream(spark, table_files(root, PRODUCT_IMPORTS), model))


def stream_publish_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scored rows published as they arrive, one run time per micro-batch; the appended rows."""
    history = f"{scratch(spark, 'stream-history')}/{ASSIGNMENT_HISTORY}"
    publish_stream(spark, table_files(root, SCORED_PRODUCTS), history)
    return spark.read.schema(HISTORY_SCHEMA).parquet(history)


def stream_cluster_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per-cluster counts of the assignment history, kept up to date as rows arrive."""
    _, table = cluster_counts_stream(spark, table_files(root, ASSIGNMENT_HISTORY))
    return spark.read.parquet(table)


def stream_latest_per_product(spark: SparkSession, root: str, spec: FeatureSpec = NUTRIENTS) -> DataFrame:
    """The continuously upserted latest-line-per-product table, at its newest version."""
    _, table = latest_per_product_stream(spark, table_files(root, PRODUCT_IMPORTS), spec=spec)
    return latest_table(spark, table, spec)


def stream_import_volume_windows(spark: SparkSession, root: str, lateness: str = "61 days") -> DataFrame:
    """Closed hourly windows of uploaded lines per channel."""
    return spark.read.parquet(volume_windows_stream(spark, table_files(root, PRODUCT_IMPORTS), lateness=lateness))
