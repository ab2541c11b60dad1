"""Dropping lines that an earlier document already holds, against sorted runs of line hashes.

Documents arrive in batches. A batch's lines are hashed and reduced to one row per line; rows
whose hash lies in a stored run are known, and the others become a new run. Runs are bucketed and
sorted by hash, so each is merged with the batch where it lies, without a shuffle of its own. When
a level holds ``fan_out`` runs they are compacted into one run of the next level, so the number of
runs to merge with grows with the logarithm of the number of batches.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.llm.tables import stored
from larder.session import run_folder

WHITE_SPACE = " \t\n\v\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
HASH = ["hash_1", "hash_2"]
#: Rows without an id are taken to come last.
LAST_ID = (1 << 63) - 1


def line_key(line: Column) -> Column:
    """The line without white space around it, A to Z in lower case."""
    trimmed = F.btrim(line, F.lit(WHITE_SPACE))
    plain = F.octet_length(trimmed) == F.char_length(trimmed)
    return F.when(plain, F.lower(trimmed)).otherwise(F.translate(trimmed, UPPER, UPPER.lower()))


def line_hashes(docs: DataFrame, min_chars: int, id_col: str, text_col: str) -> DataFrame:
    """``(owner, text_hash, line, hash_1, hash_2)`` for every line whose key is long enough."""
    text = F.col(f"`{text_col}`")
    lines = docs.where(text.isNotNull()).select(
        F.coalesce(F.col(f"`{id_col}`").cast("bigint"), F.lit(LAST_ID)).alias("owner"),
        F.xxhash64(text).alias("text_hash"),
        F.posexplode(F.split(text, "\n")).alias("line", "content"),
    )
    keyed = lines.select("owner", "text_hash", "line", line_key(F.col("content")).alias("key"))
    return keyed.where(F.char_length("key") >= min_chars).select(
        "owner", "text_hash", "line", F.xxhash64("key").alias("hash_1"), F.xxhash64(F.lit(1), "key").alias("hash_2")
    )


@dataclass
class LineRuns:
    """The lines seen so far, as levels of sorted runs; each hash lies in one run."""

    spark: SparkSession
    fan_out: int = 3
    levels: list[list[DataFrame]] = field(default_factory=list)
    names: list[str] = field(default_factory=list)

    def _write(self, rows: DataFrame) -> tuple[DataFrame, str]:
        """Write a run bucketed and sorted by hash; return it and the path of its files."""
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        name = f"line_run_{uuid.uuid4().hex}"
        path = f"{run_folder(self.spark, 'line-runs')}/{name}"
        (
            rows.repartition(buckets, *HASH).write.format("parquet").option("path", path)
            .bucketBy(buckets, *HASH).sortBy(*HASH).saveAsTable(name)
        )
        self.names.append(name)
        return self.spark.table(name), path

    def add(self, lines: DataFrame) -> DataFrame:
        """Add a batch of lines and return those to drop: known ones, and repeats within the batch.

        Of a line that is new, the occurrences in the least owner stay.
        """
        fresh = lines.groupBy(*HASH).agg(F.min("owner").alias("holder"))
        for run in (run for level in self.levels for run in level):
            fresh = fresh.join(run.hint("merge"), HASH, "left_anti")
        run, path = self._write(fresh)
        # Read without its buckets, so that a line found in very many documents can be split.
        holders = self.spark.read.schema(run.schema).parquet(path)
        self._place(run)
        found = lines.join(holders, HASH, "left")
        return found.where("holder is null or holder != owner").select("owner", "text_hash", "line")

    def close(self) -> None:
        """Take the runs out of the session's catalog; their files stay."""
        for name in self.names:
            self.spark.sql(f"drop table if exists {name}")

    def _place(self, run: DataFrame, level: int = 0) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.fan_out:
            merged = self.levels[level][0]
            for other in self.levels[level][1:]:
                merged = merged.union(other)
            self.levels[level] = []
            self._place(self._write(merged)[0], level + 1)


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, batches: int = 4, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """Each row of ``docs`` as struct ``doc``, with ``text``, ``n_lines`` and ``n_dropped``.

    ``text`` is the document without the lines of at least ``min_chars`` characters (white space
    around them aside, A to Z in any case) that a document with a smaller id holds too. The table
    is taken in ``batches`` of ascending integer ids. All lines of the first holder stay, repeats
    included. A null or empty text is one empty line, and its text is empty. Rows with a null id
    count as one document after all others. Rows that share an id are one document. Extra columns
    travel in ``doc``; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    cuts = docs.select(F.percentile_approx(F.col(f"`{id_col}`").cast("bigint"), [i / batches for i in range(1, batches)], 1000)).first()[0]
    batch = sum(((F.col("owner") > c).cast("int") for c in sorted(set(cuts or []))), F.lit(0))
    lines = line_hashes(docs, min_chars, id_col, text_col)
    path = f"{run_folder(spark, 'line-hashes')}/lines"
    lines.withColumn("batch", batch).write.partitionBy("batch").parquet(path)
    saved = spark.read.schema(lines.schema.add("batch", T.IntegerType())).parquet(path)
    runs, dropped = LineRuns(spark), None
    for number in range(len(set(cuts or [])) + 1):
        found = stored(runs.add(saved.where(F.col("batch") == number).drop("batch")), "dropped-lines")
        dropped = found if dropped is None else dropped.union(found)
    runs.close()
    places = dropped.groupBy("owner", "text_hash").agg(F.sort_array(F.collect_set("line")).alias("places"))

    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    rows = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"),
        F.coalesce(F.col(f"`{id_col}`").cast("bigint"), F.lit(LAST_ID)).alias("owner"),
        F.xxhash64(text).alias("text_hash"),
    ).join(places, ["owner", "text_hash"], "left")
    text = F.coalesce(F.col("doc").getField(text_col), F.lit(""))
    split = rows.select(
        "doc", text.alias("text"), "places",
        F.when(F.col("places").isNotNull(), F.split(text, "\n")).alias("lines"),
    )
    bounds = F.concat(F.array(F.lit(-1)), F.col("places"), F.array(F.size("lines")))
    bounded = split.withColumn("bounds", bounds)
    between = F.transform(
        F.sequence(F.lit(1), F.size("bounds") - 1),
        lambda i: F.slice(
            F.col("lines"),
            F.get("bounds", i - 1) + 2,
            F.get("bounds", i) - F.get("bounds", i - 1) - 1,
        ),
    )
    breaks = F.char_length("text") - F.char_length(F.replace(F.col("text"), F.lit("\n"), F.lit("")))
    return bounded.select(
        "doc",
        F.when(F.col("places").isNull(), F.col("text")).otherwise(F.array_join(F.flatten(between), "\n")).alias("text"),
        F.when(F.col("places").isNull(), breaks + 1).otherwise(F.size("lines")).cast("bigint").alias("n_lines"),
        F.when(F.col("places").isNull(), 0).otherwise(F.size("places")).cast("bigint").alias("n_dropped"),
    )
