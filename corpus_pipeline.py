"""From raw documents to packed training sequences.

Documents pass five stages. Each is a function of the session, the documents that the stage before
kept, and the folder of tables; what it returns is written and read again before the next begins, so a
stage can be run again from its input alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import decontamination, line_dedup, packing, quality, simhash
from larder.llm.jobs import (
    BENCHMARK,
    DOCUMENTS,
    END_ID,
    LABELS,
    QUALITY_THRESHOLD,
    WORD_THRESHOLD,
    WORD_VOCABULARY,
    vocabulary,
)
from larder.llm.tables import stored
from larder.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    trusted = quality.trusted_sample(read_table(spark, sf_dir, LABELS))
    return quality.judge(docs, trusted, QUALITY_THRESHOLD, WORD_THRESHOLD).where("kept").select("doc.*")


def repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that a document with a smaller id holds."""
    cleaned = line_dedup.drop_repeated_lines(docs, min_chars=10)
    changed = {"text": F.col("text"), "n_chars": F.char_length("text").cast("bigint")}
    return cleaned.select(*(changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_duplicates(docs, words_per_shingle=4, max_distance=4)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, BENCHMARK), min_similarity=0.8)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of at most 4,096."""
    return packing.pack_documents(docs, vocabulary(WORD_VOCABULARY), END_ID, window=4096)


STAGES = [
    ("quality rules", quality_rules),
    ("line deduplication", repeated_lines),
    ("near-duplicate removal", near_duplicates),
    ("benchmark decontamination", benchmark_leaks),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a folder of tables."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
