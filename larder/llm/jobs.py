"""Text jobs over a folder of Parquet tables: one function ``(spark, folder)`` per job.

Vocabulary files of tokenizers lie in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import (
    collocations,
    decontamination,
    language,
    line_dedup,
    main_text,
    packing,
    periodic_runs,
    private_data,
    quality,
    repeated_spans,
    simhash,
    token_counts,
)
from larder.sources.tables import read_table

DOCUMENTS = "documents"
LABELS = "labels"
BENCHMARK = "benchmark"
PAGES = "pages"

#: Least mean log-likelihood ratio of a text that is kept.
QUALITY_THRESHOLD = -0.35
#: Least mean log-likelihood ratio of its words; insults pull a text under it.
WORD_THRESHOLD = -0.017
#: Longest text, in tokens, that is within the limit.
TOKEN_LIMIT = 512
WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
#: Id that ends each packed document.
END_ID = 2


def vocabulary(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint, in hexadecimal, and its near-duplicate group."""
    groups = simhash.near_duplicates(read_table(spark, folder, DOCUMENTS), words_per_shingle=4, max_distance=4)
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with its ids' checksum."""
    pieces = packing.pack_documents(
        read_table(spark, folder, DOCUMENTS), vocabulary(WORD_VOCABULARY), END_ID, window=4096
    )
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The counts behind the quality rules for every document, and whether it is kept."""
    trusted = quality.trusted_sample(read_table(spark, folder, LABELS))
    docs = read_table(spark, folder, DOCUMENTS).select("doc_id", "text")
    judged = quality.judge(docs, trusted, QUALITY_THRESHOLD, WORD_THRESHOLD)
    return judged.select("doc.doc_id", *quality.MEASURES, "base_failed", "kept", "score", "word_score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the labelled documents that are not held out."""
    docs = read_table(spark, folder, DOCUMENTS)
    prototypes = language.learn_prototypes(docs.where(~language.held_out()))
    found = language.identify_language(docs, prototypes)
    return found.select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the token limit."""
    counts = token_counts.count_tokens(read_table(spark, folder, DOCUMENTS), vocabulary(BYTE_VOCABULARY))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines every document loses to earlier documents, and a hash of what it keeps."""
    docs = read_table(spark, folder, DOCUMENTS).select("doc_id", "text")
    cleaned = line_dedup.drop_repeated_lines(docs, min_chars=10)
    return cleaned.select("doc.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much alike they are."""
    return decontamination.find_benchmark_items(
        read_table(spark, folder, DOCUMENTS), read_table(spark, folder, BENCHMARK), min_similarity=0.8
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, and its length."""
    return main_text.extract_main_text(read_table(spark, folder, PAGES)).withColumn(
        "n_chars", F.char_length("text").cast("bigint")
    )


def private_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, and where it lies."""
    docs = read_table(spark, folder, DOCUMENTS)
    found = private_data.find_private_data(docs, private_data.fit_redactor(docs))
    kinds = F.transform("strict", lambda span: span.kind)
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{name}")
        for kind, name in enumerate(private_data.KINDS)
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(private_data.spell_spans(F.col("strict")), 256).alias("base_sha256"),
        private_data.spell_spans(F.col("spans")).alias("spans"),
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """How many periodic runs every document has, the strongest one, and hashes of all runs and of the text without repeats."""
    found = periodic_runs.collapse_runs(docs)
    line = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    best = F.col("strongest")
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        best.start.alias("start"),
        best.length.alias("length"),
        best.period.alias("period"),
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )


def collocated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words occur together far more than apart."""
    return collocations.best_phrases(read_table(spark, folder, DOCUMENTS))


def documents_without_repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """How many words every document loses to passages of earlier ones, and a hash of what it keeps."""
    docs = read_table(spark, folder, DOCUMENTS).select("doc_id", "text")
    cleaned = repeated_spans.drop_repeated_spans(docs)
    return cleaned.select("doc.doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
