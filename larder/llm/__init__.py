"""Preparing text for language-model training: filtering, deduplication, formatting and packing.

Each module holds one operator on DataFrames of documents, pages or conversations;
``larder.llm.jobs`` applies them to a folder of Parquet tables.
"""
