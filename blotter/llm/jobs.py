"""The corpus jobs as functions of ``(spark, data_dir)``.

``data_dir`` holds the tables as Parquet files. Each job reads all rows of its table and
returns one result for each; the operators document columns and special cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.llm import (collocations, language_id, mixing, near_duplicates, packing, quality_model, quality_rules,
                         token_counts, token_files, url_filter, vector_search, warc)
from blotter.llm.common import read_table


def judged_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every capture by the block lists of its day."""
    return url_filter.judge_captures(read_table(spark, data_dir, "captures"), read_table(spark, data_dir, "block_list_entries"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality classifier learned from ``labels``."""
    return quality_model.score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by the table of quality thresholds."""
    return quality_rules.quality_rules(read_table(spark, data_dir, "documents"))


def token_files_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-id files and report where each one lies in them."""
    return token_files.token_files_digest(read_table(spark, data_dir, "documents"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document."""
    return language_id.identify_languages(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens and report where each piece went."""
    return packing.packing_digest(read_table(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents into classes of near duplicates."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best inner products of every twentieth embedding with all others."""
    return vector_search.embedding_neighbours(read_table(spark, data_dir, "embeddings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document a mix of all sources takes."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages with each payload kept once, and report every record read back."""
    return warc.archive_digest(read_table(spark, data_dir, "pages"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens of every document."""
    return token_counts.token_counts(read_table(spark, data_dir, "documents"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of every language."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))
