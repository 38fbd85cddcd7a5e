"""Corpus jobs by table folder: each reads its tables whole and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metalore.llm import (decontamination, infill, katz, language_id, lines, near_duplicates, nearest, packing, repeats, secrets,
                          token_counts, token_files)


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    return packing.pack_documents(_table(spark, tables, "documents"), _tokenizer("word_bpe_49k.json"), capacity=2048, end_id=0)


def count_document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts of all documents and which exceed 1024 tokens."""
    return token_counts.count_document_tokens(_table(spark, tables, "documents"), _tokenizer("byte_bpe_50k.json"), limit=1024)


def write_document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Write the token ids of all documents to a token file and read it back."""
    return token_files.write_and_read_tokens(_table(spark, tables, "documents"), _tokenizer("byte_bpe_50k.json"), end_id=2)


def report_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents hold passages of which benchmark items."""
    return decontamination.report_contamination(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def predict_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, from profiles of the documents not held out."""
    return language_id.predict_held_out(_table(spark, tables, "documents"))


def find_nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = _table(spark, tables, "embeddings")
    return nearest.find_nearest(vectors, vectors.filter(F.col("vec_id") % 100 == 0), k=10)


def report_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in all documents, judged by how many sources have them."""
    return secrets.report_secrets(_table(spark, tables, "documents"))


def group_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.group_near_duplicates(_table(spark, tables, "documents"))


def report_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What each document keeps once passages of earlier documents are removed."""
    return repeats.report_repeats(_table(spark, tables, "documents"))


def score_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How likely a model of nine tenths of the documents finds each text."""
    return katz.score_held_out(_table(spark, tables, "documents"))


def report_shared_lines(spark: SparkSession, tables: str) -> DataFrame:
    """What each document keeps once lines of earlier documents are dropped."""
    return lines.report_shared_lines(_table(spark, tables, "documents"))


def report_infilling(spark: SparkSession, tables: str) -> DataFrame:
    """All documents rearranged for filling in the middle, and restored."""
    return infill.report_infilling(_table(spark, tables, "documents"))
