"""Operator configuration for the standard corpus tables, shared by the queries and pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, crc32

from tillhouse.llm.mixing import Mixture, assign_cyclic_weights, mix_sources
from tillhouse.llm.packing import tokenize_and_split
from tillhouse.llm.quality import QualityModel, fit_quality_model, length_bucket
from tillhouse.llm.tables import read_corpus_table
from tillhouse.llm.tokenizing import resolve_tokenizer_path
from tillhouse.llm.words import word_count

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
# End-of-document token ids for token files and packed sequences.
FILE_END_ID, SEQUENCE_END_ID = 1, 0
SOURCE_WEIGHTS = (1, 2, 3)
QUALITY_THRESHOLD = 0.5


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def is_quality_holdout() -> Column:
    """Return true for the third of documents held out from quality model training."""
    return in_fold(1, 3)


def is_language_holdout() -> Column:
    """Return true for the fifth of documents held out from language classifier training."""
    return in_fold(0, 5)


def fit_corpus_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the labels in ``data_dir``, with recorded length as metadata."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_quality_holdout())
    return fit_quality_model(
        read_corpus_table(spark, data_dir, "documents"),
        labels.selectExpr("doc_id", "quality AS label"),
        metadata=[length_bucket("n_chars")],
    )


def mix_by_word_count(documents: DataFrame) -> Mixture:
    """Mix documents by the standard ``source`` weights, with their total word count as budget."""
    doc_sizes = documents.select(
        "doc_id", array("source").alias("sources"), word_count("text").alias("size")
    )
    return mix_sources(doc_sizes, assign_cyclic_weights(documents, SOURCE_WEIGHTS))


def split_to_context_length(documents: DataFrame) -> DataFrame:
    """Tokenize documents and split them into pieces that fit the context length."""
    return tokenize_and_split(
        documents,
        resolve_tokenizer_path(TOKENIZER_FILE),
        SEQUENCE_END_ID,
        CONTEXT_TOKENS,
    )
