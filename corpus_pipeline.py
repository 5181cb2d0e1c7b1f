"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All but the
last preserve the input schema. They drop rows with a null ``doc_id`` and deduplicate by ``doc_id``,
until the mixing stage deliberately upsamples documents. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, length, lit, sequence, struct, when

from tillhouse.llm import recipes
from tillhouse.llm.minhash import find_near_duplicate_documents
from tillhouse.llm.packing import PackingConfig, pack
from tillhouse.llm.substring_dedup import remove_duplicate_substrings
from tillhouse.llm.tables import (
    column,
    join_by_id,
    deduplicate_by_id,
    read_corpus_table,
)
from tillhouse.sources.scratch import materialize, workspace


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``.

    Null text is scored as an empty string.
    """
    model = recipes.fit_corpus_quality_model(spark, sf_dir)
    return deduplicate_by_id(docs).filter(model.score() >= recipes.QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each near-duplicate cluster, and all null or blank texts."""
    docs = deduplicate_by_id(docs)
    duplicate_ids = (
        find_near_duplicate_documents(docs).filter("NOT kept").select("doc_id")
    )
    return join_by_id(docs, duplicate_ids, "left_anti").select(
        *map(column, docs.columns)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages after their first occurrence and drop fully duplicated documents.

    ``n_chars`` is recomputed for modified texts. Null and blank texts pass through unchanged.
    """
    deduped = remove_duplicate_substrings(docs).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    other_cols = col("others")
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(
        other_cols["n_chars"]
    )
    updated_cols = {"text": col("text"), "n_chars": n_chars}
    return deduped.select(
        *(updated_cols.get(c, other_cols[c]).alias(c) for c in docs.columns)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, emitting each document zero to three times with its original ID.

    Documents without words do not count towards any source and are never sampled.
    """
    docs = deduplicate_by_id(docs)
    sampled = (
        recipes.mix_by_word_count(docs)
        .draws.filter("copies > 0")
        .select("doc_id", "copies")
    )
    joined = join_by_id(
        docs.select("doc_id", struct("*").alias("row")), sampled, "inner"
    )
    return joined.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        "row.*"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids``, ``sequence_id`` and ``offset``.

    Each copy of a repeated document is packed separately. Null text is packed as an empty string.
    """
    return pack(
        recipes.split_to_context_length(docs), PackingConfig(recipes.CONTEXT_TOKENS)
    )


PIPELINE_STAGES = [
    ("quality", keep_good_quality),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("mix", mix_to_weights),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing each stage as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (last_name, last_stage) = PIPELINE_STAGES
    with workspace(spark) as checkpoint:
        for _, stage in upstream_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), last_name)
