"""Queries that run each corpus operator on its full table, given ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, regexp_replace, sha2, trim

from tillhouse.llm import recipes
from tillhouse.llm.embedding_dedup import near_duplicate_vectors
from tillhouse.llm.inner_product_search import quantise_vector, top_inner_products
from tillhouse.llm.language_id import fit_language_model
from tillhouse.llm.minhash import find_near_duplicate_documents
from tillhouse.llm.packing import PackingConfig, pack
from tillhouse.llm.substring_dedup import remove_duplicate_substrings
from tillhouse.llm.tables import deduplicate_by_id, read_corpus_table
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.tokenizing import ids_crc32, resolve_tokenizer_path
from tillhouse.llm.words import WHITE_SPACE
from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import generate_scratch_path


def _read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", *columns
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return find_near_duplicate_documents(_read_documents(spark, data_dir))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, its cluster and a keep flag."""
    return near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that repeat an earlier passage, and hash the remaining text."""
    kept_text = trim(regexp_replace(coalesce("text", lit("")), f"{WHITE_SPACE}+", " "))
    return remove_duplicate_substrings(_read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", sha2(kept_text, 256).alias("kept_sha256")
    )


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum."""
    output_dir = generate_scratch_path(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path(recipes.TOKENIZER_FILE)
    write_token_files(
        _read_documents(spark, data_dir),
        output_dir,
        tokenizer_path,
        recipes.FILE_END_ID,
    )
    tokenized = read_token_files(spark, output_dir)
    return tokenized.select(
        "doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context length."""
    counts = count_tokens(
        _read_documents(spark, data_dir), resolve_tokenizer_path(recipes.TOKENIZER_FILE)
    )
    over_limit = col("n_tokens") > recipes.CONTEXT_TOKENS
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other vectors by quantised inner product for every hundredth vector id."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise_vector(col("embedding"), 1024).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    score = recipes.fit_corpus_quality_model(spark, data_dir).score()
    scored = deduplicate_by_id(_read_documents(spark, data_dir, "n_chars")).select(
        "doc_id", recipes.is_quality_holdout().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= recipes.QUALITY_THRESHOLD).cast("int")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    mixture = recipes.mix_by_word_count(
        deduplicate_by_id(_read_documents(spark, data_dir, "source"))
    )
    quotas = mixture.quotas.withColumn("sources", array("source"))
    return lookup(mixture.draws, {"sources": quotas}).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, score and holdout flag."""
    documents = deduplicate_by_id(_read_documents(spark, data_dir, "lang"))
    held_out = recipes.is_language_holdout()
    prediction = fit_language_model(documents.filter(~held_out)).predict().alias("best")
    return documents.select(
        "doc_id", held_out.alias("held_out"), prediction
    ).selectExpr(
        "doc_id", "held_out", "best.language AS lang_pred", "best.score AS score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences and its checksum."""
    pieces = recipes.split_to_context_length(_read_documents(spark, data_dir))
    return pack(pieces.drop("ids"), PackingConfig(recipes.CONTEXT_TOKENS))
