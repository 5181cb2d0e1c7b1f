"""Tests for the corpus queries and pipeline on sample, edge-case and empty tables."""

from __future__ import annotations

import math
import struct
import zlib
from collections import Counter
from itertools import accumulate, cycle

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_duckdb_query,
    replace_random_words,
    junk,
    get_reference_token_ids,
    prose,
    write_corpus,
)
from tests.llm.test_packing import validate_sequence_lengths
from tests.support import collect_sorted
from tillhouse.llm import queries, queries_sql
from tillhouse.llm.tables import read_corpus_table
from tillhouse.sources.scratch import materialize

EXPECTED_SCHEMAS = {
    queries.document_near_duplicates: (
        "doc_id long, n_shingles long, component_id long, kept boolean"
    ),
    queries.embedding_near_duplicates: "vec_id long, n_links long, component_id long, kept boolean",
    queries.repeated_passages: "doc_id long, n_words long, n_removed long, kept_sha256 string",
    queries.token_file_digests: "doc_id long, start long, n_tokens long, ids_crc32 long",
    queries.document_token_counts: "doc_id long, n_bytes long, n_tokens long, over_limit boolean",
    queries.best_inner_products: "query_id long, rank int, vec_id long, score long",
    queries.quality_scores: "doc_id long, held_out boolean, score double, predicted int",
    queries.source_mixture: (
        "doc_id long, size long, source_size long, target double, taken long, source string, "
        "copies long"
    ),
    queries.document_languages: "doc_id long, held_out boolean, lang_pred string, score double",
    queries.packed_pieces: (
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, "
        "offset long"
    ),
}
QUERIES_WITH_SQL = [
    query for query in EXPECTED_SCHEMAS if hasattr(queries_sql, query.__name__.upper())
]
# Names that collide with the operators' own columns.
CONFLICTING_COLUMNS = "score kept size block others row copies item length offset count chosen a.b".split()


def checksum(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def with_conflicting_columns(df):
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    """Write a corpus with nulls, duplicate rows, duplicate IDs and extra columns. IDs are 0-13."""
    texts = [*EDGE_CASE_TEXTS, prose(0, 30_000), prose(0, 40)]
    rows = list(
        zip(
            range(14),
            texts,
            cycle(["en", None]),
            cycle(["a", "b", None]),
            cycle([None]),
        )
    )
    vectors = [
        [1.0, 2.0],
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [3e38, 1.0],
    ] * 2
    base_dir = write_corpus(
        tmp_path_factory.mktemp("plain"),
        documents=[*rows, *rows, (3, None, "de", "b", -1), (None,) * 5],
        embeddings=[
            *((n, v, n % 2 or None) for n, v in enumerate(vectors)),
            (None,) * 3,
        ]
        * 2,
        labels=[(n % 14, [0, 1, None][n % 3], None) for n in range(20)] + [(None,) * 3],
    )
    output_dir = tmp_path_factory.mktemp("odd-corpus")
    for name in ("documents", "embeddings", "labels"):
        df = with_conflicting_columns(read_corpus_table(spark, base_dir, name))
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, small_data, query):
    tables = {
        n: read_corpus_table(spark, small_data, n) for n in ("documents", "embeddings")
    }
    expected = run_duckdb_query(getattr(queries_sql, query.__name__.upper()), **tables)
    assert collect_sorted(query(spark, small_data)) == expected


def test_token_queries_match_reference_tokenizer(spark, small_data):
    texts = collect_sorted(
        read_corpus_table(spark, small_data, "documents").select("doc_id", "text")
    )
    token_ids = {doc_id: get_reference_token_ids(text) for doc_id, text in texts}
    assert collect_sorted(queries.document_token_counts(spark, small_data)) == [
        (n, len(text.encode()), len(token_ids[n]), len(token_ids[n]) > 2048)
        for n, text in texts
    ]
    starts = accumulate((len(ids) + 1 for ids in token_ids.values()), initial=0)
    assert collect_sorted(queries.token_file_digests(spark, small_data)) == [
        (n, start, len(token_ids[n]) + 1, checksum([*token_ids[n], 1]))
        for n, start in zip(token_ids, starts)
    ]
    pieces = queries.packed_pieces(spark, small_data).collect()
    assert sorted(row[:5] for row in pieces) == [
        (
            n,
            start // 2048,
            start,
            len(piece := [*ids, 0][start : start + 2048]),
            checksum(piece),
        )
        for n, ids in token_ids.items()
        for start in range(0, len(ids) + 1, 2048)
    ]
    seq_lengths = validate_sequence_lengths(pieces, 2048)
    assert len(seq_lengths) <= 1.03 * math.ceil(sum(seq_lengths) / 2048)


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_edge_case_input_returns_result_for_every_id(spark, odd_corpus, query):
    rows = query(spark, odd_corpus).drop("source").collect()
    assert all(None not in row for row in rows)
    if query is queries.best_inner_products:
        assert sorted(row.vec_id for row in rows) == [2, 3, 7, 9, 10]
    else:
        assert {row[0] for row in rows} == set(range(14))
        assert len(rows) == 14 or query is queries.packed_pieces


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_empty_input_returns_empty_result_with_expected_schema(
    spark, empty_corpus, query
):
    result = query(spark, empty_corpus)
    assert (
        result.schema.simpleString()
        == StructType.fromDDL(EXPECTED_SCHEMAS[query]).simpleString()
    )
    assert result.isEmpty()


def test_each_stage_applies_its_transformation_and_preserves_clean_documents(
    spark, tmp_path
):
    passage = prose(-1, 60)
    texts = [(junk if n % 4 == 3 else prose)(n, 60 + n) for n in range(200)]
    texts += [
        texts[0],
        replace_random_words(texts[100], 0, 1),
        *(f"{prose(n, 90)} {passage}" for n in (-2, -3)),
    ]
    rows = [(n, text, "en", "aaabbc"[n % 6], len(text)) for n, text in enumerate(texts)]
    edge_cases = [
        (-1 - n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    edge_cases += [rows[0], (None,) * 5]
    labels = [(n, int(n % 4 != 3), 0) for n in range(150)]
    data_dir = write_corpus(tmp_path, documents=rows + edge_cases, labels=labels)

    docs = input_df = with_conflicting_columns(
        read_corpus_table(spark, data_dir, "documents")
    )
    edge_case_df = input_df.filter("doc_id < 0 OR doc_id IS NULL")
    results = {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        result = materialize(stage(spark, docs.unionByName(edge_case_df), data_dir))
        assert name == "pack" or result.dtypes == input_df.dtypes
        docs = result.filter("doc_id >= 0")
        results[name] = docs.orderBy("doc_id").collect()

    clean_ids = [n for n in range(200) if n % 4 != 3]
    assert [row.doc_id for row in results["quality"]] == [
        *clean_ids,
        200,
        201,
        202,
        203,
    ]
    assert [row.doc_id for row in results["near_dedup"]] == [*clean_ids, 202, 203]
    *unchanged_rows, trimmed_row = results["substring_dedup"]
    assert unchanged_rows == results["near_dedup"][:-1]
    assert (trimmed_row.text, trimmed_row.n_chars) == (
        f"{prose(-3, 90)} ",
        len(trimmed_row.text),
    )

    word_counts, token_counts = Counter(), Counter()
    for row in results["mix"]:
        assert row in results["substring_dedup"]
        word_counts[row.source] += len(row.text.split())
        token_counts[row.doc_id] += len(get_reference_token_ids(row.text)) + 1
    assert word_counts["b"] / word_counts["a"] == pytest.approx(2, rel=0.03)
    capped_source_rows = [
        row for row in results["substring_dedup"] if row.source == "c"
    ]
    assert word_counts["c"] == 3 * sum(
        len(row.text.split()) for row in capped_source_rows
    )
    for row in results["pack"]:
        assert row.ids_crc32 == checksum(row.ids)
        token_counts[row.doc_id] -= row.length
    assert not any(token_counts.values())


def test_pipeline_returns_no_sequences_for_empty_corpus(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
