"""Tests for top-k inner product search against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import make_df, collect_sorted
from tillhouse.llm.inner_product_search import (
    VectorBatch,
    find_bucket_candidates,
    quantise_vector,
    top_inner_products,
)

SCHEMA = "vec_id long, vector array<long>"
MAX_SCORE = 9 * 10**18


def brute_force_top_k(queries, rows, k, skip_own_id):
    result = []
    for query_id, query in queries:
        scores = sorted(
            (
                -max(
                    min(sum(a * b for a, b in zip(query, vector)), MAX_SCORE),
                    -MAX_SCORE,
                ),
                vec_id,
            )
            for vec_id, vector in rows
            if vec_id != query_id or not skip_own_id
        )
        result += [
            (query_id, n, vec_id, -score)
            for n, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return sorted(result)


@pytest.mark.parametrize("dimensions", [3, 32])
def test_top_k_matches_brute_force(spark, dimensions):
    rng = np.random.default_rng(dimensions)
    random_vectors = rng.normal(size=(900, dimensions)) * rng.lognormal(
        4, 0.7, (900, 1)
    )
    vectors = random_vectors.astype(int).tolist()
    vectors += (
        [vectors[0]] * 400 + [[0] * dimensions] * 15 + [[], [5], [-(2**30) - 1] * 2] * 7
    )
    vectors += [[2**40 + 1, 3], [-(2**50), 0, 2**50]] * 7
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    invalid_rows = [(-1, None), (-2, [1, None])]
    queries_df, vectors_df = (
        make_df(spark, subset + invalid_rows, SCHEMA) for subset in (rows[::7], rows)
    )
    actual = top_inner_products(
        queries_df, vectors_df, k=10, shard_size=300, block_size=70
    )
    assert collect_sorted(actual) == brute_force_top_k(
        rows[::7], rows, 10, skip_own_id=True
    )


def test_returns_all_vectors_when_fewer_than_k_including_negative_scores(spark):
    rows = [(1, [3, 1]), (2, [-2, -5]), (3, [-1, 0])]
    df = make_df(spark, rows, SCHEMA)
    actual = top_inner_products(df, df, k=5, skip_own_id=False, shard_size=1)
    assert collect_sorted(actual) == brute_force_top_k(rows, rows, 5, skip_own_id=False)


def test_high_threshold_prunes_by_coordinates_without_false_negatives():
    values = np.random.default_rng(0).normal(size=(1000, 6))
    values = np.floor(1000 * values / np.linalg.norm(values, axis=1, keepdims=True))
    vectors = VectorBatch(np.arange(1000), values, np.linalg.norm(values, axis=1))
    bucket = vectors[np.argsort(-vectors.lengths)]
    thresholds = np.full(50, 950_000)
    candidates = find_bucket_candidates(vectors[:50], thresholds, bucket)
    assert candidates[vectors[:50].products(bucket) >= 950_000].all()
    assert candidates.mean() < 0.05


def test_quantise_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [[-0.0001, 0.5], None, [None], [math.nan], [-math.inf], [1e30]]
    df = make_df(spark, [(vector,) for vector in vectors], "embedding array<float>")
    actual = df.select(quantise_vector(col("embedding"), 1024)).collect()
    assert [row[0] for row in actual] == [[-1, 512], *[None] * 5]


def test_search_cleans_up_intermediate_data(spark, scratch):
    vectors = spark.range(20).selectExpr("id AS vec_id", "array(id, 1L) AS vector")
    existing_paths = set(scratch.iterdir())
    assert top_inner_products(vectors, vectors, k=1).count() == 20
    new_dirs = [
        path.name for path in set(scratch.iterdir()) - existing_paths if path.is_dir()
    ]
    assert [name.partition("-")[0] for name in new_dirs] == ["top"]
