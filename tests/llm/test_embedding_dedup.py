"""Tests for embedding deduplication against a brute-force pairwise comparison."""

from __future__ import annotations

import math

import numpy as np

from tests.llm.corpus import SCHEMAS, run_duckdb_query
from tests.support import make_df, collect_sorted
from tillhouse.llm.embedding_dedup import (
    CollisionCountingConfig,
    near_duplicate_vectors,
    sample_by_cell_size,
)
from tillhouse.llm.queries_sql import EMBEDDING_NEAR_DUPLICATES


def test_links_match_brute_force_across_cells_and_tiles(spark, without_broadcast):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(60, 24))
    # Noise puts cosine similarities on both sides of the threshold.
    # One cluster holds a third of the rows.
    noisy = np.repeat(centres, 6, axis=0) + rng.normal(scale=0.14, size=(360, 24))
    dense_cluster = centres[0] + rng.normal(scale=0.1, size=(200, 24))
    vectors = np.vstack(
        [
            noisy,
            dense_cluster,
            centres[[1] * 30],
            centres[:5] * 1e30,
            centres[:5] * 1e-30,
        ]
    )
    rows = [(n, vector.tolist(), n % 5 // 4) for n, vector in enumerate(vectors)]
    edge_cases = [
        None,
        [],
        [0.0] * 24,
        [None] * 24,
        [math.nan] * 24,
        [math.inf] * 24,
        [1.0, 2.0],
    ]
    rows += [(-1 - n, vector, 0) for n, vector in enumerate(edge_cases * 2)]
    rows += [(1000 + n, centres[0].tolist(), None) for n in range(2)]
    df = make_df(spark, rows, SCHEMAS["embeddings"])

    actual = collect_sorted(
        near_duplicate_vectors(df, CollisionCountingConfig(cell_size=40))
    )
    assert actual == run_duckdb_query(EMBEDDING_NEAR_DUPLICATES, embeddings=df)
    assert max(n_links for _, n_links, _, _ in actual) > 150


def test_large_near_duplicate_cluster_is_linked_without_enumerating_all_pairs(spark):
    size = 200_000
    vectors = spark.range(size + 1).selectExpr(
        "id AS vec_id",
        "array(if(id = 0, -1F, 1F), float(id / 1e7)) AS embedding",
        "1 AS label",
    )
    component_sizes = (
        near_duplicate_vectors(vectors).groupBy("component_id", "n_links").count()
    )
    assert collect_sorted(component_sizes) == [(0, 0, 1), (1, size - 1, size)]


def test_collision_threshold_keeps_similar_pairs_and_drops_unrelated_pairs():
    config = CollisionCountingConfig()
    rng = np.random.default_rng(0)

    def estimate_pass_rate(cosine):
        distances = rng.normal(
            0, math.sqrt(2 - 2 * cosine), (100_000, config.projections)
        )
        return (
            (abs(distances) <= config.window).sum(1) >= config.required_collisions
        ).mean()

    assert estimate_pass_rate(0.98) > 0.9999
    assert estimate_pass_rate(0.3) < 0.001


def test_hyperplane_separation_estimate_holds_for_isotropic_and_anisotropic_vectors():
    config = CollisionCountingConfig()
    noise = np.random.default_rng(0).normal(size=(300, 64))
    for vectors in (noise, noise + 2):
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        signs = unit_vectors @ config.directions(64, 500, purpose=0) > 0
        assert (
            abs(config.separation([unit_vectors]) - (signs[1:] != signs[:-1]).mean())
            < 0.03
        )


def test_skewed_cell_is_sampled_in_proportion_to_comparison_count(spark):
    # One cell of 1,000 rows requires as many comparisons as a million single-row cells.
    members = spark.range(1_001_000).selectExpr(
        "id AS first", "greatest(id, 999) AS cell"
    )
    sampled_ids = [row.first for row in sample_by_cell_size(members, 200).collect()]
    assert len(set(sampled_ids)) == 200
    assert 70 < sum(vec_id < 1000 for vec_id in sampled_ids) < 130
