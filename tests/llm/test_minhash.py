"""Tests for MinHash deduplication against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_duckdb_query,
    documents,
    replace_random_words,
    prose,
)
from tests.support import make_df, collect_sorted
from tillhouse.llm.minhash import TensoredBandingConfig, find_near_duplicate_documents
from tillhouse.llm.prefix_filter import find_cross_class_candidates
from tillhouse.llm.queries_sql import DOCUMENT_NEAR_DUPLICATES
from tillhouse.sources.scratch import materialize

SETS_SCHEMA = "doc_id long, class long, elements array<long>"


def test_connected_components_match_brute_force(spark, without_broadcast):
    original, passage = prose(1, 200), prose(2, 70)
    unique_words = [f"w{n}" for n in range(104)]
    chain_words = prose(3, 400).split()
    texts = [
        " ".join(unique_words),
        " ".join(unique_words[:79]),
        " ".join(unique_words[-78:]),
        *EDGE_CASE_TEXTS * 2,
        *[original.upper()] * 40,
        # Many variants near the similarity threshold, so no single pivot finds all their links.
        *(
            replace_random_words(prose(4, 150), seed, 2 + seed % 3)
            for seed in range(60)
        ),
        *(replace_random_words(original, seed, seed % 9) for seed in range(40)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)),
        *(f"{passage} {prose(seed, 30)}" for seed in range(100, 180)),
    ]
    df = documents(spark, texts)
    actual = collect_sorted(find_near_duplicate_documents(df))
    assert actual == run_duckdb_query(DOCUMENT_NEAR_DUPLICATES, documents=df)
    assert actual[:3] == [(0, 100, 0, True), (1, 75, 0, False), (2, 74, 2, True)]


def test_half_band_collision_rate_equals_squared_jaccard_similarity():
    config, collisions = TensoredBandingConfig(), []
    for seed in range(300):
        words = [f"{seed}w{n}" for n in range(104)]
        texts = pa.array([" ".join(words), " ".join(words[:79])])
        hashes_a, hashes_b = config.signatures(texts).field("halves").to_pylist()
        collisions += [a == b for a, b in zip(hashes_a, hashes_b)]
    assert config.halves_per_side == 14
    assert sum(collisions) / len(collisions) == pytest.approx(0.75**2, abs=0.02)


def test_prefix_filter_finds_all_similar_cross_class_pairs(spark):
    rng = random.Random(0)
    sets = [(n, n % 7, rng.sample(range(14), rng.randint(1, 12))) for n in range(150)]
    similar_pairs = {
        (a, b)
        for (a, class_a, x), (b, class_b, y) in combinations(sets, 2)
        if class_a != class_b and 4 * len({*x} & {*y}) >= 3 * len({*x, *y})
    }
    candidates = set(
        collect_sorted(
            find_cross_class_candidates(
                make_df(spark, sets, SETS_SCHEMA), 75, materialize
            )
        )
    )
    assert similar_pairs and similar_pairs <= candidates


def test_shared_boilerplate_or_single_large_class_yields_no_candidates(spark):
    templated = [
        (n, n, [*range(80), *range(100 * n, 100 * n + 20)]) for n in range(1, 300)
    ]
    single_class = [(n, 1000, [*range(-100, 0), 100 * n]) for n in range(1000, 1300)]
    sets_df = make_df(spark, templated + single_class, SETS_SCHEMA)
    assert find_cross_class_candidates(sets_df, 75, materialize).isEmpty()
