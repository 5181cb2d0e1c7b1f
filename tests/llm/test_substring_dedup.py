"""Test substring deduplication against a brute-force set of all word windows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import get_physical_plan
from tillhouse.llm.substring_dedup import (
    count_min_estimates,
    remove_duplicate_substrings,
)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_expected_removed_positions(texts, width):
    seen, result = set(), []
    for words in map(words_of, texts):
        result.append(set())
        for start in range(len(words) - width + 1):
            if (window := tuple(words[start : start + width])) in seen:
                result[-1].update(range(start, start + width))
            seen.add(window)
    return result


@pytest.mark.parametrize("width", [3, 20])
def test_removes_all_but_first_occurrence(spark, width):
    rng = random.Random(0)
    passage = prose(0, 60).split()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "la " * 5000,
        " ".join(rng.choices("ab", k=20_000)),
        *(
            f"{prose(n, n)}\n{' '.join(passage[n % 30 : n])}\t{prose(-n, n % 3)}"
            for n in range(90)
        ),
        *[" ".join(passage)] * 50,
    ]
    result = remove_duplicate_substrings(
        documents(spark, texts), width, block_bytes=4096
    )
    result = result.orderBy("doc_id").collect()
    for row, text, removed in zip(
        result, texts, get_expected_removed_positions(texts, width), strict=True
    ):
        words = words_of(text)
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert {n for span in row.removed_spans for n in range(*span)} == removed
        assert words_of(row.text) == [
            word for n, word in enumerate(words) if n not in removed
        ]
        assert removed or row.text == text


def test_preserves_surrounding_whitespace_and_shuffles_texts_once(spark):
    result_df = remove_duplicate_substrings(
        documents(spark, ["a b c", " x\n\na  b\tc é\n"]), 3
    )
    assert {row.doc_id: row.text for row in result_df.collect()} == {
        0: "a b c",
        1: " x\n\né\n",
    }
    assert (
        get_physical_plan(result_df)
        .partition("Initial Plan")[0]
        .count("ReusedExchange")
        == 2
    )


def test_count_min_sketch_never_underestimates_and_rarely_overestimates():
    keys = np.random.default_rng(0).integers(0, 100_000, 50_000)
    counts = np.bincount(keys)[keys]
    weights = np.ones(len(keys))
    assert (count_min_estimates(keys, weights, 100) >= counts).all()
    estimates = count_min_estimates(keys, weights, 4 * len(keys))
    assert (estimates >= counts).all() and (estimates > counts).mean() < 0.02


def test_lost_shuffle_output_is_recomputed_deterministically(spark):
    texts = [f"{prose(n, 30)} {prose(-1 - n % 7, 25)}" for n in range(200)]
    deduped_df = remove_duplicate_substrings(
        documents(spark, texts).repartition(5), block_bytes=2048
    )
    before = deduped_df.collect()
    # Simulate executor loss by removing its map outputs. A local session has only one executor.
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert (
        deduped_df.collect() == before
        and sum(row.n_removed > 0 for row in before) == 193
    )
