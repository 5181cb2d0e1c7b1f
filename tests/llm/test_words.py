"""Test word splitting, hashing and batching."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import make_df, collect_sorted
from tillhouse.llm import tables
from tillhouse.llm.tasks import slices
from tillhouse.llm.words import WordCache, WordSpans, window_hashes


@given(st.lists(st.sampled_from(EDGE_CASE_TEXTS) | st.text(" \n\x0bab é")))
def test_splits_words_on_ascii_whitespace(texts):
    words = WordSpans.of(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.strings().cast(pa.string()).to_pylist() == sum(expected, [])


@given(st.lists(st.sampled_from("ab"), max_size=60), st.integers(1, 21))
def test_window_hashes_match_iff_words_match(letters, width):
    words = WordSpans.of(pa.array([" ".join(letters)]))
    hashes = window_hashes(words.hashes()[0], width).tolist()
    windows = [
        tuple(letters[start : start + width]) for start in words.window_starts(width)
    ]
    assert len(hashes) == len(windows)
    assert len(set(hashes)) == len(set(windows)) == len(set(zip(hashes, windows)))


def test_word_cache_computes_each_word_once_until_full():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words)
        return pa.array(map(len, words), pa.int32())

    cache = WordCache(compute_lengths, limit=40)
    assert cache(pa.array([b"a", b"bb", b"a"])).to_pylist() == [1, 2, 1]
    assert cache(pa.array([b"c" * 30, b"bb"])).to_pylist() == [30, 2]
    assert cache(pa.array([b"bb", b"a"])).to_pylist() == [2, 1]
    assert cache_misses == ["a", "bb", "c" * 30, "bb"]


def test_slices_cover_all_rows_without_splitting_texts():
    texts = pa.array(["aaaa", None, "bb", "c" * 50, "d", "e"])
    batches = [np.arange(6)[row_slice].tolist() for row_slice in slices(texts, limit=5)]
    assert batches == [[0, 1, 2], [3], [4, 5]]


def test_deduplicates_rows_by_id(spark):
    rows = [
        (1, "a", 1),
        (1, "b", 2),
        (1, "b", 3),
        (1, None, 4),
        (2, None, 5),
        (None, "c", 6),
    ]
    df = make_df(spark, rows * 2, "doc_id long, text string, `chosen.x` int")
    assert collect_sorted(tables.deduplicate_by_id(df)) == [(1, "b", 3), (2, None, 5)]


def test_join_by_id_selects_matching_rows_above_broadcast_threshold(
    spark, monkeypatch, without_broadcast
):
    monkeypatch.setattr(tables, "_BROADCAST_IDS", 2)
    df = spark.range(10).toDF("doc_id")
    assert collect_sorted(tables.join_by_id(df, df.filter("doc_id < 3"))) == [
        (0,),
        (1,),
        (2,),
    ]
