"""Tests that sequence packing places each piece exactly once, contiguously and efficiently."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, get_reference_token_ids, prose
from tests.support import make_df
from tillhouse.llm.packing import (
    PackingConfig,
    assemble_sequences,
    pack_best_fit,
    tokenize_and_split,
    pack,
)
from tillhouse.llm.recipes import TOKENIZER_FILE
from tillhouse.llm.tokenizing import resolve_tokenizer_path


def validate_sequence_lengths(rows, capacity):
    """Assert that no sequence has gaps, overlaps or exceeds capacity, and return their lengths."""
    seq_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == seq_lengths[row.sequence_id]
        seq_lengths[row.sequence_id] += row.length
    assert all(length <= capacity for length in seq_lengths.values())
    return list(seq_lengths.values())


@given(st.lists(st.integers(1, 20)))
def test_best_fit_selects_fullest_bin_with_enough_capacity(lengths):
    bin_loads = Counter()
    for length, bin_id, offset in zip(lengths, *pack_best_fit(lengths, 20)):
        best_load = max(
            (load for load in bin_loads.values() if load + length <= 20), default=0
        )
        assert offset == bin_loads[bin_id] == best_load
        bin_loads[bin_id] += length


def test_tree_merge_combines_underfilled_bins_from_small_partitions(spark):
    rng = random.Random(0)
    rows = [(n, rng.randint(1, 12), "stale") for n in range(2000)]
    df = make_df(spark, rows, "item long, length long, sequence_id string")
    packed = pack(
        df, PackingConfig(capacity=512, partition_items=20, fan_in=5)
    ).collect()
    assert sorted((row.item, row.length) for row in packed) == [row[:2] for row in rows]
    seq_lengths = validate_sequence_lengths(packed, 512)
    # Without merging, 100 partitions would produce 100 bins, each a quarter full.
    assert len(seq_lengths) <= 1.25 * math.ceil(sum(seq_lengths) / 512)


def test_emits_all_unmergeable_bins(spark):
    packed = pack(
        make_df(spark, [(6,)] * 300, "length long"),
        PackingConfig(10, partition_items=50),
    )
    assert validate_sequence_lengths(packed.collect(), 10) == [6] * 300


def test_rejects_item_exceeding_capacity(spark):
    with pytest.raises(PythonException, match="from 1 to 10"):
        pack(make_df(spark, [(11,)], "length long"), PackingConfig(10))


def test_document_tokens_round_trip_through_packed_sequences(spark):
    texts = [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, prose(0, 5000)]
    texts += [prose(n, n % 30) for n in range(99)]
    pieces = tokenize_and_split(
        documents(spark, texts), resolve_tokenizer_path(TOKENIZER_FILE), 0, capacity=64
    )
    packed = pack(pieces, PackingConfig(64))
    rows = packed.orderBy("doc_id", "piece").collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    restored = [[] for _ in texts]
    for row in rows:
        assert row.start == len(restored[row.doc_id]) == 64 * row.piece
        restored[row.doc_id] += sequences[row.sequence_id][row.offset :][: row.length]
    assert restored == [[*get_reference_token_ids(text), 0] for text in texts]
    seq_lengths = validate_sequence_lengths(rows, 64)
    assert len(seq_lengths) <= 1.02 * math.ceil(sum(seq_lengths) / 64)
