"""Test the token-counting transducer against the tokenizers library."""

from __future__ import annotations

import json
import operator
import random
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, get_reference_token_ids, prose
from tillhouse.llm.recipes import TOKENIZER_FILE
from tillhouse.llm.token_counts import ChunkCounter, count_tokens, prefix_scan
from tillhouse.llm.tokenizing import resolve_tokenizer_path
from tillhouse.llm.transducer import START, CountingTransducer

FRAGMENTS = st.sampled_from(EDGE_CASE_TEXTS[1:]) | st.text() | st.text("'srevlmdt .1́A")


@pytest.fixture(scope="module")
def definition():
    return Path(resolve_tokenizer_path(TOKENIZER_FILE)).read_text("utf-8")


@pytest.fixture(scope="module")
def counter(definition):
    return ChunkCounter(definition)


@settings(deadline=None, max_examples=400)
@given(text=st.lists(FRAGMENTS).map("".join), size=st.integers(1, 12))
def test_counts_match_reference_for_any_chunk_size(counter, text, size):
    texts = pa.array([text])
    state_maps = counter.state_maps(counter.chunks(texts, size)[0].as_py())
    running_counts = counter.running_counts(
        pa.ListArray.from_arrays([0, len(state_maps)], state_maps)
    )[0].as_py()
    assert running_counts == sorted(running_counts)
    assert (
        running_counts[-1]
        == counter.whole_counts(texts)[0].as_py()
        == len(get_reference_token_ids(text))
    )


def test_counts_match_reference_for_concatenated_vocab_tokens(definition, counter):
    rng = random.Random(0)
    subwords = [
        token.removesuffix("</w>") for token in json.loads(definition)["model"]["vocab"]
    ]
    words = ["".join(rng.choices(subwords, k=3)) for _ in range(5000)]
    assert counter.whole_counts(pa.array(words)).to_pylist() == [
        len(get_reference_token_ids(w)) for w in words
    ]


@pytest.mark.parametrize("unit", ["a", "ha", "!", "😂", "the"])
def test_state_size_is_bounded_for_very_long_words(definition, unit):
    transducer = CountingTransducer(definition)
    state, emitted = transducer.run(START, unit * 5000)
    assert len(state) < 100
    assert emitted + transducer.run(state, " ")[1] == len(
        get_reference_token_ids(unit * 5000)
    )


@given(st.lists(st.text(max_size=2)))
def test_prefix_scan_matches_accumulate(items):
    assert prefix_scan(items, operator.add) == list(accumulate(items))


def test_counts_match_reference_for_short_and_chunked_documents(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 20_000),
        prose(1, 2000).replace(" ", ""),
        " " * 500,
    ]
    counts_df = count_tokens(
        documents(spark, texts), resolve_tokenizer_path(TOKENIZER_FILE), chunk_size=37
    )
    assert [
        (row.n_bytes, row.n_tokens) for row in counts_df.orderBy("doc_id").collect()
    ] == [
        (len((text or "").encode()), len(get_reference_token_ids(text)))
        for text in texts
    ]


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="word-level"):
        count_tokens(
            documents(spark, ["a"]), resolve_tokenizer_path("byte_bpe_50k.json")
        )
