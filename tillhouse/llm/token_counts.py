"""Count tokens with a finite-state transducer, without materializing them.

Each chunk of text defines a state map from the transducer's incoming state to its outgoing state
and a token count. Composition of state maps is associative, so a long document can be split at any
character, its chunks processed by separate tasks, and the results combined with a prefix scan.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple, TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    element_at,
    lit,
    octet_length,
    posexplode_outer,
    sort_array,
    struct,
)

from tillhouse.llm.tables import deduplicate_by_id
from tillhouse.llm.tasks import get_or_build_cached, sum_segments, make_arrow_udf
from tillhouse.llm.tokenizing import is_word_level, broadcast_tokenizer_definition
from tillhouse.llm.transducer import START, CountingTransducer
from tillhouse.llm.words import WHITE_SPACE, WordCache, WordSpans

T = TypeVar("T")

_HEAD_BODY_TAIL = re.compile(f"(.*?{WHITE_SPACE})(.*{WHITE_SPACE})?(.*)", re.DOTALL)
_STATE_MAP_TYPE = pa.struct(
    [("head", pa.string()), ("tokens", pa.int64()), ("state", pa.string())]
)


class StateMap(NamedTuple):
    """Compact representation of a chunk's effect on any transducer state.

    Whitespace resets the transducer to the start state, so only ``head`` (the text up to and
    including the first whitespace) depends on the incoming state. The rest always emits ``tokens``
    and ends in ``state``. Without whitespace, ``head`` is the entire chunk and ``state`` is None.
    """

    head: str
    tokens: int
    state: str | None


def count_tokens(
    documents: DataFrame, tokenizer_path: str, chunk_size: int = 32_768
) -> DataFrame:
    """Return ``n_bytes`` (UTF-8) and ``n_tokens`` of the full ``text`` for each ``doc_id``.

    Counts match the tokenizer's with no special tokens added; a special token already in the text
    counts as one. Null text is treated as empty. ``running_tokens`` holds the cumulative count of
    finalized tokens after each chunk of ``chunk_size`` characters, which can be used to truncate
    a text to a token budget.

    Single-chunk documents are counted map-side; only longer ones are shuffled.
    Raises ``ValueError`` if the tokenizer is not word-level BPE.

    Rows with a null id are dropped, and duplicate ids keep the row with the greatest text.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """
    definition = broadcast_tokenizer_definition(tokenizer_path)
    if not is_word_level(definition.value):
        raise ValueError(f"{tokenizer_path} is not a word-level BPE tokenizer.")

    def get_counter() -> ChunkCounter:
        return get_or_build_cached(definition, ChunkCounter)

    count_udf = make_arrow_udf(lambda texts: get_counter().whole_counts(texts), "long")
    split_udf = make_arrow_udf(
        lambda texts: get_counter().chunks(texts, chunk_size), "array<string>"
    )
    state_map_udf = make_arrow_udf(
        lambda chunks: get_counter().state_maps(chunks.to_pylist()),
        "head string, tokens long, state string",
    )
    scan_udf = make_arrow_udf(
        lambda maps: get_counter().running_counts(maps), "array<long>"
    )

    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    texts = deduplicate_by_id(documents.select("doc_id", "text")).withColumn(
        "n_bytes", n_bytes
    )
    short_docs = texts.filter(col("n_bytes") <= chunk_size).select(
        "doc_id", "n_bytes", array(count_udf("text")).alias("running_tokens")
    )
    long_docs = (
        texts.filter(col("n_bytes") > chunk_size)
        .select(
            "doc_id",
            "n_bytes",
            posexplode_outer(split_udf("text")).alias("place", "chunk"),
        )
        .repartition("doc_id", "place")
        .withColumn("map", state_map_udf("chunk"))
        .groupBy("doc_id", "n_bytes")
        .agg(sort_array(collect_list(struct("place", "map"))).alias("chunks"))
        .select("doc_id", "n_bytes", scan_udf("chunks.map").alias("running_tokens"))
    )
    n_tokens = element_at("running_tokens", -1).alias("n_tokens")
    return short_docs.unionByName(long_docs).select(
        "doc_id", "n_bytes", n_tokens, "running_tokens"
    )


def prefix_scan(items: Sequence[T], combine: Callable[[T, T], T]) -> list[T]:
    """Compute the inclusive prefix scan of ``items`` under the associative operation ``combine``.

    Uses the logarithmic-depth parallel prefix network of Ladner and Fischer (1980).
    """
    if len(items) < 2:
        return list(items)
    pair_prefixes = prefix_scan(list(map(combine, items[::2], items[1::2])), combine)
    prefixes = list(items)
    prefixes[1::2] = pair_prefixes
    prefixes[2::2] = map(combine, pair_prefixes, items[2::2])
    return prefixes


class ChunkCounter:
    """Computes and composes chunk state maps for a tokenizer."""

    def __init__(self, definition: str):
        self._machine = CountingTransducer(definition)
        self._word_counts = WordCache(self._run_words)

    def _run_words(self, words: list[str]) -> pa.Array:
        return pa.array(
            [self._machine.run(START, f"{word} ")[1] for word in words], pa.int32()
        )

    def chunks(self, texts: pa.Array, size: int) -> pa.ListArray:
        """Preprocess each text for the transducer and split it every ``size`` characters."""
        inputs = map(self._machine.input_for, texts.to_pylist())
        chunks = [
            [text[i : i + size] for i in range(0, len(text), size)] for text in inputs
        ]
        return pa.array(chunks, pa.list_(pa.string()))

    def state_maps(self, chunks: list[str]) -> pa.StructArray:
        """Compute the state map of each chunk.

        Complete words begin and end in the start state, so their token counts can be cached.
        """
        matches = [_HEAD_BODY_TAIL.match(chunk) for chunk in chunks]
        words = WordSpans.of(
            pa.array([match and match[2] for match in matches], pa.large_string())
        )
        body_counts = sum_segments(
            self._word_counts(words.strings()).to_numpy(), words.offsets
        )
        maps = []
        for chunk, match, body_count in zip(chunks, matches, body_counts.tolist()):
            state, tail_count = (
                self._machine.run(START, match[3]) if match else (None, 0)
            )
            maps.append(
                StateMap(match[1] if match else chunk, body_count + tail_count, state)
            )
        return pa.array(maps, _STATE_MAP_TYPE)

    def whole_counts(self, texts: pa.Array) -> pa.Array:
        """Count the tokens in each text, treating it as a single chunk."""
        inputs = list(map(self._machine.input_for, texts.to_pylist()))
        return self.state_maps(inputs).field("tokens")

    def compose(self, first: StateMap, second: StateMap) -> StateMap:
        """Compose the state maps of two consecutive chunks."""
        if first.state is None:
            return second._replace(head=first.head + second.head)
        state, emitted = self._machine.run(first.state, second.head)
        return StateMap(
            first.head, first.tokens + emitted + second.tokens, second.state or state
        )

    def running_counts(self, chunk_maps: pa.ListArray) -> pa.ListArray:
        """Return the cumulative token count after each chunk, given each document's state maps."""
        docs = (
            [StateMap(**fields) for fields in maps] for maps in chunk_maps.to_pylist()
        )
        counts = [
            [prefix.tokens for prefix in prefix_scan(maps, self.compose)]
            for maps in docs
        ]
        return pa.array(counts, pa.list_(pa.int64()))
