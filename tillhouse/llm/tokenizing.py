"""Encode full texts as token ids using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from tillhouse.llm.tasks import (
    to_list_array,
    get_or_build_cached,
    counts_to_offsets,
    prepare_workers,
    slices,
    make_arrow_udf,
)
from tillhouse.llm.words import WordCache, WordSpans

Batches = Iterator[pa.RecordBatch]
EncodedBatches = Iterator[tuple[pa.RecordBatch, pa.ListArray]]

# Normalization and pre-tokenization rules that word-level BPE tokenizers apply before merging.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_WORD_LEVEL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_LEVEL_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": "|".join(CONTRACTIONS) + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Word-level tokenizers always split between a letter and these characters, so a word encodes the
# same with or without them.
_PUNCTUATION = ".,;:!?"
_WORDS_PER_CALL = 256
# A control character that encodes to a single token and rarely occurs inside a word.
_SEPARATOR = "\x01"


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def broadcast_tokenizer_definition(path: str) -> Broadcast[str]:
    """Broadcast the contents of a tokenizer file. The size scales with the vocabulary."""
    return SparkSession.active().sparkContext.broadcast(
        Path(path).read_text(encoding="utf-8")
    )


def is_word_level(definition: str) -> bool:
    """Return whether this is a BPE tokenizer that drops whitespace and never merges across it."""
    config = json.loads(definition)
    model = config["model"]
    added_tokens = config["added_tokens"]
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_LEVEL_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORD_LEVEL_SPLITTERS
        and model["type"] == "BPE"
        and bool(model["end_of_word_suffix"])
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and not any(
            token["normalized"] or token["single_word"] for token in added_tokens
        )
        and not any(
            re.search(rf"[\s{_PUNCTUATION}]", token["content"])
            for token in added_tokens
        )
    )


def make_batch_encoder(
    tokenizer_path: str, eos_id: int
) -> Callable[[Batches], EncodedBatches]:
    """Create a function for use inside ``mapInArrow`` that yields (batch slice, token ids) pairs.

    Each ``text`` is encoded in full without adding special tokens, then ``eos_id`` is appended.
    Null text is treated as empty.
    """
    prepare_workers()
    definition = broadcast_tokenizer_definition(tokenizer_path)

    def encode_batches(batches: Batches) -> EncodedBatches:
        encoder = get_or_build_cached(definition, Encoder)
        for batch in batches:
            for row_slice in slices(batch["text"]):
                yield batch[row_slice], encoder(batch["text"][row_slice], eos_id)

    return encode_batches


def checksums(ids: pa.Array) -> pa.Array:
    """Compute the unsigned CRC-32 of each list of ids, serialized as little-endian uint32."""
    values = ids.flatten().to_numpy().astype("<u4")
    bounds = pairwise(counts_to_offsets(pc.list_value_length(ids).to_numpy()).tolist())
    return pa.array(
        [zlib.crc32(values[start:end]) for start, end in bounds], pa.int64()
    )


def ids_crc32(ids: Column | str) -> Column:
    """Apply :func:`checksums` to a column of token ids."""
    return make_arrow_udf(checksums, "long")(ids)


class Encoder:
    """Encodes batches of texts, producing the same ids as the ``tokenizers`` library.

    With a word-level tokenizer, each distinct word is encoded once and cached, which is several
    times faster than encoding every text. Other tokenizers encode each text in full.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = (
            WordCache(self._encode_words) if is_word_level(definition) else None
        )

    def __call__(self, texts: pa.Array, eos_id: int) -> pa.ListArray:
        """Return the token ids of each text, with ``eos_id`` appended."""
        if self._memo:
            words = WordSpans.of(texts, detached=_PUNCTUATION.encode())
            id_lists = self._memo(words.strings())
            offsets = id_lists.offsets.to_numpy()[words.offsets]
        else:
            id_lists = self._encode_each(texts.fill_null("").to_pylist())
            offsets = id_lists.offsets.to_numpy()
        ids = np.insert(id_lists.flatten().to_numpy(), offsets[1:], eos_id)
        return to_list_array(ids, offsets + np.arange(len(offsets)))

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        return pa.array([self._encode(text) for text in texts], pa.list_(pa.int32()))

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode words in batches, using a separator token to recover word boundaries."""
        (separator_id,) = self._encode(_SEPARATOR)
        results = [self._encode_each([])]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            ids = np.array(self._encode(f" {_SEPARATOR} ".join([*batch, ""])), np.int32)
            separator_indices = np.flatnonzero(ids == separator_id)
            if len(separator_indices) == len(batch):
                offsets = np.append(
                    0, separator_indices - np.arange(len(separator_indices))
                )
                results.append(
                    to_list_array(np.delete(ids, separator_indices), offsets)
                )
            else:
                results.append(self._encode_each(batch))
        return pa.concat_arrays(results)
