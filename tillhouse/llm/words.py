"""Vectorized word splitting and n-gram hashing for batches of texts."""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from tillhouse.llm.tasks import (
    to_binary_array,
    from_binary_array,
    counts_to_offsets,
    make_arrow_udf,
)

# Word delimiters: ASCII whitespace (space, and tab through carriage return).
WHITE_SPACE = r"[\x20\x09-\x0D]"

_ODD_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def is_in_byte_set(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that belong to ``byte_set``."""
    lookup_table = bytes(byte in byte_set for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


@dataclass(frozen=True)
class WordSpans:
    """Word spans over the concatenated UTF-8 bytes of a batch of texts. Nulls have no words."""

    data: np.ndarray
    in_word: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, detached: bytes = b"") -> WordSpans:
        """Split texts into words. Text ``i`` contains words ``offsets[i]:offsets[i + 1]``.

        Any byte in ``detached`` starts a new word when it follows an ASCII letter.
        """
        data, text_offsets = from_binary_array(texts, np.uint8)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        mid_word = np.zeros(len(data) + 1, bool)
        mid_word[1:-1] = in_word[1:] & in_word[:-1]
        mid_word[text_offsets] = False
        if detached:
            prev = np.flatnonzero(is_in_byte_set(data[1:], detached))
            mid_word[
                prev[is_in_byte_set(data[prev], string.ascii_letters.encode())] + 1
            ] = False
        starts = np.flatnonzero(in_word & ~mid_word[:-1])
        ends = np.flatnonzero(in_word & ~mid_word[1:]) + 1
        return cls(
            data,
            in_word,
            text_offsets,
            starts,
            ends,
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """Number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def strings(self) -> pa.BinaryArray:
        """Return the words as an Arrow binary array."""
        return to_binary_array(
            self.data[self.in_word], counts_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Return two independent 64-bit hashes per word, with shape ``(2, n_words)``."""
        encoded = self.strings().dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, distinct_words)), np.uint64
        )
        return digests.reshape(-1, 2).T.take(encoded.indices.to_numpy(), axis=1)

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start index of each ``window_size``-word window that fits within one text."""
        text_ends = np.repeat(self.offsets[1:], self.counts)
        return np.flatnonzero(np.arange(len(text_ends)) + window_size <= text_ends)


def word_count(text: Column | str) -> Column:
    """Count the words in a text column, returning 0 for null."""
    return make_arrow_udf(lambda texts: pa.array(WordSpans.of(texts).counts), "long")(
        text
    )


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of 64-bit hashes into one well-mixed hash."""
    mixed = first * _ODD_MULTIPLIERS[0] + second
    mixed ^= mixed >> np.uint64(32)
    mixed *= _ODD_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(29)
    return mixed


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` values by repeatedly doubling the window."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        current_size += step
    return hashes


class WordCache:
    """Memoizes an expensive per-word function across the batches processed by a worker.

    When the cache exceeds ``limit`` bytes it evicts the newest half, since frequent words tend to
    appear early. Evicted words are recomputed on demand, so results are unaffected.
    """

    def __init__(
        self, func: Callable[[list[str]], pa.Array], limit: int = 28 * 1024 * 1024
    ):
        self._function, self._limit = func, limit
        self._known = pa.array([], pa.binary())
        self._results = func([])

    def __call__(self, words: pa.BinaryArray) -> pa.Array:
        """Return the result for each word, computing only the cache misses."""
        while (
            len(self._known) and self._known.nbytes + self._results.nbytes > self._limit
        ):
            oldest_half = slice(len(self._known) // 2)
            self._known, self._results = (
                self._known[oldest_half],
                self._results[oldest_half],
            )
        encoded = words.dictionary_encode()
        matches = pc.index_in(self._known, encoded.dictionary)
        slots = np.full(len(encoded.dictionary), -1)
        slots[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(slots < 0)
        slots[cache_misses] = len(self._known) + np.arange(len(cache_misses))

        uncached = encoded.dictionary.take(cache_misses)
        results = self._function(
            uncached.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        )
        self._known = pa.concat_arrays([self._known, uncached])
        self._results = pa.concat_arrays([self._results, results])
        return self._results.take(slots[encoded.indices.to_numpy()])
