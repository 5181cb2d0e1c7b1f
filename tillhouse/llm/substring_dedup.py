"""Remove passages that occurred earlier in the corpus, using a count-min sketch as a prefilter.

Most word windows are unique, and grouping them all would shuffle several times the corpus size.
Instead, documents are hash-partitioned into blocks of a few megabytes, and:

1. Each block sketches its window counts. The sketches are merged into a count-min sketch (Cormode
   and Muthukrishnan 2005), which never underestimates. It is sharded by hash and grows with the
   corpus, so it neither saturates nor has to fit on one executor.
2. Only windows estimated at two or more are grouped by fingerprint, to find their first occurrence.
3. Each block receives the positions of its duplicate windows and removes them.

A block emits each distinct window once, so a passage found in every document does not cause skew.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillhouse.llm.tables import column, deduplicate_by_id
from tillhouse.llm.tasks import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    counts_to_offsets,
    prepare_workers,
    sum_segments,
)
from tillhouse.llm.words import WordSpans, combine_hashes, window_hashes
from tillhouse.operators.sizing import get_shuffle_partitions

# With three rows of four cells per window, about 1% of unique windows are overestimated.
_SKETCH_ROWS = 3
_CELLS_PER_WINDOW = 4
_ROW_OVERHEAD_BYTES = 64

_CANDIDATES_SCHEMA = (
    "shard long, block long, addresses binary, checks binary, doc_ids binary, starts binary, "
    "repeated_starts binary"
)
_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "removed_spans array<struct<start: long, end: long>>"
)


def remove_duplicate_substrings(
    documents: DataFrame, window_words: int = 20, block_bytes: int = 4 * 1024 * 1024
) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` words that also occurs earlier.

    Earlier means a smaller ``doc_id``, or an earlier position in the same document. Words are
    compared without normalisation, and always against the input rather than the remaining text.

    Returns each document's remaining ``text``, its original ``n_words``, ``n_removed``, the
    ``removed_spans`` as half-open ranges of word indices, and all input columns except the text in
    the struct ``others``. Words are removed with their trailing whitespace; all other bytes are
    preserved. Null texts and texts shorter than a window are unchanged.

    Rows with a null id are dropped, and duplicate ids keep the row with the greatest text. Other
    columns may have any names, since they are nested in ``others``. Empty input returns no rows.
    """
    prepare_workers()
    deduped = deduplicate_by_id(documents)
    row_bytes = (
        coalesce(octet_length("text"), lit(0)).cast("long") + _ROW_OVERHEAD_BYTES
    )
    total_bytes = deduped.agg(F.sum(row_bytes)).first()[0] or 0
    parallelism = deduped.sparkSession.sparkContext.defaultParallelism
    num_shards = max(math.ceil(total_bytes / block_bytes), parallelism)
    num_partitions = max(get_shuffle_partitions(deduped), num_shards // 4)

    # The texts are shuffled once. All three passes reuse the same exchange.
    partitioned = deduped.select(
        pmod(xxhash64("doc_id"), lit(num_shards)).alias("block"),
        col("doc_id").cast("long"),
        "text",
        struct(*(column(name) for name in deduped.columns if name != "text")).alias(
            "others"
        ),
    ).repartition(num_partitions, "block")
    blocks = partitioned.groupBy("block")

    def group_by_shard(df: DataFrame) -> GroupedData:
        return df.repartition(num_partitions, "shard").groupBy("shard")

    sketches = blocks.applyInArrow(
        lambda block: _BlockWindows(block, window_words, num_shards).sketch(),
        "shard long, block long, entries binary",
    )
    candidate_flags = group_by_shard(sketches).applyInArrow(
        _flag_candidates, "shard long, block long, flags binary"
    )
    candidates = blocks.cogroup(candidate_flags.groupBy("block")).applyInArrow(
        lambda block, flags: _BlockWindows(block, window_words, num_shards).suspects(
            flags
        ),
        _CANDIDATES_SCHEMA,
    )
    duplicates = group_by_shard(candidates).applyInArrow(
        _find_shard_duplicates, "block long, starts binary"
    )
    return blocks.cogroup(duplicates.groupBy("block")).applyInArrow(
        lambda block, starts: _remove_duplicate_spans(block, starts, window_words),
        StructType.fromDDL(_RESULT_SCHEMA).add(partitioned.schema["others"]),
    )


class _BlockWindows:
    """The word windows of one block, ordered by document and position.

    A window's ``code`` packs its shard and a 31-bit address, which determines its cell in each row
    of that shard's sketch. The code and an independent 64-bit check hash form its fingerprint.
    """

    def __init__(self, block: pa.Table, window_words: int, num_shards: int):
        self._block = block.sort_by("doc_id")
        self._width = window_words
        self._words = WordSpans.of(self._block["text"])
        self._hashes = self._words.hashes()
        self._starts = self._words.window_starts(window_words)
        hashes = window_hashes(self._hashes[0], window_words)[self._starts]
        shard_ids = (hashes >> np.uint64(32)) * np.uint64(num_shards) >> np.uint64(32)
        self._codes = shard_ids << np.uint64(32) | hashes & np.uint64(0xFFFFFFFE)

    def _parcels(self, codes: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Group sorted codes by shard, returning the (shard, block) keys and the group offsets."""
        shard_ids = (codes >> np.uint64(32)).astype(np.int64)
        starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
        block_ids = np.full(len(starts), self._block["block"][0].as_py(), np.int64)
        return {"shard": shard_ids[starts], "block": block_ids}, np.append(
            starts, len(codes)
        )

    def sketch(self) -> pa.Table:
        """Build the block's sparse sketch: each address, with the low bit set if it repeats."""
        codes, counts = np.unique(self._codes, return_counts=True)
        keys, offsets = self._parcels(codes)
        entries = codes.astype(np.uint32) | (counts > 1)
        return pa.table({**keys, "entries": to_binary_array(entries, offsets)})

    def suspects(self, candidate_flags: pa.Table) -> pa.Table:
        """Return the block's first occurrence of each window flagged as a candidate duplicate.

        Later occurrences in the block are known duplicates and are included as ``repeated_starts``.
        """
        flags, _ = from_binary_array(
            candidate_flags.sort_by("shard")["flags"], np.bool_
        )
        is_candidate = flags[np.unique(self._codes, return_inverse=True)[1]]
        codes = self._codes[is_candidate]
        starts = self._starts[is_candidate]
        check_hashes = window_hashes(self._hashes[1], self._width)[starts]
        is_duplicate = _flag_duplicate_windows(codes, check_hashes, starts)

        def argsort_by_shard(mask: np.ndarray) -> np.ndarray:
            return np.flatnonzero(mask)[
                np.argsort(codes[mask] >> np.uint64(32), kind="stable")
            ]

        first_indices = argsort_by_shard(~is_duplicate)
        dup_indices = argsort_by_shard(is_duplicate)
        keys, offsets = self._parcels(codes[first_indices])
        dup_shard_ids = (codes[dup_indices] >> np.uint64(32)).astype(np.int64)
        dup_offsets = np.append(
            np.searchsorted(dup_shard_ids, keys["shard"]), len(dup_indices)
        )
        doc_ids = self._block["doc_id"].to_numpy()[
            self._words.owners()[starts[first_indices]]
        ]
        return pa.table(
            {
                **keys,
                "addresses": to_binary_array(
                    codes[first_indices].astype(np.uint32), offsets
                ),
                "checks": to_binary_array(check_hashes[first_indices], offsets),
                "doc_ids": to_binary_array(doc_ids, offsets),
                "starts": to_binary_array(
                    starts[first_indices].astype(np.uint32), offsets
                ),
                "repeated_starts": to_binary_array(
                    starts[dup_indices].astype(np.uint32), dup_offsets
                ),
            }
        )


def count_min_estimates(
    addresses: np.ndarray, counts: np.ndarray, width: int
) -> np.ndarray:
    """Build a count-min sketch of the given ``width`` and return each address's estimated count."""
    estimates = np.full(len(addresses), np.inf)
    for row in range(_SKETCH_ROWS):
        hashes = combine_hashes(addresses.astype(np.uint64), np.uint64(row))
        cells = (hashes % np.uint64(width)).astype(np.int64)
        np.minimum(estimates, np.bincount(cells, counts, width)[cells], out=estimates)
    return estimates


def _flag_candidates(sketches: pa.Table) -> pa.Table:
    """Merge one shard's block sketches and flag entries with an estimated count of two or more."""
    entries, offsets = from_binary_array(sketches["entries"], np.uint32)
    addresses = entries >> 1
    counts = 1 + (entries & 1)
    estimates = count_min_estimates(addresses, counts, _CELLS_PER_WINDOW * len(entries))
    flags = to_binary_array(estimates > 1, offsets)
    return sketches.select(["shard", "block"]).append_column("flags", flags)


def _flag_duplicate_windows(
    codes: np.ndarray, check_hashes: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return a mask of the windows whose fingerprint also occurs at an earlier position."""
    order = np.lexsort((positions, check_hashes, codes))
    is_duplicate = np.zeros(len(order), bool)
    is_duplicate[order[1:]] = (np.diff(codes[order]) == 0) & (
        np.diff(check_hashes[order]) == 0
    )
    return is_duplicate


def _find_shard_duplicates(suspects: pa.Table) -> pa.Table:
    """Group a shard's candidates by fingerprint and return each block's duplicate window starts."""
    addresses, offsets = from_binary_array(suspects["addresses"], np.uint32)
    check_hashes, _ = from_binary_array(suspects["checks"], np.uint64)
    doc_ids, _ = from_binary_array(suspects["doc_ids"], np.int64)
    starts, _ = from_binary_array(suspects["starts"], np.uint32)
    is_duplicate = _flag_duplicate_windows(addresses, check_hashes, doc_ids)
    cross_block = to_binary_array(
        starts[is_duplicate], counts_to_offsets(is_duplicate)[offsets]
    )
    within_block = suspects["repeated_starts"].cast(pa.binary())
    dup_starts = pc.binary_join_element_wise(cross_block, within_block, b"")
    return pa.table({"block": suspects["block"], "starts": dup_starts})


def _remove_duplicate_spans(
    block: pa.Table, duplicates: pa.Table, window_words: int
) -> pa.Table:
    """Remove the words covered by duplicate windows from the block's documents."""
    block = block.sort_by("doc_id")
    words = WordSpans.of(block["text"])
    starts = np.sort(from_binary_array(duplicates["starts"], np.uint32)[0]).astype(
        np.int64
    )

    # Merge overlapping or adjacent windows in the same document into spans.
    doc_indices = np.searchsorted(words.offsets, starts, "right") - 1
    breaks = (np.diff(starts) > window_words) | (np.diff(doc_indices) > 0)
    is_first = np.append(True, breaks)[: len(starts)]
    is_last = np.append(breaks, True)[: len(starts)]
    span_starts = starts[is_first]
    span_ends = starts[is_last] + window_words
    doc_indices = doc_indices[is_first]
    span_offsets = np.searchsorted(doc_indices, np.arange(len(block) + 1))

    next_word_start = np.append(words.starts, len(words.data))[span_ends]
    start_byte = words.starts[span_starts]
    end_byte = np.minimum(next_word_start, words.text_offsets[doc_indices + 1])
    boundaries = np.column_stack([start_byte, end_byte]).ravel()
    segment_lengths = np.diff(boundaries, prepend=0, append=len(words.data))
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    text_offsets = (
        words.text_offsets - counts_to_offsets(end_byte - start_byte)[span_offsets]
    )
    texts = to_binary_array(words.data[keep_mask], text_offsets).cast(pa.string())

    spans = pa.StructArray.from_arrays(
        [
            span_starts - words.offsets[doc_indices],
            span_ends - words.offsets[doc_indices],
        ],
        ["start", "end"],
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "text": pc.if_else(block["text"].is_valid(), texts, None),
            "n_words": words.counts,
            "n_removed": sum_segments(span_ends - span_starts, span_offsets),
            "removed_spans": to_list_array(spans, span_offsets),
            "others": block["others"],
        }
    )
