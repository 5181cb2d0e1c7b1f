"""Pack documents into fixed-length sequences using hierarchical best-fit bin packing.

As in Ding et al., "Fewer Truncations Improve Language Modeling" (2024), only documents longer than
a sequence are split. Each partition packs its pieces best-fit decreasing and emits the bins that
are nearly full. Underfull bins move up a merge tree, where each is repacked as a single item.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import defaultdict
from dataclasses import dataclass
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tillhouse.llm.tasks import to_list_array, counts_to_offsets, prepare_workers
from tillhouse.llm.tokenizing import checksums, make_batch_encoder
from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import Store, materialize, workspace

_PIECES_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>"
)
_PLACEMENT_SCHEMA = "item long, bin long, offset long, reopened_length long"


@dataclass(frozen=True)
class PackingConfig:
    """Sequence ``capacity`` and merge tree settings.

    Each task packs about ``partition_items`` items. A bin filled to ``nearly_full`` of the capacity
    is final. The remaining bins of ``fan_in`` partitions are merged at the next level. To bound
    task size, a partition forwards at most ``partition_items // fan_in`` bins, emptiest first, and
    emits the rest unchanged. The waste is negligible: best fit leaves at most one bin half empty.
    """

    capacity: int = 2048
    nearly_full: float = 0.995
    partition_items: int = 100_000
    fan_in: int = 16

    def __post_init__(self) -> None:
        if not (self.capacity > 0 and 2 <= self.fan_in <= self.partition_items):
            raise ValueError(f"Out of range: {self}")


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = PackingConfig.capacity,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and split into pieces of up to ``capacity`` tokens.

    Each output row has ``doc_id``, a zero-based ``piece`` index, its ``start`` in the document, its
    ``length``, the checksum ``ids_crc32`` and the token ``ids``. A null or blank text yields only
    the end id. Rows with a null ``doc_id`` are dropped, but duplicates are kept. Other columns are
    ignored, and empty input returns no rows.
    """

    def split_batch(batch: pa.RecordBatch, token_ids: pa.ListArray) -> pa.RecordBatch:
        doc_offsets = token_ids.offsets.to_numpy().astype(np.int64)
        piece_counts = (np.diff(doc_offsets) - 1) // capacity + 1
        doc_indices = np.repeat(np.arange(len(token_ids)), piece_counts)
        piece_indices = (
            np.arange(len(doc_indices)) - counts_to_offsets(piece_counts)[doc_indices]
        )
        offsets = np.append(
            doc_offsets[doc_indices] + piece_indices * capacity, doc_offsets[-1]
        )
        pieces = to_list_array(token_ids.values, offsets)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": np.diff(offsets),
                "ids_crc32": checksums(pieces),
                "ids": pieces,
            }
        )

    encode = make_batch_encoder(tokenizer_file, end_id)
    texts = documents.select(col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    return texts.mapInArrow(
        lambda batches: starmap(split_batch, encode(batches)), _PIECES_SCHEMA
    )


def pack(items: DataFrame, config: PackingConfig = PackingConfig()) -> DataFrame:
    """Pack rows by ``length``, adding a ``sequence_id`` and an ``offset`` within that sequence.

    Sequences have no gaps and never exceed the capacity. Duplicate rows are separate items.
    Existing columns with those two names are replaced; all others are preserved. A length that is
    null, below 1 or above the capacity raises an error. Only lengths go through the merge tree.

    Items of equal length are packed in storage order. An empty input DataFrame returns no
    rows.
    """
    prepare_workers()
    # Materialize the generated item ids so they stay stable if a downstream task is retried.
    indexed_items = materialize(
        items.drop("sequence_id", "offset").select(
            struct("*").alias("row"), monotonically_increasing_id().alias("item")
        ),
        "items",
    )
    num_partitions = max(math.ceil(indexed_items.count() / config.partition_items), 1)
    lengths = indexed_items.select(
        pmod(xxhash64("item"), lit(num_partitions)).alias("partition"),
        "item",
        coalesce(col("row.length").cast("long"), lit(0)).alias("length"),
    )
    with workspace(items.sparkSession) as store:
        placements = materialize(
            _assign_bins(lengths, num_partitions, config, store), "places"
        )
    packed = lookup(indexed_items, {"item": placements}, saltings={})
    return packed.select("row.*", col("bin").alias("sequence_id"), "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .selectExpr(
            "sequence_id",
            "flatten(pieces.ids) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _assign_bins(
    items: DataFrame, num_partitions: int, config: PackingConfig, store: Store
) -> DataFrame:
    """Recursively pack up the merge tree and return each item's final ``bin`` and ``offset``."""
    level = store(
        items.groupBy("partition").applyInArrow(
            lambda group: _pack_partition(group, config),
            f"partition long, {_PLACEMENT_SCHEMA}",
        )
    )
    placements = level.select("item", "bin", "offset")
    if num_partitions == 1:
        return placements
    underfull = level.filter("reopened_length > 0").selectExpr(
        f"partition DIV {config.fan_in} AS partition",
        "item",
        "reopened_length AS length",
    )
    repacked = _assign_bins(
        underfull, math.ceil(num_partitions / config.fan_in), config, store
    )
    return placements.join(
        repacked.toDF("bin", "outer_bin", "shift"), "bin", "left"
    ).selectExpr(
        "item",
        "coalesce(outer_bin, bin) AS bin",
        "offset + coalesce(shift, 0) AS offset",
    )


def _pack_partition(items: pa.Table, config: PackingConfig) -> pa.Table:
    """Pack one partition. A bin takes its first item's id; that row marks whether to repack it."""
    items = items.sort_by([("length", "descending"), ("item", "ascending")])
    ids = items["item"].to_numpy()
    lengths = items["length"].to_numpy()
    if lengths[0] > config.capacity or lengths[-1] < 1:
        raise ValueError(f"Lengths must be from 1 to {config.capacity}.")
    bins, offsets = pack_best_fit(lengths.tolist(), config.capacity)

    bin_loads = np.bincount(bins, lengths, len(ids)).astype(np.int64)
    underfull = np.flatnonzero(
        (bin_loads > 0) & (bin_loads < config.nearly_full * config.capacity)
    )
    emptiest = underfull[np.argsort(bin_loads[underfull], kind="stable")]
    is_reopened = np.isin(
        np.arange(len(ids)), emptiest[: config.partition_items // config.fan_in]
    )
    return pa.table(
        {
            "partition": items["partition"],
            "item": ids,
            "bin": ids[bins],
            "offset": offsets,
            "reopened_length": np.where(is_reopened, bin_loads, 0),
        }
    )


def pack_best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item to the fullest bin it fits in, and return each item's bin and offset.

    A bin is identified by the index of its first item. Bins are indexed by free space, so each
    step searches at most ``capacity`` values regardless of the number of bins.
    """
    bins, offsets = [], []
    free_spaces: list[int] = []
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    for item_index, length in enumerate(lengths):
        bin_id, free_space = item_index, capacity
        if (best_fit_index := bisect_left(free_spaces, length)) < len(free_spaces):
            free_space = free_spaces[best_fit_index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_fit_index]
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        if remaining := free_space - length:
            if not bins_by_free_space[remaining]:
                insort(free_spaces, remaining)
            bins_by_free_space[remaining].append(bin_id)
    return bins, offsets
