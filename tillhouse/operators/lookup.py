"""Lookup joins from a large DataFrame to tables with one or a few rows per join key."""

from __future__ import annotations

import itertools
import json
import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, from_json, lit, shiftright

from tillhouse.operators.grid import CELL_COLUMN, JoinGrid, estimate_cell_count
from tillhouse.operators.popular import FrequentKeys
from tillhouse.operators.sizing import (
    broadcast_limit,
    estimated_bytes,
    fits_broadcast,
    get_shuffle_partitions,
)
from tillhouse.operators.skew import (
    SOURCE_PARTITION_COLUMN,
    SALT_COLUMN,
    Key,
    SaltingPlan,
    plan_salting,
    with_source_partition,
)
from tillhouse.operators.spans import IdRanges
from tillhouse.operators.stacking import union_all
from tillhouse.session import cached

# Pruning costs an extra pass over the input keys, so the table must be this many times larger.
_MIN_SIZE_RATIO = 8
# Number of low bits dropped from an id to get its block number.
_BLOCK_BITS = 10
# Maximum stored size of the table data that one task may load into a hash table.
_HASH_JOIN_BYTES_PER_TASK = 8 * 1024 * 1024
# Maximum number of keys that one task looks up per iteration.
_KEYS_PER_TASK = 1_000_000
# Rescanning the input pays off only if it cuts shuffle volume to this fraction or less.
_SPLIT_THRESHOLD = 0.8


def get_shuffle_join_keys(tables: Mapping[Key, DataFrame]) -> list[Key]:
    """Return the join keys of the tables that are too large to broadcast and need a shuffle."""
    return [key for key, table in tables.items() if not fits_broadcast(table)]


def lookup(
    rows: DataFrame,
    tables: Mapping[str | Key, DataFrame],
    how: str = "inner",
    saltings: Mapping[Key, SaltingPlan] | None = None,
) -> DataFrame:
    """Equi-join ``rows`` to each lookup table in ``tables``, a mapping of join key to table.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The result is the same as with
    plain joins; table sizes only affect the join strategy:

    * A small table is broadcast by Spark, so ``rows`` is not shuffled.
    * A table much larger than ``rows``, such as master data joined to a micro-batch, is scanned
      once and filtered by the input keys, so only matching records are shuffled.
    * Otherwise both sides are shuffled and hot keys are salted. Hot keys are detected unless
      ``saltings`` is given; pass an empty mapping if ``rows`` is unique by key.
    """
    tables_by_key = _normalize_join_keys(tables)
    shuffle_keys = get_shuffle_join_keys(tables_by_key)
    saltings = plan_salting(rows, shuffle_keys) if saltings is None else saltings
    salted_keys = [key for key in shuffle_keys if key in saltings and saltings[key].hot]

    joined = with_source_partition(rows) if len(salted_keys) > 1 else rows
    for key, table in tables_by_key.items():
        if key in shuffle_keys:
            table = prune_lookup_table(table, rows, key)
            joined = _shuffle_join(
                joined, table, saltings.get(key, SaltingPlan(key)), how
            )
        else:
            joined = joined.join(table, list(key), how)
    return (
        joined
        if SOURCE_PARTITION_COLUMN in rows.columns
        else joined.drop(SOURCE_PARTITION_COLUMN)
    )


def multiway_lookup(
    rows: DataFrame,
    tables: Mapping[str | Key, DataFrame],
    how: str = "inner",
    saltings: Mapping[Key, SaltingPlan] | None = None,
) -> DataFrame:
    """Like :func:`lookup`, but ``rows`` must contain every join key. Column order is unspecified.

    Two large tables are joined with a single grid-partitioned shuffle of ``rows``, so the first
    table's columns are never reshuffled with it. This requires replicating both tables. Falls back
    to sequential joins if the replicated data would be larger than ``rows``.
    """
    tables_by_key = _normalize_join_keys(tables)
    large_tables = {
        key: tables_by_key[key] for key in get_shuffle_join_keys(tables_by_key)
    }
    slices = _plan_grid_slices(rows, large_tables)
    if not slices:
        return lookup(rows, tables_by_key, how, saltings)
    saltings = plan_salting(rows, large_tables) if saltings is None else saltings
    grid = JoinGrid(
        tuple(saltings.get(key, SaltingPlan(key)) for key in large_tables), slices
    )
    joined = grid.place(rows)
    for axis, table in enumerate(large_tables.values()):
        joined = grid.join(joined, table, axis, how)
    return lookup(
        joined.drop(CELL_COLUMN),
        {key: tables_by_key[key] for key in tables_by_key if key not in large_tables},
        how,
    )


def partial_broadcast_lookup(
    rows: DataFrame, tables: Mapping[str | Key, DataFrame], how: str = "inner"
) -> DataFrame:
    """Like :func:`multiway_lookup`, for materialized input that is cheap and safe to rescan.

    Broadcasts the most frequently referenced records of two large tables. An input row is shuffled
    only for a table whose broadcast subset lacks its key, and no grid replication is needed. Falls
    back to :func:`multiway_lookup` if this would save little shuffle volume.
    """
    tables_by_key = _normalize_join_keys(tables)
    large_tables = {
        key: tables_by_key[key] for key in get_shuffle_join_keys(tables_by_key)
    }
    frequent_keys = _plan_partial_broadcast(rows, large_tables)
    if not frequent_keys:
        return multiway_lookup(rows, tables_by_key, how)
    saltings = plan_salting(rows, large_tables)

    def join_subset(is_frequent: Mapping[Key, bool]) -> DataFrame:
        joined = rows
        for key in large_tables:
            joined = frequent_keys[key].select(joined, is_frequent[key])
        # Run shuffle joins first to keep the broadcast tables' columns out of the shuffle.
        for key in sorted(large_tables, key=is_frequent.get):
            table = frequent_keys[key].select(large_tables[key], is_frequent[key])
            if is_frequent[key]:
                joined = joined.join(broadcast(table), list(key), how)
            else:
                joined = _shuffle_join(joined, table, saltings[key], how)
        return joined

    combinations = itertools.product((True, False), repeat=len(large_tables))
    combined = union_all(
        join_subset(dict(zip(large_tables, flags))) for flags in combinations
    )
    return lookup(
        combined,
        {key: tables_by_key[key] for key in tables_by_key if key not in large_tables},
        how,
    )


def _plan_partial_broadcast(
    rows: DataFrame, tables: Mapping[Key, DataFrame]
) -> dict[Key, FrequentKeys]:
    """Return both tables' frequent keys if a partial broadcast is cheapest, else an empty dict."""
    if not _is_compatible_table_pair(rows, tables) or broadcast_limit(rows) <= 0:
        return {}
    if estimated_bytes(rows) < sum(map(estimated_bytes, tables.values())):
        return {}
    frequent_keys = FrequentKeys.find(rows, tables)
    shuffles_per_row = sum(keys.missed_share for keys in frequent_keys.values())
    baseline_shuffles = 1 if _plan_grid_slices(rows, tables) else 2
    return (
        frequent_keys
        if shuffles_per_row <= _SPLIT_THRESHOLD * baseline_shuffles
        else {}
    )


def _is_compatible_table_pair(rows: DataFrame, tables: Mapping[Key, DataFrame]) -> bool:
    """Check for a batch input and exactly two tables whose join key types match the input's."""
    if len(tables) != 2 or rows.isStreaming:
        return False
    return all(
        rows.select(*key).dtypes == tables[key].select(*key).dtypes for key in tables
    )


def _normalize_join_keys(tables: Mapping[str | Key, DataFrame]) -> dict[Key, DataFrame]:
    return {
        (key,) if isinstance(key, str) else key: table for key, table in tables.items()
    }


def _plan_grid_slices(
    rows: DataFrame, tables: Mapping[Key, DataFrame]
) -> tuple[int, int] | None:
    """Return the slice count for each of two tables if a grid join is cheaper, else ``None``."""
    if not _is_compatible_table_pair(rows, tables):
        return None
    first_bytes, second_bytes = (
        max(estimated_bytes(table), 1) for table in tables.values()
    )
    # Equal-sized slices minimize replication.
    slice_bytes = min(
        math.sqrt(first_bytes * second_bytes / estimate_cell_count(rows)),
        _HASH_JOIN_BYTES_PER_TASK,
    )
    first_slices = math.ceil(first_bytes / slice_bytes)
    second_slices = math.ceil(second_bytes / slice_bytes)
    return (
        (first_slices, second_slices)
        if first_bytes * second_slices + second_bytes * first_slices
        <= estimated_bytes(rows)
        else None
    )


def _shuffle_join(
    rows: DataFrame, table: DataFrame, salting: SaltingPlan, how: str
) -> DataFrame:
    """Join with salting, hinting a hash join to avoid a sort if the table's partitions are small."""
    if (
        salting.hot
        and rows.select(*salting.key).dtypes != table.select(*salting.key).dtypes
    ):
        raise TypeError(
            f"Both sides of a salted join need the same types for {salting.key}."
        )
    replicated = salting.replicate(table)
    if estimated_bytes(table) <= _HASH_JOIN_BYTES_PER_TASK * get_shuffle_partitions(
        table
    ):
        replicated = replicated.hint("shuffle_hash")
    return salting.split(rows).join(replicated, salting.columns, how).drop(SALT_COLUMN)


def prune_lookup_table(table: DataFrame, rows: DataFrame, key: Key) -> DataFrame:
    """Filter out most lookup records that cannot match ``rows``, if doing so is cheap."""
    if rows.isStreaming or fits_broadcast(table):
        return table
    input_keys = rows.select(*key)
    if estimated_bytes(table) < _MIN_SIZE_RATIO * estimated_bytes(input_keys):
        return table
    id_ranges = None
    if input_keys.dtypes[0][1] == "bigint":
        # Ids mostly increase over time, so a few range predicates let the scan skip whole files.
        block = shiftright(key[0], _BLOCK_BITS).alias("_block")
        id_ranges = IdRanges.of(
            input_keys.groupBy(block).agg(F.min(key[0]), F.max(key[0])).drop("_block")
        )
        table = table.filter(id_ranges.cover(key[0]))
    if fits_broadcast(input_keys):
        return table.join(input_keys.distinct(), list(key), "left_semi")
    return (
        _filter_by_id_blocks(table, id_ranges, key[0])
        if id_ranges and id_ranges.complete
        else table
    )


def _filter_by_id_blocks(
    table: DataFrame, id_ranges: IdRanges, id_column: str
) -> DataFrame:
    """Keep the rows whose id is in the same block as one of ``id_ranges``.

    The range count is bounded, and even a day of orders too large to broadcast covers few blocks.
    """
    block_ids_json = lit(
        json.dumps([low >> _BLOCK_BITS for low, _ in id_ranges.bounds])
    )
    blocks = table.sparkSession.tvf.explode(
        from_json(block_ids_json, "array<bigint>")
    ).toDF("_block")
    in_block = shiftright(id_column, _BLOCK_BITS) == col("_block")
    return table.join(broadcast(blocks), in_block, "left_semi")


@contextmanager
def repeated_lookup(
    rows: DataFrame, key: str, summed_by: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that inner-joins ``rows`` to a given table, for iterative algorithms.

    The first time neither side can be broadcast, ``rows`` is grid-partitioned and cached. Later
    joins shuffle only the table. The grid's second axis is ``summed_by``, the grouping key of the
    downstream aggregation, so each group comes from a few tasks rather than all of them.
    """
    cached_layout: tuple[JoinGrid, DataFrame] | None = None

    def partition_and_cache(num_keys: int) -> tuple[JoinGrid, DataFrame]:
        axis_size = math.ceil(
            max(math.sqrt(estimate_cell_count(rows)), num_keys / _KEYS_PER_TASK)
        )
        # A square grid pays off only if a key's rows outnumber its replicas plus its partial sums.
        slices = (
            (axis_size, axis_size)
            if 2 * axis_size * num_keys < rows.count()
            else (axis_size * axis_size, 1)
        )
        saltings = plan_salting(rows, [(key,), (summed_by,)])
        grid = JoinGrid((saltings[key,], saltings[summed_by,]), slices)
        partitioned = stack.enter_context(cached(grid.place(rows)))
        # Spark only uses a cache's partitioning once the cache is materialized.
        partitioned.count()
        return grid, partitioned

    def join_table(table: DataFrame) -> DataFrame:
        nonlocal cached_layout
        if fits_broadcast(table) or fits_broadcast(rows):
            return rows.join(table, key)
        grid, partitioned = cached_layout = cached_layout or partition_and_cache(
            table.count()
        )
        return grid.join(partitioned, table, axis=0).drop(CELL_COLUMN)

    with ExitStack() as stack:
        yield join_table
