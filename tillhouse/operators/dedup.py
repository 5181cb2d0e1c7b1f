"""Deduplicate rows by key without shuffling all rows of a hot key to one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, max_by, min_by, struct

from tillhouse.operators.skew import SALT_COLUMN, SaltingPlan
from tillhouse.sources.scratch import write_and_read

SortOrder = Sequence[Column | str]


def _non_key_struct(df: DataFrame, key_cols: Sequence[str]) -> Column:
    return struct(*(name for name in df.columns if name not in key_cols))


def _select_per_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    key_cols: Sequence[str],
    order: SortOrder,
) -> DataFrame:
    selected = agg_func(_non_key_struct(df, key_cols), struct(*order)).alias("chosen")
    columns = [name if name in key_cols else f"chosen.{name}" for name in df.columns]
    return df.groupBy(*key_cols).agg(selected).select(*columns)


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order: SortOrder
) -> DataFrame:
    """Return the first row per key by ascending ``order``, with nulls first.

    This uses an aggregation, so each task shuffles at most one row per key.
    """
    return _select_per_key(min_by, df, key_cols, order)


def last_per_key(df: DataFrame, key_cols: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the last row per key, using the same ordering as :func:`first_per_key`."""
    return _select_per_key(max_by, df, key_cols, order)


def deduplicate_with_conflict_check(
    df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key, with ``agreed`` true if all rows for the key are identical.

    The comparison is null-safe. Rows are identical exactly when their minimum equals their maximum,
    so one aggregation is enough for any number of duplicates or versions.
    """
    values = _non_key_struct(df, key_cols)
    bounds = df.groupBy(*key_cols).agg(
        F.min(values).alias("low"), F.max(values).alias("high")
    )
    return bounds.select(
        *key_cols, "low.*", (col("low") == col("high")).alias("agreed")
    )


def flag_first_per_salted_key(
    df: DataFrame, salting: SaltingPlan, order: SortOrder
) -> DataFrame:
    """Add ``is_first``, marking the first row by ``order`` for each salted key.

    Exactly one row is flagged, even among duplicates. The input must already be salted with
    ``salting``, so only hot keys span several salt buckets. Use :func:`resolve_first_per_key` to
    reduce their flags to one per key.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*salting.columns).orderBy(*order)
    )
    return df.withColumn("is_first", row_number == 1)


def resolve_first_per_key(
    flagged_df: DataFrame, salting: SaltingPlan, order: SortOrder, scratch_dir: str
) -> DataFrame:
    """Write flagged rows under ``scratch_dir`` and return them with ``is_first`` true once per key.

    Of a hot key's flagged rows, only the first by ``order`` keeps its flag. Only those few flagged
    rows are shuffled again.
    """
    df = write_and_read(flagged_df, f"{scratch_dir}/rows")
    if not salting.hot:
        return df
    key_struct = struct(*salting.key)
    is_first = col("is_first")
    best_per_key = first_per_key(
        df.filter(salting.is_hot() & is_first), salting.key, [*order, SALT_COLUMN]
    )
    best_per_key = write_and_read(
        best_per_key.select(key_struct, SALT_COLUMN).toDF("_key", "_best"),
        f"{scratch_dir}/best",
    )
    # Safe to broadcast: one row per hot key, and a salting plan has a bounded number of those.
    joined = df.join(broadcast(best_per_key), key_struct == col("_key"), "left")
    is_first_overall = is_first & (col(SALT_COLUMN) == coalesce("_best", SALT_COLUMN))
    return joined.withColumn("is_first", is_first_overall).drop(
        "_key", "_best", SALT_COLUMN
    )
