"""Detect hot keys and salt them to mitigate data skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tillhouse.operators.sizing import fits_broadcast, get_shuffle_partitions
from tillhouse.operators.sketches import find_frequent_values

Key = tuple[str, ...]

SALT_COLUMN = "_salt"
SOURCE_PARTITION_COLUMN = "_origin"

# Keys below this fraction of the rows are left to Spark's adaptive skew handling.
_MIN_HOT_KEY_SHARE = 0.001


def with_source_partition(df: DataFrame) -> DataFrame:
    """Add the source partition id if missing, so chained shuffles can all derive salts from it."""
    return (
        df
        if SOURCE_PARTITION_COLUMN in df.columns
        else df.withColumn(SOURCE_PARTITION_COLUMN, spark_partition_id())
    )


def _hash_key(key: Key) -> Column:
    return xxhash64(*key)


@dataclass(frozen=True)
class SaltingPlan:
    """A plan that splits each hot key into up to ``ways`` salt buckets and leaves others unsplit.

    Hot keys are identified by hash, so nulls and composite keys need no special handling. A hash
    collision only salts a key unnecessarily. If there are no hot keys, ``split`` and ``replicate``
    are no-ops.
    """

    key: Key
    hot: Sequence[int] = ()
    ways: int = 1

    @property
    def columns(self) -> list[str]:
        """The columns to join or partition by, including the salt if there are hot keys."""
        return [*self.key, SALT_COLUMN] if self.hot else list(self.key)

    def is_hot(self) -> Column:
        """Return a predicate that matches rows with a hot key."""
        return _hash_key(self.key).isin(*self.hot) if self.hot else lit(False)

    def split(self, df: DataFrame) -> DataFrame:
        """Add the salt column.

        The salt is derived from the source partition id, so it also distributes duplicate rows. It
        does not depend on row order or randomness, so task retries are deterministic.
        """
        if not self.hot:
            return df
        source_partition = (
            col(SOURCE_PARTITION_COLUMN)
            if SOURCE_PARTITION_COLUMN in df.columns
            else spark_partition_id()
        )
        return df.withColumn(
            SALT_COLUMN, when(self.is_hot(), source_partition % self.ways).otherwise(0)
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate hot-key rows once per salt value, for joining to the salted side."""
        if not self.hot:
            return df
        max_salt = when(self.is_hot(), self.ways - 1).otherwise(0)
        return df.withColumn(SALT_COLUMN, explode(sequence(lit(0), max_salt)))


def plan_salting(df: DataFrame, keys: Iterable[Key]) -> dict[Key, SaltingPlan]:
    """Build a salting plan per key for values frequent enough to fill a shuffle partition.

    Uses one pass with a fixed-size frequent-items sketch per key. The plan only affects task
    balance, never results. Detection is skipped for streaming and broadcastable DataFrames.
    """
    keys = list(keys)
    if not keys or df.isStreaming or fits_broadcast(df):
        return {key: SaltingPlan(key) for key in keys}
    num_partitions = get_shuffle_partitions(df)
    min_support = max(1 / num_partitions, _MIN_HOT_KEY_SHARE)
    hot_keys = find_frequent_values(
        df, [_hash_key(key) for key in keys], min_support
    ).collect()
    return {
        key: SaltingPlan(
            key,
            sorted(row.value for row in hot_keys if row.position == position),
            num_partitions,
        )
        for position, key in enumerate(keys)
    }
