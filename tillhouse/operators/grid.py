"""Partition rows on a two-key grid so they can be joined on either key without reshuffling."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tillhouse.operators.sizing import estimated_bytes
from tillhouse.operators.skew import SaltingPlan

CELL_COLUMN = "_cell"

# Target amount of row data per task, measured in stored bytes.
_ROW_BYTES_PER_CELL = 32 * 1024 * 1024


def estimate_cell_count(df: DataFrame) -> int:
    """Return the minimum cell count that uses every core and bounds the data size per cell."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(num_cores, math.ceil(estimated_bytes(df) / _ROW_BYTES_PER_CELL))


@dataclass(frozen=True)
class JoinGrid:
    """A grid that hashes two join keys into ``slices`` buckets, with one partition per cell.

    Each row is assigned to one cell. Rows of a lookup table on either key are replicated to every
    cell of their bucket, as in Afrati and Ullman, "Optimizing Joins in a Map-Reduce Environment"
    (2010). Values marked as hot in a key's salting plan are spread across all buckets.
    """

    saltings: tuple[SaltingPlan, SaltingPlan]
    slices: tuple[int, int]

    def place(self, df: DataFrame) -> DataFrame:
        """Shuffle each row to its grid cell. The assignment is deterministic across task retries."""
        key_cols = [name for salting in self.saltings for name in salting.key]

        def get_coordinate(axis: int) -> Column:
            salted_bucket = self._slice(
                axis, lit(axis), spark_partition_id(), *key_cols
            )
            key_bucket = self._slice(axis, *self.saltings[axis].key)
            return when(self.saltings[axis].is_hot(), salted_bucket).otherwise(
                key_bucket
            )

        return self._to_cells(df, get_coordinate(0), get_coordinate(1))

    def join(
        self,
        partitioned_df: DataFrame,
        lookup_df: DataFrame,
        axis: int,
        how: str = "inner",
    ) -> DataFrame:
        """Join grid-partitioned rows to a lookup table on the ``axis`` key without reshuffling them.

        The join key must have the same types on both sides.
        """
        salting = self.saltings[axis]
        target_buckets = [sequence(lit(0), lit(count - 1)) for count in self.slices]
        key_bucket = array(self._slice(axis, *salting.key))
        target_buckets[axis] = when(salting.is_hot(), target_buckets[axis]).otherwise(
            key_bucket
        )
        replicated = lookup_df.withColumn("_x", explode(target_buckets[0])).withColumn(
            "_y", explode(target_buckets[1])
        )
        replicated = self._to_cells(replicated, col("_x"), col("_y")).drop("_x", "_y")
        return partitioned_df.join(
            replicated.hint("shuffle_hash"), [CELL_COLUMN, *salting.key], how
        )

    def _slice(self, axis: int, *cols: Column | str) -> Column:
        return pmod(xxhash64(*cols), lit(self.slices[axis])).cast("int")

    def _to_cells(self, df: DataFrame, x: Column, y: Column) -> DataFrame:
        with_cell_id = df.withColumn(CELL_COLUMN, x * self.slices[1] + y)
        return with_cell_id.repartitionById(math.prod(self.slices), col(CELL_COLUMN))
