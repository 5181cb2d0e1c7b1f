"""Find the most frequently referenced subset of a large table that is small enough to broadcast."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    count_if,
    desc,
    floor,
    rand,
    xxhash64,
)

from tillhouse.operators.sizing import broadcast_limit, estimated_bytes
from tillhouse.operators.skew import Key
from tillhouse.sources.scratch import materialize, workspace

# A narrow or well compressed table takes far more memory than its stored size suggests.
_MAX_BROADCAST_KEYS = 500_000
# Bounds the sample size regardless of the input row count.
_SAMPLED_ROWS_PER_KEY = 4


@dataclass(frozen=True)
class FrequentKeys:
    """The most frequent ``values`` of a join key and the estimated fraction of rows they miss."""

    key: Key
    values: DataFrame
    missed_share: float

    @classmethod
    def find(
        cls, df: DataFrame, tables: Mapping[Key, DataFrame]
    ) -> dict[Key, FrequentKeys]:
        """Find as many frequent keys per table as can be broadcast, assuming average row size.

        A single pass over the input keys draws two samples shared by all tables: one selects the
        values and the other estimates their hit rate. The values are materialized in scratch space,
        so they stay stable across evaluations and task retries without rescanning the input.
        """
        capacities = {
            key: _estimate_broadcast_capacity(table, key)
            for key, table in tables.items()
        }
        total_rows = max(df.count(), 1)
        num_samples = max(
            2, total_rows // max(_SAMPLED_ROWS_PER_KEY * max(capacities.values()), 1)
        )

        def select_top_keys(counts: DataFrame, key: Key) -> FrequentKeys:
            candidates = counts.dropna(subset=key).filter("_uses > 0")
            top_keys = candidates.orderBy(desc("_uses"), *key).limit(capacities[key])
            materialized = materialize(top_keys.select(*key, "_hits"), "popular")
            hits = materialized.agg(F.sum("_hits")).first()[0] or 0
            return cls(
                key,
                materialized.drop("_hits"),
                max(0.0, 1 - hits * num_samples / total_rows),
            )

        with workspace(df.sparkSession) as store:
            counts = store(_count_sampled_keys(df, list(tables), num_samples))
            return {key: select_top_keys(counts, key) for key in tables}

    def select(self, df: DataFrame, frequent: bool = True) -> DataFrame:
        """Keep rows with a frequent key, or the rest if not ``frequent``. Null is never frequent."""
        how = "left_semi" if frequent else "left_anti"
        return df.join(broadcast(self.values), list(self.key), how)


def _estimate_broadcast_capacity(table: DataFrame, key: Key) -> int:
    """Estimate how many of the table's keys fit within the broadcast threshold."""
    num_keys = table.agg(approx_count_distinct(xxhash64(*key))).first()[0]
    return min(
        num_keys * broadcast_limit(table) // estimated_bytes(table), _MAX_BROADCAST_KEYS
    )


def _count_sampled_keys(
    df: DataFrame, keys: Sequence[Key], num_samples: int
) -> DataFrame:
    """Count rows per key value in two of ``num_samples`` samples, as ``_uses`` and ``_hits``.

    Each output row describes one key; the columns of the other keys are null.
    """
    columns = list(dict.fromkeys(name for key in keys for name in key))
    labeled = df.select(*columns, floor(rand(seed=0) * num_samples).alias("_sample"))
    sample_id = col("_sample")
    return (
        labeled.filter(sample_id < 2)
        .groupingSets(keys, *columns)
        .agg(
            count_if(sample_id == 0).alias("_uses"),
            count_if(sample_id == 1).alias("_hits"),
        )
    )
