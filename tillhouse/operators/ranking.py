"""Ranking and running totals that avoid moving a whole table or group into one partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, row_number, spark_partition_id, split
from pyspark.sql.types import ArrayType

from tillhouse.operators.dedup import SortOrder
from tillhouse.operators.sizing import get_shuffle_partitions
from tillhouse.sources.scratch import Store, materialize


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based rank in ``place``.

    Spark also applies the limit before the shuffle, so a task sends at most ``n`` rows per group.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= n)


def with_running_totals(
    df: DataFrame, order_by: SortOrder, store: Store = materialize, **measures: Column
) -> DataFrame:
    """Add an exact global running total, including the current row, for each named measure.

    An unpartitioned window would sort everything in one task. Instead, the input is range
    partitioned and each partition's running sum is offset by the totals of the preceding ones.
    ``order_by`` must have no ties, and measures must be non-null integers or decimals.
    The result reads from a copy of the input materialized by ``store``.
    """
    num_partitions = get_shuffle_partitions(df)
    # Range boundaries are sampled, so materialize to give both passes the same partitioning.
    partitioned = df.repartitionByRange(num_partitions, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = store(partitioned)

    partition_totals = partitioned.groupBy("_range").agg(
        *(F.sum(m).alias(name) for name, m in measures.items())
    )
    totals = {row["_range"]: row for row in partition_totals.collect()}
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def build_running_total(name: str) -> Column:
        sums = (
            totals[index][name] if index in totals else 0
            for index in range(num_partitions)
        )
        offsets = split(lit(",".join(map(str, accumulate(sums, initial=0)))), ",")
        typed_offsets = offsets.cast(ArrayType(partition_totals.schema[name].dataType))
        return get(typed_offsets, col("_range")) + F.sum(measures[name]).over(
            running_window
        )

    return partitioned.withColumns(
        {name: build_running_total(name) for name in measures}
    ).drop("_range")
