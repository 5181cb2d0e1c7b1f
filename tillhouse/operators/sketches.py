"""Two-stage sketch aggregation that keeps the merge step from becoming a bottleneck."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    posexplode,
    spark_partition_id,
    transform,
)

# A frequent-items sketch tracking m values has an error of at most 3.5/m of the row count.
_SKETCH_ERROR = 3.5
_NUM_MERGE_BUCKETS = 256


def merge_bucket() -> Column:
    """Return an extra grouping column for the first stage of a two-stage sketch merge.

    The scan runs one task per file split, and each task emits one sketch per group. Merging them
    by bucket first means no single task has to merge all of a group's sketches.
    """
    return (spark_partition_id() % _NUM_MERGE_BUCKETS).alias("part")


def find_frequent_values(
    df: DataFrame, columns: Sequence[Column], min_support: float
) -> DataFrame:
    """Find frequent values in columns of the same type, in one pass with bounded memory.

    Returns the column's ``position``, the ``value``, its ``estimated_rows`` and the exact
    ``total_rows``. The estimation error is below ``min_support / 4`` of the row count. All values
    with a relative frequency of at least ``min_support`` are reported, and none below half of that.
    """
    prune_threshold = min_support / 8
    k = math.ceil(2 / prune_threshold)
    max_items_tracked = math.ceil(2 * _SKETCH_ERROR / prune_threshold)
    top_k_aggs = [
        call_function("approx_top_k", c, lit(k), lit(max_items_tracked))
        for c in columns
    ]

    def drop_infrequent(top_k: Column) -> Column:
        return F.filter(
            top_k, lambda entry: entry["count"] >= col("rows") * prune_threshold
        )

    # Merge sketches in a fixed number of buckets, then combine only their pruned top-k lists.
    return (
        df.groupBy(merge_bucket())
        .agg(count("*").alias("rows"), array(*top_k_aggs).alias("tops"))
        .agg(
            F.sum("rows").alias("total_rows"),
            collect_list(transform("tops", drop_infrequent)).alias("parts"),
        )
        .select("total_rows", explode("parts").alias("tops"))
        .select("total_rows", posexplode("tops").alias("position", "top"))
        .select("total_rows", "position", inline("top").alias("value", "rows"))
        .groupBy("position", "value", "total_rows")
        .agg(F.sum("rows").alias("estimated_rows"))
        .filter(col("estimated_rows") >= col("total_rows") * min_support * 3 / 4)
    )
