"""Item co-occurrence graph, with edges weighted by the number of shared baskets.

Edges are enumerated only for ordinary baskets. Oversized baskets contribute through aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    col,
    count,
    explode,
    inline,
    lit,
    size,
    struct,
)

from tillhouse.operators.baskets import Baskets
from tillhouse.operators.graph import page_rank
from tillhouse.operators.lookup import lookup, repeated_lookup
from tillhouse.operators.ranking import with_running_totals
from tillhouse.operators.stacking import union_all
from tillhouse.sources.scratch import materialize


def rank_items(baskets: Baskets, damping: float, tolerance: float) -> DataFrame:
    """Return the degree (``partners``) and PageRank ``score`` of each co-occurring ``item``."""
    reverse_edge = struct(col("other").alias("item"), col("item").alias("other"))
    both_directions = inline(array(struct("item", "other"), reverse_edge))
    edges = materialize(
        baskets.ordinary_pairs().select(both_directions, "together"), "edges"
    )
    weighted_degrees = materialize(_compute_weighted_degrees(baskets), "strengths")

    with repeated_lookup(edges, "other", summed_by="item") as join_to_edges:

        def gather(values: DataFrame) -> DataFrame:
            weighted_value = (col("together") * col("value")).alias("value")
            messages = join_to_edges(values.toDF("other", "value")).select(
                "item", weighted_value
            )
            if baskets.oversized is not None:
                messages = messages.unionByName(
                    _sum_other_items(baskets, values.toDF("item", "value"))
                )
            return messages.toDF("node", "value")

        scores = page_rank(weighted_degrees, gather, damping, tolerance)
    return _count_neighbours(baskets, edges).join(scores.toDF("item", "score"), "item")


def _sum_other_items(baskets: Baskets, values: DataFrame) -> DataFrame:
    """For each line of an oversized basket, sum ``value`` over the basket's other items."""
    lines = materialize(lookup(baskets.oversized, {"item": values}), "valued-lines")
    totals = lines.groupBy(*baskets.key).agg(F.sum("value").alias("total"))
    other_items_sum = (col("total") - col("value")).alias("value")
    return lookup(lines, {baskets.key: totals}).select("item", other_items_sum)


def _compute_weighted_degrees(baskets: Baskets) -> DataFrame:
    """Return each item's weighted degree: the count of other items, summed over its baskets."""
    lines = baskets.ordinary.select(explode("items"), size("items") - 1).toDF(
        "item", "value"
    )
    if baskets.oversized is not None:
        unit_values = baskets.oversized.select("item", lit(1).alias("value")).distinct()
        lines = lines.unionByName(_sum_other_items(baskets, unit_values))
    return (
        lines.filter("value > 0")
        .groupBy("item")
        .agg(F.sum("value"))
        .toDF("node", "strength")
    )


def _count_neighbours(baskets: Baskets, edges: DataFrame) -> DataFrame:
    """Count the distinct items that share a basket with each ``item``, as ``partners``.

    Each oversized basket is encoded as a bucketed bitmap of its items. ORing the bitmaps of an
    item's baskets gives its neighbours in them, so one row represents up to 32,768 pairs. An edge
    from an ordinary basket adds a neighbour unless its endpoints also share an oversized basket.
    """
    if baskets.oversized is None:
        return edges.groupBy("item").agg(count("*").alias("partners"))

    items = baskets.oversized.select("item").distinct()
    item_indices = with_running_totals(items, ["item"], number=lit(1))
    bitmaps = (
        lookup(baskets.oversized, {"item": item_indices})
        .groupBy(*baskets.key, bitmap_bucket_number("number").alias("block"))
        .agg(bitmap_construct_agg(bitmap_bit_position("number")).alias("bitmap"))
    )
    oversized_counts = (
        lookup(baskets.oversized, {baskets.key: materialize(bitmaps, "bitmaps")})
        .groupBy("item", "block")
        .agg(bitmap_count(bitmap_or_agg("bitmap")).alias("partners"))
    )
    counts = [
        oversized_counts.drop("block"),
        items.withColumn("partners", lit(-1)),
        edges.select("item", lit(1).alias("partners")),
        baskets.shared_oversized(edges).select("item", lit(-1).alias("partners")),
    ]
    return union_all(counts).groupBy("item").agg(F.sum("partners").alias("partners"))
