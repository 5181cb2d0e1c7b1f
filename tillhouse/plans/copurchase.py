"""Market basket analysis. A basket is the set of products one customer bought at one timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest

from tillhouse.operators.basket_graph import rank_items
from tillhouse.operators.baskets import Baskets
from tillhouse.operators.graph import connected_components
from tillhouse.operators.itemsets import find_frequent_pairs, frequent_sets
from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.star import filter_purchases


def build_checkout_baskets(facts: DataFrame) -> Baskets:
    """Group purchases into baskets by customer and order timestamp."""
    return Baskets.from_lines(
        filter_purchases(facts), ["customer_id", "order_date"], "product_id"
    )


def compute_product_affinity(baskets: Baskets, min_baskets: int = 3) -> DataFrame:
    """Compute confidence and lift for product pairs found in at least ``min_baskets`` baskets."""
    pair_count, baskets_a, baskets_b = map(
        col, ("together", "item_baskets", "other_baskets")
    )
    return find_frequent_pairs(baskets, min_baskets).select(
        col("item").alias("product_a"),
        col("other").alias("product_b"),
        pair_count,
        baskets_a.alias("baskets_a"),
        baskets_b.alias("baskets_b"),
        (pair_count / baskets_a).alias("confidence"),
        (
            pair_count * float(baskets.count()) / (baskets_a.cast("double") * baskets_b)
        ).alias("lift"),
    )


def find_frequent_itemsets(
    baskets: Baskets, min_baskets: int = 10, min_size: int = 2, max_size: int = 4
) -> DataFrame:
    """Find itemsets of ``min_size`` to ``max_size`` products in at least ``min_baskets`` baskets."""
    if not 2 <= min_size <= max_size:
        raise ValueError("Set sizes must satisfy 2 <= min_size <= max_size.")
    size = F.size("itemset")
    itemsets = frequent_sets(baskets, min_baskets, max_size).filter(size >= min_size)
    return itemsets.select(
        col("itemset").alias("product_ids"), size.alias("set_size"), "baskets"
    )


def find_copurchase_components(
    baskets: Baskets, min_baskets: int = 3, min_percent: int = 2
) -> DataFrame:
    """Find the connected components of the product co-purchase graph.

    An edge requires ``min_baskets`` shared baskets and ``min_percent`` confidence in each direction.
    """
    meets_confidence = (
        col("together") * 100 >= greatest("item_baskets", "other_baskets") * min_percent
    )
    edges = (
        find_frequent_pairs(baskets, min_baskets)
        .filter(meets_confidence)
        .select("item", "other")
    )
    edges = materialize(edges, "links")
    endpoints = edges.select(explode(array("item", "other")).alias("product_id"))
    components = (
        connected_components(edges)
        .toDF("product_id", "group_id")
        .join(
            endpoints.groupBy("product_id").agg(count("*").alias("links")), "product_id"
        )
    )
    components = materialize(components, "groups")
    component_sizes = components.groupBy("group_id").agg(count("*").alias("group_size"))
    joined = lookup(components, {"group_id": component_sizes})
    return joined.select("product_id", "group_id", "group_size", "links")


def compute_copurchase_pagerank(
    baskets: Baskets, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute each product's PageRank, weighting edges by the number of shared baskets."""
    return rank_items(baskets, damping, tolerance).withColumnRenamed(
        "item", "product_id"
    )
