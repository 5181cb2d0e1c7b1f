"""Frequent pair and itemset mining with exact support counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_or,
    col,
    count,
    desc,
    explode,
    expr,
    sort_array,
    when,
)

from tillhouse.operators.baskets import Baskets
from tillhouse.operators.lookup import lookup
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.operators.stacking import union_all
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize

_PAIR_KEY = ("item", "other")


def find_frequent_pairs(baskets: Baskets, min_baskets: int) -> DataFrame:
    """Return pairs ``item < other`` whose support count, ``together``, is at least ``min_baskets``.

    ``item_baskets`` and ``other_baskets`` are the support counts of the individual items.
    """

    def count_pairs() -> DataFrame:
        pairs = baskets.ordinary_pairs()
        if baskets.oversized is not None:
            pairs = _add_oversized_counts(pairs, baskets, min_baskets)
        return materialize(pairs.filter(col("together") >= min_baskets), "pairs")

    def count_items() -> DataFrame:
        return materialize(baskets.item_counts(), "item-counts")

    pairs, item_counts = run_concurrently(
        baskets.ordinary.sparkSession, [count_pairs, count_items]
    )
    return lookup(
        pairs, {side: item_counts.toDF(side, f"{side}_baskets") for side in _PAIR_KEY}
    )


def _add_oversized_counts(
    pairs: DataFrame, baskets: Baskets, min_baskets: int
) -> DataFrame:
    """Add oversized baskets to the support counts of all pairs that can reach ``min_baskets``.

    Such a pair must share a basket that is not among either item's ``min_baskets - 1`` largest
    (the prefix filter of set similarity joins), so only the remaining baskets are searched.
    Candidates are pruned further with an upper bound on support, derived from 64-bit signatures of
    each item's baskets. The remaining candidates and the pairs from ordinary baskets are then
    counted exactly.
    """
    key_cols = baskets.key
    oversized = baskets.oversized
    signatures = baskets.memberships.groupBy("item").agg(
        bit_or("mask").alias("bits"),
        expr("sum(bit_count(mask)) - bit_count(bit_or(mask)) AS hidden"),
    )
    largest_baskets = top_n_per_group(
        oversized, ["item"], [desc("blocks"), *key_cols], min_baskets - 1
    )
    prefix_lines = lookup(
        oversized.join(largest_baskets, [*key_cols, "item"], "left_anti"),
        {"item": signatures},
    )
    support_bound = expr(
        "bit_count(one.bits & another.bits) + least(one.hidden, another.hidden)"
    )
    candidate_pairs = (
        baskets.meet(materialize(prefix_lines, "searched-lines"))
        .filter(
            (col("one.item") < col("another.item")) & (support_bound >= min_baskets)
        )
        .selectExpr("one.item", "another.item AS other", "0 AS together")
    )

    def sum_pair_counts(*counts: DataFrame) -> DataFrame:
        return (
            union_all(counts)
            .groupBy(*_PAIR_KEY)
            .agg(F.sum("together").alias("together"))
        )

    combined_pairs = materialize(sum_pair_counts(pairs, candidate_pairs), "pairs")
    return sum_pair_counts(combined_pairs, baskets.shared_oversized(combined_pairs))


def frequent_sets(baskets: Baskets, min_baskets: int, max_size: int) -> DataFrame:
    """Return each sorted frequent ``itemset`` of 2 to ``max_size`` items and its ``baskets`` count.

    Itemsets are extended level by level, only along frequent pairs directed from the less frequent
    item to the more frequent one. Each itemset is therefore generated once, and very frequent items
    have few extensions.
    """
    pairs = materialize(find_frequent_pairs(baskets, min_baskets), "pairs")
    item_is_rarer = col("item_baskets") <= col("other_baskets")
    extensions = pairs.select(
        when(item_is_rarer, col("item")).otherwise(col("other")).alias("item"),
        when(item_is_rarer, col("other")).otherwise(col("item")).alias("next"),
    )

    levels = [pairs.select(array(*_PAIR_KEY), "together").toDF("itemset", "baskets")]
    occurrences = _extend_itemsets(
        baskets.lines().withColumn("itemset", array("item")), extensions, baskets
    )
    for size in range(3, max_size + 1):
        occurrences = _extend_itemsets(
            materialize(occurrences, "occurrences"), extensions, baskets
        )
        support_counts = occurrences.groupBy("itemset").agg(count("*").alias("baskets"))
        frequent = support_counts.filter(col("baskets") >= min_baskets)
        if size < max_size:
            frequent = materialize(frequent, "frequent-sets")
            occurrences = lookup(occurrences, {"itemset": frequent}, "left_semi")
        levels.append(frequent)
    return union_all(levels).withColumn("itemset", sort_array("itemset"))


def _extend_itemsets(
    occurrences: DataFrame, extensions: DataFrame, baskets: Baskets
) -> DataFrame:
    """Extend each itemset occurrence with every valid next item in the same basket.

    Ordinary baskets explode their short item arrays and semi-join to ``extensions``. Oversized
    baskets look up the item's extensions first, then semi-join to the basket's lines.
    """
    ordinary_candidates = occurrences.withColumn("next", explode("items"))
    matched = lookup(ordinary_candidates, {("item", "next"): extensions}, "left_semi")
    if baskets.oversized is not None:
        oversized_candidates = lookup(
            occurrences.filter(col("items").isNull()), {"item": extensions}
        )
        lines = baskets.oversized.select(*baskets.key, col("item").alias("next"))
        matched = matched.unionByName(
            lookup(oversized_candidates, {(*baskets.key, "next"): lines}, "left_semi")
        )
    extended_itemset = array_append("itemset", col("next")).alias("itemset")
    return matched.select(
        *baskets.key, "items", extended_itemset, col("next").alias("item")
    )
