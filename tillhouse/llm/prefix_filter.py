"""Exact candidate filtering for pairs of similar sets not yet known to be connected.

Implements the prefix and positional filters of Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection" (2008). Documents that only share a common passage have too many unique
elements to pass the filter, so they produce no pairs regardless of how many there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import Store

_POSTINGS_PER_PARTITION = 1000


def find_cross_class_candidates(
    sets: DataFrame, threshold_pct: int, store: Store
) -> DataFrame:
    """Return a superset of the cross-class id pairs with Jaccard similarity >= ``threshold_pct``.

    ``sets`` has ``doc_id``, ``class`` and the distinct ``elements``. Pairs are not deduplicated.
    """
    postings = store(_build_prefixes(sets, threshold_pct, store))
    class_stats = postings.groupBy("element", "class").agg(
        count("*").alias("holders"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )
    cross_class_elements = (
        class_stats.groupBy("element")
        .agg(
            count("*").alias("classes"),
            max_by("class", struct("holders", "class")).alias("main_class"),
            ceil(F.sum("holders") / _POSTINGS_PER_PARTITION).alias("parts"),
            F.min("size").alias("smallest"),
            F.max("reach").alias("furthest"),
        )
        .filter("classes > 1 AND smallest <= furthest")
    )
    candidates = lookup(postings, {"element": store(cross_class_elements)})
    candidates = store(candidates.filter("smallest <= reach AND size <= furthest"))

    # An element's largest class is never self-joined, and its postings are salted across tasks.
    salted_postings = candidates.withColumn("part", pmod(xxhash64("doc_id"), "parts"))
    replicated_postings = candidates.filter("class != main_class").withColumn(
        "part", explode(sequence(lit(0), col("parts") - 1))
    )
    return (
        replicated_postings.alias("a")
        .join(salted_postings.alias("b"), ["element", "part"])
        .filter("b.class = b.main_class OR a.class < b.class")
        .filter("a.size <= b.reach AND b.size <= a.reach")
        .select(least("a.doc_id", "b.doc_id"), greatest("a.doc_id", "b.doc_id"))
    )


def _build_prefixes(sets: DataFrame, threshold_pct: int, store: Store) -> DataFrame:
    """Return each set's prefix: elements that could be the rarest it shares with a similar set.

    Starting at such an element, at most ``rest`` elements can overlap, which bounds the other set's
    size by ``reach``. Elements found in only one class cannot match across classes and are dropped.
    """
    size = F.size("elements").cast("long").alias("size")
    postings = sets.select("doc_id", "class", size, "elements").select(
        "doc_id", "class", "size", explode("elements").alias("element")
    )
    cross_class_elements = (
        postings.groupBy("element")
        .agg(
            count("*").alias("holders"),
            (F.min("class") != F.max("class")).alias("shared"),
        )
        .filter("shared")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("holders"), "element")
    size_bound = expr(
        f"({100 + threshold_pct} * rest - {threshold_pct} * size) DIV {threshold_pct}"
    )
    return (
        lookup(postings, {"element": store(cross_class_elements.drop("shared"))})
        .withColumn("rest", row_number().over(frequency_window).cast("long"))
        .filter(100 * col("rest") >= threshold_pct * col("size"))
        .select("element", "doc_id", "class", "size", size_bound.alias("reach"))
    )
