"""Product recommendations from co-purchase association rules, with a popularity fallback."""

from __future__ import annotations

import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline,
    least,
    lit,
    log1p,
    pmod,
    sequence,
    struct,
    when,
)

from tillhouse.operators.itemsets import find_frequent_pairs
from tillhouse.operators.lookup import lookup
from tillhouse.operators.ranking import top_n_per_group, with_running_totals
from tillhouse.operators.sizing import get_shuffle_partitions
from tillhouse.operators.skew import SALT_COLUMN, plan_salting
from tillhouse.operators.stacking import union_all
from tillhouse.plans.copurchase import build_checkout_baskets
from tillhouse.schemas import TIMESTAMP_NTZ
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.star import filter_purchases

CUT_OFF = datetime.date(2019, 10, 1)

# Associations below these thresholds are mostly noise, so they are ignored by default.
MIN_SHARED_BASKETS = 3
MIN_CONFIDENCE = 0.02

# Affinities are summed as integer multiples of this unit to keep tie-breaking deterministic.
_AFFINITY_UNIT = 1e-9
_RANKS_PER_ROW = 1_024
# Approximate number of (customer, purchased product) pairs whose candidates one task scores.
_PURCHASES_PER_TASK = 200_000


def recommend(
    facts: DataFrame,
    cut_off: datetime.date = CUT_OFF,
    top_n: int = 10,
    min_shared_baskets: int = MIN_SHARED_BASKETS,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return each buyer's top products among those bought only by others before ``cut_off``.

    A product's score is its popularity (the fraction of all buyers who bought it) plus its affinity
    with each product the customer purchased: the fraction of that product's baskets that also
    contain it, weighted by ``ln(1 + purchase count)``. With no affinity the score is popularity
    alone, so scoring the products with affinity and the most popular ones without it gives the
    exact ``top_n`` of the whole catalogue.

    An association rule applies only if the two products share at least ``min_shared_baskets``
    baskets and its confidence is at least ``min_confidence``. Set these to 1 and 0 to include every
    co-purchased pair.
    """
    spark = facts.sparkSession
    past = filter_purchases(facts).filter(
        col("order_date") < lit(cut_off).cast(TIMESTAMP_NTZ)
    )

    def compute_purchase_stats() -> tuple[DataFrame, DataFrame]:
        counts = past.groupBy("customer_id", "product_id").agg(
            count("*").alias("times")
        )
        counts = materialize(counts, "owned")
        return counts, _rank_by_popularity(counts)

    mine_rules = partial(
        _mine_association_rules, past, min_shared_baskets, min_confidence
    )
    (purchases, popularity), rules = run_concurrently(
        spark, [compute_purchase_stats, mine_rules]
    )

    buyer_counts = popularity.select(col("product_id").alias("suggested"), "buyers")
    rules = materialize(lookup(rules, {"suggested": buyer_counts}), "rules")
    rule_candidates = lookup(purchases, {"product_id": rules}).select(
        "customer_id",
        col("suggested").alias("product_id"),
        (col("confidence") * log1p("times") / _AFFINITY_UNIT)
        .cast("long")
        .alias("pull"),
        "buyers",
    )
    candidates = union_all(
        [rule_candidates, _get_popular_candidates(purchases, popularity, top_n)],
        fill_missing=True,
    )
    return _rank_candidates(candidates, purchases, top_n).select(
        "customer_id", "place", "product_id", "score"
    )


def _rank_candidates(
    candidates: DataFrame, purchases: DataFrame, top_n: int
) -> DataFrame:
    """Score unpurchased candidates and return each customer's ``top_n``, ranked in ``place``.

    Scoring and ranking share one shuffle by customer. Customers with very many products are salted
    by product, and the top candidates of their salt buckets are then ranked again.
    """
    num_buyers = max(purchases.select("customer_id").distinct().count(), 1)
    num_partitions = max(
        get_shuffle_partitions(purchases), purchases.count() // _PURCHASES_PER_TASK
    )
    (salting,) = plan_salting(purchases, [("customer_id",)]).values()

    # A null buyer count marks a product the customer has already purchased.
    combined = union_all(
        [candidates, purchases.select("customer_id", "product_id")], fill_missing=True
    )
    if salting.hot:
        salt = pmod(F.hash("product_id"), lit(salting.ways))
        combined = combined.withColumn(
            SALT_COLUMN, when(salting.is_hot(), salt).otherwise(0)
        )
    score = (
        F.max("buyers") / num_buyers + coalesce(F.sum("pull"), lit(0)) * _AFFINITY_UNIT
    )
    scored = (
        combined.repartition(num_partitions, *salting.columns)
        .groupBy(*salting.columns, "product_id")
        .agg(score.alias("score"), F.max(col("buyers").isNull()).alias("bought"))
        .filter(~col("bought"))
    )
    order = [desc("score"), "product_id"]
    ranked = top_n_per_group(scored, salting.columns, order, top_n)
    return (
        top_n_per_group(ranked, ["customer_id"], order, top_n)
        if salting.hot
        else ranked
    )


def _rank_by_popularity(purchases: DataFrame) -> DataFrame:
    """Return each product's number of ``buyers`` and its ``rank`` by that count."""
    buyer_counts = purchases.groupBy("product_id").agg(count("*").alias("buyers"))
    ranked = with_running_totals(
        buyer_counts, [desc("buyers"), "product_id"], rank=lit(1)
    )
    return materialize(ranked.select("product_id", "rank", "buyers"), "popularity")


def _mine_association_rules(
    past: DataFrame, min_shared_baskets: int, min_confidence: float
) -> DataFrame:
    """Return association rules from ``product_id`` to ``suggested``, with their ``confidence``."""
    pairs = find_frequent_pairs(build_checkout_baskets(past), min_shared_baskets)
    directed_rules = [
        struct(
            col(antecedent).alias("product_id"),
            col(consequent).alias("suggested"),
            (col("together") / col(f"{antecedent}_baskets")).alias("confidence"),
        )
        for antecedent, consequent in (("item", "other"), ("other", "item"))
    ]
    return pairs.select(inline(array(*directed_rules))).filter(
        col("confidence") >= min_confidence
    )


def _get_popular_candidates(
    purchases: DataFrame, popularity: DataFrame, top_n: int
) -> DataFrame:
    """Return enough popular products per customer to include ``top_n`` unpurchased ones.

    Most customers need only the first block of ranks, which is broadcast. A customer who has bought
    nearly everything needs many more, so the remaining ranks are partitioned in blocks.
    """
    depth, start = col("depth"), col("start")
    depths = purchases.groupBy("customer_id").agg((count("*") + top_n).alias("depth"))
    rank = explode(sequence(start, least(start + _RANKS_PER_ROW - 1, depth))).alias(
        "rank"
    )

    top_products = broadcast(popularity.filter(col("rank") <= _RANKS_PER_ROW))
    first_block = (
        depths.withColumn("start", lit(1))
        .select("customer_id", rank)
        .join(top_products, "rank")
    )
    block_starts = sequence(lit(_RANKS_PER_ROW + 1), depth, lit(_RANKS_PER_ROW))
    remaining_blocks = (
        depths.filter(depth > _RANKS_PER_ROW)
        .withColumn("start", explode(block_starts))
        .repartition(get_shuffle_partitions(purchases), "customer_id", "start")
        .select("customer_id", rank)
    )
    return first_block.unionByName(lookup(remaining_blocks, {"rank": popularity})).drop(
        "rank"
    )
