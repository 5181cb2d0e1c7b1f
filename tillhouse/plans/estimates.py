"""Single-pass approximate aggregations that shuffle only fixed-size, mergeable sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
)

from tillhouse.operators.sketches import find_frequent_values, merge_bucket
from tillhouse.schemas import SALE
from tillhouse.warehouse.star import Star

# 2^14 registers give a standard error of 0.8% in at most 16 KB per sketch.
_HLL_PRECISION = 14
# KLL sketches of this size typically have a normalized rank error below 0.1%.
_QUANTILE_SKETCH_SIZE = 4_096


def build_reach_sketches(star: Star) -> DataFrame:
    """Compute the order count and a HyperLogLog sketch of customers per store and month."""
    return (
        star.orders(["store_id"], year="cal_year", month="cal_month")
        .groupBy("store_id", "year", "month", merge_bucket())
        .agg(
            count("*").alias("orders"),
            hll_sketch_agg("customer_id", _HLL_PRECISION).alias("sketch"),
        )
        .groupBy("store_id", "year", "month")
        .agg(
            F.sum("orders").alias("orders"),
            hll_union_agg("sketch").alias("customer_sketch"),
        )
    )


def estimate_customer_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers for a store, year and month rollup using only the sketches."""
    return sketches.rollup("store_id", "year", "month").agg(
        F.sum("orders").alias("orders"),
        hll_sketch_estimate(hll_union_agg("customer_sketch")).alias("customers"),
    )


def estimate_sale_quantiles(
    star: Star, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate order value percentiles per store and year. Each is an observed value in its group."""
    cents = (col("sale") * 100).cast("long")

    def estimate_percentile(percentile: int) -> Column:
        quantile_cents = kll_sketch_get_quantile_bigint("sketch", lit(percentile / 100))
        return (
            (quantile_cents.cast("decimal(15, 0)") / 100)
            .cast(SALE)
            .alias(f"p{percentile}")
        )

    return (
        star.orders(["store_id"], year="cal_year")
        .groupBy("store_id", "year", merge_bucket())
        .agg(
            count("*").alias("orders"),
            kll_sketch_agg_bigint(cents, _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy("store_id", "year")
        .agg(
            F.sum("orders").alias("orders"),
            kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .select("store_id", "year", "orders", *map(estimate_percentile, percentiles))
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.002
) -> DataFrame:
    """Find the most frequent values in columns of the same type, with estimated row counts.

    All values with a relative frequency of at least ``min_support`` are reported, and none below
    half of that. Nulls are excluded.
    """
    key_name = get(lit(list(columns)), col("position")).alias("key_name")
    heavy_hitters = find_frequent_values(
        df, [col(name) for name in columns], min_support
    ).dropna(subset="value")
    return heavy_hitters.select(
        key_name, col("value").alias("key_value"), "estimated_rows", "total_rows"
    )
