"""Estimate the price elasticity of demand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    log,
    regr_sxx,
    regr_sxy,
    try_divide,
    when,
)

from tillhouse.warehouse.star import Star, filter_purchases

# Unit price in cents, rounded half up. Integer division is much faster than decimal division, and
# the log-log slope does not depend on the price unit.
_UNIT_PRICE_CENTS_SQL = (
    "(cast(sale * 200 AS bigint) div greatest(quantity, 1) + 1) div 2"
)


def price_elasticity(star: Star) -> DataFrame:
    """Estimate each store's elasticity as the OLS slope of log quantity on log price.

    The model has product fixed effects, so the slope is the ratio of the centred moments summed
    over products. This needs one aggregate per product and no design matrix.
    """
    unit_price = col("unit_price")
    is_repriced = col("repriced")
    log_quantity = log("quantity")
    log_price = log(unit_price)
    product_stats = (
        filter_purchases(star.facts)
        .withColumn("unit_price", expr(_UNIT_PRICE_CENTS_SQL))
        .filter(unit_price > 0)
        .groupBy("product_id")
        .agg(
            count("*").alias("observations"),
            (F.min(unit_price) < F.max(unit_price)).alias("repriced"),
            regr_sxy(log_quantity, log_price).alias("covariation"),
            regr_sxx(log_quantity, log_price).alias("variation"),
        )
    )
    moments = [
        F.sum(when(is_repriced, col(name))) for name in ("covariation", "variation")
    ]
    return (
        product_stats.join(star.products, "product_id")
        .groupBy("store_id")
        .agg(
            F.sum("observations").alias("observations"),
            count_if(is_repriced).alias("repriced_products"),
            F.round(try_divide(*moments), 6).alias("elasticity"),
        )
    )
