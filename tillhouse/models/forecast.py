"""Seasonal forecasting of daily demand per store."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    datediff,
    explode,
    floor,
    get,
    greatest,
    last_day,
    lit,
    sequence,
    weekday,
    when,
)

from tillhouse.functions.dates import month_index
from tillhouse.functions.money import measure_or_zero
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.star import Star, filter_purchases

HOLDOUT_MONTH = datetime.date(2019, 12, 1)


def forecast_month(star: Star, month: datetime.date = HOLDOUT_MONTH) -> DataFrame:
    """Forecast daily units per store for ``month``, using only earlier purchases.

    The forecast is level * seasonal factor * weekday factor. The level is the store's daily mean
    over the preceding 11 months. The seasonal factor is the chain-wide ratio of daily sales in the
    same month of prior years to the 11 months before it. Both factors are pooled across stores
    because a single store's daily sales are too noisy. The output also includes actual units and
    a baseline, the previous month's daily mean.
    """
    cutoff = lit(month.replace(day=1))
    day, units = col("sale_day"), col("units")
    daily_sales = (
        filter_purchases(star.orders(["store_id"]))
        .groupBy("store_id", col("order_date").cast("date").alias("sale_day"))
        .agg(F.sum("quantity").alias("units"))
    )
    daily_sales = materialize(daily_sales, "daily-units")
    months_back = month_index(cutoff) - month_index(day)
    history = daily_sales.filter(day < cutoff).withColumn("months_back", months_back)

    weekday_aggs = [
        F.sum(measure_or_zero(weekday(day) == index, "units")) for index in range(7)
    ]
    min_day, *weekday_totals = history.agg(F.min(day), *weekday_aggs).first()
    factors = (
        [7 * total / sum(weekday_totals) for total in weekday_totals]
        if min_day
        else [1.0] * 7
    )

    def daily_mean_since(start: Column) -> Column:
        return F.sum(measure_or_zero(day >= start, "units")) / datediff(cutoff, start)

    store_levels = history.groupBy("store_id").agg(
        daily_mean_since(greatest(add_months(cutoff, -11), lit(min_day))).alias(
            "level"
        ),
        daily_mean_since(add_months(cutoff, -1)).alias("baseline_units"),
    )
    forecast = (
        col("level")
        * _compute_seasonal_factor(history)
        * get(lit(factors), weekday(day))
    )
    return (
        store_levels.withColumn("sale_day", explode(sequence(cutoff, last_day(cutoff))))
        .join(daily_sales, ["store_id", "sale_day"], "left")
        .select(
            "store_id",
            "sale_day",
            coalesce(units, lit(0)).alias("actual_units"),
            "baseline_units",
            forecast.alias("forecast_units"),
        )
    )


def _compute_seasonal_factor(history: DataFrame) -> float:
    """Return the ratio of daily units in the same month of prior years to the 11 months before."""
    is_same_month = col("months_back") % 12 == 0
    factor = (
        history.groupBy("months_back", "sale_day")
        .agg(F.sum("units").alias("units"))
        .groupBy(floor(col("months_back") / 12))
        .agg(
            avg(when(is_same_month, col("units"))).alias("in_month"),
            avg(when(~is_same_month, col("units"))).alias("before"),
        )
        .dropna(subset=["in_month", "before"])
        .agg(F.sum("in_month") / F.sum("before"))
        .first()[0]
    )
    return factor or 1.0
