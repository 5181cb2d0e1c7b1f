"""Store and supplier sales trends. Sale dates come from the time dimension."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lit,
    quarter,
    sequence,
    stddev_samp,
)

from tillhouse.functions.dates import month_index
from tillhouse.functions.money import growth_rate, measure_or_zero, total
from tillhouse.plans.reports import REPORT_YEAR
from tillhouse.schemas import MONEY_TOTAL
from tillhouse.warehouse.star import Star


def _get_prior_period_revenue(window: WindowSpec, periods: int) -> Column:
    """Return revenue exactly ``periods`` periods ago. Unlike ``lag``, a missing period gives null."""
    return F.max("revenue").over(window.rangeBetween(-periods, -periods))


def compute_store_quarter_growth(star: Star) -> DataFrame:
    """Compute each store's quarter-over-quarter and year-over-year revenue growth."""
    quarter_window = Window.partitionBy("store_id").orderBy(
        col("year") * 4 + col("quarter")
    )
    revenue = col("revenue")
    return (
        star.sales(["store_id"], year=F.year("orderdate"), quarter=quarter("orderdate"))
        .groupBy("store_id", "year", "quarter")
        .agg(total("sale").alias("revenue"))
        .select(
            "*",
            _get_prior_period_revenue(quarter_window, 1).alias("previous_revenue"),
            _get_prior_period_revenue(quarter_window, 4).alias("year_ago_revenue"),
        )
        .withColumn("quarter_growth", growth_rate(revenue, col("previous_revenue")))
        .withColumn("year_growth", growth_rate(revenue, col("year_ago_revenue")))
    )


def compute_supplier_monthly_volatility(star: Star) -> DataFrame:
    """Compute the standard deviation of month-over-month revenue growth per store and supplier."""
    keys = ["store_id", "supplier_id"]
    month_window = Window.partitionBy(*keys).orderBy("month")
    return (
        star.sales(keys, month=month_index(col("orderdate")))
        .groupBy(*keys, "month")
        .agg(total("sale").alias("revenue"))
        .withColumn(
            "change",
            growth_rate(col("revenue"), _get_prior_period_revenue(month_window, 1)),
        )
        .groupBy(*keys)
        .agg(
            count("*").alias("months"),
            count("change").alias("changes"),
            total("revenue").alias("revenue"),
            F.round(stddev_samp("change"), 6).alias("volatility"),
        )
    )


def weekly_store_sales(star: Star) -> DataFrame:
    """Aggregate orders, customers, units and revenue per store and warehouse calendar week."""
    quantity = col("quantity")
    return (
        star.orders(["store_id"], year="cal_year", week="cal_week")
        .groupBy("store_id", "year", "week")
        .agg(
            count("*").alias("orders"),
            count_distinct("customer_id").alias("customers"),
            F.sum(measure_or_zero(quantity > 0, "quantity")).alias("units_sold"),
            (-F.sum(measure_or_zero(quantity < 0, "quantity"))).alias("units_returned"),
            total("sale").alias("revenue"),
        )
    )


def compute_rolling_store_revenue(star: Star, year: int = REPORT_YEAR) -> DataFrame:
    """Compute store revenue for every day of a year, with 7-day, 28-day and year-to-date totals."""
    year_start = datetime.date(year, 1, 1)
    year_end = datetime.date(year, 12, 31)
    lookback_start = year_start - datetime.timedelta(days=27)
    sale_day = col("orderdate").cast("date")
    sales = star.during(sale_day.between(lookback_start, year_end)).sales(
        ["store_id"], sale_day=sale_day
    )

    # Zero-fill every store and date so that each row in a window frame is exactly one day.
    date_spine = explode(sequence(lit(lookback_start), lit(year_end))).alias("sale_day")
    stores = star.products.select("store_id").distinct()
    zero_sales = stores.select("store_id", date_spine, lit(0).alias("sale"))

    day_window = Window.partitionBy("store_id").orderBy("sale_day")
    in_year = col("sale_day") >= year_start

    def rolling_sum(frame_start: int, amount: Column | str) -> Column:
        return (
            F.sum(amount).over(day_window.rowsBetween(frame_start, 0)).cast(MONEY_TOTAL)
        )

    return (
        sales.select(*zero_sales.columns)
        .unionByName(zero_sales)
        .groupBy("store_id", "sale_day")
        .agg(total("sale").alias("revenue"))
        .select(
            "*",
            rolling_sum(-6, "revenue").alias("revenue_7d"),
            rolling_sum(-27, "revenue").alias("revenue_28d"),
            rolling_sum(
                Window.unboundedPreceding, measure_or_zero(in_year, "revenue")
            ).alias("revenue_ytd"),
        )
        .filter(in_year)
    )
