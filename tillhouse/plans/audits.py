"""Audit discrepancies between reported and booked sales caused by overwritten dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, datediff, trunc

from tillhouse.functions.money import total
from tillhouse.warehouse.star import Star


def compute_price_drift(star: Star) -> DataFrame:
    """Compare booked revenue with revenue at current prices, per store and supplier."""
    return (
        star.orders(["store_id", "supplier_id", "product_price"])
        .withColumn("value", col("quantity") * col("product_price"))
        .groupBy("store_id", "supplier_id")
        .agg(
            count("*").alias("orders"),
            count_if(col("sale") != col("value")).alias("drifted_orders"),
            total("sale").alias("booked_sales"),
            total("value").alias("current_value"),
        )
        .withColumn("drift", col("current_value") - col("booked_sales"))
    )


def find_redated_sales(star: Star) -> DataFrame:
    """Find revenue reported on a date other than its order date because its time id was reused."""
    order_day = col("order_day")
    reported_day = col("reported_day")
    days = star.days.select(
        "time_id", col("orderdate").cast("date").alias("reported_day")
    )
    return (
        star.facts.groupBy("time_id", col("order_date").cast("date").alias("order_day"))
        .agg(count("*").alias("orders"), total("sale").alias("revenue"))
        .join(days, "time_id")
        .filter(order_day != reported_day)
        .select(
            "time_id",
            order_day,
            reported_day,
            datediff(reported_day, order_day).alias("days_moved"),
            (trunc(reported_day, "quarter") != trunc(order_day, "quarter")).alias(
                "other_quarter"
            ),
            "orders",
            "revenue",
        )
    )


def find_redated_time_ids(before: Star, after: Star) -> DataFrame:
    """Find time ids whose date changed in a load, with totals for any existing sales affected."""
    old_days, new_days = (
        star.days.select("time_id", col("orderdate").cast("date").alias(name))
        for star, name in ((before, "old_day"), (after, "new_day"))
    )
    sales = before.facts.groupBy("time_id").agg(
        count("*").alias("orders"), total("sale").alias("revenue")
    )
    redated = old_days.join(new_days, "time_id").filter("old_day != new_day")
    return redated.join(sales, "time_id", "left").fillna(0, ["orders", "revenue"])
