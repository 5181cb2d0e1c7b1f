"""The seven standard reports.

Reports take a sale's date from the time dimension, never from the fact's own ``order_date``.
Reports that show only a name group by that name, so products or stores with the same name are
aggregated together. Returns count as negative sales.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, month

from tillhouse.functions.dates import season_of
from tillhouse.functions.money import total
from tillhouse.operators.sizing import fits_broadcast
from tillhouse.warehouse.star import QUARTERLY_VIEW, Star

REPORT_YEAR = 2019
# Days of the week are numbered from Sunday = 1.
FRIDAY_AND_SATURDAY = (6, 7)


def top_product_months(
    star: Star,
    year: int = REPORT_YEAR,
    places: int = 50,
    weekend: Sequence[int] = FRIDAY_AND_SATURDAY,
) -> DataFrame:
    """Return the top ``places`` product-month pairs by revenue, split into weekday and weekend.

    Pairs are ranked across the whole year. Ties are broken by name, then month, both ascending.
    """
    sales = star.during(col("cal_year") == year).sales(
        ["product_name"], month="cal_month", weekend=col("day_of_week").isin(*weekend)
    )
    return (
        sales.groupBy("product_name", "month")
        .agg(
            total("if(weekend, 0, sale)").alias("total_weekday_revenue"),
            total("if(weekend, sale, 0)").alias("total_weekend_revenue"),
        )
        .withColumn(
            "total_revenue", expr("total_weekday_revenue + total_weekend_revenue")
        )
        .orderBy(desc("total_revenue"), "product_name", "month")
        .limit(places)
    )


def store_quarter_revenue(star: Star, year: int = REPORT_YEAR) -> DataFrame:
    """Return revenue per store name and quarter for the given year."""
    keys = ["store_name", "quarter"]
    sales = star.during(col("cal_year") == year).sales(
        ["store_name"], quarter="cal_quarter"
    )
    return sales.groupBy(*keys).agg(total("sale").alias("total_revenue")).orderBy(*keys)


def supplier_contribution(star: Star) -> DataFrame:
    """Return sales per store, supplier and product name at current rather than booked prices."""
    keys = ["store_id", "store_name", "supplier_id", "supplier_name", "product_name"]
    return (
        star.sales([*keys, "product_price"])
        .groupBy(*keys)
        .agg(total("quantity * product_price").alias("total_sales_contributed"))
        .orderBy(
            "store_id", "supplier_id", "product_name", "store_name", "supplier_name"
        )
    )


def seasonal_product_sales(star: Star) -> DataFrame:
    """Return revenue per product name and season, across all years."""
    keys = ["product_name", "season"]
    sales = star.sales(["product_name"], season=season_of(col("orderdate")))
    return sales.groupBy(*keys).agg(total("sale").alias("total_sales")).orderBy(*keys)


def revenue_rollup(star: Star) -> DataFrame:
    """Roll up revenue by store, supplier, product and year, with subtotals and a grand total.

    Pre-aggregating to the finest grain keeps the rollup from expanding the facts five times. With
    a large catalogue, sales are already aggregated by product and year, so that shuffle is skipped.
    """
    name_columns = ["store_name", "supplier_name", "product_name"]
    keys = [*name_columns, "year"]
    sales = star.sales(name_columns, year="cal_year")
    if fits_broadcast(star.products.select("product_id", *name_columns)):
        sales = sales.groupBy(*keys).agg(total("sale").alias("sale"))
    return sales.rollup(*keys).agg(total("sale").alias("total_revenue")).orderBy(*keys)


def half_year_product_sales(star: Star) -> DataFrame:
    """Return H1, H2 and full-year revenue and quantity per product name, across all years."""
    return (
        star.sales(["product_name"], first_half=month("orderdate").between(1, 6))
        .groupBy("product_name")
        .agg(
            total("if(first_half, sale, 0)").alias("h1_revenue"),
            expr("sum(if(first_half, quantity, 0))").alias("h1_quantity"),
            total("if(first_half, 0, sale)").alias("h2_revenue"),
            expr("sum(if(first_half, 0, quantity))").alias("h2_quantity"),
        )
        .withColumn("yearly_revenue", expr("h1_revenue + h2_revenue"))
        .withColumn("yearly_quantity", expr("h1_quantity + h2_quantity"))
        .orderBy("product_name")
    )


def store_quarterly_sales(star: Star) -> DataFrame:
    """Define the view ``store_quarterly_sales``, which stores no rows, and read it."""
    star.define_quarterly_view()
    return format_quarterly_report(star.facts.sparkSession.table(QUARTERLY_VIEW))


def format_quarterly_report(quarterly_totals: DataFrame) -> DataFrame:
    """Drop the order count and sort the quarterly totals for the report."""
    return quarterly_totals.drop("orders").orderBy(
        "store_name", "year", "quarter", "store_id"
    )
