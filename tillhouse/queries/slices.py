"""Common sales queries that also serve as short examples of querying the star schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, hour, when

from tillhouse.functions.dates import calendar_fields, season_of
from tillhouse.functions.money import total
from tillhouse.plans.reports import FRIDAY_AND_SATURDAY, REPORT_YEAR
from tillhouse.queries import inputs
from tillhouse.warehouse.star import Star

SUPPLIER_YEARLY_VIEW = "supplier_yearly_sales"


def _aggregate_revenue(
    star: Star, attributes: list[str], **periods: Column | str
) -> DataFrame:
    grouped = star.sales(attributes, **periods).groupBy(*attributes, *periods)
    return grouped.agg(F.sum("orders").alias("orders"), total("sale").alias("revenue"))


def _aggregate_revenue_by_order_date(
    facts: DataFrame, *calendar_columns: str
) -> DataFrame:
    """Aggregate revenue by calendar columns of ``order_date``, ignoring the time dimension."""
    grouped = facts.withColumns(calendar_fields(col("order_date"))).groupBy(
        *calendar_columns
    )
    return grouped.agg(count("*").alias("orders"), total("sale").alias("revenue"))


def sales_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's date and amount for accounting, without customer or product columns."""
    order_day = col("order_date").cast("date").alias("order_day")
    return inputs.facts(spark, data_dir).select(
        "order_id", order_day, col("sale").alias("amount")
    )


def sales_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its product, supplier and store names."""
    name_columns = ["product_name", "supplier_name", "store_name"]
    orders_df = inputs.star(spark, data_dir).orders(name_columns)
    return orders_df.select("order_id", "product_id", *name_columns, "quantity", "sale")


def report_year_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that the reports attribute to 2019, for tracing totals to source rows."""
    report_year_star = inputs.star(spark, data_dir).during(
        col("cal_year") == REPORT_YEAR
    )
    return report_year_star.orders(month="cal_month").select(
        "order_id", "product_id", "month", "sale"
    )


def first_half_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return January to June revenue by store and year."""
    first_half_star = inputs.star(spark, data_dir).during(
        col("cal_month").between(1, 6)
    )
    return _aggregate_revenue(first_half_star, ["store_id"], year="cal_year")


def weekend_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekend (Friday and Saturday) revenue by store and year."""
    weekend_star = inputs.star(spark, data_dir).during(
        col("day_of_week").isin(*FRIDAY_AND_SATURDAY)
    )
    return _aggregate_revenue(weekend_star, ["store_id"], year="cal_year")


def order_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and revenue by product and type: purchase, return or zero quantity."""
    quantity = col("quantity")
    order_type = (
        when(quantity > 0, "purchase").when(quantity < 0, "return").otherwise("empty")
    )
    grouped = inputs.facts(spark, data_dir).groupBy(
        "product_id", order_type.alias("kind")
    )
    return grouped.agg(count("*").alias("orders"), total("sale").alias("revenue"))


def product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time net units and revenue by product."""
    by_product = inputs.facts(spark, data_dir).groupBy("product_id")
    return by_product.agg(
        F.sum("quantity").alias("units"), total("sale").alias("revenue")
    )


def supplier_list_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value of each supplier's net units sold at current prices."""
    list_value = total("quantity * product_price").alias("list_value")
    sales_df = inputs.star(spark, data_dir).sales(["supplier_id", "product_price"])
    return sales_df.groupBy("supplier_id").agg(list_value)


def gross_sales_and_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross sales (before returns) and refunds by product."""
    by_product = inputs.facts(spark, data_dir).groupBy("product_id")
    return by_product.agg(
        total("if(quantity < 0, 0, sale)").alias("gross_sales"),
        total("if(quantity < 0, -sale, 0)").alias("refunds"),
    )


def revenue_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and revenue by hour of day, for shift planning."""
    by_hour = inputs.facts(spark, data_dir).groupBy(hour("order_date").alias("hour"))
    return by_hour.agg(count("*").alias("orders"), total("sale").alias("revenue"))


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue across all stores, with quarterly, yearly and grand totals."""
    periods = {"year": "cal_year", "quarter": "cal_quarter", "month": "cal_month"}
    orders_df = inputs.star(spark, data_dir).orders(**periods)
    monthly_df = orders_df.groupBy(*periods).agg(total("sale").alias("sale"))
    return monthly_df.rollup(*periods).agg(total("sale").alias("revenue"))


def store_price_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's products and prices, sorted by store, supplier and product."""
    sort_keys = ["store_name", "supplier_name", "product_name", "product_id"]
    return (
        inputs.star(spark, data_dir)
        .products.select(*sort_keys, "product_price")
        .orderBy(*sort_keys)
    )


def top_customers(spark: SparkSession, data_dir: str, places: int = 50) -> DataFrame:
    """Return the top ``places`` customers by spend net of returns, breaking ties by lowest ID."""
    spend_df = (
        inputs.facts(spark, data_dir)
        .groupBy("customer_id")
        .agg(total("sale").alias("spend"))
    )
    return spend_df.orderBy(desc("spend"), "customer_id").limit(places)


def supplier_yearly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the ``supplier_yearly_sales`` temp view for SQL users and return its rows."""
    yearly_df = _aggregate_revenue(
        inputs.star(spark, data_dir), ["supplier_id"], year="cal_year"
    )
    yearly_df.createOrReplaceTempView(SUPPLIER_YEARLY_VIEW)
    return spark.table(SUPPLIER_YEARLY_VIEW)


def seasonal_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by store and season across all years."""
    star = inputs.star(spark, data_dir)
    return _aggregate_revenue(star, ["store_id"], season=season_of(col("orderdate")))


def revenue_by_order_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue across all stores, based on ``order_date``."""
    facts_df = inputs.facts(spark, data_dir)
    return _aggregate_revenue_by_order_date(
        facts_df, "cal_year", "cal_quarter", "cal_month", "cal_day"
    )


def revenue_by_order_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue across all stores by warehouse calendar week, based on ``order_date``."""
    return _aggregate_revenue_by_order_date(
        inputs.facts(spark, data_dir), "cal_year", "cal_week"
    )


def revenue_by_day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue across all stores by year and day of week, based on ``order_date``."""
    return _aggregate_revenue_by_order_date(
        inputs.facts(spark, data_dir), "cal_year", "day_of_week"
    )
