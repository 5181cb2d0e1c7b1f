"""Analyses of stores, products, customers and baskets beyond the standard reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.baskets import Baskets
from tillhouse.plans import audits, copurchase, customers, products, trends
from tillhouse.queries import inputs


def _baskets(spark: SparkSession, data_dir: str) -> Baskets:
    return copurchase.build_checkout_baskets(inputs.facts(spark, data_dir))


def price_drift_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare booked revenue with revenue at current prices, per store and supplier."""
    return audits.compute_price_drift(inputs.star(spark, data_dir))


def redated_sales_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find revenue reported on the wrong date because a time id was reused."""
    return audits.find_redated_sales(inputs.star(spark, data_dir))


def store_quarter_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's quarter-over-quarter and year-over-year revenue growth."""
    return trends.compute_store_quarter_growth(inputs.star(spark, data_dir))


def supplier_monthly_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month revenue volatility per store and supplier."""
    return trends.compute_supplier_monthly_volatility(inputs.star(spark, data_dir))


def weekly_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly sales metrics per store."""
    return trends.weekly_store_sales(inputs.star(spark, data_dir))


def rolling_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's daily revenue in 2019, with 7-day, 28-day and year-to-date totals."""
    return trends.compute_rolling_store_revenue(inputs.star(spark, data_dir))


def product_sales_folded_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by product name, ignoring case and accents."""
    return products.aggregate_sales_by_normalized_name(inputs.star(spark, data_dir))


def daily_sales_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a product's revenue exceeded twice its daily mean."""
    return products.detect_daily_sales_spikes(inputs.star(spark, data_dir))


def top_products_per_store_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue per store and month."""
    return products.get_top_products_per_store_month(inputs.star(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and classify them as A, B or C by cumulative share."""
    return products.assign_abc_classes(inputs.facts(spark, data_dir))


def repeat_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repeat buyer counts and days between purchases per product."""
    return products.compute_repeat_purchase_intervals(inputs.facts(spark, data_dir))


def gender_sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, customers and revenue by gender, store and year, with all subtotals."""
    return customers.build_gender_sales_cube(inputs.star(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(inputs.facts(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention for cohorts defined by first-purchase month."""
    return customers.cohort_retention(inputs.facts(spark, data_dir))


def match_returns_to_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to its most likely original purchase, if any."""
    return customers.match_returns(inputs.facts(spark, data_dir))


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three baskets, with confidence and lift."""
    return copurchase.compute_product_affinity(_baskets(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products that occur in at least ten baskets."""
    return copurchase.find_frequent_itemsets(_baskets(spark, data_dir))


def copurchase_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the product co-purchase graph."""
    return copurchase.find_copurchase_components(_baskets(spark, data_dir))


def copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph."""
    return copurchase.compute_copurchase_pagerank(_baskets(spark, data_dir))
