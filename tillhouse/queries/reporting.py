"""Standard report queries, run individually or as a suite."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.plans import refresh, reports, suite
from tillhouse.queries import inputs
from tillhouse.sources.scratch import generate_scratch_path
from tillhouse.warehouse.sql import run_sql
from tillhouse.warehouse.star import STORE_QUARTER_KEY


def top_product_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 product-months of 2019 by revenue, with weekday and weekend totals."""
    return reports.top_product_months(inputs.star(spark, data_dir))


def store_quarter_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 2019 revenue by store name and quarter."""
    return reports.store_quarter_revenue(inputs.star(spark, data_dir))


def supplier_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by store, supplier and product name, valued at current prices."""
    return reports.supplier_contribution(inputs.star(spark, data_dir))


def seasonal_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by product name and season."""
    return reports.seasonal_product_sales(inputs.star(spark, data_dir))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by store, supplier, product and year, with all subtotals."""
    return reports.revenue_rollup(inputs.star(spark, data_dir))


def half_year_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and quantity by product name for each half of the year."""
    return reports.half_year_product_sales(inputs.star(spark, data_dir))


def store_quarterly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by store, year and quarter from the ``store_quarterly_sales`` view."""
    return reports.store_quarterly_sales(inputs.star(spark, data_dir))


def run_report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all seven reports and return the row count and control total of each."""
    root = inputs.warehouse_copy(spark, data_dir).root
    return suite.summarize_reports(
        suite.run_reports(spark, root, generate_scratch_path(spark, "reports"))
    )


def csv_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files, write all seven reports and return the quarterly store sales."""
    root = generate_scratch_path(spark, "warehouse")
    output_path = generate_scratch_path(spark, "reports")
    results = suite.csv_to_reports(
        spark, inputs.prepare_csv_inputs(spark, data_dir), root, output_path
    )
    return results["store_quarterly_sales"]


def query_stored_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed and query the quarterly view with SQL in a separate session."""
    return run_sql(spark, inputs.clone_and_load_warehouse(spark, data_dir).root)


def refresh_store_quarterly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the materialized quarterly store totals before and after a feed load; return both."""
    before = refresh.refresh_quarterly_totals(inputs.warehouse_copy(spark, data_dir))
    after = refresh.refresh_quarterly_totals(inputs.load_feed(before, data_dir))
    before_df, after_df = (
        warehouse.read(refresh.QUARTERLY_TOTALS).select(
            *STORE_QUARTER_KEY, col("total_sales").alias(name)
        )
        for warehouse, name in ((before, "total_before"), (after, "total_after"))
    )
    return before_df.join(after_df, list(STORE_QUARTER_KEY), "full")
