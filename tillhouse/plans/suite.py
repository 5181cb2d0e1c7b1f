"""Run the seven standard reports together and write their results."""

from __future__ import annotations

import dataclasses
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, month, struct, when

from tillhouse.functions.dates import season_of
from tillhouse.functions.money import total
from tillhouse.operators.lookup import lookup
from tillhouse.operators.sizing import fits_broadcast
from tillhouse.operators.skew import SALT_COLUMN, plan_salting
from tillhouse.operators.stacking import union_with_source_label
from tillhouse.plans import reports
from tillhouse.schemas import MONEY_TOTAL
from tillhouse.session import run_concurrently
from tillhouse.sources.results import write_results
from tillhouse.sources.scratch import workspace
from tillhouse.warehouse.loading import CsvInputs, load_csv
from tillhouse.warehouse.star import Star, open_warehouse

Reports = dict[str, DataFrame]

# The column of each report that is summed as its control total.
CONTROL_TOTAL_COLUMNS = {
    "top_product_months": "total_revenue",
    "store_quarter_revenue": "total_revenue",
    "supplier_contribution": "total_sales_contributed",
    "seasonal_product_sales": "total_sales",
    "revenue_rollup": "total_revenue",
    "half_year_product_sales": "yearly_revenue",
    "store_quarterly_sales": "total_sales",
}


def get_standard_reports(year: int) -> dict[str, Callable[[Star], DataFrame]]:
    """Return the seven report functions, keyed by report name."""
    return {
        "top_product_months": partial(reports.top_product_months, year=year),
        "store_quarter_revenue": partial(reports.store_quarter_revenue, year=year),
        "supplier_contribution": reports.supplier_contribution,
        "seasonal_product_sales": reports.seasonal_product_sales,
        "revenue_rollup": reports.revenue_rollup,
        "half_year_product_sales": reports.half_year_product_sales,
        "store_quarterly_sales": lambda star: reports.format_quarterly_report(
            star.quarter_totals()
        ),
    }


def _preaggregate_facts(star: Star, year: int) -> DataFrame:
    """Pre-aggregate facts by product and group of dates that are equivalent in every report.

    Each date group maps to one representative time id, so the reports run on the result as they
    would on the facts. A product's few rows are co-located, which lets each report partially
    aggregate them before its shuffle.

    With a large catalogue, map-side aggregation barely reduces the row count, so the facts are
    shuffled once by product and aggregated afterwards. Skewed product ids are salted.
    """
    order_date = col("orderdate")
    is_weekend = col("day_of_week").isin(*reports.FRIDAY_AND_SATURDAY)
    detail_key = when(col("cal_year") == year, struct("cal_month", is_weekend))
    window = Window.partitionBy(
        "cal_year",
        "cal_quarter",
        season_of(order_date),
        month(order_date) <= 6,
        detail_key,
    )
    time_id_mapping = star.days.select(
        "time_id", F.min("time_id").over(window).alias("stand_in")
    )
    mapped_facts = lookup(star.facts, {"time_id": time_id_mapping}, "left").select(
        "product_id", col("stand_in").alias("time_id"), "quantity", "sale"
    )
    aggregates = F.sum("quantity").alias("quantity"), total("sale").alias("sale")
    if fits_broadcast(star.products):
        return (
            mapped_facts.groupBy("product_id", "time_id")
            .agg(*aggregates)
            .repartition("product_id")
        )
    (salting,) = plan_salting(star.facts, [("product_id",)]).values()
    salted_facts = salting.split(mapped_facts).repartition(*salting.columns)
    return (
        salted_facts.groupBy(*salting.columns, "time_id")
        .agg(*aggregates)
        .drop(SALT_COLUMN)
    )


def publish_reports(
    star: Star, output: str, year: int = reports.REPORT_YEAR
) -> Reports:
    """Write each report as plain Parquet to ``<output>/<report>``, overwriting existing output.

    The facts are read once and pre-aggregated, and the reports run concurrently on the result. The
    quarterly view remains defined on the original star schema tables.
    """
    spark = star.facts.sparkSession
    with workspace(spark) as materialize:
        tasks = [
            lambda: materialize(_preaggregate_facts(star, year)),
            star.define_quarterly_view,
        ]
        aggregated = dataclasses.replace(star, facts=run_concurrently(spark, tasks)[0])
        builders = {
            name: partial(report, aggregated)
            for name, report in get_standard_reports(year).items()
        }
        return write_results(spark, output, builders)


def run_reports(
    spark: SparkSession, root: str, output: str, year: int = reports.REPORT_YEAR
) -> Reports:
    """Write the seven reports from a single snapshot of the warehouse at ``root``."""
    return publish_reports(Star.read(open_warehouse(spark, root).read), output, year)


def csv_to_reports(
    spark: SparkSession,
    inputs: CsvInputs,
    root: str,
    output: str,
    year: int = reports.REPORT_YEAR,
) -> Reports:
    """Run end to end: create the warehouse, load the CSV inputs and write the seven reports."""
    return publish_reports(Star.read(load_csv(spark, inputs, root).read), output, year)


def summarize_reports(results: Reports) -> DataFrame:
    """Return the row count and control total of each stored report."""
    zero = lit(0).cast(MONEY_TOTAL)
    summaries = {
        name: results[name].agg(
            count("*").alias("row_count"), coalesce(total(measure), zero).alias("total")
        )
        for name, measure in CONTROL_TOTAL_COLUMNS.items()
    }
    return union_with_source_label("report", summaries)
