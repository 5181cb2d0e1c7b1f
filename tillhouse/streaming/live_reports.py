"""Refresh the reports while a streaming load is running."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit, shiftright, when
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.lookup import prune_lookup_table
from tillhouse.plans.reports import REPORT_YEAR
from tillhouse.plans.suite import publish_reports, summarize_reports
from tillhouse.session import run_concurrently
from tillhouse.sources.published import Snapshot
from tillhouse.warehouse.star import (
    FACT_TABLE,
    FOREIGN_KEYS,
    Star,
    is_missing_dimension,
)

REPORT_RUNS = "readings"

_POLL_SECONDS = 0.1


def poll_snapshots(
    query: StreamingQuery, initial_snapshot: Snapshot
) -> Iterator[Snapshot]:
    """Yield the latest warehouse snapshot, then poll for newer ones until the query terminates.

    The last snapshot yielded is the final state. If the query fails, its exception propagates.
    """
    last_version = None
    while True:
        terminated = query.awaitTermination(_POLL_SECONDS)
        latest = Snapshot.open(initial_snapshot.spark, initial_snapshot.root)
        if latest.version != last_version:
            last_version = latest.version
            yield latest
        if terminated:
            return


def report_during_load(
    query: StreamingQuery,
    initial_snapshot: Snapshot,
    output: str,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Refresh the seven reports under ``output`` until the streaming load terminates.

    ``initial_snapshot`` is the warehouse before the load. Each run reads a single snapshot, so its
    reports are consistent. Returns the run log in ``<output>/readings``: the reports' control
    totals, plus duplicate and orphan counts that stay 0 as long as no partial load is visible.
    """
    for warehouse in poll_snapshots(query, initial_snapshot):
        metrics_df = _run_reports(warehouse, initial_snapshot.version, output, year)
        metrics_df.write.parquet(f"{output}/{REPORT_RUNS}", mode="append")
    return initial_snapshot.spark.read.parquet(f"{output}/{REPORT_RUNS}")


def _with_dimension_flags(facts_df: DataFrame, star: Star) -> DataFrame:
    """Left join facts to a presence flag for each attribute ``is_missing_dimension`` checks."""

    def select_key_and_flag(dimension_df: DataFrame, attribute: str) -> DataFrame:
        flag = when(col(attribute).isNotNull(), True)
        return dimension_df.select(dimension_df.columns[0], flag.alias(attribute))

    products_df = select_key_and_flag(star.products, "product_name")
    customers_df = select_key_and_flag(star.customers, "customer_name")
    return Star(
        facts_df, products_df, customers_df, select_key_and_flag(star.days, "orderdate")
    ).wide("left")


def _count_duplicate_orders(orders_df: DataFrame) -> DataFrame:
    """Count rows minus distinct order IDs, using 64-bit bitmaps to reduce the shuffle size."""
    bucket_counts_df = orders_df.groupBy(shiftright("order_id", 6)).agg(
        expr(
            "count(*) - coalesce(bit_count(bit_or(shiftleft(1L, int(order_id & 63)))), 0) AS n"
        )
    )
    return bucket_counts_df.selectExpr("coalesce(sum(n), 0) AS repeated_orders")


def _run_reports(
    warehouse: Snapshot, since_version: int, output: str, year: int
) -> DataFrame:
    star = Star.read(warehouse.read)
    new_facts_df = warehouse.read_since(FACT_TABLE, since_version)
    orphan_counts_df = _with_dimension_flags(
        new_facts_df.select(*FOREIGN_KEYS), star
    ).agg(
        count("*").alias("new_facts"),
        count_if(is_missing_dimension()).alias("new_facts_without_dimensions"),
    )
    candidates_df = prune_lookup_table(
        star.facts.select("order_id"), new_facts_df, ("order_id",)
    )
    duplicate_count_df = _count_duplicate_orders(candidates_df)
    fact_count_df = star.facts.selectExpr("count(*) AS facts")

    report_task = partial(publish_reports, star, output, year)
    check_tasks = [
        df.first for df in (fact_count_df, duplicate_count_df, orphan_counts_df)
    ]
    results, *counts = run_concurrently(warehouse.spark, [report_task, *check_tasks])
    metrics = {"warehouse_version": warehouse.version}
    for row in counts:
        metrics |= row.asDict()
    metric_columns = {name: lit(value).cast("long") for name, value in metrics.items()}
    return summarize_reports(results).withColumns(metric_columns)
