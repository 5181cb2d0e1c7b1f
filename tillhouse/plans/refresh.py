"""Incrementally refresh the materialized quarterly store totals."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.functions.money import total
from tillhouse.operators.lookup import lookup
from tillhouse.operators.stacking import union_all
from tillhouse.session import run_concurrently
from tillhouse.sources.published import WriteTransaction, Snapshot
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.star import (
    TIME_TABLE,
    FACT_TABLE,
    PRODUCT_TABLE,
    STORE_QUARTER_KEY,
    Star,
)

QUARTERLY_TOTALS = "store_quarterly_totals"


def refresh_quarterly_totals(warehouse: Snapshot) -> Snapshot:
    """Create or incrementally refresh the warehouse's totals per store and quarter.

    A refresh adds the facts loaded since the previous one. It also reassigns existing facts whose
    product changed store, whose time id changed quarter, or whose dimension row arrived late.
    Groups left without facts are removed.
    """
    star = Star.read(warehouse.read)
    transaction = WriteTransaction(warehouse)
    if QUARTERLY_TOTALS not in warehouse.progress:
        totals = star.quarter_totals()
    else:
        previous = get_last_aggregated_snapshot(warehouse)
        totals = (
            union_all(
                [
                    warehouse.read(QUARTERLY_TOTALS),
                    *_compute_deltas(previous, warehouse),
                ]
            )
            .groupBy(*STORE_QUARTER_KEY)
            .agg(
                F.sum("orders").alias("orders"),
                total("total_sales").alias("total_sales"),
            )
            .filter(col("orders") > 0)
        )
    transaction.replace(QUARTERLY_TOTALS, totals)
    transaction.progress[QUARTERLY_TOTALS] = warehouse.version
    return transaction.publish()


def get_last_aggregated_snapshot(warehouse: Snapshot) -> Snapshot:
    """Return the snapshot the totals were computed from. The next refresh still needs to read it."""
    version = warehouse.progress.get(QUARTERLY_TOTALS, 0)
    return Snapshot.open(warehouse.spark, warehouse.root, version)


def _compute_deltas(previous: Snapshot, current: Snapshot) -> list[DataFrame]:
    """Return the retractions and additions to apply to the stored totals."""
    old_star = Star.read(previous.read)
    new_star = Star.read(current.read)

    def find_changed_ids(dimension: str, *columns: str) -> DataFrame:
        new_rows = current.read_since(dimension, previous.version).select(*columns)
        changed = new_rows.join(previous.read(dimension), list(columns), "left_anti")
        return materialize(
            changed.select(columns[0], lit(True).alias(dimension)), "changed-ids"
        )

    changed_products, changed_days = run_concurrently(
        current.spark,
        [
            lambda: find_changed_ids(
                PRODUCT_TABLE, "product_id", "store_id", "store_name"
            ),
            lambda: find_changed_ids(TIME_TABLE, "time_id", "cal_year", "cal_quarter"),
        ],
    )
    fact_columns = ["product_id", "time_id", "quantity", "sale"]
    flagged = lookup(
        old_star.facts,
        {"product_id": changed_products, "time_id": changed_days},
        "left",
    )
    affected = materialize(
        flagged.filter(col(PRODUCT_TABLE) | col(TIME_TABLE)).select(*fact_columns),
        "moved-facts",
    )
    new_facts = current.read_since(FACT_TABLE, previous.version).select(*fact_columns)

    retractions = dataclasses.replace(old_star, facts=affected).quarter_totals()
    additions = dataclasses.replace(
        new_star, facts=affected.unionByName(new_facts)
    ).quarter_totals()
    negated_measures = {measure: -col(measure) for measure in ("orders", "total_sales")}
    return [retractions.withColumns(negated_measures), additions]
