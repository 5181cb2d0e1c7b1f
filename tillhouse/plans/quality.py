"""Data quality checks on tills and master data, based on the feed and quarantined rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, stack, struct, when

from tillhouse.operators.gaps import find_id_gaps
from tillhouse.operators.lookup import lookup
from tillhouse.sources.published import Snapshot
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.loading import load_log
from tillhouse.warehouse.star import FACT_TABLE, TRANSACTION_REJECTS
from tillhouse.warehouse.validation import RETRYABLE_REASONS, with_parsed_values

_MEMBER_KEY_COLUMNS = ("source", "reason", "member_id")
# Maps each fact column sourced from the feed to its name in a parsed transaction.
_FACT_TO_FEED_COLUMNS = {
    "order_date": "order_ts",
    "time_id": "time_id",
    "product_id": "product_id",
    "customer_id": "customer_id",
    "quantity": "units",
}


def reject_rates(warehouse: Snapshot) -> DataFrame:
    """Return the rejected row count and its share of the batch, per batch and reason.

    A spike in the rate indicates a faulty till or stale master data.
    """
    rejects = warehouse.read(TRANSACTION_REJECTS)
    return (
        rejects.groupBy("batch_no", "reason")
        .agg(count("*").alias("rows_rejected"))
        .join(load_log(warehouse).select("batch_no", "rows_read"), "batch_no")
        .withColumn("share", col("rows_rejected") / col("rows_read"))
    )


def master_data_backlog(warehouse: Snapshot) -> DataFrame:
    """Count the orders blocked by each product or customer id, to prioritize master data fixes.

    ``source`` is the master table and ``reason`` is the error for that id. An order counts under
    both its ids if both are invalid. Resent orders are deduplicated, and an order is excluded if
    another copy was loaded.
    """
    product_columns = lit("products"), "_product_fault", "product_id"
    customer_columns = lit("customers"), "_customer_fault", "customer_id"
    rejected_orders = (
        warehouse.scan(warehouse.tables[TRANSACTION_REJECTS])
        .filter(col("reason").isin(*RETRYABLE_REASONS))
        .select(
            stack(lit(2), *product_columns, *customer_columns).alias(
                *_MEMBER_KEY_COLUMNS
            ),
            "order_id",
            "batch_no",
        )
        .dropna(subset="reason")
        .groupBy(*_MEMBER_KEY_COLUMNS, "order_id")
        .agg(F.min("batch_no").alias("batch_no"))
    )
    loaded_order_ids = warehouse.read(FACT_TABLE).select("order_id")
    return (
        lookup(rejected_orders, {"order_id": loaded_order_ids}, "left_anti")
        .groupBy(*_MEMBER_KEY_COLUMNS)
        .agg(
            count("*").alias("waiting_orders"),
            F.min("batch_no").alias("since_batch_no"),
        )
    )


def find_rejected_corrections(warehouse: Snapshot) -> DataFrame:
    """Find rejected duplicates that differ from the loaded order and list the changed columns.

    Deduplication keeps the first copy of an order, so a till's correction is quarantined along
    with exact duplicates. These corrections need manual review.
    """
    duplicates = warehouse.read(TRANSACTION_REJECTS).filter(
        col("reason") == "duplicate_key"
    )
    versions = with_parsed_values(duplicates).groupBy(
        "order_id", "batch_no", *_FACT_TO_FEED_COLUMNS.values()
    )
    stored = warehouse.read(FACT_TABLE).select(
        "order_id", struct(*_FACT_TO_FEED_COLUMNS).alias("stored")
    )
    changed_columns = [
        when(col(feed_col) != col("stored")[fact_col], fact_col)
        for fact_col, feed_col in _FACT_TO_FEED_COLUMNS.items()
    ]
    return (
        lookup(materialize(versions.count(), "repeats"), {"order_id": stored})
        .groupBy(
            "order_id",
            "batch_no",
            concat_ws(",", *changed_columns).alias("changed_columns"),
        )
        .agg(F.sum("count").alias("copies"))
        .filter(col("changed_columns") != "")
    )


def find_order_id_gaps(facts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Find ranges of order ids missing from both the fact table and the feed.

    Tills assign order ids sequentially, so a short gap indicates lost sales records.
    """
    order_ids = facts.select("order_id").unionByName(transactions.select("order_id"))
    return find_id_gaps(order_ids, "order_id").toDF(
        "order_before", "order_after", "missing_orders"
    )
