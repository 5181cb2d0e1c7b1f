"""Build dimension rows from raw data, and reconcile dimensions with their sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, max_by, struct, when

from tillhouse.functions.dates import calendar_fields
from tillhouse.functions.money import stored_price
from tillhouse.functions.parsing import parse_order_date, parse_price
from tillhouse.operators.dedup import deduplicate_with_conflict_check, last_per_key
from tillhouse.operators.lookup import lookup, prune_lookup_table
from tillhouse.session import run_concurrently
from tillhouse.sources.published import WriteTransaction, Snapshot
from tillhouse.warehouse.masters import (
    PRODUCT_COLUMNS,
    deduplicate_member_updates,
    get_usable_updates,
    get_usable_rows,
)
from tillhouse.warehouse.rejects import to_rejects
from tillhouse.warehouse.rules import first_violated_rule
from tillhouse.warehouse.star import (
    CUSTOMER_TABLE,
    TIME_TABLE,
    PRODUCT_TABLE,
    UPDATE_REJECTS,
)


def filter_valid_rows(master: DataFrame) -> DataFrame:
    """Return the master rows that pass all column validation rules."""
    return master.filter(first_violated_rule(master.columns).isNull())


def build_product_rows(products: DataFrame) -> DataFrame:
    """Convert the price in raw product rows to the dimension's storage format."""
    return products.withColumn(
        "product_price", stored_price(parse_price(col("product_price")))
    )


def build_time_rows(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Build one row per ``time_id`` from the ``orderdate`` of its last record by ``order_by``.

    Rows with a null date are ignored. They are not filtered out first, because Spark would then
    parse every date twice.
    """
    sort_key = when(col("orderdate").isNotNull(), struct(*order_by))
    latest_df = df.groupBy("time_id").agg(
        max_by("orderdate", sort_key).alias("orderdate")
    )
    return latest_df.dropna(subset="orderdate").withColumns(
        calendar_fields(col("orderdate"))
    )


def upsert_changed(
    txn: WriteTransaction, table_name: str, source_df: DataFrame, used_by: DataFrame
) -> None:
    """Upsert only new or changed rows into a dimension.

    ``source_df`` must have one row per key, and all its keys must occur in ``used_by``. If
    ``used_by`` is small, a large dimension is not shuffled.
    """
    key, *attributes = (target_df := txn.read(table_name)).columns
    values = struct(*attributes)
    target_df = prune_lookup_table(
        target_df.select(key, values.alias("stored")), used_by, (key,)
    )
    changed_df = source_df.join(target_df, key, "left").filter(
        ~values.eqNullSafe(col("stored"))
    )
    txn.upsert(table_name, changed_df, [key])


def merge_product_updates(warehouse: Snapshot, updates: DataFrame) -> Snapshot:
    """Upsert each product's latest valid update, and quarantine invalid or conflicting rows.

    The resulting dimension is the same whether updates are merged incrementally, all at once or
    more than once.
    """
    key = ("product_id", "batch_no")
    latest_df = last_per_key(
        filter_valid_rows(get_usable_updates(updates)), ["product_id"], ["batch_no"]
    )
    conflicts = (
        deduplicate_member_updates(updates)
        .filter(~col("agreed"))
        .select(*key, "agreed")
    )
    reason = when(~col("agreed"), "duplicate_key").otherwise(
        first_violated_rule(PRODUCT_COLUMNS)
    )
    validated_df = lookup(updates, {key: conflicts}, "left").withColumn(
        "reason", reason
    )
    rejects = to_rejects(validated_df, "product_updates", PRODUCT_COLUMNS)

    txn = WriteTransaction(warehouse)
    writes = [
        lambda: upsert_changed(
            txn, PRODUCT_TABLE, build_product_rows(latest_df), used_by=updates
        ),
        lambda: txn.append(UPDATE_REJECTS, rejects),
    ]
    run_concurrently(warehouse.spark, writes)
    return txn.publish()


def merge_customers(
    warehouse: Snapshot, master: DataFrame, transactions: DataFrame
) -> Snapshot:
    """Upsert the valid master rows for customers referenced by any of the transactions."""
    customer_ids = transactions.select("customer_id").distinct()
    customers = filter_valid_rows(get_usable_rows(master)).join(
        customer_ids, "customer_id", "left_semi"
    )
    txn = WriteTransaction(warehouse)
    upsert_changed(txn, CUSTOMER_TABLE, customers, used_by=transactions)
    return txn.publish()


def merge_time_ids(warehouse: Snapshot, transactions: DataFrame) -> Snapshot:
    """Upsert each time id from its latest transaction that has a valid date.

    Ids are assigned at the point of sale. Reusing an id for another day also moves its existing
    facts to that day.
    """
    valid_keys_df = transactions.dropna(subset=["time_id", "order_id"])
    parsed_df = valid_keys_df.withColumn(
        "orderdate", parse_order_date(col("order_date"))
    )
    txn = WriteTransaction(warehouse)
    txn.upsert(
        TIME_TABLE,
        build_time_rows(parsed_df, ["batch_no", "order_id", "orderdate"]),
        ["time_id"],
    )
    return txn.publish()


def label_changes(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Add a ``change`` column marking each merged row as inserted, updated or unchanged."""
    key, *attributes = after_df.columns
    values = struct(*attributes)
    old_values = col("earlier")
    change_type = (
        when(old_values.isNull(), "inserted")
        .when(old_values != values, "updated")
        .otherwise("unchanged")
    )
    joined_df = after_df.join(
        before_df.select(key, values.alias("earlier")), key, "left"
    )
    return joined_df.select(*after_df.columns, change_type.alias("change"))


def find_product_mismatches(dimension: DataFrame, master: DataFrame) -> DataFrame:
    """Return products that differ between the dimension and master, with the changed columns."""
    attributes = PRODUCT_COLUMNS[1:]
    source_df = build_product_rows(
        deduplicate_with_conflict_check(
            master.dropna(subset="product_id"), ["product_id"]
        )
    )
    target_df = dimension.select("product_id", struct(*attributes).alias("stored"))

    def get_name_if_changed(col_name: str) -> Column:
        return when(~col(col_name).eqNullSafe(col("stored")[col_name]), col_name)

    changed_names = concat_ws(",", *map(get_name_if_changed, attributes))
    status = (
        when(~col("agreed"), "conflict")
        .when(col("stored").isNull(), "new")
        .when(col("agreed").isNull(), "gone")
        .when(changed_names != "", "changed")
    )
    changed_columns = when(col("status") == "changed", changed_names).alias(
        "changed_columns"
    )
    return (
        source_df.join(target_df, "product_id", "full")
        .withColumn("status", status)
        .filter(col("status").isNotNull())
        .select("product_id", "status", changed_columns)
    )
