"""Validate transactions before loading them into the warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from tillhouse.functions.money import sale_amount
from tillhouse.functions.parsing import parse_integer, parse_order_date, parse_price
from tillhouse.operators.dedup import flag_first_per_salted_key, resolve_first_per_key
from tillhouse.operators.lookup import (
    get_shuffle_join_keys,
    multiway_lookup,
    prune_lookup_table,
)
from tillhouse.operators.sizing import fits_broadcast
from tillhouse.operators.skew import (
    SOURCE_PARTITION_COLUMN,
    Key,
    plan_salting,
    with_source_partition,
)
from tillhouse.schemas import INT, MASTER_ERRORS
from tillhouse.sources.results import write_result
from tillhouse.sources.scratch import generate_scratch_path, write_and_read
from tillhouse.warehouse.masters import CUSTOMER_COLUMNS, PRODUCT_COLUMNS, Masters
from tillhouse.warehouse.rejects import transaction_rejects
from tillhouse.warehouse.rules import first_violated_rule

ID_COLUMNS = ("order_id", "product_id", "customer_id", "time_id")
# Transaction reject reasons that newer master data can resolve.
RETRYABLE_REASONS = ("unknown_product", "unknown_customer", "bad_price", "column_rule")

# Among valid rows with the same order id, the one that sorts first by these columns is loaded.
_PRECEDENCE_COLUMNS = (
    "batch_no",
    "order_ts",
    "time_id",
    "product_id",
    "customer_id",
    "units",
)
# Raw text columns, also used as the final tiebreakers.
_RAW_TEXT_COLUMNS = ("raw_line", "order_date", "quantity")

_ORDER_KEY = ("order_id",)


def with_parsed_values(transactions: DataFrame) -> DataFrame:
    """Add ``order_ts`` and ``units``, the parsed date and quantity, which are null if invalid."""
    return transactions.withColumns(
        {
            "order_ts": parse_order_date(col("order_date")),
            "units": parse_integer(col("quantity"), INT),
        }
    )


def any_null(columns: Sequence[str]) -> Column:
    """Return whether any of the columns is null."""
    return reduce(or_, (col(name).isNull() for name in columns))


def parse_error_reason() -> Column:
    """Return ``bad_number`` or ``bad_date`` for a parsed row, or null if all values are valid."""
    has_bad_number = any_null([*ID_COLUMNS, "units"])
    has_bad_date = col("order_ts").isNull()
    return when(has_bad_number, "bad_number").when(has_bad_date, "bad_date")


def outcome() -> Column:
    """Return a validated row's reject reason, or ``accepted`` if it has none."""
    return coalesce("reason", lit("accepted")).alias("outcome")


def judge(
    transactions: DataFrame,
    masters: Masters,
    facts: DataFrame,
    folder: str,
    keep_text: bool = True,
) -> DataFrame:
    """Validate each transaction, adding ``order_ts``, ``units``, ``sale`` and ``reason``.

    Accepted rows have a sale and a null reason. Rejected rows get the first reason that applies:

    * ``malformed_row``: the CSV line has the wrong number of fields.
    * ``bad_number``: an id or the quantity is missing or invalid.
    * ``bad_date``: the date is invalid.
    * ``unknown_product``, ``unknown_customer``: the id has no usable master row.
    * ``bad_price``: the product's price is invalid.
    * ``column_rule``: a master value or the sale violates a warehouse column constraint.
    * ``duplicate_key``: the order is in ``facts``, or another valid row for it takes precedence.

    Results are computed once and materialized under ``folder``, which must outlive the returned
    DataFrame. Without ``keep_text``, only rejected rows are guaranteed to retain their raw text.

    Each master row is validated once, and only a price and two flags are joined to transactions.
    If the master tables can be broadcast, a single shuffle of the transactions by order id covers
    deduplication both against existing facts and within the input.
    """
    has_malformed_column = "malformed" in transactions.columns
    if has_malformed_column and not fits_broadcast(transactions):
        # Planning scans a large input's ids several times, so materialize it to avoid reparsing.
        transactions = write_and_read(transactions, f"{folder}/parsed")
    master_lookups = _build_master_validation_lookups(masters)
    salting_plans = plan_salting(
        transactions, [*get_shuffle_join_keys(master_lookups), _ORDER_KEY]
    )
    order_salting = salting_plans[_ORDER_KEY]
    df = with_source_partition(transactions) if order_salting.hot else transactions
    existing_orders = prune_lookup_table(
        facts.select(*_ORDER_KEY, lit(True).alias("stored")), transactions, _ORDER_KEY
    )
    joined_df = (
        order_salting.split(multiway_lookup(df, master_lookups, "left", salting_plans))
        .repartition(*order_salting.columns)
        .join(order_salting.replicate(existing_orders), order_salting.columns, "left")
    )
    validated_df = (
        with_parsed_values(joined_df)
        .withColumn("sale", sale_amount(col("price"), col("units")))
        .withColumns(
            {
                "fault": _row_reject_reason(has_malformed_column),
                **_master_reject_reasons(),
            }
        )
        .drop(
            "price", "product_fits", "customer_fits", "stored", SOURCE_PARTITION_COLUMN
        )
    )

    # Null faults sort first, so an invalid row never outranks a valid row with the same order id.
    text_columns = [name for name in _RAW_TEXT_COLUMNS if name in validated_df.columns]
    sort_columns = ["fault", *_PRECEDENCE_COLUMNS, *text_columns]
    reason = coalesce("fault", when(~col("is_first"), "duplicate_key"))
    flagged_df = flag_first_per_salted_key(validated_df, order_salting, sort_columns)
    if not keep_text:
        may_be_rejected = reason.isNotNull() | order_salting.is_hot()
        flagged_df = flagged_df.withColumns(
            {name: when(may_be_rejected, col(name)) for name in text_columns}
        )
    sale = when(reason.isNull(), col("sale")).alias("sale")
    result_columns = [
        "order_ts",
        "units",
        sale,
        reason.alias("reason"),
        *MASTER_ERRORS.names,
    ]
    return resolve_first_per_key(
        flagged_df, order_salting, sort_columns, folder
    ).select(*transactions.columns, *result_columns)


def validate(
    transactions: DataFrame, masters: Masters, facts: DataFrame, output: str
) -> DataFrame:
    """Return each transaction with its ``outcome``, and write rejects to ``<output>/rejects``."""
    validated_df = judge(
        transactions,
        masters,
        facts,
        generate_scratch_path(facts.sparkSession, "verdicts"),
    )
    write_result(transaction_rejects(validated_df), output, "rejects")
    return validated_df.select(*transactions.columns, outcome())


def _build_master_validation_lookups(masters: Masters) -> dict[Key, DataFrame]:
    products = masters.products.select(
        *masters.product_key,
        parse_price(col("product_price")).alias("price"),
        first_violated_rule(PRODUCT_COLUMNS).isNull().alias("product_fits"),
    )
    customers = masters.customers.select(
        "customer_id",
        first_violated_rule(CUSTOMER_COLUMNS).isNull().alias("customer_fits"),
    )
    return {masters.product_key: products, ("customer_id",): customers}


def _master_reject_reasons() -> dict[str, Column]:
    product_reason = expr(
        "CASE WHEN product_fits IS NULL THEN 'unknown_product' WHEN price IS NULL THEN 'bad_price' "
        "WHEN NOT product_fits THEN 'column_rule' END"
    )
    customer_reason = expr(
        "CASE WHEN customer_fits IS NULL THEN 'unknown_customer' "
        "WHEN NOT customer_fits THEN 'column_rule' END"
    )
    return dict(zip(MASTER_ERRORS.names, (product_reason, customer_reason)))


def _row_reject_reason(has_malformed_column: bool) -> Column:
    passes_column_rules = (
        col("product_fits") & col("customer_fits") & col("sale").isNotNull()
    )
    constraint_violation = (
        when(col("product_fits").isNull(), "unknown_product")
        .when(col("customer_fits").isNull(), "unknown_customer")
        .when(col("price").isNull(), "bad_price")
        .when(~passes_column_rules, "column_rule")
        .when(col("stored"), "duplicate_key")
    )
    reason = coalesce(parse_error_reason(), constraint_violation)
    return (
        when(col("malformed"), "malformed_row").otherwise(reason)
        if has_malformed_column
        else reason
    )
