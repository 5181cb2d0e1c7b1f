"""Read, parse and validate the raw inputs, one step at a time."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trim, when

from tillhouse import schemas
from tillhouse.functions import money, parsing
from tillhouse.functions.dates import calendar_fields
from tillhouse.operators.lookup import lookup
from tillhouse.operators.stacking import union_with_source_label
from tillhouse.queries import inputs
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_files import scan_csv, split_lines
from tillhouse.sources.dataset import read_table
from tillhouse.sources.scratch import generate_scratch_path
from tillhouse.warehouse import enrichment, integrity, validation
from tillhouse.warehouse.masters import get_key_statuses, store_resolved
from tillhouse.warehouse.rejects import concat_with_commas, transaction_rejects
from tillhouse.warehouse.rules import find_column_violations


def scan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transaction CSV files as six string columns, flagging malformed lines."""
    folder = inputs.csv_folder(spark, data_dir, "transaction_csv")
    return scan_csv(spark, folder, schemas.TRANSACTIONS)


def scan_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product master CSV as seven string columns, flagging malformed lines."""
    folder = inputs.csv_folder(spark, data_dir, "product_csv")
    return scan_csv(spark, folder, schemas.PRODUCT_MASTER)


def scan_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer master CSV as three string columns, flagging malformed lines."""
    folder = inputs.csv_folder(spark, data_dir, "customer_csv")
    return scan_csv(spark, folder, schemas.CUSTOMER_MASTER)


def cast_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each well-formed transaction's ids and quantity, keeping its text if any is invalid."""
    names = [name for name in schemas.TRANSACTIONS.fieldNames() if name != "order_date"]
    dtypes = dict.fromkeys(names, schemas.ID) | {"quantity": schemas.INT}
    parsed_columns = [
        parsing.parse_integer(col(name), dtype).alias(name)
        for name, dtype in dtypes.items()
    ]
    row_text = concat_with_commas(schemas.TRANSACTIONS.fieldNames()).alias("text")
    return (
        split_lines(
            read_table(spark, data_dir, "transaction_csv"), schemas.TRANSACTIONS
        )
        .filter(~col("malformed"))
        .select(*parsed_columns, row_text)
        .select(
            *names, when(validation.any_null(names), col("text")).alias("rejected_row")
        )
    )


def strip_meridiem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip AM/PM from each order's date string and flag the orders that lose it during loading."""
    date_text = parsing.strip_meridiem(col("order_date"))
    return inputs.feed(spark, data_dir).select(
        "order_id",
        "order_date",
        date_text.alias("date_text"),
        (date_text != trim("order_date")).alias("had_meridiem"),
    )


def parse_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each order's date into a timestamp and calendar fields, all null if it is invalid."""
    parsed = validation.with_parsed_values(inputs.feed(spark, data_dir))
    dates = parsed.select("order_id", "order_date", "order_ts")
    return dates.withColumns(calendar_fields(col("order_ts")))


def clean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse master prices into the exact working price and the price the warehouse would store."""
    status = (
        when(col("working_price").isNull(), "bad_price")
        .when(col("stored_price").isNull(), "column_rule")
        .otherwise("ok")
    )
    return (
        read_table(spark, data_dir, "product_master")
        .select("product_id", "product_price")
        .withColumn("working_price", parsing.parse_price(col("product_price")))
        .withColumn("stored_price", money.stored_price(col("working_price")))
        .withColumn("status", status)
    )


def price_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sale amount of each transaction with a known product, null if not computable."""
    price = parsing.parse_price(col("product_price")).alias("working_price")
    prices = inputs.masters(spark, data_dir).products.select("product_id", price)
    priced = lookup(inputs.feed(spark, data_dir), {"product_id": prices})
    sale = money.sale_amount(col("working_price"), col("units")).alias("sale")
    return validation.with_parsed_values(priced).select(
        "order_id", "product_id", col("units").alias("quantity"), "working_price", sale
    )


def _get_parse_rejects(spark: SparkSession, data_dir: str, reason: str) -> DataFrame:
    parsed = validation.with_parsed_values(inputs.feed(spark, data_dir))
    rejected = parsed.withColumn("reason", validation.parse_error_reason()).filter(
        col("reason") == reason
    )
    return transaction_rejects(rejected).select(*schemas.REJECTS.fieldNames())


def reject_bad_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reject rows for transactions with a missing id or an invalid quantity."""
    return _get_parse_rejects(spark, data_dir, "bad_number")


def reject_bad_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reject rows for transactions with valid numeric fields but an invalid date."""
    return _get_parse_rejects(spark, data_dir, "bad_date")


def resolve_master_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both masters with one row per valid id, quarantine the rest and return id statuses."""
    masters = inputs.read_raw_masters(spark, data_dir)
    folder = generate_scratch_path(spark, "masters")
    run_concurrently(
        spark,
        [partial(store_resolved, masters[name], folder, name) for name in masters],
    )
    return union_with_source_label(
        "source", {name: get_key_statuses(master) for name, master in masters.items()}
    )


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find master values that violate the warehouse's not-null, length or price constraints."""
    masters = inputs.read_raw_masters(spark, data_dir)
    return union_with_source_label(
        "source", {name: find_column_violations(m) for name, m in masters.items()}
    )


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order ids in the feed that are duplicated or already in the fact table."""
    return integrity.find_order_id_conflicts(
        inputs.feed(spark, data_dir), inputs.facts(spark, data_dir)
    )


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join transactions to products and customers, writing unmatched rows to a reject table."""
    feed = inputs.feed(spark, data_dir)
    masters = inputs.masters(spark, data_dir)
    return enrichment.enrich_or_reject(
        feed, masters, generate_scratch_path(spark, "enrichment")
    )


def referenced_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products and customers referenced by enriched transactions."""
    feed = inputs.feed(spark, data_dir)
    masters = inputs.masters(spark, data_dir)
    return enrichment.get_referenced_members(feed, masters)


def validate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its validation outcome and write failures to a reject table."""
    feed = inputs.feed(spark, data_dir)
    folder = generate_scratch_path(spark, "validation")
    masters = inputs.masters(spark, data_dir)
    facts = inputs.facts(spark, data_dir)
    return validation.validate(feed, masters, facts, folder)
