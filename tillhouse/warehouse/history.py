"""SCD Type 2 history for products and customers, which the Type 1 dimensions do not retain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    lag,
    last,
    lead,
    lit,
    row_number,
    struct,
)

from tillhouse.functions.parsing import parse_price
from tillhouse.operators.lookup import lookup
from tillhouse.schemas import INT
from tillhouse.sources.results import write_result, write_results
from tillhouse.sources.scratch import workspace
from tillhouse.warehouse.masters import get_usable_updates

PRODUCT_HISTORY = "product_history"
CUSTOMER_HISTORY = "customer_history"
POINT_IN_TIME_SALES = "point_in_time_sales"


def build_member_history(
    master: DataFrame, updates: DataFrame, **parsed_cols: Column
) -> DataFrame:
    """Build an SCD Type 2 dimension, using batch numbers for the validity ranges.

    Each usable update that differs from the previous one starts a new version, valid until
    ``to_batch`` (exclusive). The master row is the first version, with a null ``from_batch``.
    Attributes are compared as raw values unless overridden in ``parsed_cols``. The window input
    has at most one row per member and batch.
    """
    key, *attributes = master.columns
    combined_df = master.withColumn("batch_no", lit(None).cast(INT)).unionByName(
        updates
    )
    window = Window.partitionBy(key).orderBy(asc_nulls_first("batch_no"))
    values = struct(*attributes)
    return (
        get_usable_updates(combined_df)
        .withColumns(parsed_cols)
        .withColumn("unchanged", values.eqNullSafe(lag(values).over(window)))
        .filter(~col("unchanged"))
        .select(
            key,
            row_number().over(window).alias("version_no"),
            col("batch_no").alias("from_batch"),
            lead("batch_no").over(window).alias("to_batch"),
            *attributes,
        )
    )


def build_product_history(master: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the product history, comparing prices numerically to ignore formatting changes."""
    return build_member_history(
        master, updates, product_price=parse_price(col("product_price"))
    )


def _get_effective_versions(
    versions: DataFrame, orders: DataFrame, output_col: str
) -> DataFrame:
    """Return the effective version, as a struct, for each member and ``batch_no`` in ``orders``.

    Versions and batches are unioned and forward-filled per member to avoid a range join. Even a
    hot key contributes at most one lookup row per batch.
    """
    key = versions.columns[0]
    version_starts = versions.select(
        key, col("from_batch").alias("batch_no"), struct("*").alias(output_col)
    )
    lookup_keys = (
        orders.select(key, "batch_no").distinct().withColumn("asked", lit(True))
    )
    window = Window.partitionBy(key).orderBy("batch_no", "asked")
    return (
        version_starts.unionByName(lookup_keys, allowMissingColumns=True)
        .withColumn(output_col, last(output_col, ignorenulls=True).over(window))
        .filter("asked")
        .drop("asked")
    )


def publish_point_in_time_sales(
    orders: DataFrame, products: DataFrame, customers: DataFrame, output: str
) -> DataFrame:
    """Write both histories, and the orders joined to the versions effective at their ``batch_no``.

    Each of the three tables has its own folder under ``output``. Returns the written orders.
    """
    spark = orders.sparkSession
    histories = {PRODUCT_HISTORY: lambda: products, CUSTOMER_HISTORY: lambda: customers}
    products, customers = write_results(spark, output, histories).values()
    orders = orders.select("order_id", "batch_no", "product_id", "customer_id", "sale")
    with workspace(spark) as materialize_temp:
        versions = {
            ("product_id", "batch_no"): materialize_temp(
                _get_effective_versions(products, orders, "product")
            ),
            ("customer_id", "batch_no"): materialize_temp(
                _get_effective_versions(customers, orders, "customer")
            ),
        }
        sales = lookup(orders, versions, "left").selectExpr(
            *orders.columns,
            "product.version_no AS product_version",
            "customer.version_no AS customer_version",
            "product.product_name",
            "product.supplier_id",
            "product.store_id",
            "customer.customer_name",
            "customer.gender",
        )
        return write_result(sales, output, POINT_IN_TIME_SALES)
