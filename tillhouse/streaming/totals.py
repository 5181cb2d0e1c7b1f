"""Streaming aggregates that are published after every micro-batch.

None of them uses a watermark: late sales are always counted, and results do not depend on
micro-batch boundaries or arrival order.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import hour_start
from tillhouse.functions.money import sale_amount, total
from tillhouse.functions.parsing import parse_price
from tillhouse.operators.lookup import lookup
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.operators.stacking import union_all
from tillhouse.session import ROCKSDB_STATE_SETTINGS, unless_set
from tillhouse.sources.published import WriteTransaction, Table, create_tables
from tillhouse.sources.scratch import materialize
from tillhouse.streaming.micro_batches import Schedule, publish_each_batch
from tillhouse.warehouse.masters import get_usable_rows
from tillhouse.warehouse.star import STORE_QUARTER_KEY, Star
from tillhouse.warehouse.validation import with_parsed_values

QUARTERLY_SALES = "store_quarterly_sales"
HOURLY_REVENUE = "hourly_store_takings"
TOP_PRODUCTS = "top_products"
PRODUCT_REVENUES = "product_revenues"
CUSTOMER_PROFILES = "customer_profiles"

# Called before every micro-batch to get the current star schema, since new facts can reference
# new dimension rows.
DimensionsProvider = Callable[[], Star]


def _upsert_totals(
    txn: WriteTransaction, table_name: str, totals: DataFrame, key: tuple[str, ...]
) -> None:
    """Add ``totals`` to a table's running totals, upserting only the affected rows."""
    if table_name in txn.tables:
        measures = [column for column in totals.columns if column not in key]
        existing_df = txn.read(table_name).select(
            *key, struct(*measures).alias("earlier")
        )
        sum_exprs = {m: expr(f"{m} + coalesce(earlier.{m}, 0)") for m in measures}
        totals = lookup(totals, {key: existing_df}, "left", saltings={}).withColumns(
            sum_exprs
        )
    txn.upsert(table_name, totals.drop("earlier"), key)


def _start_incremental_aggregation(
    stream: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    table_name: str,
    key: tuple[str, ...],
    output: str,
    schedule: Schedule,
) -> StreamingQuery:
    """Aggregate each micro-batch and merge the result into a table of running totals.

    Each micro-batch runs as a batch query so that its joins can adapt to data size and skew, which
    is not possible in a stateful streaming plan.
    """

    def stage_batch(txn: WriteTransaction, batch_df: DataFrame) -> None:
        _upsert_totals(txn, table_name, aggregate(batch_df), key)

    return publish_each_batch(stream, output, schedule, stage_batch)


def start_quarterly_sales(
    facts: DataFrame, dimensions: DimensionsProvider, output: str, schedule: Schedule
) -> StreamingQuery:
    """Maintain order counts and revenue per store and quarter.

    A fact stays attributed to the store and quarter it had on arrival. See ``plans.refresh`` for
    totals that also reflect overwritten dimension rows.
    """

    def aggregate(batch_df: DataFrame) -> DataFrame:
        return dataclasses.replace(dimensions(), facts=batch_df).quarter_totals()

    input_df = facts.select("product_id", "time_id", "quantity", "sale")
    return _start_incremental_aggregation(
        input_df, aggregate, QUARTERLY_SALES, STORE_QUARTER_KEY, output, schedule
    )


def start_hourly_takings(
    transactions: DataFrame, product_master: DataFrame, output: str, schedule: Schedule
) -> StreamingQuery:
    """Maintain provisional revenue per store and hour directly from raw transactions.

    A row is included if it has a valid date and sale amount. Customers are not validated and
    orders are not deduplicated.
    """
    price = parse_price(col("product_price")).alias("price")
    prices_df = (
        get_usable_rows(product_master).select("product_id", "store_id", price).dropna()
    )
    products = materialize(prices_df, "products")

    # Drop invalid rows by filtering groups after aggregation. Filtering first would parse twice.
    def aggregate(batch_df: DataFrame) -> DataFrame:
        return (
            with_parsed_values(lookup(batch_df, {"product_id": products}))
            .withColumn("sale", sale_amount(col("price"), col("units")))
            .groupBy("store_id", hour_start(col("order_ts")).alias("hour_start"))
            .agg(
                expr("count(order_ts, sale)").alias("orders"),
                expr("sum(units) FILTER (WHERE sale IS NOT NULL)").alias("units"),
                total("sale").alias("revenue"),
            )
            .filter(col("orders") > 0)
        )

    input_df = transactions.select("product_id", "order_date", "quantity")
    key = ("store_id", "hour_start")
    return _start_incremental_aggregation(
        input_df, aggregate, HOURLY_REVENUE, key, output, schedule
    )


def start_top_products(
    facts: DataFrame,
    dimensions: DimensionsProvider,
    output: str,
    schedule: Schedule,
    places: int = 10,
) -> StreamingQuery:
    """Maintain each store's top N products by revenue.

    Totals are stored for all products, because a return can move any of them back into the top N.
    Each micro-batch ranks only the current top N and the products sold in that batch. A store is
    fully re-ranked only if one of its top products lost revenue or moved to another store.
    """

    def stage_batch(txn: WriteTransaction, batch_df: DataFrame) -> None:
        products = dimensions().products.select(
            "product_id", "product_name", "store_id"
        )
        batch_totals = batch_df.groupBy("product_id").agg(
            total("sale").alias("revenue")
        )
        _upsert_totals(txn, PRODUCT_REVENUES, batch_totals, ("product_id",))
        updated_df = lookup(
            txn.read_appended(PRODUCT_REVENUES), {"product_id": products}, saltings={}
        )
        candidate_dfs = [updated_df]
        if TOP_PRODUCTS in txn.tables:
            new_values = updated_df.selectExpr(
                "product_id", "store_id AS new_store", "revenue AS new_revenue"
            )
            current_top = txn.read(TOP_PRODUCTS).join(new_values, "product_id", "left")
            candidate_dfs.append(current_top.filter("new_revenue IS NULL"))
            invalidated_df = current_top.filter(
                "new_revenue < revenue OR new_store != store_id"
            )
            if not invalidated_df.isEmpty():
                products_to_rerank = products.join(
                    invalidated_df.select("store_id"), "store_id", "left_semi"
                )
                candidate_dfs.append(
                    txn.read(PRODUCT_REVENUES).join(products_to_rerank, "product_id")
                )
        candidates = union_all(
            df.select(*updated_df.columns) for df in candidate_dfs
        ).distinct()
        ranked_df = top_n_per_group(
            candidates, ["store_id"], [desc("revenue"), "product_id"], places
        )
        columns = ["store_id", "place", "product_id", "product_name", "revenue"]
        txn.replace(TOP_PRODUCTS, ranked_df.select(*columns))

    return publish_each_batch(
        facts.select("product_id", "sale"), output, schedule, stage_batch
    )


def start_customer_profiles(
    facts: DataFrame, output: str, schedule: Schedule
) -> StreamingQuery:
    """Maintain a profile per customer, upserting only those changed by each micro-batch.

    State is stored in RocksDB unless the session configures another state store provider.
    """
    profiles = facts.groupBy("customer_id").agg(
        count("*").alias("orders"),
        F.sum("quantity").alias("units"),
        total("sale").alias("spend"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        max_by("product_id", struct("order_date", "order_id")).alias("last_product_id"),
    )

    def stage_batch(txn: WriteTransaction, changed_df: DataFrame) -> None:
        txn.upsert(CUSTOMER_PROFILES, changed_df, ["customer_id"])

    create_tables(
        facts.sparkSession, output, {CUSTOMER_PROFILES: Table(profiles.schema)}
    )
    with unless_set(facts.sparkSession, ROCKSDB_STATE_SETTINGS):
        return publish_each_batch(profiles, output, schedule, stage_batch, "update")
