"""Streaming jobs that deduplicate, buffer and monitor deliveries of the raw transaction feed.

Their state must never expire, so it is kept in published tables rather than in a watermarked
state store.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import from_seconds, to_seconds
from tillhouse.functions.parsing import parse_order_date
from tillhouse.operators.dedup import first_per_key
from tillhouse.operators.lookup import get_shuffle_join_keys, lookup
from tillhouse.operators.skew import plan_salting
from tillhouse.schemas import (
    COUNT,
    ID,
    INT,
    TEXT,
    TRANSACTION_FEED,
    TIMESTAMP_NTZ,
    build_schema,
)
from tillhouse.session import cached, run_concurrently
from tillhouse.sources.arrivals import DeliveryMarkers, Deliveries
from tillhouse.sources.published import WriteTransaction, Snapshot, Table, create_tables
from tillhouse.streaming.micro_batches import Schedule, publish_each_delivery
from tillhouse.warehouse.masters import get_usable_updates, get_usable_rows

FIRST_ARRIVALS = "first_arrivals"
KNOWN_PRODUCTS = "known_products"
PENDING_TRANSACTIONS = "held"
RELEASED = "released"
LATENESS = "lateness"

_TABLES = {
    FIRST_ARRIVALS: TRANSACTION_FEED,
    KNOWN_PRODUCTS: build_schema(product_id=ID, known_from=INT, product_name=TEXT),
    PENDING_TRANSACTIONS: TRANSACTION_FEED,
    RELEASED: build_schema(
        TRANSACTION_FEED, status=TEXT, released_batch=INT, product_name=TEXT
    ),
    LATENESS: build_schema(
        batch_no=INT,
        dated_rows=COUNT,
        undated_rows=COUNT,
        newest_before=TIMESTAMP_NTZ,
        late_rows=COUNT,
        late_over_day=COUNT,
        late_over_month=COUNT,
        max_delay_seconds=COUNT,
    ),
}

_MAX_ORDER_SECOND = "newest_order_second"
_SECONDS_PER_DAY = 24 * 60 * 60


def _create_output_tables(
    feed: Deliveries, output: str, *names: str
) -> WriteTransaction:
    return WriteTransaction(
        create_tables(
            feed.spark, output, {name: Table(_TABLES[name]) for name in names}
        )
    )


def start_order_dedup(
    feed: Deliveries, markers: DeliveryMarkers, output: str, schedule: Schedule
) -> StreamingQuery:
    """Append the first row per order ID to ``first_arrivals``, however late duplicates arrive.

    Ties within a delivery are broken by the raw values in ascending order, nulls last.
    """
    order_by: list[Column | str] = ["batch_no"]
    for name in ("order_date", "time_id", "product_id", "customer_id", "quantity"):
        order_by += [col(name).isNull(), name]

    def stage_batch(txn: WriteTransaction, batch_nos: list[int]) -> None:
        incoming_df = feed.read(batch_nos).dropna(subset="order_id")
        seen_ids_df = txn.read(FIRST_ARRIVALS).select("order_id")
        deduped_df = first_per_key(incoming_df, ["order_id"], order_by)
        txn.append(
            FIRST_ARRIVALS,
            lookup(deduped_df, {"order_id": seen_ids_df}, "left_anti", saltings={}),
        )

    _create_output_tables(feed, output, FIRST_ARRIVALS)
    return publish_each_delivery(markers, [feed], output, schedule, stage_batch)


def start_pending_product_buffer(
    feed: Deliveries,
    product_updates: Deliveries,
    markers: DeliveryMarkers,
    product_master: DataFrame,
    output: str,
    schedule: Schedule,
) -> StreamingQuery:
    """Append each transaction to ``released`` as soon as its product is known.

    A product is known permanently from its first usable record, in the master or in an update.
    Each delivery marker covers the transactions and the product updates with that batch number.

    Transactions with an unknown product are buffered in ``held``. That table is append-only and
    is joined only to the products that are new in each micro-batch. Use
    :func:`get_pending_transactions` to find the transactions that are still pending.
    """

    def to_known_products(products_df: DataFrame, known_from: Column) -> DataFrame:
        return products_df.select(
            "product_id", known_from.alias("known_from"), "product_name"
        )

    def stage_batch(txn: WriteTransaction, batch_nos: list[int]) -> None:
        updates_df = to_known_products(
            get_usable_updates(product_updates.read(batch_nos)), col("batch_no")
        )
        first_updates_df = first_per_key(updates_df, ["product_id"], ["known_from"])
        existing_lookup = {"product_id": txn.read(KNOWN_PRODUCTS)}
        txn.append(
            KNOWN_PRODUCTS,
            lookup(first_updates_df, existing_lookup, "left_anti", saltings={}),
        )

        product_lookup = {("product_id",): txn.read(KNOWN_PRODUCTS)}
        incoming_df = feed.read(batch_nos).dropna(subset="product_id")
        saltings = plan_salting(incoming_df, get_shuffle_join_keys(product_lookup))
        resolved_df = lookup(
            txn.read(PENDING_TRANSACTIONS),
            {"product_id": txn.read_appended(KNOWN_PRODUCTS)},
        )
        is_product_late = col("known_from") > col("batch_no")
        released_df = resolved_df.unionByName(
            lookup(incoming_df, product_lookup, "inner", saltings)
        ).withColumns(
            {
                "status": when(is_product_late, "waited").otherwise("immediate"),
                "released_batch": greatest("batch_no", "known_from"),
            }
        )
        writes = [
            partial(txn.append, RELEASED, released_df),
            partial(
                txn.append,
                PENDING_TRANSACTIONS,
                lookup(incoming_df, product_lookup, "left_anti", saltings),
            ),
        ]
        run_concurrently(feed.spark, writes)

    init_txn = _create_output_tables(
        feed, output, KNOWN_PRODUCTS, PENDING_TRANSACTIONS, RELEASED
    )
    if not init_txn.tables[KNOWN_PRODUCTS].folders:
        null_batch_no = lit(None).cast(INT)
        init_txn.append(
            KNOWN_PRODUCTS,
            to_known_products(get_usable_rows(product_master), null_batch_no),
        )
        init_txn.publish()
    return publish_each_delivery(
        markers, [feed, product_updates], output, schedule, stage_batch
    )


def get_pending_transactions(snapshot: Snapshot) -> DataFrame:
    """Return rows buffered by :func:`start_pending_product_buffer` with no known product yet."""
    return lookup(
        snapshot.read(PENDING_TRANSACTIONS),
        {"product_id": snapshot.read(KNOWN_PRODUCTS)},
        "left_anti",
    )


def start_lateness_monitor(
    feed: Deliveries, markers: DeliveryMarkers, output: str, schedule: Schedule
) -> StreamingQuery:
    """Append late-arrival metrics for each delivery to ``lateness``.

    Lateness is measured against the maximum order time across all earlier deliveries. The metrics
    show what a one-day or one-month watermark would have dropped.
    """

    def stage_batch(txn: WriteTransaction, batch_nos: list[int]) -> None:
        event_time = to_seconds(parse_order_date(col("order_date"))).alias("second")
        with cached(
            feed.read(batch_nos).select("batch_no", event_time)
        ) as event_times_df:
            batch_max_times = (
                event_times_df.groupBy("batch_no")
                .agg(F.max("second"))
                .dropna()
                .collect()
            )
            high_watermark = lit(txn.progress.get(_MAX_ORDER_SECOND)).cast("long")
            for batch_no, max_time in sorted(batch_max_times):
                max_time = max(max_time, txn.progress.get(_MAX_ORDER_SECOND, max_time))
                high_watermark = when(col("batch_no") > batch_no, max_time).otherwise(
                    high_watermark
                )
                txn.progress[_MAX_ORDER_SECOND] = max_time
            txn.append(
                LATENESS,
                _compute_lateness_metrics(
                    event_times_df.withColumn("newest_before", high_watermark)
                ),
            )

    _create_output_tables(feed, output, LATENESS)
    return publish_each_delivery(markers, [feed], output, schedule, stage_batch)


def _compute_lateness_metrics(event_times_df: DataFrame) -> DataFrame:
    delay = col("newest_before") - col("second")
    return event_times_df.groupBy("batch_no").agg(
        count("second").alias("dated_rows"),
        count_if(col("second").isNull()).alias("undated_rows"),
        from_seconds(F.max("newest_before")).alias("newest_before"),
        count_if(delay > 0).alias("late_rows"),
        count_if(delay > _SECONDS_PER_DAY).alias("late_over_day"),
        count_if(delay > 30 * _SECONDS_PER_DAY).alias("late_over_month"),
        F.max(when(delay > 0, delay)).alias("max_delay_seconds"),
    )
