"""Streaming jobs that process all available input and return their persisted output."""

from __future__ import annotations

import dataclasses
from collections.abc import Callable
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse import schemas
from tillhouse.queries import inputs
from tillhouse.session import run_concurrently
from tillhouse.sources.arrivals import Deliveries, stream_files
from tillhouse.sources.csv_files import RAW_LINE_SCHEMA, split_lines
from tillhouse.sources.dataset import read_table
from tillhouse.sources.published import Snapshot
from tillhouse.sources.scratch import generate_scratch_path
from tillhouse.streaming import feed, live_reports, loading, totals
from tillhouse.streaming.micro_batches import Schedule
from tillhouse.warehouse.enrichment import enrich
from tillhouse.warehouse.loading import load_log
from tillhouse.warehouse.star import FACT_TABLE, Star


def _await_snapshot(spark: SparkSession, stream: StreamingQuery, root: str) -> Snapshot:
    stream.awaitTermination()
    return Snapshot.open(spark, root)


def _prepare_feed_load(
    spark: SparkSession, data_dir: str, product_updates: Deliveries | None = None
) -> tuple[Snapshot, Callable[[Schedule], StreamingQuery]]:
    """Return a warehouse copy and a function that starts or resumes loading the feed into it."""
    warehouse = inputs.warehouse_copy(spark, data_dir)
    deliveries, masters = run_concurrently(
        spark,
        [
            lambda: inputs.deliveries(spark, data_dir),
            inputs.masters(spark, data_dir).frozen,
        ],
    )
    markers = inputs.create_delivery_markers(deliveries)

    def start_load(schedule: Schedule) -> StreamingQuery:
        return loading.start_feed_load(
            deliveries, markers, masters, warehouse.root, schedule, product_updates
        )

    return warehouse, start_load


def stream_load_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the CSV deliveries into an empty warehouse and return the denormalized facts."""
    csv_inputs = inputs.prepare_csv_inputs(spark, data_dir)
    root = generate_scratch_path(spark, "warehouse")
    markers = inputs.create_delivery_markers(
        Deliveries(spark, csv_inputs.transactions, RAW_LINE_SCHEMA, "text")
    )
    query = loading.start_csv_load(
        spark, csv_inputs, root, inputs.create_available_now_schedule(spark), markers
    )
    return Star.read(_await_snapshot(spark, query, root).read).wide()


def stream_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all pending deliveries, stop, and return load and reject metrics for each."""
    before, start_load = _prepare_feed_load(spark, data_dir)
    return load_log(
        _await_snapshot(
            spark, start_load(inputs.create_available_now_schedule(spark)), before.root
        )
    )


def stream_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery by injecting a failure into the load, then resume it and return all facts.

    The first micro-batch fails after its rows are published but before Spark commits it to the
    checkpoint. The load is then restarted to completion, and once more with no new input.
    """
    before, start_load = _prepare_feed_load(spark, data_dir)
    schedule = inputs.create_available_now_schedule(spark)
    message = "Stopped on purpose by the recovery drill."

    def inject_failure(_warehouse: Snapshot, _batch_id: int) -> None:
        raise InterruptedError(message)

    try:
        start_load(
            dataclasses.replace(schedule, after_publish=inject_failure)
        ).awaitTermination()
    except StreamingQueryException as exc:
        if message not in str(exc):
            raise
    start_load(schedule).awaitTermination()
    star = Star.read(_await_snapshot(spark, start_load(schedule), before.root).read)
    attributes = ["product_price", "customer_name", "orderdate"]
    return (
        star.keeping(*attributes).wide("left").select(*star.facts.columns, *attributes)
    )


def stream_load_master_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed while applying product updates and return the new facts."""
    updates = inputs.deliveries(spark, data_dir, "product_updates")
    before, start_load = _prepare_feed_load(spark, data_dir, updates)
    after = _await_snapshot(
        spark, start_load(inputs.create_available_now_schedule(spark)), before.root
    )
    incremental_star = dataclasses.replace(
        Star.read(after.read), facts=after.read_since(FACT_TABLE, before.version)
    )
    attributes = ["product_name", "product_price", "store_id"]
    return incremental_star.orders(attributes).select(
        "order_id", "product_id", "quantity", "sale", *attributes
    )


def report_during_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the reports repeatedly while the feed is loading and return the results of each run."""
    before, start_load = _prepare_feed_load(spark, data_dir)
    query = start_load(inputs.create_available_now_schedule(spark))
    try:
        return live_reports.report_during_load(
            query, before, generate_scratch_path(spark, "reports")
        )
    finally:
        query.stop()


def stream_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive incoming transaction CSV files as Parquet, keeping their fields as strings."""
    input_path = inputs.csv_folder(spark, data_dir, "transaction_csv")
    line_schema = schemas.build_schema(RAW_LINE_SCHEMA, batch_no=schemas.INT)
    lines_df = stream_files(spark, input_path, line_schema, "text")
    transactions_df = split_lines(lines_df, schemas.TRANSACTIONS)
    archive_path = generate_scratch_path(spark, "archive")
    inputs.create_available_now_schedule(spark).writer(transactions_df).format(
        "parquet"
    ).start(archive_path).awaitTermination()
    return spark.read.schema(transactions_df.schema).parquet(archive_path)


def stream_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the streaming feed with product and customer master data and return the output."""
    masters = inputs.masters(spark, data_dir).frozen()
    output_path = generate_scratch_path(spark, "enriched")
    feed_df = inputs.read_table_stream(spark, data_dir, "transaction_feed")
    loading.start_enrichment(
        feed_df, masters, output_path, inputs.create_available_now_schedule(spark)
    ).awaitTermination()
    return spark.read.schema(enrich(feed_df, masters).schema).parquet(
        output_path, recursiveFileLookup=True
    )


def stream_dedup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the streaming feed, keeping the first row for each order ID."""
    orders = inputs.deliveries(spark, data_dir)
    output_path = generate_scratch_path(spark, "orders")
    schedule = inputs.create_available_now_schedule(spark)
    query = feed.start_order_dedup(
        orders, inputs.create_delivery_markers(orders), output_path, schedule
    )
    return _await_snapshot(spark, query, output_path).read(feed.FIRST_ARRIVALS)


def stream_wait_for_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer each transaction until its product arrives and return its status and release batch."""
    orders = inputs.deliveries(spark, data_dir)
    output_path = generate_scratch_path(spark, "waiting")
    updates = inputs.deliveries(spark, data_dir, "product_updates")
    markers = inputs.create_delivery_markers(orders, updates)
    products_df = read_table(spark, data_dir, "product_master")
    schedule = inputs.create_available_now_schedule(spark)
    query = feed.start_pending_product_buffer(
        orders, updates, markers, products_df, output_path, schedule
    )
    snapshot = _await_snapshot(spark, query, output_path)
    pending_df = feed.get_pending_transactions(snapshot).withColumn(
        "status", lit("pending")
    )
    return (
        snapshot.read(feed.RELEASED)
        .unionByName(pending_df, allowMissingColumns=True)
        .select(
            "order_id",
            "product_id",
            "batch_no",
            "status",
            "released_batch",
            "product_name",
        )
    )


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure order lateness per delivery against the latest event time in earlier deliveries."""
    orders = inputs.deliveries(spark, data_dir)
    output_path = generate_scratch_path(spark, "lateness")
    schedule = inputs.create_available_now_schedule(spark)
    query = feed.start_lateness_monitor(
        orders, inputs.create_delivery_markers(orders), output_path, schedule
    )
    return _await_snapshot(spark, query, output_path).read(feed.LATENESS)


def stream_store_quarterly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running order counts and revenue by store and quarter from the fact stream."""
    facts_df = inputs.read_table_stream(spark, data_dir, FACT_TABLE)
    output_path = generate_scratch_path(spark, "totals")
    read_star = partial(inputs.star, spark, data_dir)
    query = totals.start_quarterly_sales(
        facts_df, read_star, output_path, inputs.create_available_now_schedule(spark)
    )
    return _await_snapshot(spark, query, output_path).read(totals.QUARTERLY_SALES)


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each store's top ten products by revenue from the fact stream."""
    facts_df = inputs.read_table_stream(spark, data_dir, FACT_TABLE)
    output_path = generate_scratch_path(spark, "totals")
    read_star = partial(inputs.star, spark, data_dir)
    query = totals.start_top_products(
        facts_df, read_star, output_path, inputs.create_available_now_schedule(spark)
    )
    return _await_snapshot(spark, query, output_path).read(totals.TOP_PRODUCTS)


def stream_hourly_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate provisional revenue by store and hour directly from the streaming feed."""
    feed_df = inputs.read_table_stream(spark, data_dir, "transaction_feed")
    products_df = read_table(spark, data_dir, "product_master")
    output_path = generate_scratch_path(spark, "totals")
    query = totals.start_hourly_takings(
        feed_df, products_df, output_path, inputs.create_available_now_schedule(spark)
    )
    return _await_snapshot(spark, query, output_path).read(totals.HOURLY_REVENUE)


def stream_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running profile for each customer from the fact stream."""
    facts_df = inputs.read_table_stream(spark, data_dir, FACT_TABLE)
    output_path = generate_scratch_path(spark, "profiles")
    query = totals.start_customer_profiles(
        facts_df, output_path, inputs.create_available_now_schedule(spark)
    )
    return _await_snapshot(spark, query, output_path).read(totals.CUSTOMER_PROFILES)
