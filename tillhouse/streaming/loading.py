"""Streaming ingestion: enrich, validate and store transactions as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.lookup import prune_lookup_table
from tillhouse.sources import files
from tillhouse.sources.arrivals import (
    DELIVERY_PREFIX,
    DeliveryMarkers,
    Deliveries,
    stream_files,
)
from tillhouse.sources.csv_files import RAW_LINE_SCHEMA
from tillhouse.sources.published import WriteTransaction
from tillhouse.sources.scratch import workspace
from tillhouse.streaming.micro_batches import (
    Schedule,
    publish_each_batch,
    publish_each_delivery,
    get_stream_id,
)
from tillhouse.warehouse.enrichment import enrich
from tillhouse.warehouse.loading import (
    CsvInputs,
    parse_csv_transactions,
    stage_csv_masters,
    stage_transactions,
)
from tillhouse.warehouse.masters import Masters, get_products_as_of
from tillhouse.warehouse.star import create_warehouse


def start_csv_load(
    spark: SparkSession,
    inputs: CsvInputs,
    root: str,
    schedule: Schedule,
    markers: DeliveryMarkers | None = None,
    files_per_batch: int | None = None,
    follow_masters: bool = False,
) -> StreamingQuery:
    """Load transaction CSV files into the warehouse at ``root`` as they arrive.

    With ``markers``, only complete deliveries are loaded and the result matches a batch load.
    Otherwise, files are loaded as they appear, each micro-batch counts as a delivery, and a
    ``batch_no=N`` folder fails the stream. Rows are never rejected for arriving late.

    Both master files are read at startup. With ``follow_masters``, they are checked before each
    micro-batch and reloaded if they have changed.
    """
    watched_paths = (inputs.products, inputs.customers) if follow_masters else ()

    def get_master_fingerprints() -> list:
        return [files.get_fingerprint(spark, path) for path in watched_paths]

    startup_txn = WriteTransaction(create_warehouse(spark, root))
    fingerprints, masters = get_master_fingerprints(), stage_csv_masters(
        startup_txn, inputs
    )
    startup_txn.publish()

    def stage_lines(txn: WriteTransaction, lines: DataFrame) -> None:
        nonlocal fingerprints, masters
        if get_master_fingerprints() != fingerprints:
            fingerprints, masters = get_master_fingerprints(), stage_csv_masters(
                txn, inputs
            )
        stage_transactions(
            txn, parse_csv_transactions(lines, default_batch_no=txn.version), masters
        )

    if markers is None:
        lines = stream_files(
            spark, inputs.transactions, RAW_LINE_SCHEMA, "text", files_per_batch
        )
        return publish_each_batch(
            _fail_on_delivery_files(lines), root, schedule, stage_lines
        )

    deliveries = Deliveries(spark, inputs.transactions, RAW_LINE_SCHEMA, "text")

    def stage_deliveries(txn: WriteTransaction, batch_nos: list[int]) -> None:
        stage_lines(txn, deliveries.read(batch_nos))

    return publish_each_delivery(
        markers, [deliveries], root, schedule, stage_deliveries
    )


def _fail_on_delivery_files(lines: DataFrame) -> DataFrame:
    """Fail on files from a numbered delivery, which may be incomplete without a marker."""
    is_delivery_file = col("_metadata.file_path").contains(f"/{DELIVERY_PREFIX}")
    error = raise_error(
        f"Folders {DELIVERY_PREFIX}N can only be streamed with announcements."
    )
    return lines.select(
        when(is_delivery_file, error).otherwise(col("raw_line")).alias("raw_line")
    )


def start_feed_load(
    feed: Deliveries,
    markers: DeliveryMarkers,
    masters: Masters,
    root: str,
    schedule: Schedule,
    product_updates: Deliveries | None = None,
) -> StreamingQuery:
    """Load deliveries of transactions that are already split into fields.

    ``product_updates`` is reloaded for every micro-batch, so an update applies to transactions in
    the same and later deliveries without a restart. Existing sales are not repriced.
    """
    create_warehouse(feed.spark, root)

    def stage_deliveries(txn: WriteTransaction, batch_nos: list[int]) -> None:
        transactions = feed.read(batch_nos)
        if product_updates is None:
            stage_transactions(txn, transactions, masters)
            return
        master, updates = (
            prune_lookup_table(df, transactions, ("product_id",))
            for df in (masters.products, product_updates.read())
        )
        with workspace(feed.spark) as materialize_temp:
            products = materialize_temp(get_products_as_of(master, updates, batch_nos))
            stage_transactions(txn, transactions, Masters(products, masters.customers))

    sources = [feed, product_updates] if product_updates else [feed]
    return publish_each_delivery(markers, sources, root, schedule, stage_deliveries)


def start_enrichment(
    transactions: DataFrame, masters: Masters, output: str, schedule: Schedule
) -> StreamingQuery:
    """Join a stream of transactions with both masters and append it to a plain Parquet folder.

    Each micro-batch uses a batch join, so hot keys are detected per batch and a large master is
    only scanned against a small batch's keys. Output is written atomically to a
    ``micro_batch=...`` subfolder, which makes replays idempotent.
    """
    spark = transactions.sparkSession

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_path = f"{output}/micro_batch={get_stream_id(spark)}-{batch_id}"
        if not files.exists(spark, batch_path):
            with files.appearing_whole(spark, batch_path) as staging_path:
                enrich(batch_df, masters).write.parquet(staging_path)

    files.make_folder(spark, output)
    return schedule.writer(transactions).foreachBatch(write_batch).start()
