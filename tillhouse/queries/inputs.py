"""Prepare job inputs from the tables in a data directory.

The directory is never modified. Tables that represent files are written out as files, row for row.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.session import run_concurrently
from tillhouse.sources.arrivals import DeliveryMarkers, Deliveries, stream_files
from tillhouse.sources.dataset import read_table, get_table_path
from tillhouse.sources.jdbc import Database
from tillhouse.sources.published import Snapshot
from tillhouse.sources.scratch import generate_scratch_path
from tillhouse.streaming.micro_batches import Schedule
from tillhouse.warehouse.loading import CsvInputs, load_transactions
from tillhouse.warehouse.masters import Masters
from tillhouse.warehouse.star import FACT_TABLE, STAR_TABLES, Star, clone_warehouse
from tillhouse.warehouse.takeover import source_column

_FEED_SCHEMAS = {
    "transaction_feed": schemas.TRANSACTIONS,
    "product_updates": schemas.PRODUCT_MASTER,
}


def _get_star_reader(spark: SparkSession, data_dir: str) -> Callable[[str], DataFrame]:
    snapshot = Snapshot.open(spark, data_dir)
    return (
        snapshot.read
        if FACT_TABLE in snapshot.tables
        else partial(read_table, spark, data_dir)
    )


def star(spark: SparkSession, data_dir: str) -> Star:
    """Read the four star schema tables from a data directory or a stored warehouse."""
    return Star.read(_get_star_reader(spark, data_dir))


def warehouse_copy(spark: SparkSession, data_dir: str) -> Snapshot:
    """Clone the star schema into a new warehouse, so loads do not modify the source tables."""
    source_paths = {name: get_table_path(data_dir, name) for name in STAR_TABLES}
    return clone_warehouse(
        spark, generate_scratch_path(spark, "warehouse"), source_paths
    )


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed of incoming transactions."""
    return read_table(spark, data_dir, "transaction_feed")


def facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales fact table."""
    return _get_star_reader(spark, data_dir)(FACT_TABLE)


def read_raw_masters(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the raw master tables, keyed by ``products`` and ``customers``."""
    return {
        "products": read_table(spark, data_dir, "product_master"),
        "customers": read_table(spark, data_dir, "customer_master"),
    }


def masters(spark: SparkSession, data_dir: str) -> Masters:
    """Return the deduplicated product and customer master data."""
    return Masters.resolve(**read_raw_masters(spark, data_dir))


def load_feed(warehouse: Snapshot, data_dir: str) -> Snapshot:
    """Load the transaction feed into a warehouse using the product and customer master data."""
    spark = warehouse.spark
    return load_transactions(
        warehouse, feed(spark, data_dir), masters(spark, data_dir).frozen()
    )


def clone_and_load_warehouse(spark: SparkSession, data_dir: str) -> Snapshot:
    """Clone the warehouse and load the transaction feed into the clone."""
    return load_feed(warehouse_copy(spark, data_dir), data_dir)


def csv_folder(spark: SparkSession, data_dir: str, name: str) -> str:
    """Write a table of CSV lines to files, partitioned by batch if present, and return the path."""
    lines_df = read_table(spark, data_dir, name).drop("line_id")
    output_dir = generate_scratch_path(spark, name)
    lines_df.write.partitionBy(*lines_df.drop("raw_line").columns).text(output_dir)
    return output_dir


def prepare_csv_inputs(spark: SparkSession, data_dir: str) -> CsvInputs:
    """Write the transaction, product and customer CSV inputs to scratch directories."""
    names = ("transaction_csv", "product_csv", "customer_csv")
    return CsvInputs(
        *run_concurrently(
            spark, [partial(csv_folder, spark, data_dir, n) for n in names]
        )
    )


def prepare_database_tables(database: Database, data_dir: str) -> dict[str, str]:
    """Write the star schema to a database using legacy names and return the table name mapping."""
    legacy_names = {name: f"legacy_{name}" for name in STAR_TABLES}
    for name, df in star(database.spark, data_dir).by_name().items():
        columns = (source_column(column).upper() for column in df.columns)
        database.replace_table(legacy_names[name], df.toDF(*columns))
    return legacy_names


def deliveries(
    spark: SparkSession, data_dir: str, name: str = "transaction_feed"
) -> Deliveries:
    """Stage the transaction feed or product updates as Parquet, one partition per delivery."""
    output_dir = generate_scratch_path(spark, name)
    read_table(spark, data_dir, name).write.partitionBy("batch_no").parquet(output_dir)
    return Deliveries(spark, output_dir, _FEED_SCHEMAS[name])


def create_delivery_markers(*sources: Deliveries) -> DeliveryMarkers:
    """Create a delivery marker for every batch number found in any of the sources."""
    spark = sources[0].spark
    markers = DeliveryMarkers(spark, generate_scratch_path(spark, "announcements"))
    markers.announce(
        {batch_no for source in sources for batch_no in source.batch_nos()}
    )
    return markers


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's files as a streaming DataFrame."""
    # Use a glob pattern so the path can be either a single file or a directory.
    return stream_files(
        spark, get_table_path(data_dir, f"{{{name}}}"), schemas.DATASET[name]
    )


def create_available_now_schedule(spark: SparkSession) -> Schedule:
    """Create a schedule for a new stream that stops after processing all available input."""
    return Schedule(generate_scratch_path(spark, "progress"), drain=True)
