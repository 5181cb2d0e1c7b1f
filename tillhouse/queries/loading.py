"""Batch queries that create, load, maintain and export the warehouse."""

from __future__ import annotations

import dataclasses
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from tillhouse.operators.stacking import union_with_source_label
from tillhouse.queries import inputs
from tillhouse.schemas import TEXT
from tillhouse.session import run_concurrently
from tillhouse.sources.compaction import compact
from tillhouse.sources.dataset import read_table
from tillhouse.sources.jdbc import SETTINGS_PREFIX, Database
from tillhouse.sources.published import WriteTransaction, Snapshot
from tillhouse.sources.results import write_result
from tillhouse.sources.scratch import generate_scratch_path, temporary_folder
from tillhouse.warehouse import (
    dimensions,
    export,
    history,
    integrity,
    loading,
    takeover,
    validation,
)
from tillhouse.warehouse.masters import Masters, get_latest_members
from tillhouse.warehouse.star import (
    CUSTOMER_TABLE,
    TIME_TABLE,
    FACT_TABLE,
    PRODUCT_TABLE,
    STAR_TABLES,
    Star,
    read_all_rejects,
    create_warehouse,
)


def _load_csv(spark: SparkSession, data_dir: str) -> Snapshot:
    root = generate_scratch_path(spark, "warehouse")
    return loading.load_csv(spark, inputs.prepare_csv_inputs(spark, data_dir), root)


def create_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the star schema and return its columns, keys and row counts at each stage.

    Rows are counted after creating the warehouse, after populating it and creating it again
    (which preserves the data), and after replacing it.
    """
    root = generate_scratch_path(spark, "warehouse")
    stages = {"rows_new": create_warehouse(spark, root)}
    transaction = WriteTransaction(stages["rows_new"])
    tables = inputs.star(spark, data_dir).by_name()
    run_concurrently(
        spark, [partial(transaction.append, *entry) for entry in tables.items()]
    )
    transaction.publish()
    stages["rows_kept"] = create_warehouse(spark, root)
    stages["rows_replaced"] = final_snapshot = create_warehouse(
        spark, root, replace=True
    )
    Star.read(final_snapshot.read).register_views()

    def describe_table(name: str) -> DataFrame:
        table = final_snapshot.tables[name]
        columns = [
            struct(
                lit(column.name).alias("column_name"),
                lit(position).alias("position"),
                lit(column.dataType.simpleString()).alias("data_type"),
                lit(column.name in table.key).alias("is_key"),
                lit(table.refers_to.get(column.name)).cast(TEXT).alias("refers_to"),
            )
            for position, column in enumerate(spark.table(name).schema, start=1)
        ]
        df = union_with_source_label(
            "stage", {stage: s.read(name) for stage, s in stages.items()}
        )
        counts_df = df.agg(
            *(count_if(col("stage") == stage).alias(stage) for stage in stages)
        )
        return counts_df.select(inline(array(*columns)), *stages)

    return union_with_source_label(
        "table_name", {name: describe_table(name) for name in STAR_TABLES}
    )


def load_warehouse_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files into an empty warehouse and return facts joined to their dimensions."""
    return Star.read(_load_csv(spark, data_dir).read).wide()


def quarantine_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files into an empty warehouse and return the rejected lines."""
    return read_all_rejects(_load_csv(spark, data_dir))


def load_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into a warehouse clone and return all facts left-joined to their dimensions."""
    snapshot = inputs.clone_and_load_warehouse(spark, data_dir)
    return Star.read(snapshot.read).wide("left")


def append_sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed and return only the appended facts, for incremental consumers."""
    before = inputs.warehouse_copy(spark, data_dir)
    return inputs.load_feed(before, data_dir).read_since(FACT_TABLE, before.version)


def scan_stored_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact table by name from a stored warehouse."""
    return inputs.warehouse_copy(spark, data_dir).read(FACT_TABLE)


def retry_unknown_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed, then retry ``unknown_product`` rejects against the latest product updates."""
    snapshot = inputs.clone_and_load_warehouse(spark, data_dir)
    products_df = get_latest_members(read_table(spark, data_dir, "product_updates"))
    masters = Masters(products_df, inputs.masters(spark, data_dir).customers)
    quantity = col("units").alias("quantity")
    return loading.retry_rejects(snapshot, masters, "unknown_product").select(
        "order_id", "product_id", "batch_no", quantity, validation.outcome(), "sale"
    )


def retry_unknown_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed, then retry ``unknown_customer`` rejects against the latest customer updates."""
    before = inputs.clone_and_load_warehouse(spark, data_dir)
    customers_df = get_latest_members(read_table(spark, data_dir, "customer_updates"))
    masters = Masters(inputs.masters(spark, data_dir).products, customers_df)
    quantity = col("units").alias("quantity")
    retried_df = loading.retry_rejects(before, masters, "unknown_customer").select(
        "order_id", "customer_id", "batch_no", quantity, validation.outcome()
    )
    after = Snapshot.open(spark, before.root)
    increment = dataclasses.replace(
        Star.read(after.read), facts=after.read_since(FACT_TABLE, before.version)
    )
    appended_df = increment.wide().select(
        "order_id", "sale", "customer_name", "gender", "orderdate"
    )
    accepted_df = retried_df.filter("outcome = 'accepted'").join(
        appended_df, "order_id", "left"
    )
    return accepted_df.unionByName(
        retried_df.filter("outcome != 'accepted'"), allowMissingColumns=True
    )


def compact_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed, compact the resulting small directories and return the control totals."""
    snapshot = inputs.clone_and_load_warehouse(spark, data_dir)
    return export.control_totals(Star.read(compact(spark, snapshot.root).read))


def upsert_product_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the product updates and return the product dimension with each row's change type."""
    before = inputs.warehouse_copy(spark, data_dir)
    after = dimensions.merge_product_updates(
        before, read_table(spark, data_dir, "product_updates")
    )
    return dimensions.label_changes(
        before.read(PRODUCT_TABLE), after.read(PRODUCT_TABLE)
    )


def upsert_customer_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's customers and return the customer dimension with each row's change type."""
    before = inputs.warehouse_copy(spark, data_dir)
    master_df = read_table(spark, data_dir, "customer_master")
    after = dimensions.merge_customers(before, master_df, inputs.feed(spark, data_dir))
    return dimensions.label_changes(
        before.read(CUSTOMER_TABLE), after.read(CUSTOMER_TABLE)
    )


def upsert_time_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's time IDs and return the time dimension with each row's change type."""
    before = inputs.warehouse_copy(spark, data_dir)
    after = dimensions.merge_time_ids(before, inputs.feed(spark, data_dir))
    return dimensions.label_changes(before.read(TIME_TABLE), after.read(TIME_TABLE))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts that reference a missing time, product or customer row."""
    return integrity.find_foreign_key_violations(inputs.star(spark, data_dir))


def repair_missing_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore missing dimension rows in a warehouse clone and report each missing ID."""
    warehouse = inputs.warehouse_copy(spark, data_dir)
    return integrity.repair_dimensions(warehouse, inputs.masters(spark, data_dir))


def master_dimension_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between the product dimension and the current product master."""
    master_df = read_table(spark, data_dir, "product_master")
    return dimensions.find_product_mismatches(
        read_table(spark, data_dir, PRODUCT_TABLE), master_df
    )


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 product history, preserving versions that the dimension overwrites."""
    master_df = read_table(spark, data_dir, "product_master")
    updates_df = read_table(spark, data_dir, "product_updates")
    history_df = history.build_product_history(master_df, updates_df)
    return write_result(
        history_df, generate_scratch_path(spark, "history"), history.PRODUCT_HISTORY
    )


def point_in_time_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each accepted order with its product and customer attributes as of its batch."""
    read_input = partial(read_table, spark, data_dir)
    products_df = history.build_product_history(
        read_input("product_master"), read_input("product_updates")
    )
    customers_df = history.build_member_history(
        read_input("customer_master"), read_input("customer_updates")
    )
    feed_df = inputs.feed(spark, data_dir)
    masters = inputs.masters(spark, data_dir)
    with temporary_folder(spark) as temp_dir:
        validated_df = validation.judge(
            feed_df, masters, read_input(FACT_TABLE), temp_dir, keep_text=False
        )
        accepted_df = validated_df.filter("reason IS NULL")
        output_dir = generate_scratch_path(spark, "history")
        return history.publish_point_in_time_sales(
            accepted_df, products_df, customers_df, output_dir
        )


def join_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a denormalized sales table with all dimension attributes."""
    return export.publish_wide_sales(
        inputs.star(spark, data_dir), generate_scratch_path(spark, "wide")
    )


def dump_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump the star schema tables to files, read them back and return every row as text."""
    dumped_star = export.dump(
        inputs.star(spark, data_dir), generate_scratch_path(spark, "dump")
    )
    return export.rows_as_text(dumped_star)


def sink_jdbc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema over JDBC and return the control totals of the target tables."""
    database = _get_database(spark, data_dir, "export")
    return export.control_totals(
        export.export_to_database(inputs.star(spark, data_dir), database)
    )


def sync_jdbc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the warehouse over JDBC, load the feed and sync the changes.

    Return every database row with its change type.
    """
    before = inputs.warehouse_copy(spark, data_dir)
    database = _get_database(spark, data_dir, "sync")
    initial_sync = export.sync_database(before, database)
    incremental_sync = export.sync_database(
        inputs.load_feed(before, data_dir), database
    )

    df = export.rows_as_text(export.read_from_database(database))
    join_keys = ["table_name", "row_key"]
    for flag, star in {"exported": initial_sync, "sent": incremental_sync}.items():
        flagged_df = export.rows_as_text(star).select(*join_keys, lit(True).alias(flag))
        df = df.join(flagged_df, join_keys, "left")
    change_type = when(col("sent").isNull(), "unchanged").when(
        col("exported"), "updated"
    )
    return df.select(
        *join_keys, "fields", change_type.otherwise("inserted").alias("change")
    )


def import_warehouse_jdbc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the star schema tables over JDBC and return a reconciliation report."""
    database = _get_database(spark, data_dir, "import")
    tables = inputs.prepare_database_tables(database, data_dir)
    return takeover.import_warehouse(
        database, tables, generate_scratch_path(spark, "warehouse")
    )


def _get_database(spark: SparkSession, data_dir: str, purpose: str) -> Database:
    """Return the database configured by the ``spark.tillhouse.jdbc.*`` settings.

    If ``url`` is unset in a local session, fall back to an in-memory Derby database, which is not
    visible to other processes.
    """
    if spark.conf.get(f"{SETTINGS_PREFIX}url", None):
        return Database.from_settings(spark)
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SETTINGS_PREFIX}url to a database that all executors can reach."
        )
    url = f"jdbc:derby:memory:{purpose}{uuid.uuid5(uuid.NAMESPACE_URL, data_dir).hex};create=true"
    # Disable transactions so Derby does not accumulate a lock per row during parallel inserts.
    return Database.from_settings(spark, url=url, isolationLevel="NONE")
