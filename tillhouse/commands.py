"""CLI command handlers. Each runs as one scheduled job, and its docstring is its help text."""

from __future__ import annotations

import configparser
from argparse import Namespace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tillhouse import schemas
from tillhouse.plans import quality, suite
from tillhouse.plans.refresh import (
    get_last_aggregated_snapshot,
    refresh_quarterly_totals,
)
from tillhouse.queries.catalogue import QUERIES
from tillhouse.sources import compaction
from tillhouse.sources.arrivals import DeliveryMarkers, stream_files
from tillhouse.sources.csv_files import read_csv
from tillhouse.sources.jdbc import Database
from tillhouse.sources.published import Snapshot
from tillhouse.sources.results import write_result
from tillhouse.streaming import totals
from tillhouse.streaming.loading import start_csv_load
from tillhouse.streaming.micro_batches import Schedule
from tillhouse.warehouse import export, integrity, loading
from tillhouse.warehouse.masters import Masters
from tillhouse.warehouse.sql import run_sql
from tillhouse.warehouse.star import STAR_TABLES, Star, create_warehouse, open_warehouse
from tillhouse.warehouse.takeover import import_warehouse

LIVE_TOTALS = (totals.QUARTERLY_SALES, totals.TOP_PRODUCTS, totals.CUSTOMER_PROFILES)


def _get_csv_inputs(args: Namespace) -> loading.CsvInputs:
    return loading.CsvInputs(args.transactions, args.products, args.customers)


def _read_masters(spark: SparkSession, args: Namespace) -> Masters:
    products_df = read_csv(spark, args.products, schemas.PRODUCT_MASTER)
    return Masters.resolve(
        products_df, read_csv(spark, args.customers, schemas.CUSTOMER_MASTER)
    )


def _read_star(spark: SparkSession, args: Namespace) -> Star:
    return Star.read(open_warehouse(spark, args.warehouse).read)


def _open_database(spark: SparkSession, args: Namespace) -> Database:
    settings = configparser.ConfigParser(interpolation=None)
    settings.optionxform = str
    with open(args.settings, encoding="utf-8") as file:
        settings.read_file(file)
    options = dict(settings["jdbc"])
    return Database(spark, options.pop("url"), options, args.connections)


def _show_summary(summary_df: DataFrame) -> None:
    summary_df.show(truncate=False)


def _preview_and_save(args: Namespace, name: str, df: DataFrame) -> None:
    """Show the first ``--rows`` rows, and write the full result if ``--output`` is set."""
    if args.output:
        write_result(df, args.output, name)
    df.show(args.rows, truncate=False)


def create(spark: SparkSession, args: Namespace) -> None:
    """Create an empty warehouse."""
    create_warehouse(spark, args.warehouse, args.replace)


def load(spark: SparkSession, args: Namespace) -> None:
    """Load CSV files in one batch."""
    loading.load_csv(spark, _get_csv_inputs(args), args.warehouse)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Load transaction CSV files as they arrive, optionally exporting each load downstream."""

    def export_downstream(warehouse: Snapshot, _batch_id: int | None = None) -> None:
        if args.new_facts:
            export.export_new_facts(warehouse, args.new_facts)
        if args.settings:
            export.sync_database(warehouse, _open_database(spark, args))

    # The previous run may have stopped after committing a load but before exporting it.
    export_downstream(create_warehouse(spark, args.warehouse))
    delivery_markers = None
    if args.announcements:
        delivery_markers = DeliveryMarkers(
            spark, args.announcements, args.deliveries_per_load
        )
    start_csv_load(
        spark,
        _get_csv_inputs(args),
        args.warehouse,
        Schedule(
            args.progress, args.drain, args.interval, after_publish=export_downstream
        ),
        delivery_markers,
        args.files_per_load,
        args.follow_masters,
    ).awaitTermination()


def live(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update an aggregate table from the new facts exported by a stream."""
    facts_df = stream_files(spark, args.new_facts, schemas.FACT_SALES)
    read_star = partial(_read_star, spark, args)
    schedule = Schedule(args.progress, args.drain, args.interval)
    start_query = {
        totals.QUARTERLY_SALES: partial(
            totals.start_quarterly_sales, facts_df, read_star
        ),
        totals.TOP_PRODUCTS: partial(totals.start_top_products, facts_df, read_star),
        totals.CUSTOMER_PROFILES: partial(totals.start_customer_profiles, facts_df),
    }[args.name]
    start_query(args.output, schedule).awaitTermination()


def announce(spark: SparkSession, args: Namespace) -> None:
    """Mark deliveries as complete so the stream can load them."""
    DeliveryMarkers(spark, args.announcements).announce(args.batch_no, args.empty)


def report(spark: SparkSession, args: Namespace) -> None:
    """Run the seven reports and write their results."""
    _show_summary(
        suite.summarize_reports(
            suite.run_reports(spark, args.warehouse, args.output, args.year)
        )
    )


def run(spark: SparkSession, args: Namespace) -> None:
    """Create the warehouse, load CSV files and write the seven reports."""
    results = suite.csv_to_reports(
        spark, _get_csv_inputs(args), args.warehouse, args.output, args.year
    )
    _show_summary(suite.summarize_reports(results))


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query and write its result, overwriting any previous one."""
    write_result(QUERIES[args.name](spark, args.data), args.output, args.name)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL over a warehouse's tables and view, or over stored results."""
    _preview_and_save(args, "answer", run_sql(spark, args.warehouse, args.statement))


def log(spark: SparkSession, args: Namespace) -> None:
    """Show loaded and rejected row counts for each delivery, latest first."""
    load_log_df = loading.load_log(open_warehouse(spark, args.warehouse))
    _preview_and_save(
        args, "load_log", load_log_df.orderBy("batch_no", ascending=False)
    )


def rejects(spark: SparkSession, args: Namespace) -> None:
    """Show the latest reject rates by reason, and the master ids blocking the most orders."""
    warehouse = open_warehouse(spark, args.warehouse)
    rates_df = quality.reject_rates(warehouse)
    backlog_df = quality.master_data_backlog(warehouse)
    _preview_and_save(
        args,
        "reject_rates",
        rates_df.orderBy(desc("batch_no"), desc("share"), "reason"),
    )
    _preview_and_save(
        args,
        "master_data_backlog",
        backlog_df.orderBy(desc("waiting_orders"), "member_id"),
    )


def retry(spark: SparkSession, args: Namespace) -> None:
    """Revalidate quarantined transactions against the current master data."""
    warehouse = open_warehouse(spark, args.warehouse)
    retried_df = loading.retry_rejects(
        warehouse, _read_masters(spark, args), args.reason
    )
    _show_summary(retried_df.fillna("accepted", "reason").groupBy("reason").count())


def check(spark: SparkSession, args: Namespace) -> int:
    """Count facts with no matching dimension row. Exit with status 1 if there are any."""
    violation_counts = (
        integrity.find_foreign_key_violations(_read_star(spark, args))
        .groupBy("dimension")
        .count()
        .collect()
    )
    for dimension, fact_count in violation_counts:
        print(f"{fact_count} facts lack their row in {dimension}")
    return 1 if violation_counts else 0


def repair(spark: SparkSession, args: Namespace) -> None:
    """Restore missing dimension rows from the master data and the fact table."""
    warehouse = open_warehouse(spark, args.warehouse)
    missing_df = integrity.repair_dimensions(warehouse, _read_masters(spark, args))
    _show_summary(missing_df.groupBy("dimension", "restored").count())


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Refresh the materialized quarterly store totals."""
    refresh_quarterly_totals(open_warehouse(spark, args.warehouse))


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small data folders and list the folders that are no longer referenced."""
    compacted = compaction.compact(spark, args.warehouse)
    for folder in compaction.find_unreferenced_folders(
        compacted, get_last_aggregated_snapshot(compacted)
    ):
        print(folder)


def dump(spark: SparkSession, args: Namespace) -> None:
    """Export the four star schema tables to plain Parquet folders."""
    _show_summary(
        export.control_totals(export.dump(_read_star(spark, args), args.output))
    )


def jdbc(spark: SparkSession, args: Namespace) -> int:
    """Sync the four star schema tables to a database. Exit with status 1 if row counts differ."""
    warehouse = open_warehouse(spark, args.warehouse)
    database = _open_database(spark, args)
    export.sync_database(warehouse, database, args.afresh)
    counts = {
        name: (database.count(name), warehouse.read(name).count())
        for name in STAR_TABLES
    }
    for name, (target_count, source_count) in counts.items():
        print(f"The database has {target_count} of {source_count} rows of {name}")
    return (
        0
        if all(
            target_count == source_count
            for target_count, source_count in counts.values()
        )
        else 1
    )


def takeover(spark: SparkSession, args: Namespace) -> None:
    """Import the four star schema tables from a database, replacing the warehouse's contents."""
    tables = {name: getattr(args, name) for name in STAR_TABLES}
    _show_summary(import_warehouse(_open_database(spark, args), tables, args.warehouse))
