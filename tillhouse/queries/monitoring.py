"""Data quality queries that monitor loads for rejected rows, missing data and redated sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import audits, quality
from tillhouse.queries import inputs
from tillhouse.warehouse.star import Star


def reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed and return the reject rate per batch and reason."""
    return quality.reject_rates(inputs.clone_and_load_warehouse(spark, data_dir))


def master_data_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed and return the master IDs to add or correct, with blocked order counts."""
    return quality.master_data_backlog(inputs.clone_and_load_warehouse(spark, data_dir))


def refused_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed and return resubmitted orders whose values differ from the stored facts."""
    return quality.find_rejected_corrections(
        inputs.clone_and_load_warehouse(spark, data_dir)
    )


def order_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order ID ranges missing from both facts and feed, which may indicate data loss."""
    return quality.find_order_id_gaps(
        inputs.facts(spark, data_dir), inputs.feed(spark, data_dir)
    )


def redated_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report existing sales whose date changes because the loaded feed reuses their time ID."""
    after = Star.read(inputs.clone_and_load_warehouse(spark, data_dir).read)
    return audits.find_redated_time_ids(inputs.star(spark, data_dir), after)
