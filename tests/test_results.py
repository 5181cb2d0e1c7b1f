"""Tests for job outputs in caller-specified directories, read back as an external tool would."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.support import sort_rows, collect_sorted
from tillhouse.queries import inputs
from tillhouse.sources.dataset import read_table
from tillhouse.sources.results import write_result, write_results
from tillhouse.warehouse import enrichment, history, validation
from tillhouse.warehouse.masters import store_resolved


def read_with_pyarrow(path, columns=None):
    return sort_rows(
        row.values() for row in pq.read_table(path, columns=columns).to_pylist()
    )


def test_failed_write_preserves_existing_results(spark, tmp_path):
    write_result(spark.range(1), str(tmp_path), "first")
    with pytest.raises(KeyError):
        write_results(
            spark, str(tmp_path), {"first": lambda: spark.range(5), "next": {}.popitem}
        )
    assert read_with_pyarrow(tmp_path / "first") == [(0,)]


def test_every_transaction_is_enriched_or_rejected(spark, odd_data, tmp_path):
    feed_df = inputs.feed(spark, odd_data)
    masters = inputs.masters(spark, odd_data)
    enriched_df = enrichment.enrich_or_reject(feed_df, masters, str(tmp_path)).select(
        *feed_df.columns
    )
    rejected_rows = read_with_pyarrow(
        tmp_path / "rejects", [*feed_df.columns, "reason"]
    )
    assert sort_rows(
        collect_sorted(enriched_df) + [row[:-1] for row in rejected_rows]
    ) == collect_sorted(feed_df)
    known_product_ids = {row.product_id for row in masters.products.collect()}
    reasons = {(row[2] in known_product_ids, row[-1]) for row in rejected_rows}
    assert reasons == {(False, "unknown_product"), (True, "unknown_customer")}


def test_validation_quarantines_exactly_the_rejected_rows(spark, odd_data, tmp_path):
    tables = (
        read(spark, odd_data) for read in (inputs.feed, inputs.masters, inputs.facts)
    )
    outcomes_df = validation.validate(*tables, str(tmp_path))
    rejected_rows = read_with_pyarrow(
        tmp_path / "rejects", [*outcomes_df.columns[:-1], "reason"]
    )
    assert (
        rejected_rows
        == collect_sorted(outcomes_df.filter("outcome != 'accepted'"))
        != []
    )


def test_master_resolution_deduplicates_and_quarantines_conflicting_or_invalid_rows(
    spark, tmp_path
):
    rows = [
        (1, "A", "F"),
        (1, "A", "F"),
        (2, "B", "M"),
        (2, "b", "M"),
        (None, "C", None),
    ]
    master_df = spark.createDataFrame(
        rows, "customer_id bigint, customer_name string, gender string"
    )
    store_resolved(master_df, str(tmp_path), "customers")
    assert read_with_pyarrow(tmp_path / "customers") == [(1, "A", "F")]
    assert read_with_pyarrow(tmp_path / "customers_rejects", ["raw_row", "reason"]) == [
        (",C,", "bad_number"),
        ("2,B,M", "duplicate_key"),
        ("2,b,M", "duplicate_key"),
    ]


def test_orders_join_dimension_versions_as_of_their_batch(spark, odd_data, tmp_path):
    schema = "customer_id bigint, customer_name string, gender string"
    updates = [(1, "A", "F", 2), (1, "a", "F", 3), (1, "X", "F", 4), (1, "Y", "F", 4)]
    customer_history_df = history.build_member_history(
        spark.createDataFrame([(1, "A", "F")], schema),
        spark.createDataFrame([*updates, (1, "A", "F", 5)], f"{schema}, batch_no int"),
    )
    raw_product_tables = (
        read_table(spark, odd_data, name)
        for name in ("product_master", "product_updates")
    )
    orders_df = spark.range(1, 7).selectExpr(
        "id AS order_id",
        "int(id) AS batch_no",
        "1L product_id",
        "1L customer_id",
        "1.00 sale",
    )
    product_history_df = history.build_product_history(*raw_product_tables)
    history.publish_point_in_time_sales(
        orders_df, product_history_df, customer_history_df, str(tmp_path)
    )
    assert read_with_pyarrow(tmp_path / history.PRODUCT_HISTORY) == collect_sorted(
        product_history_df
    )
    assert read_with_pyarrow(tmp_path / history.CUSTOMER_HISTORY) == [
        (1, 1, None, 3, "A", "F"),
        (1, 2, 3, 5, "a", "F"),
        (1, 3, 5, None, "A", "F"),
    ]
    sales = read_with_pyarrow(
        tmp_path / history.POINT_IN_TIME_SALES, ["batch_no", "customer_version"]
    )
    assert sales == [(1, 1), (2, 1), (3, 2), (4, 2), (5, 3), (6, 3)]
