"""Tests for load audits, using a synthetic feed with hand-calculated expected results."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.awkward_data import make_time_row
from tests.support import make_fact_row, collect_sorted, write_dataset
from tillhouse.plans import audits, quality
from tillhouse.queries import inputs, monitoring
from tillhouse.warehouse.star import Star

MARCH = "2020-03-01 10:00:00"
APRIL = "2020-04-01 10:00:00"

# Products 2 and 3 and customer 2 are intentionally invalid. ID 9 is in neither master table.
TABLES = {
    "product_master": [
        (1, "Kettle", "2.00", 1, "Acme", 1, "North"),
        (2, "Lamp", "N/A", 1, "Acme", 1, "North"),
        (3, "x" * 256, "2.00", 1, "Acme", 1, "North"),
        (4, "Yacht", "99999999", 1, "Acme", 1, "North"),
    ],
    "customer_master": [(1, "A", "F"), (2, None, "F")],
    "dim_time": [
        make_time_row(1, datetime(2019, 1, 1)),
        make_time_row(2, datetime(2019, 1, 2)),
    ],
    "fact_sales": [
        make_fact_row(1, "2019-01-01", sale="5.00"),
        make_fact_row(2, "2019-01-01", sale="7.00"),
    ],
    "transaction_feed": [
        (5, MARCH, 1, "1", 1, 1, 1),
        (6, MARCH, 3, "1", 1, 1, 1),
        (7, MARCH, 3, "1", 2, 1, 1),
        (8, MARCH, 9, "1", 1, 1, 1),
        (5, MARCH, 1, "4", 1, 1, 2),
        (5, MARCH, 1, "1", 1, 1, 2),
        (7, MARCH, 3, "1", 2, 1, 2),
        (8, APRIL, 1, "1", 1, 2, 2),
        (9, APRIL, 9, "1", 9, 2, 2),
        (10, APRIL, 2, "1", 1, 2, 2),
        (12, APRIL, 4, "2000000", 1, 2, 2),
        (13, "never", 9, "1", 1, 2, 2),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("monitored"), **TABLES)


@pytest.fixture(scope="module")
def loaded(spark, data_dir):
    return inputs.clone_and_load_warehouse(spark, data_dir)


def test_reject_rates(loaded):
    assert collect_sorted(quality.reject_rates(loaded)) == [
        (1, "column_rule", 2, 4, 0.5),
        (1, "unknown_product", 1, 4, 0.25),
        (2, "bad_date", 1, 8, 0.125),
        (2, "bad_price", 1, 8, 0.125),
        (2, "column_rule", 2, 8, 0.25),
        (2, "duplicate_key", 2, 8, 0.25),
        (2, "unknown_product", 1, 8, 0.125),
    ]


def test_backlog_lists_invalid_and_missing_master_records_but_not_sale_overflows(
    loaded,
):
    assert collect_sorted(quality.master_data_backlog(loaded)) == [
        ("customers", "column_rule", 2, 1, 1),
        ("customers", "unknown_customer", 9, 1, 2),
        ("products", "bad_price", 2, 1, 2),
        ("products", "column_rule", 3, 2, 1),
        ("products", "unknown_product", 9, 1, 2),
    ]


def test_rejected_corrections_include_only_duplicates_with_changed_values(loaded):
    assert collect_sorted(quality.find_rejected_corrections(loaded)) == [
        (5, 2, "quantity", 1)
    ]


def test_order_id_gaps(spark, data_dir):
    assert collect_sorted(monitoring.order_id_gaps(spark, data_dir)) == [
        (2, 5, 2),
        (10, 12, 1),
    ]


def test_redated_time_ids_are_reported_with_or_without_prior_sales(
    spark, data_dir, loaded
):
    redated_df = audits.find_redated_time_ids(
        inputs.star(spark, data_dir), Star.read(loaded.read)
    )
    assert collect_sorted(redated_df) == [
        (1, date(2019, 1, 1), date(2020, 3, 1), 2, Decimal("12.00")),
        (2, date(2019, 1, 2), date(2020, 4, 1), 0, Decimal("0.00")),
    ]
