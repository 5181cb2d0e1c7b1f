"""Tests for warehouse loading and maintenance, checked against hand-computed values."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests import shop
from tests.support import (
    with_read_counter,
    make_df,
    sort_rows,
    collect_sorted,
    count_scanned_rows,
    run_sql,
    settings,
)
from tillhouse import schemas
from tillhouse.plans.refresh import QUARTERLY_TOTALS, refresh_quarterly_totals
from tillhouse.queries import inputs
from tillhouse.sources.compaction import compact
from tillhouse.sources.dataset import read_table
from tillhouse.warehouse import dimensions, integrity, loading
from tillhouse.warehouse.masters import Masters, get_latest_members
from tillhouse.warehouse.star import (
    CUSTOMER_TABLE,
    TIME_TABLE,
    FACT_TABLE,
    PRODUCT_TABLE,
    STAR_TABLES,
    TRANSACTION_REJECTS,
    Star,
    read_all_rejects,
    create_warehouse,
    open_warehouse,
)
from tillhouse.warehouse.validation import judge


def collect_star_tables(warehouse):
    return {name: collect_sorted(warehouse.read(name)) for name in STAR_TABLES}


@pytest.fixture(scope="module")
def first_load(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("shop")
    return loading.load_csv(spark, shop.write_inputs(folder), str(folder / "warehouse"))


@pytest.fixture(scope="module")
def second_load(spark, first_load, tmp_path_factory):
    repriced = shop.PRODUCTS.replace("20.00$", "22.00$")
    files = shop.write_inputs(
        tmp_path_factory.mktemp("later"), shop.SECOND_BATCH, repriced
    )
    return loading.load_csv(spark, files, first_load.root)


@pytest.fixture
def loaded(spark, odd_data):
    feed = inputs.feed(spark, odd_data)
    masters = inputs.masters(spark, odd_data)
    return loading.load_transactions(
        inputs.warehouse_copy(spark, odd_data), feed, masters
    )


def test_load_computes_sales_and_calendar_attributes(first_load):
    sales = Star.read(first_load.read).wide()
    assert collect_sorted(
        sales.select("order_id", "sale", "cal_week", "day_of_week")
    ) == [
        (1, Decimal("40.00"), 1, 6),
        (2, Decimal("20.00"), 1, 1),
        (3, Decimal("1299.99"), 26, 1),
        (4, Decimal("102.00"), 27, 2),
        (5, Decimal("2599.98"), 53, 2),
        (6, Decimal("60.00"), 0, 6),
        (7, Decimal("51.00"), 9, 7),
        (8, Decimal("1299.99"), 36, 5),
    ]


def test_rejected_lines_are_stored_with_reason(first_load):
    reasons = dict(read_all_rejects(first_load).select("raw_row", "reason").collect())
    assert [reasons.pop(line) for line in shop.FIRST_BATCH.splitlines()[9:]] == [
        "unknown_product",
        "unknown_customer",
        "bad_date",
        "bad_number",
        "bad_price",
        "malformed_row",
        "duplicate_key",
    ]
    assert not reasons


def test_dimensions_contain_only_keys_from_accepted_rows(first_load):
    keys = {
        name: [row[0] for row in rows]
        for name, rows in collect_star_tables(first_load).items()
    }
    assert keys[PRODUCT_TABLE] == [1, 2, 3]
    assert keys[CUSTOMER_TABLE] == [100, 101]
    assert keys[TIME_TABLE] == list(range(1, 9))


def test_incremental_load_upserts_dimensions_and_preserves_existing_facts(
    first_load, second_load
):
    new_fact = (15, datetime(2020, 2, 29, 10), 1, 1, 100, 1, Decimal("22.00"))
    assert collect_star_tables(second_load)[FACT_TABLE] == [
        *collect_star_tables(first_load)[FACT_TABLE],
        new_fact,
    ]
    assert collect_star_tables(second_load)[PRODUCT_TABLE][0][:3] == (
        1,
        "Kettle",
        Decimal("22.00"),
    )
    assert collect_star_tables(second_load)[TIME_TABLE][0] == (
        1,
        datetime(2020, 2, 29, 10),
        29,
        2,
        1,
        2020,
        9,
        7,
    )


def test_load_writes_only_changed_dimension_rows(first_load, second_load):
    changes = {
        name: second_load.read_since(name, first_load.version) for name in STAR_TABLES
    }
    keys = {name: [row[0] for row in df.collect()] for name, df in changes.items()}
    assert keys == {
        PRODUCT_TABLE: [1],
        CUSTOMER_TABLE: [],
        TIME_TABLE: [1],
        FACT_TABLE: [15],
    }


def make_masters(spark, *customer_ids):
    return Masters.resolve(
        make_df(spark, [(1, "P", "2", 1, "S", 1, "T")], schemas.PRODUCT_MASTER),
        make_df(
            spark, [(id_, "C", "F") for id_ in customer_ids], schemas.CUSTOMER_MASTER
        ),
    )


def test_year_filter_skips_other_years_after_backfill(spark, tmp_path):
    feed = spark.range(3 * 365 * 30).selectExpr(
        "xxhash64(id) AS order_id",
        "string(date'2017-01-01' + int(id DIV 30)) || ' 12:00:00' AS order_date",
        "1L AS product_id",
        "'1' AS quantity",
        "1L AS customer_id",
        "id DIV 30 AS time_id",
        "1 AS batch_no",
    )
    empty_warehouse = create_warehouse(spark, str(tmp_path))
    masters = make_masters(spark, 1)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        star = Star.read(loading.load_transactions(empty_warehouse, feed, masters).read)
    facts_2019 = star.during(col("cal_year") == 2019).facts
    assert facts_2019.count() == 365 * 30
    assert count_scanned_rows(facts_2019) < 0.55 * feed.count()


def test_retried_row_updates_time_dimension_unless_superseded(spark, tmp_path):
    rows = [
        (10, "2020-01-01 00:00:00", 1, "1", 2, 1, 1),
        (5, "2020-06-06 00:00:00", 1, "1", 1, 1, 6),
        (6, "2020-02-02 00:00:00", 1, "1", 1, 2, 2),
        (7, "2020-03-03 00:00:00", 1, "1", 2, 2, 2),
    ]
    empty_warehouse = create_warehouse(spark, str(tmp_path))
    feed = make_df(spark, rows, schemas.TRANSACTION_FEED)
    loaded = loading.load_transactions(empty_warehouse, feed, make_masters(spark, 1))
    loading.retry_rejects(loaded, make_masters(spark, 1, 2), "unknown_customer")
    days = [
        row[:2]
        for row in collect_star_tables(open_warehouse(spark, str(tmp_path)))[TIME_TABLE]
    ]
    assert days == [(1, datetime(2020, 6, 6)), (2, datetime(2020, 3, 3))]


def test_master_deduplication_compares_ids_as_integers(spark, tmp_path):
    # Synthetic bad rows: an equivalent duplicate, a key conflict, an invalid id and missing fields.
    customers = (
        shop.CUSTOMERS
        + '0100,"Customer A",Female\n101,Customer b,Male\n7.0,X,Male\n103\n'
    )
    files = shop.write_inputs(tmp_path, customers=customers)
    warehouse = loading.load_csv(spark, files, str(tmp_path / "warehouse"))
    assert collect_sorted(
        read_all_rejects(warehouse).filter("source = 'customers'").drop("source")
    ) == [
        ("101,Customer B,Male", "duplicate_key", None),
        ("101,Customer b,Male", "duplicate_key", None),
        ("103", "malformed_row", None),
        ("7.0,X,Male", "bad_number", None),
    ]
    assert collect_star_tables(warehouse)[CUSTOMER_TABLE] == [
        (100, "Customer A", "Female")
    ]


def test_order_deduplication_keeps_first_valid_row(spark, tmp_path):
    masters = Masters.resolve(
        make_df(spark, [(1, "P", "2", 1, "S", 1, "T")], schemas.PRODUCT_MASTER),
        make_df(spark, [(1, "C", "F"), (2, "x" * 51, "F")], schemas.CUSTOMER_MASTER),
    )
    cases = [
        ((1, "2020-01-01 00:00:00", 1, "1", 2, 1, 1), "column_rule"),
        ((1, "2020-01-02 00:00:00", 1, "1", 1, 1, 2), None),
        ((1, "2020-01-01 00:00:00", 1, "1", 1, 1, 3), "duplicate_key"),
        ((2, "2020-10-01 00:00:00", 1, "1", 1, 1, 1), "duplicate_key"),
        ((2, "2020-9-1 0:0:0", 1, "10", 1, 1, 1), "duplicate_key"),
        ((2, "2020-9-1 0:0:0", 1, "9", 1, 1, 1), None),
        ((2, "2020-9-1 0:0:0", 1, "9", 1, 1, 1), "duplicate_key"),
    ]
    feed = make_df(spark, [row for row, _ in cases], schemas.TRANSACTION_FEED)
    validated_df = judge(
        feed, masters, make_df(spark, [], schemas.FACT_SALES), str(tmp_path)
    )
    actual = collect_sorted(validated_df.select(*feed.columns, "reason"))
    assert actual == sort_rows((*row, reason) for row, reason in cases)


def test_each_transaction_yields_one_fact_or_one_reject(spark, odd_data, loaded):
    num_new_facts = (
        loaded.read(FACT_TABLE).count() - inputs.facts(spark, odd_data).count()
    )
    num_rejects = loaded.read(TRANSACTION_REJECTS).count()
    assert num_new_facts + num_rejects == inputs.feed(spark, odd_data).count()
    assert (
        loaded.read(FACT_TABLE)
        .groupBy("order_id")
        .count()
        .filter("count > 1")
        .isEmpty()
    )


def test_load_cleans_up_scratch_space(spark, odd_data, without_broadcast, scratch):
    warehouse = inputs.warehouse_copy(spark, odd_data)
    feed = inputs.feed(spark, odd_data)
    masters = inputs.masters(spark, odd_data)
    before = set(scratch.iterdir())
    loaded = loading.load_transactions(warehouse, feed, masters)
    assert set(scratch.iterdir()) == before
    assert loaded.read(FACT_TABLE).count() > warehouse.read(FACT_TABLE).count()


def test_load_is_idempotent_for_star_tables(spark, odd_data, loaded):
    feed = inputs.feed(spark, odd_data)
    masters = inputs.masters(spark, odd_data)
    assert collect_star_tables(
        loading.load_transactions(loaded, feed, masters)
    ) == collect_star_tables(loaded)


def test_retry_moves_rejects_to_facts_exactly_once(spark, odd_data, loaded):
    products = get_latest_members(read_table(spark, odd_data, "product_updates"))
    masters = Masters(products, inputs.masters(spark, odd_data).customers)

    def retry():
        warehouse = open_warehouse(spark, loaded.root)
        validated_df = loading.retry_rejects(warehouse, masters, "unknown_product")
        return validated_df.filter("reason IS NULL").count(), open_warehouse(
            spark, loaded.root
        )

    num_accepted, after_first = retry()
    assert num_accepted > 0
    assert (
        after_first.read(FACT_TABLE).count()
        == loaded.read(FACT_TABLE).count() + num_accepted
    )
    assert (
        read_all_rejects(after_first).count()
        == read_all_rejects(loaded).count() - num_accepted
    )
    num_accepted, after_second = retry()
    assert num_accepted == 0
    assert collect_star_tables(after_second) == collect_star_tables(after_first)
    assert collect_sorted(read_all_rejects(after_second)) == collect_sorted(
        read_all_rejects(after_first)
    )


def test_product_merge_is_idempotent_and_independent_of_batching(spark, odd_data):
    updates = read_table(spark, odd_data, "product_updates")
    bulk = dimensions.merge_product_updates(
        inputs.warehouse_copy(spark, odd_data), updates
    )
    incremental = inputs.warehouse_copy(spark, odd_data)
    for (batch_no,) in collect_sorted(updates.select("batch_no").distinct()):
        batch_df = updates.filter(col("batch_no") == batch_no)
        incremental = dimensions.merge_product_updates(incremental, batch_df)
    assert collect_star_tables(incremental) == collect_star_tables(bulk)
    assert (
        collect_sorted(read_all_rejects(incremental))
        == collect_sorted(read_all_rejects(bulk))
        != []
    )
    assert collect_star_tables(
        dimensions.merge_product_updates(bulk, updates)
    ) == collect_star_tables(bulk)


def test_repair_leaves_only_unrecoverable_foreign_key_violations(spark, odd_data):
    before = inputs.warehouse_copy(spark, odd_data)
    report = integrity.repair_dimensions(before, inputs.masters(spark, odd_data))
    after = open_warehouse(spark, before.root)
    key_cols = ["dimension", "missing_id"]
    still_missing = (
        integrity.find_foreign_key_violations(Star.read(after.read))
        .select(*key_cols)
        .distinct()
    )
    assert collect_sorted(still_missing) == collect_sorted(
        report.filter("NOT restored").select(*key_cols)
    )
    for name, rows in collect_star_tables(before).items():
        assert set(rows) <= set(collect_star_tables(after)[name])


def test_incremental_refresh_matches_full_recompute_across_loads_and_compaction(
    spark, odd_data
):
    feed = inputs.feed(spark, odd_data)
    masters = inputs.masters(spark, odd_data)
    warehouse = refresh_quarterly_totals(inputs.warehouse_copy(spark, odd_data))
    for batch_filter in ("batch_no <= 2", "batch_no > 2", "false"):
        loading.load_transactions(warehouse, feed.filter(batch_filter), masters)
        warehouse = refresh_quarterly_totals(compact(spark, warehouse.root))
        expected = Star.read(warehouse.read).quarter_totals()
        assert collect_sorted(warehouse.read(QUARTERLY_TOTALS)) == collect_sorted(
            expected
        )


def test_replacing_warehouse_copy_preserves_original(spark, odd_data):
    original_count = run_sql(odd_data, "SELECT count(*) FROM fact_sales")
    root = inputs.warehouse_copy(spark, odd_data).root
    assert not create_warehouse(spark, root).read(FACT_TABLE).isEmpty()
    empty_warehouse = create_warehouse(spark, root, replace=True)
    assert collect_star_tables(empty_warehouse) == dict.fromkeys(STAR_TABLES, [])
    assert empty_warehouse.read(FACT_TABLE).schema == schemas.FACT_SALES
    assert run_sql(odd_data, "SELECT count(*) FROM fact_sales") == original_count


def test_opening_missing_warehouse_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no warehouse"):
        open_warehouse(spark, str(tmp_path))


def test_validated_rows_are_scanned_once_for_all_dimensions(
    spark, tmp_path, monkeypatch
):
    read_counters = []

    def validate_with_read_counter(*args, **kwargs):
        validated_df, read_counter = with_read_counter(judge(*args, **kwargs))
        read_counters.append(read_counter)
        return validated_df

    # Synthetic rows. Ids 1 and 2 occur in every dimension, and id 3 only in rejected rows.
    products = [(n, f"Product {n}", "1.00", 1, "Acme", 1, "North") for n in (1, 2, 3)]
    customers = [(n, f"Customer {n}", "Female") for n in (1, 2, 3)]
    orders = [
        (9, "2019-01-01 09:00:00", 1, "1", 1, 1, 1),
        (4, "2019-01-02 09:00:00", 2, "1", 1, 1, 2),
        (5, "2019-01-03 09:00:00", 1, "1", 2, 1, 2),
        (6, "2019-01-04 09:00:00", 2, "1", 2, 2, 2),
        (6, "2019-01-04 09:00:00", 2, "1", 2, 2, 2),
        (9, "2019-01-05 09:00:00", 3, "1", 3, 3, 2),
        (7, None, 3, "1", 3, 3, 2),
        (8, "2019-01-06 09:00:00", None, "1", None, None, 2),
    ]
    masters = Masters.resolve(
        make_df(spark, products, schemas.PRODUCT_MASTER),
        make_df(spark, customers, schemas.CUSTOMER_MASTER),
    )
    monkeypatch.setattr(loading, "judge", validate_with_read_counter)
    feed = make_df(spark, orders, schemas.TRANSACTION_FEED)
    after = loading.load_transactions(
        create_warehouse(spark, str(tmp_path)), feed, masters
    )

    # Four scans: two to range-partition the facts, one for the rejects and one for the dimensions.
    assert read_counters[0].value < 5 * len(orders)
    assert collect_sorted(after.read(FACT_TABLE).select("order_id")) == [
        (4,),
        (5,),
        (6,),
        (9,),
    ]
    assert collect_sorted(after.read(PRODUCT_TABLE).select("product_id")) == [
        (1,),
        (2,),
    ]
    assert collect_sorted(after.read(CUSTOMER_TABLE)) == customers[:2]
    assert collect_sorted(after.read(TIME_TABLE).select("time_id", "orderdate")) == [
        (1, datetime(2019, 1, 3, 9)),
        (2, datetime(2019, 1, 4, 9)),
    ]
