"""Tests that streaming results are unaffected by batch boundaries, stops, crashes and restarts."""

from __future__ import annotations

import dataclasses

import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward_data, shop
from tests.support import (
    assert_same_rows,
    make_fact_row,
    collect_sorted,
    run_sql,
    settings,
    write_parquet,
    write_text,
)
from tillhouse import schemas
from tillhouse.plans import suite
from tillhouse.queries import inputs, streams, streams_sql
from tillhouse.sources.arrivals import (
    BATCH_BYTES_SETTING,
    DeliveryMarkers,
    Deliveries,
    stream_files,
)
from tillhouse.sources.dataset import read_table
from tillhouse.sources.published import WriteTransaction, Snapshot
from tillhouse.streaming import feed, live_reports, loading, totals
from tillhouse.streaming.micro_batches import Schedule
from tillhouse.warehouse.loading import load_csv, load_transactions
from tillhouse.warehouse.star import FACT_TABLE, Star, read_all_rejects


def collect_snapshot(snapshot):
    return {name: collect_sorted(snapshot.read(name)) for name in snapshot.tables}


def crash(*_):
    raise RuntimeError("made-up failure")


def await_injected_failure(query):
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        query.awaitTermination()


@pytest.fixture
def schedule(tmp_path):
    return Schedule(str(tmp_path / "progress"), drain=True)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture(scope="module")
def deliveries(spark, odd_data):
    return inputs.deliveries(spark, odd_data)


@pytest.fixture(scope="module")
def masters(spark, odd_data):
    return inputs.masters(spark, odd_data).frozen()


@pytest.fixture(scope="module")
def batch_load(spark, odd_data, masters):
    warehouse = inputs.warehouse_copy(spark, odd_data)
    return load_transactions(warehouse, inputs.feed(spark, odd_data), masters)


def test_incremental_load_with_compaction_matches_batch_load(
    spark, odd_data, deliveries, masters, batch_load, schedule
):
    root = inputs.warehouse_copy(spark, odd_data).root
    published_ids = []
    markers = dataclasses.replace(
        inputs.create_delivery_markers(deliveries), per_batch=1
    )
    schedule = dataclasses.replace(
        schedule,
        compact_every=3,
        after_publish=lambda _, batch_id: published_ids.append(batch_id),
    )
    loading.start_feed_load(
        deliveries, markers, masters, root, schedule
    ).awaitTermination()
    snapshot = Snapshot.open(spark, root)
    assert published_ids == list(range(len(deliveries.batch_nos())))
    assert collect_snapshot(snapshot) == collect_snapshot(batch_load)
    assert len(snapshot.tables[FACT_TABLE].folders) <= 3


def test_load_recovers_from_crash_before_and_after_publish(
    spark, odd_data, deliveries, masters, batch_load, schedule, monkeypatch
):
    before = inputs.warehouse_copy(spark, odd_data)
    markers = inputs.create_delivery_markers(deliveries)

    def start_query(**overrides):
        run_schedule = dataclasses.replace(schedule, **overrides)
        return loading.start_feed_load(
            deliveries, markers, masters, before.root, run_schedule
        )

    with monkeypatch.context() as patch:
        patch.setattr(WriteTransaction, "publish", crash)
        await_injected_failure(start_query())
    assert collect_snapshot(Snapshot.open(spark, before.root)) == collect_snapshot(
        before
    )

    await_injected_failure(start_query(after_publish=crash))
    start_query().awaitTermination()
    recovered = Snapshot.open(spark, before.root)
    assert collect_snapshot(recovered) == collect_snapshot(batch_load)

    start_query().awaitTermination()
    assert Snapshot.open(spark, before.root).version == recovered.version


def test_running_stream_applies_master_updates(spark, masters, tmp_path, output):
    orders = Deliveries(spark, str(tmp_path / "orders"), schemas.TRANSACTIONS)
    updates = Deliveries(spark, str(tmp_path / "updates"), schemas.PRODUCT_MASTER)
    markers = DeliveryMarkers(spark, str(tmp_path / "ready"))
    schedule = Schedule(str(tmp_path / "progress"), interval="100 milliseconds")
    query = loading.start_feed_load(orders, markers, masters, output, schedule, updates)

    def deliver_batch(batch_no, *prices):
        relative_path = f"batch_no={batch_no}/rows.parquet"
        order = (batch_no, "2020-01-01 00:00:00", 1, "10", 1, 1)
        write_parquet(
            tmp_path / "orders" / relative_path, [order], schemas.TRANSACTIONS
        )
        if prices:
            rows = [(1, "Crêpe", price, 1, "Acme", 1, "Store 1") for price in prices]
            write_parquet(
                tmp_path / "updates" / relative_path, rows, schemas.PRODUCT_MASTER
            )
        markers.announce([batch_no])
        query.processAllAvailable()

    try:
        deliver_batch(1)
        deliver_batch(2, "2")
        deliver_batch(3)
        deliver_batch(4, "3", "4")
    finally:
        query.stop()
    warehouse = Snapshot.open(spark, output)
    sales = [
        str(sale)
        for _, sale in collect_sorted(
            warehouse.read(FACT_TABLE).select("order_id", "sale")
        )
    ]
    assert sales == ["10.05", "20.00", "20.00"]
    assert collect_sorted(read_all_rejects(warehouse).select("batch_no", "reason")) == [
        (4, "unknown_product")
    ]


def test_new_csv_files_are_loaded_exactly_once(spark, tmp_path, output, schedule):
    files = shop.write_inputs(tmp_path)

    def run_load():
        loading.start_csv_load(spark, files, output, schedule).awaitTermination()
        return Snapshot.open(spark, output)

    batch_snapshot = load_csv(spark, files, str(tmp_path / "batch"))
    assert collect_sorted(Star.read(run_load().read).wide()) == collect_sorted(
        Star.read(batch_snapshot.read).wide()
    )

    write_text(tmp_path / "transactions" / "day=2" / "second.csv", shop.SECOND_BATCH)
    second_snapshot = run_load()
    assert (
        second_snapshot.read(FACT_TABLE).count(),
        read_all_rejects(second_snapshot).count(),
    ) == (9, 8)

    write_text(
        tmp_path / "transactions" / "empty.csv", shop.SECOND_BATCH.splitlines()[0]
    )
    assert run_load().tables[FACT_TABLE] == second_snapshot.tables[FACT_TABLE]


@pytest.mark.parametrize("follow, price", [(False, "20.00"), (True, "22.00")])
def test_master_files_are_reloaded_only_with_follow_masters(
    spark, tmp_path, output, follow, price
):
    files = shop.write_inputs(tmp_path)
    schedule = Schedule(str(tmp_path / "progress"), interval="100 milliseconds")
    query = loading.start_csv_load(
        spark, files, output, schedule, follow_masters=follow
    )
    try:
        query.processAllAvailable()
        write_text(tmp_path / "products.csv", shop.PRODUCTS.replace("20.00$", "22$"))
        write_text(tmp_path / "second.csv", shop.SECOND_BATCH)
        (tmp_path / "second.csv").rename(tmp_path / "transactions" / "second.csv")
        query.processAllAvailable()
    finally:
        query.stop()
    sales = dict(
        Snapshot.open(spark, output)
        .read(FACT_TABLE)
        .select("order_id", "sale")
        .collect()
    )
    assert (str(sales[2]), str(sales[15])) == ("20.00", price)


def test_delivery_is_processed_only_after_marked_ready(
    spark, odd_data, deliveries, output, schedule
):
    markers = DeliveryMarkers(spark, f"{output}-ready", per_batch=2)
    batch_nos = deliveries.batch_nos()
    for ready_batches in (batch_nos[:3], batch_nos):
        markers.announce(ready_batches)
        feed.start_lateness_monitor(
            deliveries, markers, output, schedule
        ).awaitTermination()
        metrics = collect_sorted(Snapshot.open(spark, output).read(feed.LATENESS))
        assert [row[0] for row in metrics] == ready_batches
    assert_same_rows(metrics, run_sql(odd_data, streams_sql.STREAM_LATE_ARRIVALS)[1])


def test_order_dedup_state_is_restored_after_crash(
    spark, odd_data, deliveries, output, schedule
):
    markers = dataclasses.replace(
        inputs.create_delivery_markers(deliveries), per_batch=3
    )
    failing_schedule = dataclasses.replace(schedule, after_publish=crash)
    await_injected_failure(
        feed.start_order_dedup(deliveries, markers, output, failing_schedule)
    )
    feed.start_order_dedup(deliveries, markers, output, schedule).awaitTermination()
    actual = Snapshot.open(spark, output).read(feed.FIRST_ARRIVALS).collect()
    assert_same_rows(actual, run_sql(odd_data, streams_sql.STREAM_DEDUP_ORDERS)[1])


def test_pending_transactions_are_restored_after_crash(
    spark, odd_data, deliveries, output, schedule
):
    updates = inputs.deliveries(spark, odd_data, "product_updates")
    master = read_table(spark, odd_data, "product_master")
    markers = dataclasses.replace(
        inputs.create_delivery_markers(deliveries, updates), per_batch=3
    )

    def start_query(run_schedule):
        return feed.start_pending_product_buffer(
            deliveries, updates, markers, master, output, run_schedule
        )

    await_injected_failure(
        start_query(dataclasses.replace(schedule, after_publish=crash))
    )
    assert not feed.get_pending_transactions(Snapshot.open(spark, output)).isEmpty()
    start_query(schedule).awaitTermination()

    snapshot = Snapshot.open(spark, output)
    columns, expected = run_sql(odd_data, streams_sql.STREAM_WAIT_FOR_PRODUCT)
    released = [row for row in expected if row[3] != "pending"]
    assert_same_rows(snapshot.read(feed.RELEASED).select(*columns).collect(), released)
    assert feed.get_pending_transactions(snapshot).count() == len(expected) - len(
        released
    )


def write_source_files(folder, table, parts):
    """Split a table's rows into four parts and write each requested part as a Parquet file."""
    rows = awkward_data.tables()[table]
    for part in parts:
        write_parquet(folder / f"{part}.parquet", rows[part::4], schemas.DATASET[table])


@pytest.mark.parametrize(
    "name, table, statement",
    [
        (totals.QUARTERLY_SALES, FACT_TABLE, streams_sql.STREAM_STORE_QUARTERLY_SALES),
        (totals.TOP_PRODUCTS, FACT_TABLE, streams_sql.STREAM_TOP_PRODUCTS),
        (totals.CUSTOMER_PROFILES, FACT_TABLE, streams_sql.STREAM_CUSTOMER_TOTALS),
        (
            totals.HOURLY_REVENUE,
            "transaction_feed",
            streams_sql.STREAM_HOURLY_STORE_REVENUE,
        ),
    ],
    ids=["quarters", "top products", "customers", "hours"],
)
def test_streaming_aggregations_recover_from_crash(
    spark, odd_data, tmp_path, output, schedule, name, table, statement
):
    star = inputs.star(spark, odd_data)
    master = read_table(spark, odd_data, "product_master")
    start_job, *job_args = {
        totals.QUARTERLY_SALES: (totals.start_quarterly_sales, lambda: star),
        totals.TOP_PRODUCTS: (totals.start_top_products, lambda: star),
        totals.CUSTOMER_PROFILES: (totals.start_customer_profiles,),
        totals.HOURLY_REVENUE: (totals.start_hourly_takings, master),
    }[name]

    def start_query(run_schedule):
        stream_df = stream_files(
            spark, str(tmp_path / "in"), schemas.DATASET[table], files_per_batch=1
        )
        return start_job(stream_df, *job_args, output, run_schedule)

    write_source_files(tmp_path / "in", table, [3, 1])
    await_injected_failure(
        start_query(dataclasses.replace(schedule, after_publish=crash))
    )
    assert not Snapshot.open(spark, output).read(name).isEmpty()
    write_source_files(tmp_path / "in", table, [0, 2])
    start_query(schedule).awaitTermination()
    actual = Snapshot.open(spark, output).read(name).collect()
    assert_same_rows(actual, run_sql(odd_data, statement)[1])


def test_refund_promotes_unranked_product_to_top_products(
    spark, odd_data, tmp_path, output, schedule
):
    star = inputs.star(spark, odd_data)
    top_history = []
    # Products 1 and 5 are in the same store.
    for batch_no, sales in enumerate([{1: "9", 5: "7"}, {1: "1"}, {1: "-4"}]):
        rows = [
            make_fact_row(0, "2020-01-01", product, sale=sale)
            for product, sale in sales.items()
        ]
        write_parquet(tmp_path / "in" / f"{batch_no}.parquet", rows, schemas.FACT_SALES)
        facts = stream_files(spark, str(tmp_path / "in"), schemas.FACT_SALES)
        totals.start_top_products(
            facts, lambda: star, output, schedule, 1
        ).awaitTermination()
        top_products = Snapshot.open(spark, output).read(totals.TOP_PRODUCTS)
        top_history += collect_sorted(top_products.select("product_id", "revenue"))
    assert top_history == [(1, 9), (1, 10), (5, 7)]


def test_customer_profiles_use_rocksdb_state_store(spark, odd_data, output, schedule):
    facts = inputs.read_table_stream(spark.newSession(), odd_data, FACT_TABLE)
    query = totals.start_customer_profiles(facts, output, schedule)
    query.awaitTermination()
    assert (
        "rocksdbSstFileSize" in query.lastProgress["stateOperators"][0]["customMetrics"]
    )


def test_file_streams_limit_micro_batch_size(spark, odd_data, scratch):
    commits_before = set(scratch.glob("progress-*/commits/[0-9]*"))
    with settings(spark, {BATCH_BYTES_SETTING: "15000"}):
        actual = streams.stream_transactions(spark, odd_data).collect()
    assert len(set(scratch.glob("progress-*/commits/[0-9]*")) - commits_before) > 2
    assert_same_rows(actual, run_sql(odd_data, streams_sql.STREAM_TRANSACTIONS)[1])


def test_enrichment_resumes_from_checkpoint(
    spark, odd_data, masters, tmp_path, output, schedule
):
    for parts in ([2], [0, 3, 1], []):
        write_source_files(tmp_path / "in", "transaction_feed", parts)
        stream_df = stream_files(
            spark, str(tmp_path / "in"), schemas.TRANSACTION_FEED, "parquet", 2
        )
        loading.start_enrichment(
            stream_df, masters, output, schedule
        ).awaitTermination()
    expected = run_sql(odd_data, streams_sql.STREAM_ENRICH)[1]
    assert_same_rows(spark.read.parquet(output).drop("micro_batch").collect(), expected)


def test_reports_read_consistent_snapshots_during_load(
    spark, odd_data, batch_load, output
):
    report_rows = streams.report_during_load(spark, odd_data).collect()
    versions = sorted({row.warehouse_version for row in report_rows})
    assert len(versions) > 1
    assert len(report_rows) == len(versions) * len(suite.CONTROL_TOTAL_COLUMNS)
    assert {
        (row.repeated_orders, row.new_facts_without_dimensions) for row in report_rows
    } == {(0, 0)}

    latest_rows = [row for row in report_rows if row.warehouse_version == versions[-1]]
    expected = suite.summarize_reports(
        suite.publish_reports(Star.read(batch_load.read), output)
    )
    assert sorted(
        (row.report, row.row_count, row.total) for row in latest_rows
    ) == collect_sorted(expected)
    assert latest_rows[0].facts == batch_load.read(FACT_TABLE).count()


def test_poll_snapshots_propagates_load_failure(
    spark, odd_data, deliveries, masters, schedule
):
    before = inputs.warehouse_copy(spark, odd_data)
    markers = inputs.create_delivery_markers(deliveries)
    failing_schedule = dataclasses.replace(schedule, after_publish=crash)
    query = loading.start_feed_load(
        deliveries, markers, masters, before.root, failing_schedule
    )
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        list(live_reports.poll_snapshots(query, before))
