"""Test that a stream either processes every delivery in order in bounded batches, or fails."""

from __future__ import annotations

import dataclasses
import os

import pytest
from pyspark.errors import StreamingQueryException

from tests import shop
from tests.support import collect_sorted, settings, write_text
from tillhouse.sources.arrivals import BATCH_BYTES_SETTING, DeliveryMarkers, Deliveries
from tillhouse.sources.csv_files import RAW_LINE_SCHEMA
from tillhouse.sources.published import Snapshot
from tillhouse.streaming.loading import start_csv_load
from tillhouse.streaming.micro_batches import Schedule, publish_each_delivery
from tillhouse.warehouse.loading import load_csv
from tillhouse.warehouse.star import FACT_TABLE, Star, read_all_rejects


@pytest.fixture
def schedule(tmp_path):
    return Schedule(str(tmp_path / "progress"), drain=True)


@pytest.fixture
def announcements(spark, tmp_path):
    return DeliveryMarkers(spark, str(tmp_path / "ready"), per_batch=3)


@pytest.fixture
def deliver(tmp_path):
    return lambda batch_no, text="x": write_text(
        tmp_path / "in" / f"batch_no={batch_no}" / "a", text
    )


@pytest.fixture
def drain(spark, tmp_path, announcements, schedule):
    """Return a function that streams all available input and lists the deliveries per batch."""

    def run():
        batches = []
        sources = [Deliveries(spark, str(tmp_path / "in"), RAW_LINE_SCHEMA, "text")]
        publish_each_delivery(
            announcements,
            sources,
            str(tmp_path / "out"),
            schedule,
            lambda _, batch_nos: batches.append(batch_nos),
        ).awaitTermination()
        return batches

    return run


@pytest.mark.parametrize("seconds_apart", [0, -1], ids=["equal times", "falling times"])
def test_deliveries_are_ordered_by_batch_no_not_mtime(
    tmp_path, announcements, deliver, drain, seconds_apart
):
    batch_nos = [-3, 1, 2, 9, 10, 11, 100]
    for batch_no in batch_nos:
        deliver(batch_no)
    announcements.announce(batch_nos)
    for i, path in enumerate(sorted((tmp_path / "ready").glob("*.json"))):
        os.utime(path, (1e9, 1e9 + i * seconds_apart))
    batches = drain()
    assert sum(batches, []) == batch_nos and max(map(len, batches)) <= 3


def test_batch_respects_byte_limit_but_includes_at_least_one_delivery(
    spark, announcements, deliver, drain
):
    for batch_no, size in enumerate([40, 50, 20, 500, 10]):
        deliver(batch_no, "x" * size)
    announcements.announce(range(5))
    with settings(spark, {BATCH_BYTES_SETTING: "100"}):
        assert drain() == [[0, 1], [2], [3], [4]]


def test_stream_fails_until_missing_delivery_directory_exists(
    announcements, deliver, drain
):
    announcements.announce([1], empty=True)
    announcements.announce([2])
    with pytest.raises(
        StreamingQueryException, match="Delivery 2 is announced, but not in"
    ):
        drain()
    deliver(2)
    assert (drain(), drain()) == ([[1, 2]], [])


def test_stream_fails_until_out_of_order_marker_is_removed(
    tmp_path, announcements, deliver, drain
):
    for batch_no in (1, 2, 3):
        deliver(batch_no)
    announcements.announce([2])
    assert drain() == [[2]]
    announcements.announce([1, 3])
    with pytest.raises(StreamingQueryException, match="out of order"):
        drain()
    (tmp_path / "ready" / "0000000001.json").rename(tmp_path / "withdrawn.json")
    assert drain() == [[3]]


def test_streaming_zero_padded_partitions_requires_markers_and_matches_batch_load(
    spark, tmp_path, announcements, deliver, schedule
):
    files = dataclasses.replace(
        shop.write_inputs(tmp_path), transactions=str(tmp_path / "in")
    )
    deliver("01", shop.FIRST_BATCH)
    deliver("002", shop.SECOND_BATCH)
    root = str(tmp_path / "streamed")
    no_markers_schedule = Schedule(str(tmp_path / "other"), drain=True)
    with pytest.raises(
        StreamingQueryException, match="only be streamed with announcements"
    ):
        start_csv_load(spark, files, root, no_markers_schedule).awaitTermination()

    announcements.announce([1, 2])
    start_csv_load(spark, files, root, schedule, announcements).awaitTermination()
    stream_snapshot = Snapshot.open(spark, root)
    batch_snapshot = load_csv(spark, files, str(tmp_path / "batch"))
    assert stream_snapshot.read(FACT_TABLE).count() == 9
    assert collect_sorted(Star.read(stream_snapshot.read).wide()) == collect_sorted(
        Star.read(batch_snapshot.read).wide()
    )
    assert collect_sorted(read_all_rejects(stream_snapshot)) == collect_sorted(
        read_all_rejects(batch_snapshot)
    )
