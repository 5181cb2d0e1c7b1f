"""Exactly-once processing of micro-batches and of deliveries marked as complete."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.sources.arrivals import (
    DeliveryMarkers,
    Deliveries,
    get_max_bytes_per_batch,
)
from tillhouse.sources.compaction import stage_compaction
from tillhouse.sources.published import WriteTransaction, Snapshot


class DeliveryError(RuntimeError):
    """A delivery marked as complete cannot be processed without losing or reordering rows."""


@dataclass(frozen=True)
class Schedule:
    """Checkpoint and trigger settings for a stream.

    By default the stream triggers every five seconds until it is stopped. With ``drain``, it
    processes all available input and terminates. ``after_publish`` is called after each commit
    with the new snapshot and the batch id.
    """

    progress_folder: str
    drain: bool = False
    interval: str = "5 seconds"
    compact_every: int = 16
    after_publish: Callable[[Snapshot, int], None] | None = None

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return a stream writer configured with this trigger and checkpoint location."""
        writer = stream.writeStream.option("checkpointLocation", self.progress_folder)
        if self.drain:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval)


def get_stream_id(spark: SparkSession) -> str:
    """Return the current micro-batch's streaming query id, which is stable across restarts."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


def _publish_step(txn: WriteTransaction, schedule: Schedule, batch_id: int) -> None:
    if (batch_id + 1) % schedule.compact_every == 0:
        stage_compaction(txn)
    txn.progress[get_stream_id(txn.base.spark)] = batch_id
    snapshot = txn.publish()
    if schedule.after_publish:
        schedule.after_publish(snapshot, batch_id)


def publish_each_batch(
    stream: DataFrame,
    root: str,
    schedule: Schedule,
    stage_batch: Callable[[WriteTransaction, DataFrame], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a stream that writes each micro-batch to the tables at ``root`` via ``stage_batch``.

    Spark replays any micro-batch that it has not checkpointed as complete. The batch id is
    committed atomically with the data, so a replay either skips an already committed batch or
    reprocesses it from scratch.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        snapshot = Snapshot.open(spark, root)
        if snapshot.progress.get(get_stream_id(spark), -1) >= batch_id:
            # A stateful aggregation only commits its state when its output is evaluated.
            batch_df.write.format("noop").mode("append").save()
            return
        txn = WriteTransaction(snapshot)
        stage_batch(txn, batch_df)
        if txn.tables != snapshot.tables:
            _publish_step(txn, schedule, batch_id)

    return (
        schedule.writer(stream)
        .outputMode(output_mode)
        .foreachBatch(process_batch)
        .start()
    )


def publish_each_delivery(
    markers: DeliveryMarkers,
    sources: Sequence[Deliveries],
    root: str,
    schedule: Schedule,
    stage_deliveries: Callable[[WriteTransaction, list[int]], None],
) -> StreamingQuery:
    """Start a stream that passes complete deliveries to ``stage_deliveries`` in ascending order.

    The order in which Spark discovers markers does not matter: each one triggers processing of all
    pending deliveries up to its number. Deliveries are processed in chunks limited by count and
    size, and each chunk is committed together with its last delivery number.

    The stream fails with a :class:`DeliveryError` if a marked delivery is missing from every
    source, and resumes from there when restarted with the folder in place. It also fails if a
    marker arrives after a higher-numbered delivery has been processed.
    """
    spark = markers.spark

    def process_pending_deliveries(markers_df: DataFrame, _batch_id: int) -> None:
        offset_key, count_key = (
            f"{get_stream_id(spark)}/{name}" for name in ("last_delivery", "deliveries")
        )
        progress = Snapshot.open(spark, root).progress
        marked = markers.batch_nos()
        pending = [
            n for n in marked if offset_key not in progress or n > progress[offset_key]
        ]
        if len(marked) - len(pending) > progress.get(count_key, 0):
            raise DeliveryError(
                f"A delivery was announced out of order, after {progress[offset_key]} had been taken. "
                "Withdraw its announcement and deliver it under a higher number."
            )
        max_batch_no = max(
            (row.batch_no for row in markers_df.collect()), default=float("-inf")
        )
        for batch_nos in _chunk_deliveries(
            [n for n in pending if n <= max_batch_no], markers, sources
        ):
            txn = WriteTransaction(Snapshot.open(spark, root))
            stage_deliveries(txn, batch_nos)
            txn.progress[offset_key] = batch_nos[-1]
            txn.progress[count_key] = txn.progress.get(count_key, 0) + len(batch_nos)
            _publish_step(txn, schedule, txn.progress.get(get_stream_id(spark), -1) + 1)

    return (
        schedule.writer(markers.stream())
        .foreachBatch(process_pending_deliveries)
        .start()
    )


def _chunk_deliveries(
    batch_nos: list[int], markers: DeliveryMarkers, sources: Sequence[Deliveries]
) -> Iterator[list[int]]:
    """Yield chunks limited by count and size, always with at least one delivery per chunk."""
    sizes_by_source = [source.sizes(batch_nos) for source in sources]
    chunk = []
    chunk_bytes = 0
    max_bytes = get_max_bytes_per_batch(markers.spark)
    for batch_no in batch_nos:
        sizes = [
            source_sizes[batch_no]
            for source_sizes in sizes_by_source
            if batch_no in source_sizes
        ]
        if not sizes and not markers.is_empty(batch_no):
            raise DeliveryError(
                f"Delivery {batch_no} is announced, but not in {sources[0].folder}."
            )
        if chunk and (
            len(chunk) == markers.per_batch or chunk_bytes + sum(sizes) > max_bytes
        ):
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk = [*chunk, batch_no]
        chunk_bytes = chunk_bytes + sum(sizes)
    if chunk:
        yield chunk
