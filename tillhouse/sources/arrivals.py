"""Streaming sources for incoming files and complete, numbered deliveries."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.operators.stacking import create_empty_df
from tillhouse.schemas import INT, build_schema
from tillhouse.sources import files

DELIVERIES_PER_BATCH = 4
DELIVERY_PREFIX = "batch_no="
BATCH_BYTES_SETTING = "spark.tillhouse.stream.bytesPerBatch"

_DEFAULT_BATCH_BYTES = 16 * 1024**3
# By default, Spark skips files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def get_max_bytes_per_batch(spark: SparkSession) -> int:
    """Return the input byte limit per batch. A single larger file or delivery may exceed it."""
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(_DEFAULT_BATCH_BYTES)))


def stream_files(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
    **options: str,
) -> DataFrame:
    """Stream the files under ``folder``, oldest first, in micro-batches of bounded size.

    The limit is :func:`get_max_bytes_per_batch` unless ``files_per_batch`` is given. If the schema
    includes ``batch_no``, it is populated from the ``batch_no=N`` partition directories.
    """
    rate_limit = {"maxFilesPerTrigger": files_per_batch}
    if files_per_batch is None:
        rate_limit = {"maxBytesPerTrigger": get_max_bytes_per_batch(spark)}
    reader = spark.readStream.format(file_format).schema(schema).options(**options)
    return reader.options(
        **rate_limit,
        maxFileAge=_MAX_FILE_AGE,
        recursiveFileLookup="batch_no" not in schema.fieldNames(),
    ).load(folder)


@dataclass(frozen=True)
class Deliveries:
    """A directory with one ``batch_no=N`` partition per delivery, each with any number of files.

    Partition values are parsed as integers, so ``batch_no=007`` is delivery 7.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    file_format: str = "parquet"

    def _paths(self, batch_nos: Sequence[int] | None = None) -> dict[int, list[str]]:
        paths_by_batch = defaultdict(list)
        for name in files.list_child_names(self.spark, self.folder):
            if name.startswith(DELIVERY_PREFIX):
                paths_by_batch[int(name.removeprefix(DELIVERY_PREFIX))].append(
                    f"{self.folder}/{name}"
                )
        selected_batch_nos = (
            paths_by_batch.keys()
            if batch_nos is None
            else paths_by_batch.keys() & batch_nos
        )
        return {
            batch_no: paths_by_batch[batch_no]
            for batch_no in sorted(selected_batch_nos)
        }

    def batch_nos(self) -> list[int]:
        """Return the batch numbers of existing deliveries in ascending order."""
        return list(self._paths())

    def sizes(self, batch_nos: Sequence[int]) -> dict[int, int]:
        """Return the size in bytes of each requested delivery that has a partition directory."""
        return {
            batch_no: sum(files.get_size_in_bytes(self.spark, path) for path in paths)
            for batch_no, paths in self._paths(batch_nos).items()
        }

    def read(self, batch_nos: Sequence[int] | None = None) -> DataFrame:
        """Read the requested deliveries (all by default), including the ``batch_no`` column.

        A delivery without a partition directory contributes no rows.
        """
        existing_paths = [
            path for paths in self._paths(batch_nos).values() for path in paths
        ]
        schema = build_schema(self.schema, batch_no=INT)
        if not existing_paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.load(
            existing_paths, self.file_format, schema, basePath=self.folder
        )


@dataclass(frozen=True)
class DeliveryMarkers:
    """A directory with one marker file per completed delivery. Markers must not be deleted.

    Deduplication selects among an order's duplicates within a delivery, so a delivery must not be
    split across micro-batches. A file stream can split at any file boundary. Streaming the markers
    instead keeps each delivery in one micro-batch regardless of its file count, and keeps the
    directory that Spark lists on every trigger small.
    """

    spark: SparkSession
    folder: str
    per_batch: int = DELIVERIES_PER_BATCH

    def _path(self, batch_no: int) -> str:
        return f"{self.folder}/{batch_no:010d}.json"

    def announce(self, batch_nos: Iterable[int], empty: bool = False) -> None:
        """Write completion markers idempotently. Call only after all delivery files are written.

        Batch numbers must increase across calls. Only an ``empty`` delivery may lack a directory.
        """
        for batch_no in sorted(batch_nos):
            if not files.exists(self.spark, self._path(batch_no)):
                content = json.dumps({"batch_no": batch_no, "empty": empty})
                files.create_file_atomically(self.spark, self._path(batch_no), content)

    def batch_nos(self) -> list[int]:
        """Return the batch numbers marked complete, in ascending order."""
        marker_names = [
            name
            for name in files.list_child_names(self.spark, self.folder)
            if name[0] not in "._"
        ]
        return sorted(int(name.removesuffix(".json")) for name in marker_names)

    def is_empty(self, batch_no: int) -> bool:
        """Return whether a delivery is marked as having no files."""
        return json.loads(files.read_text(self.spark, self._path(batch_no))).get(
            "empty", False
        )

    def stream(self) -> DataFrame:
        """Stream completed batch numbers, at most ``per_batch`` per trigger, in arbitrary order."""
        files.make_folder(self.spark, self.folder)
        # A marker that caused the stream to fail may have been deleted before the restart.
        schema = build_schema(batch_no=INT)
        options = {"ignoreMissingFiles": "true"}
        return stream_files(
            self.spark, self.folder, schema, "json", self.per_batch, **options
        )
