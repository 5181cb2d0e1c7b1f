"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded row slices."""

from __future__ import annotations

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from importlib import resources
from itertools import pairwise
from typing import TypeVar
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tillhouse.sources import files
from tillhouse.sources.scratch import generate_scratch_path

T, V = TypeVar("T"), TypeVar("V")

# Intermediate arrays use roughly 20x the memory of the input text.
SLICE_BYTES = 4 * 1024 * 1024
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_worker_cache: WeakKeyDictionary = WeakKeyDictionary()


def prepare_workers() -> None:
    """Ship this package to the executors so they can import it without installing it.

    Also caps the Arrow batch size at ``SLICE_BYTES`` unless the session already sets a limit,
    because Spark holds several off-heap copies of each batch and its results.
    """
    spark = SparkSession.active()
    _ship_package(spark.sparkContext)
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, SLICE_BYTES)


@cache
def _ship_package(context: SparkContext) -> None:
    spark = SparkSession.active()
    package = __name__.partition(".")[0]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        directories = [(package, resources.files(package))]
        for prefix, directory in directories:
            for entry in directory.iterdir():
                if entry.is_dir():
                    directories.append((f"{prefix}/{entry.name}", entry))
                elif entry.name.endswith(".py"):
                    archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
    path = files.qualify_path(spark, f"{generate_scratch_path(spark, package)}.zip")
    files.create_file_atomically(spark, path, zip_buffer.getvalue())
    context.addPyFile(path)


def slices(*columns: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``limit`` bytes of text. Empty input yields one empty slice."""
    row_bytes = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
            row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
    split_points = (
        np.flatnonzero(np.diff((np.cumsum(row_bytes) - row_bytes) // limit)) + 1
    )
    for start, end in pairwise([0, *split_points.tolist(), len(row_bytes)]):
        yield slice(start, end)
        _release_unused_memory()


def _release_unused_memory() -> None:
    """Return freed memory to the OS so that reused workers do not stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def get_or_build_cached(broadcast: Broadcast[V], factory: Callable[[V], T]) -> T:
    """Return ``factory(broadcast.value)``, cached until the worker runs a task from another job."""
    if broadcast not in _worker_cache:
        _worker_cache[broadcast] = factory(broadcast.value)
    return _worker_cache[broadcast]


def make_arrow_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to one slice of rows at a time."""
    prepare_workers()

    def apply(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(col[row_slice] for col in columns)) for row_slice in slices(*columns)
        ]
        return pa.concat_arrays(results)

    return arrow_udf(apply, return_type)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the integer sum of each segment delimited by ``offsets``. Segments may be empty."""
    return np.diff(counts_to_offsets(values)[offsets])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each segment into one binary value, which Spark shuffles as opaque bytes."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def from_binary_array(
    array: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string array into flat values and offsets. Nulls become empty segments."""
    if isinstance(array, pa.ChunkedArray):
        array = array.cast(pa.large_binary()).combine_chunks()
    array = array.cast(pa.large_binary()).fill_null(b"")
    _, byte_offsets, data_buffer = array.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64)[array.offset :][
        : len(array) + 1
    ]
    values = np.frombuffer(data_buffer, np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Stack lists as matrix rows, zero-padding shorter ones. The input must not contain nulls."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
