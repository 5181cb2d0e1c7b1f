"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import files

Store = Callable[[DataFrame], DataFrame]


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that the whole cluster shares."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def generate_scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path below ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    return f"{_get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Create a scratch folder that is deleted on exit, so micro-batches do not leak files."""
    return files.temporary_subfolder(spark, _get_checkpoint_dir(spark))


def write_and_read(rows: DataFrame, folder: str) -> DataFrame:
    """Write the rows to a new Parquet folder and read them back."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame, label: str = "rows") -> DataFrame:
    """Materialize a DataFrame in shared scratch storage and truncate its lineage.

    The result survives executor loss and gives the optimizer accurate size statistics.
    """
    return write_and_read(rows, generate_scratch_path(rows.sparkSession, label))


@contextmanager
def workspace(spark: SparkSession, latest: int | None = None) -> Iterator[Store]:
    """Yield a function like :func:`materialize` whose intermediate results are deleted on exit.

    Iterative jobs can set ``latest`` to retain only that many of the most recent results.
    """
    cleanup_stacks: deque[ExitStack] = deque()

    def store(rows: DataFrame) -> DataFrame:
        cleanup_stacks.append(stack := ExitStack())
        materialized_df = write_and_read(
            rows, f"{stack.enter_context(temporary_folder(spark))}/rows"
        )
        if latest and len(cleanup_stacks) > latest:
            cleanup_stacks.popleft().close()
        return materialized_df

    try:
        yield store
    finally:
        while cleanup_stacks:
            cleanup_stacks.pop().close()
