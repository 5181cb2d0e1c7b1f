"""Store results for downstream users and tools, as one plain Parquet folder per result."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.session import run_concurrently
from tillhouse.sources import files

# Holds backups of previous results. Parquet readers ignore names with a leading underscore.
BACKUP_FOLDER = "_replaced"


def write_results(
    spark: SparkSession,
    output: str,
    results: Mapping[str, Callable[[], DataFrame]],
    **options: str,
) -> dict[str, DataFrame]:
    """Write each result to ``<output>/<name>``, replacing any previous one, and read it back.

    Nothing is replaced until all results are written. Previous results are moved to
    ``<output>/_replaced`` for the caller to expire. ``options`` are passed to the Parquet writer.
    """
    run_id = uuid.uuid4().hex

    def stage_result(name: str) -> StructType:
        df = results[name]()
        df.write.options(**options).parquet(f"{output}/.{name}-{run_id}")
        return df.schema

    schemas = dict(
        zip(
            results,
            run_concurrently(spark, [partial(stage_result, name) for name in results]),
        )
    )
    for name in results:
        if files.exists(spark, f"{output}/{name}"):
            files.move(
                spark, f"{output}/{name}", f"{output}/{BACKUP_FOLDER}/{name}-{run_id}"
            )
        files.move(spark, f"{output}/.{name}-{run_id}", f"{output}/{name}")
    return {
        name: spark.read.schema(schemas[name]).parquet(f"{output}/{name}")
        for name in results
    }


def write_result(df: DataFrame, output: str, name: str, **options: str) -> DataFrame:
    """Write a single result and read it back. See :func:`write_results`."""
    return write_results(df.sparkSession, output, {name: lambda: df}, **options)[name]


def read_results(spark: SparkSession, output: str) -> dict[str, DataFrame]:
    """Read all results under ``output``, keyed by name."""
    names = [
        name for name in files.list_child_names(spark, output) if name[0] not in "._"
    ]
    return {name: spark.read.parquet(f"{output}/{name}") for name in names}
