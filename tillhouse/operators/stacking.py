"""Helpers for unioning DataFrames with compatible schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so it can eliminate joins and unions."""
    return (
        spark.range(0)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union one or more DataFrames by name. ``fill_missing`` fills missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def union_with_source_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending a column with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
