"""Convert rejected rows to the reject table schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_join, col, lit

from tillhouse.schemas import INT, MASTER_ERRORS, TRANSACTIONS


def concat_with_commas(columns: Sequence[str]) -> Column:
    """Concatenate the columns into a comma-separated string, treating nulls as empty strings."""
    return array_join(array(*(col(name).cast("string") for name in columns)), ",", "")


def to_rejects(
    df: DataFrame, source: str, fields: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return rows that have a ``reason`` as ``source``, ``raw_row``, ``reason`` and ``batch_no``.

    ``raw_row`` is the original line for file input, otherwise the comma-separated ``fields``.
    """
    raw_row = (
        col("raw_line") if "raw_line" in df.columns else concat_with_commas(fields)
    )
    batch_no = col("batch_no") if "batch_no" in df.columns else lit(None).cast(INT)
    return df.filter(col("reason").isNotNull()).select(
        lit(source).alias("source"),
        raw_row.alias("raw_row"),
        "reason",
        batch_no.alias("batch_no"),
        *keep,
    )


def transaction_rejects(transactions: DataFrame) -> DataFrame:
    """Return transactions that have a ``reason``, preserving their fields for a later retry."""
    fields = TRANSACTIONS.fieldNames()
    error_columns = [
        name for name in MASTER_ERRORS.fieldNames() if name in transactions.columns
    ]
    return to_rejects(
        transactions, "transactions", fields, keep=[*fields, *error_columns]
    )
