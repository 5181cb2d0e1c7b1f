"""Helpers for reading corpus tables and for deduplicating and joining them by id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    forall,
    lit,
    max_by,
    struct,
    to_json,
)

from tillhouse.sources.dataset import get_table_path

# Maximum number of ids to broadcast: 16 MB raw, and a few times that as a hash table.
_BROADCAST_IDS = 2_000_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``embeddings`` or ``labels`` table from ``data_dir``."""
    return spark.read.parquet(get_table_path(data_dir, name))


def column(name: str) -> Column:
    """Return the column with exactly this name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def deduplicate_by_id(
    rows: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``content`` for each key.

    Ties are broken by the rest of the row. The duplicate check reads only the key column, so the
    content is not shuffled when the keys are already unique.
    """
    rows = rows.filter(col(key).isNotNull())
    if rows.groupBy(key).count().filter("count > 1").isEmpty():
        return rows
    row_struct = struct(*map(column, rows.columns))
    max_row = max_by(row_struct, struct(content, to_json(row_struct)))
    return rows.groupBy(key).agg(max_row.alias("chosen")).select("chosen.*")


def join_by_id(rows: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Join wide rows to a narrow, materialized table on its first column, which must be unique.

    ``ids`` is counted first. If it is small enough, it is broadcast to avoid shuffling texts and
    tokens; otherwise both sides are shuffled on the join key.
    """
    should_broadcast = ids.count() <= _BROADCAST_IDS
    return rows.join(broadcast(ids) if should_broadcast else ids, ids.columns[0], how)


def is_finite_vector(vector: Column) -> Column:
    """Return true for an array with no null, NaN or infinite components; false for a null array."""
    all_finite = forall(vector, lambda component: F.abs(component) < float("inf"))
    return coalesce(all_finite, lit(False))
