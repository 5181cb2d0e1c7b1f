"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.schemas import DATASET


def make_arrow_table(rows, schema):
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, rows, schema):
    """Create a DataFrame from tuples. The schema may be a StructType or a DDL string."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_dataset(folder, **tables):
    """Write the dataset as Parquet and return its directory. Omitted tables are written empty."""
    Path(folder).mkdir(exist_ok=True)
    for name, schema in DATASET.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), f"{folder}/{name}.parquet"
        )
    return str(folder)


def write_parquet(path, rows, schema):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def write_text(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def make_fact_row(
    order_id, order_date, product=1, customer=1, quantity=1, sale="1.00", time_id=1
):
    timestamp = (
        datetime.fromisoformat(order_date)
        if isinstance(order_date, str)
        else order_date
    )
    return (order_id, timestamp, time_id, product, customer, quantity, Decimal(sale))


def _build_duckdb_relation(data_dir, query):
    connection = duckdb.connect()
    for name in DATASET:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.sql(query)


def run_sql(data_dir, query):
    """Run a DuckDB query over a data directory and return its column names and rows."""
    result = _build_duckdb_relation(data_dir, query)
    return list(result.columns), result.fetchall()


def get_sql_types(data_dir, query):
    """Return the column types of a DuckDB query as Spark SQL type names."""
    duckdb_to_spark = {
        "varchar": "string",
        "integer": "int",
        "timestamp": "timestamp_ntz",
        "varchar[]": "array<string>",
        "bigint[]": "array<bigint>",
    }
    type_names = (
        str(dtype).lower() for dtype in _build_duckdb_relation(data_dir, query).types
    )
    return [duckdb_to_spark.get(name, name) for name in type_names]


def sort_rows(rows):
    """Return rows as sorted tuples, nulls first. Floats are ignored to avoid rounding noise."""

    def sort_key(row):
        return [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted(df):
    return sort_rows(df.collect())


def assert_same_rows(actual, expected):
    """Assert rows match in any order: floats to a relative tolerance of 1e-9, the rest exactly."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert actual_row == tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df):
    """Count the rows decoded by the DataFrame's first scan, excluding rows the reader skips."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = df.select("*")
        replanned_df.collect()
    scan = replanned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def count_shuffled_rows(df):
    """Count the rows written by all shuffles in the DataFrame's own physical plan."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = df.select("*")
        replanned_df.collect()

    def sum_shuffle_records(node):
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    return sum_shuffle_records(replanned_df._jdf.queryExecution().executedPlan())


def with_read_counter(df):
    """Return a DataFrame with the same rows and an accumulator counting rows read by later jobs."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_row():
        rows_read.add(1)
        return True

    return (
        df.where(udf(count_row, "boolean", useArrow=False).asNondeterministic()()),
        rows_read,
    )


@contextmanager
def settings(spark, changes):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
