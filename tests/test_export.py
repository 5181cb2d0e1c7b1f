"""Test dumps and JDBC exports. The in-memory database is visible only to this process."""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter

from tests.support import make_df, collect_sorted, settings
from tillhouse.sources.compaction import compact
from tillhouse.sources.jdbc import SETTINGS_PREFIX, Database
from tillhouse.warehouse.loading import load_transactions
from tillhouse.warehouse.star import STAR_TABLES


@pytest.fixture
def database(spark, tmp_path):
    return Database(
        spark, f"jdbc:derby:memory:{tmp_path.name};create=true", connections=3
    )


def assert_same_star(actual, expected):
    for name, expected_df in expected.by_name().items():
        assert actual.by_name()[name].dtypes == expected_df.dtypes
        assert collect_sorted(actual.by_name()[name]) == collect_sorted(expected_df)


def assert_in_sync(database, warehouse):
    for name in STAR_TABLES:
        assert collect_sorted(database.read(name)) == collect_sorted(
            warehouse.read(name)
        )


def test_session_config_sets_jdbc_options_and_connection_count(
    spark, database, monkeypatch
):
    jdbc_conf = {"url": database.url, "connections": "5", "batchsize": "7"}
    with settings(
        spark, {SETTINGS_PREFIX + name: value for name, value in jdbc_conf.items()}
    ):
        configured_db = Database.from_settings(spark)
    original_write, calls = DataFrameWriter.jdbc, []

    def spy_write(writer, url, table, mode, properties):
        calls.append((writer._df.rdd.getNumPartitions(), properties["batchsize"]))
        original_write(writer, url, table, mode, properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", spy_write)
    configured_db.replace_table("numbers", spark.range(100))
    assert calls == [(5, "7")]
    assert configured_db.read_in_ranges("numbers", "ID").rdd.getNumPartitions() == 5


def test_export_is_rerun_when_task_retry_duplicates_rows(spark, database, monkeypatch):
    rows = [
        (1, datetime(2019, 1, 1), Decimal("0.50")),
        (2, datetime(2019, 1, 2), Decimal("-1")),
    ]
    original_write = DataFrameWriter.jdbc
    modes = iter([["overwrite", "append"], ["overwrite"]])

    def duplicate_first_write(writer, url, table, _mode, properties):
        for mode in next(modes):
            original_write(writer, url, table, mode, properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    sales_df = make_df(spark, rows, "id bigint, sold timestamp_ntz, sale decimal(15,2)")
    database.replace_table("sales", sales_df)
    assert collect_sorted(database.read("sales")) == rows


def test_upsert_failure_in_one_table_rolls_back_all_tables(spark, database):
    def make_amounts_df(*rows):
        return make_df(spark, rows, "id bigint, amount int")

    for name in ("stock", "sold"):
        database.replace_table(name, make_amounts_df((1, 10)))
        database.add_primary_key(name, "id")
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.upsert(
            {
                "stock": make_amounts_df((1, 11), (2, 20)),
                "sold": make_amounts_df((3, 30), (3, 31)),
            }
        )
    assert (
        collect_sorted(database.read("stock"))
        == collect_sorted(database.read("sold"))
        == [(1, 10)]
    )


def test_large_upsert_does_not_rescan_changes_per_target_row(
    spark, database, monkeypatch
):
    target_df = spark.range(50).selectExpr("id", "1 AS amount")
    changes_df = spark.range(40, 100_000).selectExpr("id", "2 AS amount")
    database.replace_table("stock", target_df)
    database.add_primary_key("stock", "id")
    original_transaction = Database._transaction

    @contextmanager
    def transaction_with_scan_stats(self):
        with original_transaction(self) as connection:
            execute = connection.createStatement().execute
            execute("CALL SYSCS_UTIL.SYSCS_SET_RUNTIMESTATISTICS(1)")
            execute("CALL SYSCS_UTIL.SYSCS_SET_XPLAIN_SCHEMA('PLANS')")
            yield connection

    monkeypatch.setattr(Database, "_transaction", transaction_with_scan_stats)
    database.upsert({"stock": changes_df})
    (rows_visited,) = (
        database.read("PLANS.SYSXPLAIN_SCAN_PROPS")
        .agg({"NO_VISITED_ROWS": "sum"})
        .first()
    )
    assert changes_df.count() <= rows_visited < 3 * changes_df.count()
    assert collect_sorted(database.read("stock").groupBy("amount").count()) == [
        (1, 40),
        (2, 99_960),
    ]


@pytest.mark.parametrize("truncate", ["false", "true"])
@pytest.mark.parametrize("name", ["stock", "shop.stock"])
def test_supports_consecutive_upserts(spark, database, name, truncate):
    database = replace(database, options={"truncate": truncate})
    database.replace_table(name, make_df(spark, [(1, 10)], "id bigint, amount int"))
    for rows in ([(1, 11), (2, 20)], [(2, 21), (3, 30)]):
        database.upsert({name: make_df(spark, rows, "id bigint, amount int")})
    assert collect_sorted(database.read(name)) == [(1, 11), (2, 21), (3, 30)]
