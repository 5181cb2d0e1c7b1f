"""Run SQL queries against stored tables in an isolated Spark session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.published import Snapshot
from tillhouse.sources.results import read_results
from tillhouse.warehouse.star import FACT_TABLE, QUARTERLY_VIEW, Star


def run_sql(
    spark: SparkSession, root: str, statement: str = f"SELECT * FROM {QUARTERLY_VIEW}"
) -> DataFrame:
    """Query the latest warehouse snapshot or a results directory and return the full result.

    The query runs in a new session with the caller's configuration, so temp views are not shared
    with the caller in either direction. Every warehouse has the view ``store_quarterly_sales``.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            session.conf.set(name, value)
    snapshot = Snapshot.open(session, root)
    tables = {name: snapshot.read(name) for name in snapshot.tables} or read_results(
        session, root
    )
    if not tables:
        raise FileNotFoundError(f"There are no tables at {root}.")
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    if FACT_TABLE in tables:
        Star.read(tables.__getitem__).define_quarterly_view()
    return session.sql(statement)
