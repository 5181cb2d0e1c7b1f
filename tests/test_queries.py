"""Tests that every query with an exact result matches its reference SQL."""

from __future__ import annotations

import importlib
import re
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import assert_same_rows, get_physical_plan, run_sql, get_sql_types
from tillhouse.queries import analyses, modelling, reporting, slices, streams
from tillhouse.queries.catalogue import QUERIES, discover_queries
from tillhouse.session import RECOMMENDED_SETTINGS

ALL_QUERIES = list(QUERIES.values())
# These queries have no single correct result. Dedicated tests check their guarantees.
APPROXIMATE_QUERIES = {
    streams.report_during_load,
    analyses.copurchase_rank,
    *(set(discover_queries(modelling).values()) - {modelling.price_elasticity}),
}
EXACT_QUERIES = [query for query in ALL_QUERIES if query not in APPROXIMATE_QUERIES]
SORTED_QUERIES = [
    reporting.top_product_months,
    reporting.store_quarter_revenue,
    reporting.supplier_contribution,
    reporting.seasonal_product_sales,
    reporting.revenue_rollup,
    reporting.half_year_product_sales,
    reporting.store_quarterly_sales,
    slices.store_price_lists,
    slices.top_customers,
]

UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas|Window .*\n.*\n.*SinglePartition"
)


def parametrize_queries(queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


def statement(query):
    return getattr(
        importlib.import_module(f"{query.__module__}_sql"), query.__name__.upper()
    )


def run_reference_sql(query, data_dir):
    return run_sql(data_dir, statement(query))


class QueryResult(NamedTuple):
    columns: list
    types: list
    plan: str
    rows: list


def run_queries_concurrently(request, spark, data_dir, settings):
    """Run the queries for a fixture's tests concurrently, as one query leaves most cores idle."""

    def run_query(query):
        session = spark.newSession()
        for name, value in settings.items():
            session.conf.set(name, value)
        df = query(session, data_dir)
        types = [dtype for _, dtype in df.dtypes]
        return QueryResult(df.columns, types, get_physical_plan(df), df.collect())

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    queries = [test.callspec.params["query"] for test in tests]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {query: pool.submit(run_query, query) for query in queries}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def on_sample_tables(request, spark, small_data):
    yield from run_queries_concurrently(request, spark, small_data, {})


@pytest.fixture(scope="module")
def on_odd_tables(request, spark, odd_data):
    """Run queries on edge-case data, failing any whose intermediate writes have unscalable plans."""
    original_write = DataFrameWriter.parquet

    def write_with_plan_check(writer, *args, **options):
        assert not UNSCALABLE_PLAN_PATTERN.search(get_physical_plan(writer._df))
        original_write(writer, *args, **options)

    settings = {**RECOMMENDED_SETTINGS, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_with_plan_check)
        yield from run_queries_concurrently(request, spark, odd_data, settings)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_data):
    yield from run_queries_concurrently(
        request, spark, empty_data, RECOMMENDED_SETTINGS
    )


def assert_matches_sql(result, query, data_dir):
    expected_columns, expected_rows = run_reference_sql(query, data_dir)
    assert result.columns == expected_columns
    assert_same_rows(result.rows, expected_rows)
    return expected_rows


@parametrize_queries(EXACT_QUERIES)
def test_matches_sql_on_sample_tables(on_sample_tables, small_data, query):
    result = on_sample_tables[query].result()
    assert_matches_sql(result, query, small_data)
    assert result.types == get_sql_types(small_data, statement(query))


@parametrize_queries(EXACT_QUERIES)
def test_matches_sql_on_edge_cases_with_shuffle_joins(on_odd_tables, odd_data, query):
    result = on_odd_tables[query].result()
    assert not UNSCALABLE_PLAN_PATTERN.search(result.plan)
    assert assert_matches_sql(
        result, query, odd_data
    ), "the odd rows should exercise the query"


@parametrize_queries(EXACT_QUERIES)
def test_matches_sql_on_empty_tables(on_empty_tables, empty_data, query):
    assert_matches_sql(on_empty_tables[query].result(), query, empty_data)


@parametrize_queries(
    [
        query
        for query in ALL_QUERIES
        if query in APPROXIMATE_QUERIES - {streams.report_during_load}
    ]
)
def test_approximate_queries_return_no_rows_on_empty_tables(spark, empty_data, query):
    assert query(spark, empty_data).collect() == []


@parametrize_queries(SORTED_QUERIES)
def test_row_order_matches_sql(spark, odd_data, query):
    assert (
        list(map(tuple, query(spark, odd_data).collect()))
        == run_reference_sql(query, odd_data)[1]
    )
