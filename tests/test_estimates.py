"""Test that sketch estimates stay within their error bounds, measured against exact counts."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, when

from tests.support import run_sql
from tillhouse.plans.estimates import find_heavy_hitters
from tillhouse.queries import modelling
from tillhouse.queries.common_sql import DATED_SALES


@pytest.fixture(params=["odd_data", "large_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_customer_reach_is_within_error_bounds(spark, data_dir):
    _, rows = run_sql(
        data_dir,
        f"""SELECT store_id, cal_year, cal_month, count(*), count(DISTINCT customer_id)
            FROM {DATED_SALES} GROUP BY ROLLUP (store_id, cal_year, cal_month)""",
    )
    exact = {row[:4]: row[4] for row in rows}
    estimates = {
        row[:4]: row[4]
        for row in modelling.approx_customer_reach(spark, data_dir).collect()
    }
    assert estimates.keys() == exact.keys()
    assert all(
        abs(estimates[group] - count) <= max(0.15 * count, 3)
        for group, count in exact.items()
    )
    within_tolerance = [
        abs(estimates[group] - count) <= max(0.05 * count, 2)
        for group, count in exact.items()
    ]
    assert sum(within_tolerance) >= 0.95 * len(within_tolerance)


def test_sale_quantiles_are_within_error_bounds(spark, data_dir):
    _, rows = run_sql(
        data_dir,
        f"SELECT store_id, cal_year, list(sale ORDER BY sale) FROM {DATED_SALES} GROUP BY ALL",
    )
    groups = {(store, year): sales for store, year, sales in rows}
    result_rows = modelling.approx_sale_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in result_rows) == sorted(groups)
    for store, year, order_count, *values in result_rows:
        sales = groups[store, year]
        assert order_count == len(sales)
        assert values == sorted(values)
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            lower_rank = bisect_left(sales, value)
            upper_rank = bisect_right(sales, value)
            assert lower_rank < upper_rank
            assert lower_rank <= (quantile + 0.005) * order_count + 1
            assert upper_rank >= (quantile - 0.005) * order_count - 1


def assert_heavy_hitters(result_rows, exact_counts, total):
    estimates = {
        (row.key_name, row.key_value): row.estimated_rows for row in result_rows
    }
    assert len(estimates) == len(result_rows)
    assert {row.total_rows for row in result_rows} == {total}
    assert {
        key for key, count in exact_counts.items() if count >= 0.002 * total
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.001 * total
        assert abs(estimate - exact_counts[key]) <= 0.001 * total


def test_heavy_hitters_are_within_error_bounds(spark, data_dir):
    _, rows = run_sql(
        data_dir,
        """SELECT name, value, count(*) FROM (UNPIVOT transaction_feed ON product_id, customer_id)
           GROUP BY ALL""",
    )
    _, [(total,)] = run_sql(data_dir, "SELECT count(*) FROM transaction_feed")
    result_rows = modelling.approx_heavy_keys(spark, data_dir).collect()
    assert_heavy_hitters(result_rows, {row[:2]: row[2] for row in rows}, total)


def test_finds_heavy_hitters_at_exact_threshold_among_many_rare_keys(spark):
    row_id = col("id")
    key = when(row_id % 1_000 < 400, row_id % 200).when(row_id % 1_000 >= 500, -row_id)
    df = spark.range(1_000_000, numPartitions=16).select(key.alias("key"))
    result_rows = find_heavy_hitters(df, ["key"]).collect()
    assert_heavy_hitters(
        result_rows, {("key", value): 2_000 for value in range(200)}, 1_000_000
    )
