"""Tests for standard reports: hand-verified rows and ordering, query plans and publishing."""

from __future__ import annotations

import dataclasses
import re

import pytest
from pyspark.sql.functions import col

from tests import shop
from tests.support import get_physical_plan, collect_sorted, settings
from tillhouse.operators import spans
from tillhouse.plans import reports, suite
from tillhouse.queries import inputs
from tillhouse.warehouse.loading import load_csv
from tillhouse.warehouse.star import Star

EXPECTED = {
    "top_product_months": """
        Laptop|12|2599.98|0.00|2599.98
        Laptop|6|1299.99|0.00|1299.99
        Laptop|9|1299.99|0.00|1299.99
        Kettle|7|102.00|0.00|102.00
        Kettle|1|20.00|40.00|60.00
        Kettle|3|0.00|51.00|51.00""",
    "store_quarter_revenue": """
        North|1|60.00
        South|1|51.00
        South|2|1299.99
        South|3|1401.99
        South|4|2599.98""",
    "supplier_contribution": """
        1|North|10|Acme|Kettle|120.00
        2|South|20|Volt, Inc.|Kettle|153.00
        2|South|20|Volt, Inc.|Laptop|5199.96""",
    "seasonal_product_sales": """
        Kettle|Spring|51.00
        Kettle|Summer|102.00
        Kettle|Winter|120.00
        Laptop|Fall|1299.99
        Laptop|Summer|1299.99
        Laptop|Winter|2599.98""",
    "revenue_rollup": """
        None|None|None|None|5472.96
        North|None|None|None|120.00
        North|Acme|None|None|120.00
        North|Acme|Kettle|None|120.00
        North|Acme|Kettle|2019|60.00
        North|Acme|Kettle|2021|60.00
        South|None|None|None|5352.96
        South|Volt, Inc.|None|None|5352.96
        South|Volt, Inc.|Kettle|None|153.00
        South|Volt, Inc.|Kettle|2019|153.00
        South|Volt, Inc.|Laptop|None|5199.96
        South|Volt, Inc.|Laptop|2019|5199.96""",
    "half_year_product_sales": """
        Kettle|171.00|8|102.00|4|273.00|12
        Laptop|1299.99|1|3899.97|3|5199.96|4""",
    "store_quarterly_sales": """
        1|North|2019|1|60.00
        1|North|2021|1|60.00
        2|South|2019|1|51.00
        2|South|2019|2|1299.99
        2|South|2019|3|1401.99
        2|South|2019|4|2599.98""",
}


def collect_as_lines(report_df):
    return ["|".join(map(str, row)) for row in report_df.collect()]


@pytest.fixture(scope="module")
def shop_star(spark, tmp_path_factory):
    shop_dir = tmp_path_factory.mktemp("shop")
    return Star.read(
        load_csv(spark, shop.write_inputs(shop_dir), str(shop_dir / "warehouse")).read
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_returns_expected_rows_in_order(shop_star, name):
    expected = [line.strip() for line in EXPECTED[name].strip().splitlines()]
    assert (
        collect_as_lines(suite.get_standard_reports(2019)[name](shop_star)) == expected
    )


def test_year_row_limit_and_weekend_days_are_configurable(shop_star):
    assert collect_as_lines(reports.top_product_months(shop_star, 2021)) == [
        "Kettle|1|0.00|60.00|60.00"
    ]
    assert collect_as_lines(
        reports.top_product_months(shop_star, places=2, weekend=(7, 1))
    ) == [
        "Laptop|12|2599.98|0.00|2599.98",
        "Laptop|6|0.00|1299.99|1299.99",
    ]


def test_quarterly_view_can_be_queried_by_name(spark, shop_star):
    reports.store_quarterly_sales(shop_star)
    assert collect_as_lines(
        spark.sql("SELECT sum(total_sales) FROM store_quarterly_sales")
    ) == ["5472.96"]


def test_published_reports_match_direct_queries_and_are_overwritten_on_rerun(
    spark, odd_data, tmp_path
):
    star = inputs.star(spark, odd_data)
    for year in (2019, 2018):
        published_reports = suite.publish_reports(star, str(tmp_path), year)
        for name, build_report in suite.get_standard_reports(year).items():
            assert published_reports[name].dtypes == build_report(star).dtypes
            assert collect_sorted(
                spark.read.parquet(str(tmp_path / name))
            ) == collect_sorted(build_report(star))
    view_df = spark.table("store_quarterly_sales")
    assert collect_sorted(view_df) == collect_sorted(
        published_reports["store_quarterly_sales"]
    )
    assert all(odd_data in path for path in view_df.inputFiles())


def test_small_dimensions_are_broadcast_and_scans_are_pruned(spark, small_data):
    plan = get_physical_plan(reports.top_product_months(inputs.star(spark, small_data)))
    assert re.findall(r"(\w+)Join .*?, (Inner|LeftSemi)", plan) == [
        ("BroadcastHash", join_type) for join_type in ("Inner", "Inner", "LeftSemi")
    ]
    assert plan.count("Exchange hashpartitioning") == 1
    assert "TakeOrderedAndProject" in plan
    assert "EqualTo(cal_year,2019)" in plan
    assert "struct<time_id:bigint,product_id:bigint,sale:decimal(15,2)>" in plan


def test_facts_are_aggregated_before_joining_large_dimension(
    spark, small_data, without_broadcast
):
    plan = get_physical_plan(
        reports.supplier_contribution(inputs.star(spark, small_data))
    )
    assert "Broadcast" not in plan
    assert re.search(
        r"keys=\[product_id#\d+L\], functions=\[partial_sum\(quantity", plan
    )


def test_year_filter_is_pushed_down_to_large_fact_table_scan(
    spark, small_data, without_broadcast
):
    star = inputs.star(spark, small_data)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "GreaterThanOrEqual(time_id" in get_physical_plan(
            reports.store_quarter_revenue(star)
        )
    assert reports.store_quarter_revenue(star, year=1900).collect() == []


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
@pytest.mark.parametrize("listed_spans", [100, 100_000])
def test_period_filter_returns_exactly_matching_facts_at_any_size(
    spark, shop_star, monkeypatch, broadcast_limit, listed_spans
):
    monkeypatch.setattr(spans, "_LISTED_SPANS", listed_spans)
    facts_df, days_df = (spark.range(-9, end).toDF("time_id") for end in (9_500, 9_000))
    star = dataclasses.replace(shop_star, facts=facts_df, days=days_df)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        filtered_star = star.during(col("time_id") % 3 == 0)
        assert collect_sorted(filtered_star.facts) == list(zip(range(-9, 9_000, 3)))
        assert star.during(col("time_id") > 9_000).facts.isEmpty()
