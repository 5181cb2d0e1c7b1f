"""Tests for parsing, money and calendar expressions. The invalid input strings are synthetic."""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit

from tests import support
from tests.awkward_data import DST_GAP_TIMESTAMP, make_time_row
from tillhouse.functions import dates, money, parsing
from tillhouse.schemas import INT

HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def apply(spark, function, values, dtype="string"):
    df = support.make_df(spark, [(value,) for value in values], f"value {dtype}")
    return dict(df.select("value", function(col("value"))).collect())


def test_parse_integer(spark):
    cases = {"7": 7, "+7": 7, "07": 7, " 7 ": 7, "-3": -3}
    cases |= {"0" * 40 + "1": 1, str(-(2**63)): -(2**63)}
    cases |= dict.fromkeys(
        ["7.0", "1e2", "x", "", " ", None, "+-1", "7\n", "\t7", "٣", str(2**63)]
    )
    assert apply(spark, parsing.parse_integer, cases) == cases


def test_quantities_must_fit_32_bits(spark):
    cases = {"2147483647": 2**31 - 1, "2147483648": None, "-2147483648": -(2**31)}
    assert apply(spark, lambda text: parsing.parse_integer(text, INT), cases) == cases


def test_parse_order_date(spark):
    cases = {
        "2019-3-2 2:5:0 PM": datetime(2019, 3, 2, 2, 5),
        "  2019-03-02 14:05:00.999 +05:00": datetime(2019, 3, 2, 14, 5),
        "2019-03-10 02:30:00": DST_GAP_TIMESTAMP,
        "2020-02-29 23:59:59": datetime(2020, 2, 29, 23, 59, 59),
    }
    cases |= dict.fromkeys(
        ["2019-02-29 00:00:00", "2019-03-02 24:00:00", "2019-03-02 23:59:60"]
    )
    cases |= dict.fromkeys(
        ["2019-03-02", "2019-03-02T10:00:00", "0000-01-01 00:00:00", "", None]
    )
    assert apply(spark, parsing.parse_order_date, cases) == cases


def test_strip_meridiem_preserves_hour(spark):
    cases = {
        " 02:30:00 PM ": "02:30:00",
        "02:30:00am": "02:30:00",
        "02:30 UTC": "02:30 UTC",
    }
    assert apply(spark, parsing.strip_meridiem, cases) == cases


def test_parse_price(spark):
    valid = {
        "12.50$": "12.5",
        "$1,299.99": "1299.99",
        ".5": "0.5",
        "5.": "5",
        "-5.00": "5",
    }
    valid |= {
        "Rs. 100": "0.1",
        "1e3": "13",
        "1.0000005": "1.000001",
        "1.0000004" + "9" * 60: "1",
    }
    cases = {text: Decimal(number) for text, number in valid.items()}
    cases |= dict.fromkeys(
        ["1.2.3", "N/A", ".", "", None, "999999999999.9999995", "9" * 60]
    )
    assert apply(spark, parsing.parse_price, cases) == cases
    with support.settings(spark, {"spark.sql.ansi.enabled": "false"}):
        assert apply(spark, parsing.parse_price, cases) == cases


@HYPOTHESIS_SETTINGS
@given(st.lists(st.text("0123456789.,$- e", max_size=24), min_size=50, max_size=50))
def test_parse_price_matches_python_decimal(spark, raw_prices):
    def expected_price(text):
        number = re.sub(r"[^0-9.]", "", text)
        if number.count(".") > 1 or not number.strip("."):
            return None
        price = Decimal(number).quantize(
            Decimal("1e-6"), ROUND_HALF_UP, Context(prec=40)
        )
        return price if price < 10**12 else None

    assert apply(spark, parsing.parse_price, raw_prices) == {
        text: expected_price(text) for text in raw_prices
    }


def test_sale_amount_rounds_once_half_away_from_zero(spark):
    cases = {
        3: Decimal("3.02"),
        1: Decimal("1.01"),
        -1: Decimal("-1.01"),
        0: Decimal(0),
    }
    price = parsing.parse_price(lit("1.005"))
    assert (
        apply(spark, lambda quantity: money.sale_amount(price, quantity), cases, "int")
        == cases
    )


def test_amounts_that_overflow_are_null(spark):
    def parse_stored_price(text):
        return money.stored_price(parsing.parse_price(text))

    def compute_ten_unit_sale(text):
        return money.sale_amount(parsing.parse_price(text), lit(10))

    prices = {"99999999.994": Decimal("99999999.99"), "99999999.995": None}
    sales = {
        "999999999999.9994": Decimal("9999999999999.99"),
        "999999999999.9995": None,
    }
    assert apply(spark, parse_stored_price, prices) == prices
    assert apply(spark, compute_ten_unit_sale, sales) == sales


def test_calendar_fields_for_every_day_over_fifty_years(spark):
    def build_calendar_array(timestamp):
        return array(*dates.calendar_fields(timestamp).values())

    days = [
        datetime(1990, 1, 1, 23, 59) + timedelta(days=offset)
        for offset in range(18_628)
    ]
    actual = apply(spark, build_calendar_array, days, "timestamp_ntz")
    assert actual == {day: list(make_time_row(0, day)[2:]) for day in days}


def test_week_of_year_does_not_cross_year_boundary(spark):
    cases = {
        date(2019, 12, 30): 53,
        date(2021, 1, 1): 0,
        date(2021, 1, 4): 1,
        date(2019, 1, 1): 1,
    }
    assert apply(spark, dates.week_of_year, cases, "date") == cases


def test_months_map_to_seasons(spark):
    seasons = (
        ["Winter"] * 2 + ["Spring"] * 3 + ["Summer"] * 3 + ["Fall"] * 3 + ["Winter"]
    )
    cases = {
        date(2019, month, 1): season for month, season in enumerate(seasons, start=1)
    }
    assert apply(spark, dates.season_of, cases, "date") == cases


def test_timestamp_in_dst_gap_is_not_shifted(spark):
    timestamp = DST_GAP_TIMESTAMP + timedelta(microseconds=900_000)

    def evaluate(function):
        return apply(spark, function, [timestamp], "timestamp_ntz")[timestamp]

    assert evaluate(dates.hour_start) == datetime(2019, 3, 10, 2)
    assert evaluate(dates.timestamp_text) == "2019-03-10 02:30:00"
    assert evaluate(dates.to_seconds) == (
        timestamp - datetime(1970, 1, 1)
    ) // timedelta(seconds=1)
    assert (
        evaluate(lambda ts: dates.from_seconds(dates.to_seconds(ts)))
        == DST_GAP_TIMESTAMP
    )


CENTS = st.integers(-(10**15) + 1, 10**15 - 1) | st.sampled_from(
    [999_999, 10**6, -(10**6), -1]
)


@HYPOTHESIS_SETTINGS
@given(st.lists(st.lists(st.none() | CENTS, min_size=1), min_size=20))
def test_total_is_exact_for_small_large_negative_and_null_amounts(spark, groups):
    rows = [
        (group_id, None if cents is None else Decimal(cents).scaleb(-2))
        for group_id, amounts in enumerate(groups)
        for cents in amounts
    ]
    grouped = support.make_df(spark, rows, "id int, amount decimal(15,2)").groupBy("id")
    assert support.collect_sorted(
        grouped.agg(money.total("amount"))
    ) == support.collect_sorted(grouped.sum("amount"))


def test_total_sums_unscaled_longs_without_overflow(spark):
    sales_df = spark.range(100_000).selectExpr(
        "cast(9999999999999.99 - id AS decimal(15,2)) AS sale"
    )
    total_df = sales_df.agg(money.total("sale"))
    assert "partial_sum(UnscaledValue(" in support.get_physical_plan(total_df)
    assert total_df.first()[0] == Decimal("9999999999999.99") * 100_000 - sum(
        range(100_000)
    )
