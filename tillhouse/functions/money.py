"""Exact money arithmetic. Amounts are rounded to cents, with ties away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

from tillhouse.schemas import MONEY_TOTAL, SALE, STORED_PRICE

# The widest decimal that Spark sums as a long. The sum can hold 10^12 amounts below _STEP.
_NARROW_DECIMAL_TYPE = "decimal(8, 2)"
_STEP = 10_000


def stored_price(working_price: Column) -> Column:
    """Cast the price to the product dimension's price type, returning null on overflow."""
    return working_price.try_cast(STORED_PRICE)


def sale_amount(working_price: Column, quantity: Column) -> Column:
    """Return price times quantity, rounded once (1.005 x 3 is 3.02), or null on overflow."""
    return (working_price * quantity).try_cast(SALE)


def total(amount: str) -> Column:
    """Return the exact sum of a column or SQL expression with two decimal places.

    A plain sum would allocate a BigDecimal for every row. To avoid that, each amount is split into
    a quotient and a remainder by ``_STEP``, and both are summed as longs.
    """
    is_small = f"abs({amount}) < {_STEP}"
    quotient_sum = f"sum(if({is_small}, 0, ({amount}) div {_STEP}))"
    remainder_sum = f"sum(cast(if({is_small}, {amount}, ({amount}) % {_STEP}) AS {_NARROW_DECIMAL_TYPE}))"
    return expr(
        f"cast({quotient_sum} AS decimal(19)) * {_STEP} + {remainder_sum}"
    ).cast(MONEY_TOTAL)


def measure_or_zero(condition: Column, measure: str) -> Column:
    """Return the measure if the condition is true and 0 otherwise, so an empty bucket sums to 0."""
    return when(condition, col(measure)).otherwise(0)


def growth_rate(current: Column, base: Column) -> Column:
    """Return the relative change from ``base``, or null unless ``base`` is positive."""
    return when(base > 0, (current - base).cast("double") / base.cast("double"))
