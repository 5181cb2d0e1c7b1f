"""Column validation rules that a master row must pass to be loaded into a dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    length,
    lit,
    struct,
    when,
)

from tillhouse.functions.money import stored_price
from tillhouse.functions.parsing import parse_price
from tillhouse.schemas import MAX_TEXT_LENGTHS


def broken_rule(name: str) -> Column:
    """Return the first rule that a raw master column violates, or null if it is valid."""
    value = col(name)
    rule = when(value.isNull(), "not_null")
    if name in MAX_TEXT_LENGTHS:
        rule = rule.when(length(value) > MAX_TEXT_LENGTHS[name], "too_long")
    if name == "product_price":
        price = parse_price(value)
        rule = rule.when(price.isNull(), "bad_price")
        rule = rule.when(stored_price(price).isNull(), "out_of_range")
    return rule


def first_violated_rule(columns: Sequence[str]) -> Column:
    """Return the rule violated by the first invalid column, or null if all are valid."""
    return coalesce(*map(broken_rule, columns))


def find_column_violations(master: DataFrame) -> DataFrame:
    """Return one row per master row and invalid column. The first column must be the id."""
    checks = [
        struct(lit(name).alias("column_name"), broken_rule(name).alias("rule"))
        for name in master.columns
    ]
    member_id = col(master.columns[0]).alias("member_id")
    return master.select(member_id, inline(array(*checks))).filter(
        col("rule").isNotNull()
    )
