"""Parse raw strings from point-of-sale and master data files into typed values.

Invalid input always returns null and never raises, whether or not ANSI mode is enabled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, regexp_replace, trim, when
from pyspark.sql.types import DataType

from tillhouse.schemas import ID, TIMESTAMP_NTZ, WORKING_PRICE

# The accepted formats of integers, order dates and prices.
INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
TIMESTAMP_PREFIX_PATTERN = (
    r"\A *((?!0000)\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})"
)
MERIDIEM_PATTERN = r"(?i)\s*[AP]M\z"
NON_PRICE_CHAR_PATTERN = r"[^0-9.]"
DECIMAL_PATTERN = r"\A(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"


def parse_integer(text: Column, kind: DataType = ID) -> Column:
    """Parse an optional sign and ASCII digits as type ``kind``: ``07`` is 7, ``7.0`` is invalid."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast(kind))


def strip_meridiem(text: Column) -> Column:
    """Trim a date string and remove a trailing AM or PM, without adjusting the hour."""
    return regexp_replace(trim(text), MERIDIEM_PATTERN, "")


def parse_order_date(text: Column) -> Column:
    """Parse a valid leading date and 24-hour time as a wall-clock timestamp.

    Trailing text is ignored, including AM or PM: ``02:30:00 PM`` parses as 02:30, not 14:30.
    """
    return regexp_extract(text, TIMESTAMP_PREFIX_PATTERN, 1).try_cast(TIMESTAMP_NTZ)


def parse_price(text: Column) -> Column:
    """Parse a price from the string's digits and dots, rounding half up to six decimal places.

    Currency symbols and separators are stripped, as are minus signs: ``-5.00`` parses as 5.
    """
    numeric_text = regexp_replace(text, NON_PRICE_CHAR_PATTERN, "")
    return when(
        numeric_text.rlike(DECIMAL_PATTERN), numeric_text.try_cast(WORKING_PRICE)
    )
