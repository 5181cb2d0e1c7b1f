"""Date and time expressions for the warehouse calendar.

All timestamps are wall-clock values. ``date_trunc``, ``date_format`` and ``timestampdiff`` would
convert them through the session time zone and shift those in a daylight-saving gap, so this
module avoids those functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    dayofmonth,
    dayofweek,
    dayofyear,
    floor,
    hour,
    lit,
    make_dt_interval,
    quarter,
    substring_index,
    weekday,
    when,
    year,
)

from tillhouse.schemas import TIMESTAMP_NTZ

# The months of each season.
SEASONS = {
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Fall": (9, 10, 11),
    "Winter": (12, 1, 2),
}

_EPOCH = "1970-01-01 00:00:00"


def week_of_year(moment: Column) -> Column:
    """Return the week number within the calendar year, from 0 to 53.

    Weeks start on Monday and week 1 is the first with four days in the year, as in ISO 8601, but
    a date always stays in its calendar year: 2019-12-30 is in week 53 and 2021-01-01 in week 0.
    """
    thursday = dayofyear(moment) - weekday(moment) + 3
    return floor((thursday + 6) / 7).cast("int")


def calendar_fields(moment: Column) -> dict[str, Column]:
    """Return the six calendar columns of the time dimension. Sunday is day 1 and Saturday day 7."""
    return {
        "cal_day": dayofmonth(moment),
        "cal_month": F.month(moment),
        "cal_quarter": quarter(moment),
        "cal_year": year(moment),
        "cal_week": week_of_year(moment),
        "day_of_week": dayofweek(moment),
    }


def season_of(moment: Column) -> Column:
    """Return the season name for the timestamp."""
    month = F.month(moment)
    return coalesce(
        *(when(month.isin(*months), name) for name, months in SEASONS.items())
    )


def month_index(moment: Column) -> Column:
    """Return an index in which consecutive months differ by 1, even across year boundaries."""
    return year(moment) * 12 + F.month(moment)


def hour_start(moment: Column) -> Column:
    """Truncate the timestamp to the hour."""
    return moment.cast("date").cast(TIMESTAMP_NTZ) + make_dt_interval(
        lit(0), hour(moment)
    )


def to_seconds(moment: Column) -> Column:
    """Convert the timestamp to whole wall-clock seconds since the Unix epoch."""
    return (moment - lit(_EPOCH).cast(TIMESTAMP_NTZ)).cast("long")


def from_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a wall-clock timestamp; the inverse of :func:`to_seconds`."""
    return lit(_EPOCH).cast(TIMESTAMP_NTZ) + seconds.cast("interval second")


def timestamp_text(moment: Column) -> Column:
    """Format the timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return substring_index(moment.cast("string"), ".", 1)
