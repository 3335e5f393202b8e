"""Convert epoch seconds to UTC calendar periods, regardless of the session time zone."""

from calendar import timegm
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelwise.functions.numeric import floor_divide

SECONDS_PER_DAY = 86400


def utc_day(seconds: str) -> Column:
    """Return the UTC date."""
    return F.date_from_unix_date(floor_divide(seconds, SECONDS_PER_DAY).try_cast("int"))


def utc_week(seconds: str) -> Column:
    """Return the UTC date truncated to the start of the week (Monday)."""
    return F.trunc(utc_day(seconds), "week")


def utc_month(seconds: str) -> Column:
    """Return the UTC date truncated to the start of the month."""
    return F.trunc(utc_day(seconds), "month")


def utc_year(seconds: str) -> Column:
    """Return the UTC year."""
    return F.year(utc_day(seconds))


def within_years(seconds: str, years: Sequence[int]) -> Column:
    """Check whether the timestamp falls in one of ``years``, using ranges that allow Parquet predicate pushdown."""
    bounds = [
        [timegm((year + offset, 1, 1, 0, 0, 0)) for offset in (0, 1)] for year in years
    ]
    return F.expr(
        " OR ".join(
            [
                "false",
                *(
                    f"({seconds} >= {start} AND {seconds} < {end})"
                    for start, end in bounds
                ),
            ]
        )
    )
