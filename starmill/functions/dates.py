"""UTC calendar arithmetic that does not depend on the session's time zone.

Timestamps are seconds since 1970-01-01 UTC, and *epoch days* are days since that date. Epoch days
stay numeric when used as keys or as a trend's x values; ``as_date`` converts them to dates.

The arithmetic is exact for any 64-bit timestamp, even one mistakenly logged in microseconds. Dates
only cover years 1 to 9999, so results by date group all out-of-range ratings under a null date.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
_EPOCH = datetime.date(1970, 1, 1)
_FIRST_SUNDAY_EPOCH_DAY = 3
# Dates at least this many days into a year, leap or not, round up to the next 1 January.
_HALF_YEAR_DAYS = 183
# The Gregorian calendar repeats every 400 years.
_YEARS_PER_CYCLE, _DAYS_PER_CYCLE = 400, 146_097


def date_to_epoch_day(date: datetime.date) -> int:
    """Convert a Python date to an epoch day."""
    return (date - _EPOCH).days


def _floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer floor division."""
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def seconds_to_epoch_day(seconds: Column) -> Column:
    """Convert a Unix timestamp to an epoch day."""
    return _floor_div(seconds, SECONDS_PER_DAY)


def null_if_out_of_range(day: Column) -> Column:
    """Replace epoch days outside years 1 to 9999 with null."""
    return F.when(
        day.between(
            date_to_epoch_day(datetime.date.min), date_to_epoch_day(datetime.date.max)
        ),
        day,
    )


def as_date(day: Column) -> Column:
    """Convert an epoch day to a date, or null if it is out of range."""
    return F.date_from_unix_date(null_if_out_of_range(day).cast("int"))


def _year_in_first_cycle(day: Column) -> Column:
    """Map an epoch day to its equivalent year in the 1970-2369 calendar cycle."""
    return F.year(
        F.date_from_unix_date(F.pmod(day, F.lit(_DAYS_PER_CYCLE)).cast("int"))
    )


def seconds_to_year(seconds: Column) -> Column:
    """Return the calendar year of a Unix timestamp, or null if it overflows a 32-bit integer."""
    day = seconds_to_epoch_day(seconds)
    year_offset = _YEARS_PER_CYCLE * _floor_div(day, _DAYS_PER_CYCLE)
    return (year_offset + _year_in_first_cycle(day)).try_cast("int")


def nearest_sunday(day: Column) -> Column:
    """Round an epoch day to the nearest Sunday: Monday-Wednesday down, Thursday-Saturday up."""
    return F.floor(day / 7) * 7 + _FIRST_SUNDAY_EPOCH_DAY


def week_of_day(seconds: Column) -> Column:
    """Round a timestamp's date to the nearest Sunday, ignoring the time of day."""
    return nearest_sunday(seconds_to_epoch_day(seconds))


def week_of_instant(seconds: Column) -> Column:
    """Return the epoch day of the nearest Sunday midnight, rounding up from Wednesday noon."""
    return nearest_sunday(F.floor(seconds / SECONDS_PER_DAY + 0.5))


def nearest_new_year(day: Column) -> Column:
    """Round an epoch day to the nearest 1 January, rounding ties up."""
    shifted_day = day - _HALF_YEAR_DAYS
    year_start = F.make_date(_year_in_first_cycle(shifted_day) + 1, F.lit(1), F.lit(1))
    return (
        shifted_day
        - F.pmod(shifted_day, F.lit(_DAYS_PER_CYCLE))
        + F.unix_date(year_start)
    ).cast("long")
