"""Time and score keys of the star report, as Spark column expressions.

All of them are built-in expressions, so they run inside whole-stage code
generation.  Day boundaries are computed from the instant itself, so results
do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(c: Column | str, divisor: int) -> Column:
    """Integer division rounding toward minus infinity."""
    c = _col(c)
    d = F.lit(divisor)
    return ((c - F.pmod(c, d)) / d).cast("long")


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """Epoch seconds to a timestamp."""
    return F.timestamp_seconds(_col(seconds))


def timestamp_to_millis(ts: Column | str) -> Column:
    """Timestamp to epoch milliseconds."""
    return F.unix_millis(_col(ts))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(floor_div(F.unix_micros(_col(ts)), MICROS_PER_DAY))


def local_date(ts: Column | str, zone: str) -> Column:
    """The calendar date of a timestamp in a named zone, daylight saving included."""
    shifted = F.from_utc_timestamp(_col(ts), zone)
    return F.date_from_unix_date(floor_div(F.unix_micros(shifted), MICROS_PER_DAY))


def day_of_month(date: Column | str) -> Column:
    """Day of month, 1 to 31, as INT."""
    return F.dayofmonth(_col(date)).cast("int")


def year_month_key(date: Column | str) -> Column:
    """Month key month * 10000 + year (2020-01 is 12020, 2019-12 is 122019).

    The key does not sort by time; sort on the date instead.
    """
    date = _col(date)
    return (F.month(date).cast("long") * 10000 + F.year(date).cast("long"))


def star_floor(rating: Column | str) -> Column:
    """Whole stars of a score: floor(rating) as BIGINT (4.5 is four stars)."""
    return F.floor(_col(rating)).cast("long")
