"""Calendar tests and labels over zone-free UTC timestamps.

The loader turns stored instants into UTC wall-clock ``TIMESTAMP_NTZ`` values,
so every function here is independent of the session time zone.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def day_bounds(day: date) -> tuple[datetime, datetime]:
    """``[day 00:00, next day 00:00)`` as naive UTC datetimes."""
    start = datetime(day.year, day.month, day.day)
    return start, start + timedelta(days=1)


def days_between(later: Column | str | date, earlier: Column | str | date) -> Column:
    """Whole calendar days from ``earlier`` to ``later`` (dates of each side)."""
    def as_date(v):
        if isinstance(v, date) and not isinstance(v, datetime):
            return F.lit(v)
        return F.to_date(_c(v))
    return F.datediff(as_date(later), as_date(earlier))


def age_days(ts: Column | str, as_of: date) -> Column:
    """``as_of`` minus the date of ``ts``; negative for future dates."""
    return days_between(as_of, ts)


def within_days(ts: Column | str, as_of: date, n: int | Column) -> Column:
    """Age strictly below ``n``; future dates pass and NULL fails."""
    return age_days(ts, as_of) < n


def format_day(ts: Column | str) -> Column:
    """``MM-DD-YYYY``."""
    return F.date_format(_c(ts), "MM-dd-yyyy")


def format_minute(ts: Column | str) -> Column:
    """``MM-DD-YYYY hh:mm`` on a 12-hour clock without AM or PM (13:05 is 01:05)."""
    return F.date_format(_c(ts), "MM-dd-yyyy hh:mm")


def file_stamp(day: date, pattern: str = "%Y%m%d") -> str:
    """Date stamp used in output file names (``YYYYMMDD`` or ``MMDDYY``)."""
    return day.strftime(pattern)
