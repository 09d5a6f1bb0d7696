"""Date arithmetic for calendar-month windows.

Month arithmetic does not invert: 2024-02-29 plus 12 months is 2025-02-28, but
2025-02-28 minus 12 months is 2024-02-28.  Window membership is therefore always
decided by subtracting months from the evaluation date, and the day a record
leaves a window is derived from that rule, not by adding months to it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: str | dt.date | Column) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(str(value)).cast("date")


def window_start(as_of: str | dt.date | Column, months: int) -> Column:
    """Exclusive lower edge: as_of minus `months` calendar months, day clamped to month end."""
    return F.add_months(as_date(as_of), -months)


def in_window(date_col: Column | str, as_of: str | dt.date | Column, months: int) -> Column:
    """True when window_start(as_of) < date <= as_of."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    end = as_date(as_of)
    return (d > F.add_months(end, -months)) & (d <= end)


def leaves_window_on(date_col: Column | str, months: int) -> Column:
    """First day on which a record dated `date_col` no longer counts in a trailing window.

    A record dated r counts on day d while add_months(d, -months) < r.  The first
    day on which that fails is add_months(r, months), unless clamping to a month
    end makes that day still count it, in which case it is the following day.
    """
    r = F.col(date_col) if isinstance(date_col, str) else date_col
    d0 = F.add_months(r, months)
    return F.when(F.add_months(d0, -months) >= r, d0).otherwise(F.date_add(d0, 1))


def utc_date(ts_col: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    ts = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    days = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)


def month_start(date_col: Column | str) -> Column:
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.trunc(d, "month").cast("date")


def previous_month_end(as_of: str) -> str:
    """The last day of the month before `as_of`'s, as yyyy-MM-dd."""
    return (dt.date.fromisoformat(as_of).replace(day=1) - dt.timedelta(days=1)).isoformat()
