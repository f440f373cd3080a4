"""Calendar expressions: week and month starts, day of week, period starts.

Weeks start on Monday; day-of-week numbers run Sunday 0 .. Saturday 6, the
convention of the planning reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfplan.functions.clean import col_


def week_start(c: str | Column) -> Column:
    """Monday on or before the date."""
    return F.date_trunc("week", col_(c)).cast("date")


def month_start(c: str | Column) -> Column:
    return F.trunc(col_(c), "month")


def year_start(c: str | Column) -> Column:
    return F.trunc(col_(c), "year")


def day_of_week_sunday0(c: str | Column) -> Column:
    """Day of week with Sunday 0 and Saturday 6."""
    return F.dayofweek(col_(c)) - 1


def week_sync(week: str | Column, month: str | Column) -> Column:
    """Week start, or the month start when the week begins in an earlier month."""
    w, m = col_(week), col_(month)
    return F.when(w < m, m).otherwise(w)


def period_start(c: str | Column, bucket: str) -> Column:
    """Start of the day, Monday week, month or year holding the date."""
    d = col_(c).cast("date")
    if bucket == "day":
        return d
    if bucket == "week":
        return week_start(d)
    if bucket == "month":
        return month_start(d)
    if bucket == "year":
        return year_start(d)
    raise ValueError(f"unknown bucket {bucket!r}")


def to_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def add_months(d: dt.date, n: int) -> dt.date:
    """Calendar month shift on a Python date, clamping to the month end."""
    y, m = divmod(d.month - 1 + n, 12)
    year, month = d.year + y, m + 1
    last = (dt.date(year + (month // 12), month % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(year, month, min(d.day, last))


def first_of_month(d: dt.date) -> dt.date:
    return d.replace(day=1)


def monday_of(d: dt.date) -> dt.date:
    return d - dt.timedelta(days=d.weekday())


def lit_date(d: str | dt.date) -> Column:
    return F.lit(to_date(d)).cast("date")
