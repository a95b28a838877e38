"""Calendar buckets and time-of-day handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_start(d: Column) -> Column:
    """Monday of the date's week (a date, not a timestamp)."""
    return F.trunc(d, "week")


def week_end(d: Column) -> Column:
    return F.date_add(week_start(d), 6)


def iso_week_year(d: Column) -> Column:
    return F.extract(F.lit("YEAROFWEEK"), d).cast("int")


def iso_week_number(d: Column) -> Column:
    return F.weekofyear(d).cast("int")


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def hhmm_text(t: Column) -> Column:
    """HHMM integer as four digits with leading zeros, for 0..9999; else NULL."""
    return F.when((t >= 0) & (t <= 9999), F.lpad(t.cast("string"), 4, "0"))


def hhmm_timestamp(d: Column, t: Column) -> Column:
    """Date plus an HHMM integer as a timestamp without zone.

    NULL when the time is negative, the hour exceeds 23 or the minute exceeds 59
    (449 is 04:49, 1722 is 17:22, 2575 is NULL).
    """
    hour = F.floor(t / 100)
    minute = t % 100
    ok = d.isNotNull() & (t >= 0) & (hour <= 23) & (minute <= 59)
    return F.when(ok, F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d),
                                           hour.cast("int"), minute.cast("int"), F.lit(0)))
