"""Calendar expressions: integer day keys, month starts and fiscal labels.

The reporting calendar runs from 2024-01-01 to 2025-12-31 by default; every
function takes the bounds as arguments so another calendar is one call away.
The fiscal year is the calendar year and weeks are ISO weeks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default reporting calendar: first and last day, both included.
CALENDAR_START = dt.date(2024, 1, 1)
CALENDAR_END = dt.date(2025, 12, 31)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_calendar(day: Column | str, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> Column:
    """True when the day lies inside the calendar, both ends included."""
    d = _col(day)
    return d.between(F.lit(start), F.lit(end))


def date_key(day: Column | str, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> Column:
    """``yyyymmdd`` integer key of a day inside the calendar, else NULL.

    This is the calendar dimension's key computed in place, so attaching it to
    a fact needs no join at all.
    """
    d = _col(day)
    key = F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)
    return F.when(in_calendar(d, start, end), key.cast("int"))


def month_start(day: Column | str) -> Column:
    """First day of the day's month, kept as a date."""
    return F.trunc(_col(day), "month")


def fiscal_period(day: Column | str) -> Column:
    """Label such as ``FY2024-Q1``; the fiscal year is the calendar year."""
    d = _col(day)
    return F.concat(F.lit("FY"), F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string"))


def wall_clock(stamp) -> Column:
    """A naive stamp as ``timestamp_ntz``, built from its text.

    A datetime literal would first be read in the machine's time zone and then
    shifted to the session's.
    """
    return F.lit(str(stamp)).cast("timestamp_ntz")
