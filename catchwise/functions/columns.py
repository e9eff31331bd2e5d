"""Small column helpers shared by every job."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_label(ts: Column | str) -> Column:
    """Calendar month of a timestamp or date as 'yyyy-MM' (null stays null)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, "yyyy-MM")


def nan_to_null(c: Column | str) -> Column:
    """Turn a floating-point NaN into null, so that comparisons and ordering treat it as missing."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def is_present(c: Column | str) -> Column:
    """True when a double is neither null nor NaN."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~F.isnan(c)


def ts_literal(value) -> Column:
    """A zone-less timestamp literal from a date, datetime or ISO text.

    A bare date means midnight at the start of that day, so an end date of
    2021-06-30 excludes purchases later on that day.
    """
    if isinstance(value, _dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, _dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(value)
        if len(text) == 10:
            text += " 00:00:00"
    return F.lit(text).cast("timestamp_ntz")


def as_date(value) -> _dt.date:
    """Parse a date parameter given as a date, datetime or 'yyyy-MM-dd' text."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value)[:10])


def trimmed(c: Column | str) -> Column:
    """Text without leading and trailing white space."""
    c = F.col(c) if isinstance(c, str) else c
    return F.trim(c, F.lit(" \t\n\r\f\v\u00a0"))
