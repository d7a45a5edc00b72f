"""Typed date and timestamp literals, so comparisons stay pushable to Parquet."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_ntz(value: str | dt.datetime | dt.date) -> Column:
    """A TIMESTAMP_NTZ literal (no time zone), e.g. ``ts_ntz('2021-01-01')``."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")


def date_lit(value: str | dt.date) -> Column:
    """A DATE literal."""
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(str(value)).cast("date")


def as_date(value: str | dt.date) -> dt.date:
    """Parse an ISO date string (or pass a date through)."""
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def next_day(value: str | dt.date) -> dt.date:
    return as_date(value) + dt.timedelta(days=1)
