"""Run-date arguments: ``None`` (today), a date, an ISO string, or a Column."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_of_column(as_of=None) -> Column:
    """The run date as a DATE column; ``None`` means the current date."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of.cast("date")
    if isinstance(as_of, (dt.date, dt.datetime)):
        as_of = as_of.isoformat()[:10]
    return F.lit(str(as_of)).cast("date")


def utc_midnight(day: Column) -> Column:
    """The instant 00:00 UTC of a date, whatever the session time zone."""
    return F.timestamp_micros(F.unix_date(day).cast("long") * F.lit(86_400_000_000))


def utc_date(ts) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))
