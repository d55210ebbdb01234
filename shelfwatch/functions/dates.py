"""Calendar helpers that do not depend on the session time zone.

Stored instants are UTC. ``to_date`` and ``date_format`` on a timestamp use the
session zone, so these helpers go through ``unix_micros`` instead and give the
UTC calendar day whatever the session is set to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.date(2026, 7, 1)
MICROS_PER_DAY = 86_400_000_000


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def date_lit(value: dt.date | str) -> Column:
    """A DateType literal, so comparisons stay on dates and push down."""
    return F.lit(as_date(value))


def instant_lit(value: dt.datetime | dt.date | str) -> Column:
    """A TimestampType literal for a UTC instant (a bare date means its midnight)."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar day of an instant."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """'YYYY-MM' of the UTC calendar month holding an instant."""
    return F.date_format(utc_date(ts), "yyyy-MM")
