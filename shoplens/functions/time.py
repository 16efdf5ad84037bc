"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def epoch_millis(ts: Column) -> Column:
    return F.unix_millis(ts)


def floor_millis(ms: Column, unit_ms: int) -> Column:
    return F.floor(ms / F.lit(unit_ms)).cast("bigint") * F.lit(unit_ms)


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_millis(ts) / F.lit(DAY_MS)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour of a timestamp, as a timestamp."""
    return F.timestamp_millis(floor_millis(F.unix_millis(ts), HOUR_MS))


def interval_millis(text: str) -> int:
    """Milliseconds of a simple interval string such as ``"5 minutes"`` or ``"1435 minutes"``."""
    amount, unit = text.split()
    unit = unit.lower().rstrip("s")
    scale = {"millisecond": 1, "second": 1000, "minute": MINUTE_MS, "hour": HOUR_MS, "day": DAY_MS}[unit]
    return int(float(amount) * scale)


def day_millis(day: str) -> int:
    """Start of an ISO day in UTC, as epoch milliseconds."""
    return (dt.date.fromisoformat(day) - dt.date(1970, 1, 1)).days * DAY_MS
