"""Date and time expressions for an explicit time zone, independent of the session time zone."""

from __future__ import annotations

from datetime import time

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def _local_seconds(instant: Column | str, timezone: str) -> Column:
    return F.unix_seconds(F.from_utc_timestamp(instant, timezone))


def to_local_date(instant: Column | str, timezone: str) -> Column:
    return F.date_from_unix_date(
        F.floor(_local_seconds(instant, timezone) / _SECONDS_PER_DAY).cast("int")
    )


def is_before_local_time(instant: Column | str, cutoff: time, timezone: str) -> Column:
    """Check whether the time of day of ``instant`` in ``timezone`` is before ``cutoff``."""
    cutoff_seconds = cutoff.hour * 3600 + cutoff.minute * 60 + cutoff.second
    return (
        F.pmod(_local_seconds(instant, timezone), F.lit(_SECONDS_PER_DAY))
        < cutoff_seconds
    )


def local_time_to_timestamp(day: Column, local_time: time, timezone: str) -> Column:
    """Build a timestamp from a date and a local time in ``timezone``."""
    time_parts = [
        F.lit(part)
        for part in (local_time.hour, local_time.minute, local_time.second, timezone)
    ]
    return F.make_timestamp(F.year(day), F.month(day), F.day(day), *time_parts)


def first_midnight_from(instant: Column | str) -> Column:
    """Return the date of the first UTC midnight at or after ``instant``."""
    return F.date_add(
        to_local_date(F.timestamp_micros(F.unix_micros(instant) - 1), "UTC"), 1
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds elapsed from ``start`` to a later ``end``."""
    return F.call_function(
        "div", F.unix_micros(end) - F.unix_micros(start), F.lit(1_000_000)
    )
