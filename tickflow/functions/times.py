"""Time expressions shared by batch and streaming jobs.

Every helper is a built-in Spark expression, so it stays inside whole-stage
codegen.  Bucketing is done on epoch microseconds, which makes the result
independent of the session time zone; only the conversions to and from
``TIMESTAMP_NTZ`` read the session zone, and the jobs pin it to UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Clock of the deployed views; UTC+03:30 with no daylight saving in 2024.
TEHRAN = "Asia/Tehran"

BUCKET_MICROS = {
    "second": MICROS_PER_SECOND,
    "minute": MICROS_PER_MINUTE,
    "hour": MICROS_PER_HOUR,
    "day": MICROS_PER_DAY,
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_to_instant(micros: Column | str) -> Column:
    """Epoch microseconds to ``TIMESTAMP``, exact for every value."""
    return F.timestamp_micros(_col(micros))


def micros_to_ntz(micros: Column | str) -> Column:
    """Epoch microseconds to ``TIMESTAMP_NTZ`` on the UTC clock (UTC session)."""
    return F.timestamp_micros(_col(micros)).cast("timestamp_ntz")


def instant_micros(t: Column | str) -> Column:
    return F.unix_micros(_col(t))


def floor_to(t: Column | str, unit: str) -> Column:
    """Start of the UTC ``unit`` ('second', 'minute', 'hour', 'day') holding ``t``."""
    step = BUCKET_MICROS[unit]
    m = F.unix_micros(_col(t))
    return F.timestamp_micros(m - F.pmod(m, F.lit(step)))


def cut_to_second(t: Column | str) -> Column:
    """Drops the fraction of a second, as the stored tick table does."""
    return floor_to(t, "second")


def utc_hour(t: Column | str) -> Column:
    return floor_to(t, "hour")


def utc_date(t: Column | str) -> Column:
    """UTC calendar date of an instant, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(t)) / F.lit(MICROS_PER_DAY)).cast("int"))


def local_wall_micros(t: Column | str, tz: str) -> Column:
    """Microseconds of the wall-clock reading of ``t`` in ``tz``, as if it were UTC."""
    return F.unix_micros(F.from_utc_timestamp(_col(t), tz))


def local_hour_start(t: Column | str, tz: str = TEHRAN) -> Column:
    """Instant at which the clock hour of ``tz`` holding ``t`` began.

    Subtracts the local minutes and seconds from the instant itself, so an hour
    repeated by a daylight-saving change stays two hours.
    """
    if tz.upper() in ("UTC", "Z", "GMT", "ETC/UTC"):
        return utc_hour(t)
    m = F.unix_micros(_col(t))
    return F.timestamp_micros(m - F.pmod(local_wall_micros(t, tz), F.lit(MICROS_PER_HOUR)))


def local_time(t: Column | str, tz: str = TEHRAN) -> Column:
    """Wall-clock time of ``t`` in ``tz`` as ``TIMESTAMP_NTZ`` (UTC session)."""
    return F.from_utc_timestamp(_col(t), tz).cast("timestamp_ntz")


def as_utc(value: dt.datetime | None) -> dt.datetime | None:
    """A collected instant as an aware UTC ``datetime``.

    PySpark hands ``TIMESTAMP`` values to the driver as naive datetimes on the
    Python process's local clock; date arithmetic for partition pruning needs
    the UTC reading.
    """
    if value is None:
        return None
    return value.astimezone(dt.timezone.utc)


def utc_instant(value: dt.datetime) -> dt.datetime:
    """A caller's instant as aware UTC; a naive ``datetime`` is read on the UTC clock,
    the clock of the tick model."""
    return value.replace(tzinfo=dt.timezone.utc) if value.tzinfo is None else value.astimezone(dt.timezone.utc)
