"""Durations, time arithmetic and feature naming shared by every operator.

All event times are handled as microseconds since the Unix epoch (UTC), so
window edges are exact integer arithmetic. Rounding uses ``pmod`` so that
times before 1970 round down rather than towards zero.
"""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

US_PER_SECOND = 1_000_000
US_PER_MINUTE = 60 * US_PER_SECOND
US_PER_HOUR = 60 * US_PER_MINUTE
US_PER_DAY = 24 * US_PER_HOUR

# Units used in feature names, largest first: a duration is labelled with the
# largest unit that divides it (72 hours -> "3d").
_UNITS = (("d", US_PER_DAY), ("h", US_PER_HOUR), ("m", US_PER_MINUTE), ("s", US_PER_SECOND))
_PARSE = {"d": US_PER_DAY, "h": US_PER_HOUR, "m": US_PER_MINUTE, "s": US_PER_SECOND, "us": 1}


def micros(d: timedelta | str | int) -> int:
    """A duration as integer microseconds ("30d", "10m", timedelta or int)."""
    if isinstance(d, bool):
        raise TypeError("duration expected")
    if isinstance(d, int):
        return d
    if isinstance(d, timedelta):
        return (d.days * 86_400 + d.seconds) * US_PER_SECOND + d.microseconds
    m = re.fullmatch(r"\s*(\d+)\s*(us|d|h|m|s)\s*", d)
    if not m:
        raise ValueError(f"bad duration {d!r}")
    return int(m.group(1)) * _PARSE[m.group(2)]


def label(d: timedelta | str | int) -> str:
    """Feature-name label of a duration, using the largest whole unit."""
    us = micros(d)
    for unit, size in _UNITS:
        if us % size == 0:
            return f"{us // size}{unit}"
    return f"{us}us"


def instant_micros(t: datetime | date | str | int) -> int:
    """A point in time as UTC microseconds; naive values are read as UTC."""
    if isinstance(t, int):
        return t
    if isinstance(t, str):
        t = datetime.fromisoformat(t.replace("Z", "+00:00"))
    if isinstance(t, date) and not isinstance(t, datetime):
        t = datetime(t.year, t.month, t.day)
    if t.tzinfo is None:
        t = t.replace(tzinfo=timezone.utc)
    delta = t - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return micros(delta)


def instant(t: datetime | date | str | int) -> datetime:
    """A point in time as an aware UTC datetime."""
    us = instant_micros(t)
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=us)


def ts_us(c: Column | str) -> Column:
    """Timestamp column to epoch microseconds."""
    c = F.col(c) if isinstance(c, str) else c
    return F.unix_micros(c.cast("timestamp"))


def us_ts(c: Column | str) -> Column:
    """Epoch microseconds to a timestamp column."""
    c = F.col(c) if isinstance(c, str) else c
    return F.timestamp_micros(c)


def floor_us(us: Column, step: int) -> Column:
    """Round epoch microseconds down to a multiple of ``step``."""
    return us - F.pmod(us, F.lit(step))


def index_of(us: Column, step: int) -> Column:
    """Index of the ``step``-long bucket holding ``us`` (exact, floor)."""
    return ((us - F.pmod(us, F.lit(step))) / F.lit(step)).cast("long")


def lit_ts(t: datetime | date | str | int) -> Column:
    """A timestamp literal for a UTC instant."""
    return us_ts(F.lit(instant_micros(t)))
