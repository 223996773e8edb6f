"""Time expressions on zone-less UTC timestamps (TIMESTAMP_NTZ).

Every instant in the data is a zone-less value that means UTC, so nothing here
depends on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text format of the run stamp stored in the ledger's CourseUploadTime.
RUN_STAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Text format of timestamps inside exported TSV files.
TSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

MICROS_PER_SECOND = 1_000_000


def utc_now() -> dt.datetime:
    """The current time in UTC as a naive datetime (the default run time)."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def as_datetime(value: dt.datetime | str) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else (
            value.astimezone(dt.timezone.utc).replace(tzinfo=None))
    return dt.datetime.fromisoformat(str(value))


def ntz(value: dt.datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal (never converted through the session time zone)."""
    text = as_datetime(value).isoformat(sep=" ", timespec="microseconds")
    return F.lit(text).cast("timestamp_ntz")


def months_before(as_of: Column, months: int | Column) -> Column:
    """``as_of`` minus whole calendar months; a day past the target month's end
    clamps to its last day, and the time of day is kept."""
    m = months if isinstance(months, Column) else F.lit(int(months))
    return as_of - F.make_ym_interval(F.lit(0), m)


def run_stamp(as_of: dt.datetime | str) -> str:
    """The ledger's upload time text for a run: ``yyyy-MM-ddTHH:mm:ss.ffffff``."""
    return as_datetime(as_of).isoformat(sep="T", timespec="microseconds")


def micros_between(start: Column, end: Column) -> Column:
    """Exact microseconds from ``start`` to ``end`` (negative when end is earlier)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def floor_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down (floor), as BIGINT."""
    us = micros_between(start, end)
    return ((us - F.pmod(us, F.lit(MICROS_PER_SECOND))) / MICROS_PER_SECOND).cast("bigint")


def iso_local_text_to_ntz(text: Column) -> Column:
    """Parse ISO-8601 local date-time text, with or without fractional seconds
    (a missing fraction reads as .000000); unparseable text gives NULL."""
    return text.try_cast("timestamp_ntz")


_EPOCH = "1970-01-01 00:00:00"


def ntz_to_instant(value: Column) -> Column:
    """A zone-less UTC timestamp as an instant (TIMESTAMP), independent of the session
    time zone; streaming watermarks need this type."""
    micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), value)
    return F.timestamp_micros(micros)


def instant_to_ntz(value: Column) -> Column:
    """The inverse of :func:`ntz_to_instant`: an instant as a zone-less UTC timestamp."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(value), F.lit(_EPOCH).cast("timestamp_ntz"))
