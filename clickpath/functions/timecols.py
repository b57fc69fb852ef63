"""Exact time arithmetic on zoneless timestamps.

Event times are ``TIMESTAMP_NTZ``.  ``unix_micros`` does not accept them and
``timestamp_diff`` goes through the session time zone, so differences are taken by
subtracting the timestamps (a day-time interval) and reading the interval as a
decimal number of seconds.  The result is an exact count of microseconds, whatever
the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickpath.config import MICROS_PER_MINUTE

# A usable event time: date, 'T', time, optionally '.' and 1 to 6 digits, nothing else.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"



def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def parse_event_time(text: Column) -> Column:
    """Zoneless ISO-8601 text to ``TIMESTAMP_NTZ``; null unless the text is usable.

    The pattern rules out zones, spaces and over-long fractions; ``try_cast`` rules out
    impossible calendar dates and times such as 30 February or 24:00.
    """
    return F.when(text.rlike(EVENT_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def micros_between(start: Column, end: Column) -> Column:
    """Exact microseconds from ``start`` to ``end`` (both ``TIMESTAMP_NTZ``) as BIGINT."""
    return ((end - start).cast("decimal(18,6)") * 1_000_000).cast("long")


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zoneless timestamp."""
    return micros_between(_epoch(), ts)


def from_epoch_micros(micros: Column) -> Column:
    """The zoneless timestamp so many microseconds after 1970-01-01 00:00:00."""
    seconds = (micros.cast("decimal(18,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return _epoch() + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def micros_to_minutes(micros: Column) -> Column:
    """Exact microseconds to fractional minutes (DOUBLE)."""
    return micros.cast("double") / F.lit(float(MICROS_PER_MINUTE))


def minutes_to_micros(minutes: float) -> int:
    """A timeout in minutes as whole microseconds."""
    return int(round(minutes * MICROS_PER_MINUTE))
