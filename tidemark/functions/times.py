"""Differences between zone-less timestamps.

Spark's ``timestampdiff`` first casts a ``timestamp_ntz`` to a zoned
timestamp through the session time zone, which shifts wall-clock values
around daylight-saving changes.  These helpers work from the calendar day
and the time of day instead, so the result never depends on the zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _second_of_day(ts: Column) -> Column:
    # extract(SECOND) keeps the microseconds as a decimal fraction.
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.extract(F.lit("SECOND"), ts).cast("double")


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds (with microseconds), as a double."""
    days = F.datediff(F.to_date(end), F.to_date(start)).cast("double")
    return days * 86400 + (_second_of_day(end) - _second_of_day(start))


def minutes_between(start: Column, end: Column) -> Column:
    """``end - start`` in minutes, as a double."""
    return seconds_between(start, end) / 60


def ntz_literal(value) -> Column:
    """A ``timestamp_ntz`` literal of a naive datetime, taken as wall-clock text.

    ``F.lit`` of a Python datetime makes a zoned timestamp through the
    process's local zone, and casting it back goes through the session zone;
    parsing the text keeps the wall-clock value whatever either zone is.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
