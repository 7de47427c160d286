"""Wall-clock times in a named zone converted to UTC.

A local time skipped by a clock change moves forward by the gap; a repeated
local time takes the earlier instant.  ``convert_timezone`` works on
timestamps without zone, so results do not depend on the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def local_to_utc(day: Column, hhmm: Column, zone: Column) -> Column:
    """UTC instant (timestamp_ntz) of local time ``hhmm`` on ``day`` in ``zone``."""
    local = F.to_timestamp_ntz(F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(" "), hhmm, F.lit(":00")))
    return F.convert_timezone(zone, F.lit("UTC"), local)


def utc_to_local(ts: Column, zone: str) -> Column:
    """Wall-clock time in ``zone`` of a UTC timestamp_ntz."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), ts)


def hours_between(later: Column, earlier: Column) -> Column:
    """Exact hours from ``earlier`` to ``later`` (timestamp_ntz)."""
    return F.timestamp_diff("MICROSECOND", earlier, later) / 3.6e9


def ntz_literal(at) -> Column:
    """A Python datetime or date as a timestamp_ntz literal, whatever the session zone."""
    text = at.isoformat(sep=" ") if hasattr(at, "hour") else f"{at.isoformat()} 00:00:00"
    return F.to_timestamp_ntz(F.lit(text))


def utc_wall_time(instant: Column) -> Column:
    """UTC wall-clock time (timestamp_ntz) of an instant (timestamp), whatever
    the session zone: microseconds since the epoch added to the epoch."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant),
                           F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")))
