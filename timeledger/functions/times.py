"""Time arithmetic on ``timestamp_ntz`` columns that hold UTC instants.

Spark evaluates ``date_trunc``, ``timestampdiff`` and ``date_format`` on
``timestamp_ntz`` through the session zone, so inside a daylight-saving gap of
that zone they shift values. Every expression here is built from the calendar
date and the clock fields instead, which are the same in every session zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

# Service time text: a full date, optionally 'T' and a clock time with 1 to 7
# fraction digits and a +HH:MM / -HH:MM offset; a 'Z' may end any of them.
SERVICE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d{1,7})?([+-]\d{2}:\d{2})?)?Z?\z"
# The part kept: the date and clock time, with at most 6 fraction digits.
SERVICE_TIME_KEPT = r"^(\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?)"

_MICROS_PER_MINUTE = 60_000_000
_MICROS_PER_DAY = 86_400_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_service_time(text: Column | str) -> Column:
    """Parse service time text to ``timestamp_ntz``; null when unusable.

    A trailing 'Z' or offset is dropped, not applied; a bare date means
    midnight; a seventh fraction digit is truncated.
    """
    t = _c(text)
    kept = F.regexp_extract(t, SERVICE_TIME_KEPT, 1)
    return F.when(t.rlike(SERVICE_TIME_PATTERN), kept.try_cast("timestamp_ntz"))


def ntz(value: dt.datetime | dt.date) -> Column:
    """A literal ``timestamp_ntz``.

    Built from text: a Python datetime literal would pass through the
    process and session zones and shift.
    """
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def day_literal(value: dt.date) -> Column:
    """A literal ``date``, built from text."""
    return F.lit(value.isoformat()).cast("date")


def minute_index(ts: Column | str) -> Column:
    """Whole minutes from 1970-01-01 00:00 to the start of the value's minute."""
    t = _c(ts)
    return F.unix_date(t.cast("date")).cast("long") * 1440 + F.hour(t) * 60 + F.minute(t)


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a ``timestamp_ntz``."""
    t = _c(ts)
    micros_in_minute = (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("long")
    return minute_index(t) * _MICROS_PER_MINUTE + micros_in_minute


def minute_boundaries(start: Column | str, end: Column | str) -> Column:
    """Minute boundaries crossed from start to end: 10:00:59 to 10:01:00 is 1.

    Negative when end precedes start. Always apply to UTC values: on local
    times an hour across the spring change would count 120 minutes.
    """
    return (minute_index(end) - minute_index(start)).cast("long")


def elapsed_minutes(start: Column | str, end: Column | str) -> Column:
    """Whole elapsed minutes of end - start, truncated toward zero."""
    diff = epoch_micros(end) - epoch_micros(start)
    # Long division truncates toward zero.
    return F.call_function("div", diff.cast("long"), F.lit(_MICROS_PER_MINUTE))


def quarter_hours(minutes: Column | str) -> Column:
    """Minutes to hours rounded to the nearest quarter, halves away from zero."""
    return (F.round(_c(minutes) / F.lit(15.0), 0) * F.lit(0.25)).cast("double")


def utc_to_zone(ts: Column | str, zone: Column | str) -> Column:
    """Wall-clock time in ``zone`` of a UTC instant (offset in force at it)."""
    z = F.lit(zone) if isinstance(zone, str) else zone
    return F.convert_timezone(F.lit("UTC"), z, _c(ts))


def zone_to_utc(local: Column | str, zone: Column) -> Column:
    """UTC instant of a wall-clock time in ``zone``.

    A time inside a spring gap moves forward by the gap; an ambiguous autumn
    time takes the earlier instant.
    """
    return F.convert_timezone(zone, F.lit("UTC"), _c(local))


def local_midnight_utc(day: Column | dt.date, zone: Column) -> Column:
    """UTC instant of 00:00 local time in ``zone`` on a date."""
    midnight = ntz(day) if isinstance(day, dt.date) else day.cast("timestamp_ntz")
    return zone_to_utc(midnight, zone)


def service_text(ts: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.000Z`` text of a UTC value, as the service expects."""
    s = _c(ts).cast("string")
    return F.concat(F.substring(s, 1, 10), F.lit("T"), F.substring(s, 12, 8), F.lit(".000Z"))


def minute_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm`` display text."""
    return F.substring(_c(ts).cast("string"), 1, 16)


def month_key(ts: Column | str) -> Column:
    """``yyyy-MM`` of a value; the layout key of the stored event table."""
    return F.substring(_c(ts).cast("string"), 1, 7)


def in_range(ts: Column | str, lo: dt.datetime | dt.date, hi_exclusive: dt.datetime | dt.date) -> Column:
    """Half-open range predicate, written so that it reaches the Parquet scan."""
    t = _c(ts)
    return (t >= ntz(lo)) & (t < ntz(hi_exclusive))


def year_bounds(year: int) -> tuple[dt.datetime, dt.datetime]:
    return dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1)


def day_bounds(day: dt.date) -> tuple[dt.datetime, dt.datetime]:
    start = dt.datetime(day.year, day.month, day.day)
    return start, start + dt.timedelta(days=1)
