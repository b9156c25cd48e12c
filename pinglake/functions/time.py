"""Dates and timestamps. Everything stays TIMESTAMP_NTZ (wall-clock time with
no zone), so results never depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 timestamp text accepted from phones: a date, optionally T or a space
# and hh:mm[:ss[.fraction]], optionally Z or a +hh:mm / -hh:mm offset.
ISO_TIMESTAMP_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?"
    r"(Z|[+-](?:0\d|1[0-4]):[0-5]\d)?\z"
)


def parse_iso_timestamp(text: Column) -> Column:
    """Timestamp text to TIMESTAMP_NTZ in UTC, or null.

    Only ISO forms are accepted, so ``"2150"``, ``"10:00"``, epoch numbers and
    words give null instead of a guess. A date alone means midnight; an offset
    is converted to UTC; fractions beyond microseconds are truncated. One
    regular expression checks the form; the parts are then cut out by
    position, which the checked form makes unambiguous.
    """
    ok = text.rlike(ISO_TIMESTAMP_PATTERN)
    n = F.length(text)
    has_offset = (n > 10) & F.substring(text, -6, 1).isin("+", "-") & (F.substring(text, -3, 1) == ":")
    zone_len = F.when(text.endswith("Z"), F.lit(1)).when(has_offset, F.lit(6)).otherwise(F.lit(0))
    local = text.substr(F.lit(1), n - zone_len)
    sign = F.when(F.substring(text, -6, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_minutes = F.when(has_offset, sign * (F.substring(text, -5, 2).cast("int") * 60
                                               + F.substring(text, -2, 2).cast("int"))).otherwise(F.lit(0))
    utc = F.timestamp_add("MINUTE", -offset_minutes, local.try_cast("timestamp_ntz"))
    return F.when(ok, utc)


def ntz_literal(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal of a wall-clock time, independent of the
    session and Python time zones."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _as_utc_instant(ts: Column) -> Column:
    return F.concat(ts.cast("string"), F.lit("Z")).cast("timestamp")


def wall_clock_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock timestamp, the same
    in every session time zone."""
    return F.unix_micros(_as_utc_instant(ts))


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds (microsecond precision) for wall-clock
    timestamps, with no time-zone or daylight-saving shift.

    Both times are read as UTC instants first: Spark's own difference of
    TIMESTAMP_NTZ values follows the session zone's daylight-saving rules.
    """
    return (wall_clock_micros(end) - wall_clock_micros(start)) / F.lit(1e6)


def wall_clock_bucket(ts: Column, unit: str) -> Column:
    """A number for the ``unit`` (``year``, ``day``, ``hour`` or ``minute``)
    that a wall-clock timestamp falls in, counted from the epoch's wall-clock
    fields, so no session time zone or daylight-saving change can move it."""
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    if unit == "year":
        return F.year(ts).cast("long")
    if unit == "day":
        return days
    if unit == "hour":
        return days * 24 + F.hour(ts)
    if unit == "minute":
        return (days * 24 + F.hour(ts)) * 60 + F.minute(ts)
    raise ValueError(f"unknown bucket unit {unit!r}")


def start_of_hour(ts: Column) -> Column:
    """The wall-clock hour a timestamp falls in, as TIMESTAMP_NTZ."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def event_date(ts: Column) -> Column:
    """Calendar date of a wall-clock timestamp (no zone shift)."""
    return F.to_date(ts)


def parse_day(day: str | dt.date) -> dt.date:
    """``YYYY-MM-DD`` text (or a date) to a date; invalid text raises ValueError."""
    if isinstance(day, dt.datetime):
        return day.date()
    if isinstance(day, dt.date):
        return day
    return dt.date.fromisoformat(day)


def day_bounds(day: str | dt.date) -> tuple[dt.datetime, dt.datetime]:
    """Midnight of ``day`` and the next midnight: the half-open export range."""
    d = parse_day(day)
    lo = dt.datetime.combine(d, dt.time())
    return lo, lo + dt.timedelta(days=1)


def run_bounds(run: str | dt.date | None = None) -> tuple[dt.date, dt.date]:
    """The run day (today when not given) and the data day before it."""
    r = parse_day(run) if run is not None else dt.date.today()
    return r, r - dt.timedelta(days=1)


def day_bounds_columns(day_text: Column) -> tuple[Column, Column]:
    """Column form of :func:`day_bounds` for a column of ``YYYY-MM-DD`` text.

    Uses ANSI ``to_date`` so text that is not a valid date fails the job rather
    than being guessed.
    """
    d = F.to_date(day_text, "yyyy-MM-dd")
    lo = d.cast("timestamp_ntz")
    hi = F.date_add(d, 1).cast("timestamp_ntz")
    return lo, hi
