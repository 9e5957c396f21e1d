"""Time parsing and bucketing as native column expressions.

Nothing here depends on the session time zone: text is read with an explicit
offset, yearless log times are built with ``try_make_timestamp(..., 'UTC')``
and epochs come from ``unix_micros``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An event time on the wire: seconds, optional 1-6 fraction digits, then Z or +00:00.
EVENT_TS_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|\+00:00)\z"
# The stream handler accepts only the fractional, Z-suffixed form.
HANDLER_TS_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}Z\z"

# Month abbreviations of syslog headers, January first.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def event_time(col) -> Column:
    """producer_ts text -> timestamp, or null when it is not a valid UTC time.

    The pattern fixes the exact shape (with an explicit UTC offset); a plain
    cast then reads it, rejecting impossible dates and clocks.  The cast is
    several times cheaper per row than a formatter-based parse.
    """
    text = _c(col)
    return F.when(text.rlike(EVENT_TS_PATTERN), text.try_cast("timestamp"))


def handler_time(col) -> Column:
    """producer_ts text as the stream handler reads it (fraction and Z required)."""
    text = _c(col)
    return F.when(text.rlike(HANDLER_TS_PATTERN), text.try_cast("timestamp"))


def floor_seconds(ts, seconds: int) -> Column:
    """Start of the fixed-width interval holding ts, as epoch seconds (bigint)."""
    us = F.unix_micros(_c(ts))
    width = F.lit(seconds * 1_000_000)
    return ((us - F.pmod(us, width)) / F.lit(1_000_000)).cast("bigint")



def month_number(abbrev) -> Column:
    """1-12 for Jan..Dec (exact case), else null."""
    pos = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), _c(abbrev))
    return F.when(pos > 0, pos.cast("int"))


def yearless_time(month_abbrev, day, clock, start_year: int, start_month: int) -> Column:
    """A syslog time without year, read in UTC.

    Months at or after start_month belong to start_year, earlier ones to the
    next year.  Impossible dates and clocks out of range give null.
    """
    month = month_number(month_abbrev)
    year = F.when(month >= start_month, F.lit(start_year)).otherwise(F.lit(start_year + 1))
    clock_pattern = r"^(\d{1,2}):(\d{1,2}):(\d{1,2})$"
    hh, mm, ss = (F.regexp_extract(_c(clock), clock_pattern, i).try_cast("int") for i in (1, 2, 3))
    ok = _c(clock).rlike(clock_pattern) & (hh < 24) & (mm < 60) & (ss < 60)
    ts = F.try_make_timestamp(year, month, _c(day).try_cast("int"), hh, mm, ss, F.lit("UTC"))
    return F.when(month.isNotNull() & ok, ts)


def utc_date_text(ts) -> Column:
    """yyyy-MM-dd of ts in UTC."""
    days = F.floor(F.unix_micros(_c(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.date_format(F.date_from_unix_date(days), "yyyy-MM-dd")


def utc_hour(ts) -> Column:
    us = F.unix_micros(_c(ts))
    return (F.pmod(us, F.lit(86_400_000_000)) / F.lit(3_600_000_000)).cast("int")


def millis_between(later, earlier) -> Column:
    """later - earlier in milliseconds, microseconds kept as a fraction (decimal)."""
    diff = F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))
    return diff.cast("decimal(20,0)") / F.lit(1000)
