"""Time arithmetic on microsecond timestamps.

Text and calendar helpers (months, dates, timestamp text) read the wall clock
of the session time zone, which the sessions and jobs of this package set to UTC.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
DEFAULT_AS_OF = datetime(2026, 4, 1, tzinfo=timezone.utc)


def as_timestamp(value: datetime | str | Column | None) -> Column:
    """A timestamp literal from a datetime or ISO text; naive values are UTC."""
    if value is None:
        value = DEFAULT_AS_OF
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.lit(value).cast("timestamp")


def elapsed_micros(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def elapsed_days(start: Column, end: Column) -> Column:
    """Fractional days from ``start`` to ``end`` (double)."""
    return elapsed_micros(start, end).cast("double") / F.lit(float(MICROS_PER_DAY))


def days_pending(filed_at: Column, as_of: Column) -> Column:
    """Whole days elapsed, floored, as an int."""
    return F.floor(elapsed_micros(filed_at, as_of) / F.lit(MICROS_PER_DAY)).cast("int")


def calendar_days(start: Column, end: Column) -> Column:
    """Date boundaries crossed between two timestamps, in UTC."""
    return F.datediff(F.to_date(end), F.to_date(start))


def month_key(ts: Column) -> Column:
    """Year and month as 'yyyy-MM'."""
    return F.date_format(ts, "yyyy-MM")


def add_days(ts: Column, days: Column | int) -> Column:
    """``ts`` plus a whole number of days of elapsed time."""
    days = days if isinstance(days, Column) else F.lit(days)
    return ts + F.make_dt_interval(days.cast("int"))


def timestamp_text(ts: Column, style: str = "iso") -> Column:
    """Text forms of a timestamp.

    ``iso``: 'YYYY-MM-DD HH:MM:SS[.ffffff]+00:00', the fraction only when non-zero
    (the form Python prints for an aware datetime). ``footer``: '05 April 2026, 01:30 PM'.
    ``stamp``: 'yyyyMMdd_HHmmss' for file names.
    """
    if style == "iso":
        whole = F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
        frac = F.date_format(ts, "SSSSSS")
        return F.when(ts.isNull(), F.lit(None)).otherwise(
            F.concat(whole, F.when(frac == "000000", F.lit("")).otherwise(F.concat(F.lit("."), frac)), F.lit("+00:00"))
        )
    if style == "footer":
        return F.date_format(ts, "dd MMMM yyyy, hh:mm a")
    if style == "stamp":
        return F.date_format(ts, "yyyyMMdd_HHmmss")
    raise ValueError(f"unknown timestamp style {style!r}")


def utc_date(ts: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))
