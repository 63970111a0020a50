"""Event-time helpers that give UTC answers whatever the session time zone.

Event times are epoch milliseconds.  Calendar buckets (hour, day) and text
renderings are computed from the epoch value itself, so a job returns the
same rows on a session set to any zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1_000
MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(value: str | Column, width: int) -> Column:
    """Integer division rounding toward minus infinity.

    The remainder is taken in integer arithmetic, so the division that
    follows is of an exact multiple and exact for magnitudes below 2^53
    (epoch microseconds stay below that until the year 2255).
    """
    return (floor_to(value, width) / F.lit(width)).cast("long")


def floor_to(ms: str | Column, width: int) -> Column:
    """Round epoch milliseconds down to a multiple of `width` (epoch-aligned).

    Null where that multiple is below the smallest 64-bit number.
    """
    ms = _col(ms)
    return F.try_subtract(ms, F.pmod(ms, F.lit(width))).cast("long")


def ceil_above(ms: str | Column, width: int) -> Column:
    """The next multiple of `width` above `ms`, the end of its window; null beyond 64 bits."""
    ms = _col(ms)
    return F.try_add(ms, F.lit(width) - F.pmod(ms, F.lit(width))).cast("long")


def millis_to_timestamp(ms: str | Column) -> Column:
    return F.timestamp_millis(_col(ms))


def utc_day(ms: str | Column) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(floor_div(ms, MS_PER_DAY).cast("int"))


def format_utc_millis(ms: str | Column) -> Column:
    """Render epoch milliseconds as 'yyyy-MM-dd HH:mm:ss.SSS' in UTC."""
    ms = _col(ms)
    days = floor_div(ms, MS_PER_DAY)
    rem = F.pmod(ms, F.lit(MS_PER_DAY)).cast("long")

    def part(value: Column, width: int) -> Column:
        return F.lpad(value.cast("string"), width, "0")

    return F.concat(
        F.date_format(F.date_from_unix_date(days.cast("int")), "yyyy-MM-dd"), F.lit(" "),
        part(floor_div(rem, MS_PER_HOUR), 2), F.lit(":"),
        part(floor_div(rem % MS_PER_HOUR, MS_PER_MINUTE), 2), F.lit(":"),
        part(floor_div(rem % MS_PER_MINUTE, MS_PER_SECOND), 2), F.lit("."),
        part(rem % MS_PER_SECOND, 3),
    )
