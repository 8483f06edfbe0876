"""Time conversions that give UTC results whatever the session time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def utc_date_of_ms(ms: Column) -> Column:
    """The UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))


def utc_hour_of_ms(ms: Column) -> Column:
    """The UTC hour of day (0-23) of epoch milliseconds."""
    return F.pmod(F.floor(ms / F.lit(MS_PER_HOUR)), F.lit(24)).cast("int")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return utc_date_of_ms(F.unix_millis(ts))


def utc_hour(ts: Column) -> Column:
    """The UTC hour of day (0-23) of an instant, whatever the session time zone."""
    return utc_hour_of_ms(F.unix_millis(ts))


_TOKENS = ("yyyy", "SSS", "MM", "dd", "HH", "mm", "ss")


def utc_format(ts: Column, pattern: str) -> Column:
    """Format an instant in UTC with a pattern of ``yyyy MM dd HH mm ss SSS`` and literal text.

    Built from epoch arithmetic and zone-free date parts, so neither the
    session time zone nor its daylight-saving gaps and overlaps affect it.
    """
    ms = F.unix_millis(ts)
    days = F.floor(ms / F.lit(MS_PER_DAY))
    date = F.date_from_unix_date(days.cast("int"))
    in_day = ms - days * F.lit(MS_PER_DAY)
    parts = {
        "yyyy": F.lpad(F.year(date).cast("string"), 4, "0"),
        "MM": F.lpad(F.month(date).cast("string"), 2, "0"),
        "dd": F.lpad(F.dayofmonth(date).cast("string"), 2, "0"),
        "HH": F.lpad(F.floor(in_day / F.lit(MS_PER_HOUR)).cast("string"), 2, "0"),
        "mm": F.lpad(F.pmod(F.floor(in_day / F.lit(60_000)), F.lit(60)).cast("string"), 2, "0"),
        "ss": F.lpad(F.pmod(F.floor(in_day / F.lit(1_000)), F.lit(60)).cast("string"), 2, "0"),
        "SSS": F.lpad(F.pmod(in_day, F.lit(1_000)).cast("string"), 3, "0"),
    }
    pieces, i = [], 0
    while i < len(pattern):
        token = next((t for t in _TOKENS if pattern.startswith(t, i)), None)
        if token:
            pieces.append(parts[token])
            i += len(token)
        else:
            pieces.append(F.lit(pattern[i]))
            i += 1
    return F.when(ts.isNotNull(), F.concat(*pieces))


def parse_utc(text: Column, pattern: str) -> Column:
    """Parse wall-clock text written in UTC; unparsable text gives null."""
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(pattern + "X"))
