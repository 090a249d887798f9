"""Time expressions.  None depends on the session time zone: buckets, dates,
weekdays and minute texts are computed from UTC microseconds."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# Weekday abbreviations with their numbers, Sunday first (Sunday = 0).
WEEKDAYS = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]


def bucket_start(ts: Column, width_micros: int) -> Column:
    """Floor a timestamp to the start of its UTC bucket of ``width_micros``."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(width_micros)))


def hour_start(ts: Column) -> Column:
    return bucket_start(ts, MICROS_PER_HOUR)


def day_start(ts: Column) -> Column:
    return bucket_start(ts, MICROS_PER_DAY)


def unix_day(ts: Column) -> Column:
    """Days since 1970-01-01 of a timestamp's UTC date."""
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")


def at_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, the partition column of every series."""
    return F.date_from_unix_date(unix_day(ts))


def weekday_of_time(ts: Column) -> Column:
    """Weekday of the UTC time, Sunday = 0 (1970-01-01 was a Thursday)."""
    return F.pmod(unix_day(ts) + 4, F.lit(7)).cast("int")


def weekday_number(day: Column) -> Column:
    """0..6 for exactly 'Sun'..'Sat' (case-sensitive); anything else and NULL give -1."""
    expr = F.lit(-1)
    for number, name in reversed(list(enumerate(WEEKDAYS))):
        expr = F.when(day == name, F.lit(number)).otherwise(expr)
    return F.coalesce(expr, F.lit(-1)).cast("int")


def minute_12h_text(ts: Column) -> Column:
    """UTC time as 'yyyy-MM-dd hh:mm' with hh the 12-hour clock hour 01..12."""
    us = F.unix_micros(ts)
    hour24 = F.pmod(F.floor(us / F.lit(MICROS_PER_HOUR)), F.lit(24))
    hour12 = F.pmod(hour24 + 11, F.lit(12)) + 1
    minute = F.pmod(F.floor(us / F.lit(60_000_000)), F.lit(60))
    return F.format_string("%s %02d:%02d", F.date_format(at_date(ts), "yyyy-MM-dd"),
                           hour12.cast("int"), minute.cast("int"))


def _clock_part(text: Column, n: int) -> Column:
    """The n-th 'h'-separated part, trimmed of spaces; NULL counts as empty."""
    from skywave.functions.text import trim_spaces
    return trim_spaces(F.coalesce(F.split_part(text, F.lit("h"), F.lit(n)), F.lit("")))


def clock_text_to_interval(text: Column) -> Column:
    """Clock text such as '10h13' as a day-to-second interval.

    Hours are the text before the first 'h' (all of it when there is none),
    minutes the text between the first and second 'h'.  Empty or NULL parts
    count 0; a part that is not an unsigned whole number makes the value NULL.
    """
    parts = [_clock_part(text, 1), _clock_part(text, 2)]
    nums = [F.when(p == "", F.lit(0)).otherwise(
        F.when(p.rlike(r"^[0-9]+\z"), p.try_cast("int"))) for p in parts]
    return F.make_dt_interval(F.lit(0), nums[0], nums[1], F.lit(0))


def clock_of_day(text: Column) -> Column:
    """Microseconds since midnight of a clock text such as '10h13', '23h' or '7'.

    NULL for a NULL or blank text, a part that isn't a whole number, an hour over 23 or a
    minute over 59.
    """
    from skywave.functions.text import trim_spaces

    def number(n: int, most: int) -> Column:
        part = _clock_part(text, n)
        value = F.when(part == "", F.lit(0)).when(part.rlike(r"^[0-9]+\z"), part.try_cast("int"))
        return F.when(value <= most, value.cast("long"))

    return F.when(trim_spaces(text) != "", (number(1, 23) * 60 + number(2, 59)) * 60_000_000)


def months_before(as_of: dt.datetime, months: int) -> dt.datetime:
    """Calendar subtraction: the same day and time ``months`` earlier, clamped to
    the month's last day (30 Sep 2024 minus 7 months is 29 Feb 2024)."""
    total = as_of.year * 12 + (as_of.month - 1) - months
    year, month = divmod(total, 12)
    month += 1
    day = min(as_of.day, calendar.monthrange(year, month)[1])
    return as_of.replace(year=year, month=month, day=day)


def utc(value) -> dt.datetime:
    """Accept a datetime or ISO text; return an aware UTC datetime."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def ts_lit(value) -> Column:
    """A timestamp literal for a UTC instant, independent of the session zone."""
    v = utc(value)
    micros = (v - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def floor_to(value, width: dt.timedelta) -> dt.datetime:
    v = utc(value)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return epoch + ((v - epoch) // width) * width


def ceil_to(value, width: dt.timedelta) -> dt.datetime:
    f = floor_to(value, width)
    return f if f == utc(value) else f + width
