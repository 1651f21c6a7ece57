"""UTC calendar arithmetic for stored timestamps.

Spark renders and truncates timestamps in the session time zone. These
helpers compute dates, hours and minutes from epoch microseconds instead, so
buckets and labels are UTC whatever the session setting. Formatting is only
ever applied to ``DATE`` values, which carry no time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

INTERVALS = ("hour", "day", "week", "month")


def _floor_div(x: Column, d: int) -> Column:
    return ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast("long")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(_floor_div(F.unix_micros(ts), MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    return F.pmod(_floor_div(F.unix_micros(ts), MICROS_PER_HOUR), F.lit(24)).cast("int")


def utc_minute(ts: Column) -> Column:
    return F.pmod(_floor_div(F.unix_micros(ts), MICROS_PER_MINUTE), F.lit(60)).cast("int")


def sunday_week(d: Column) -> Column:
    """Week of the year with weeks starting on Sunday; days before the first
    Sunday are week 0, so weeks run 0 to 53 (C's ``%U``)."""
    return F.floor((F.dayofyear(d) + F.lit(7) - F.dayofweek(d)) / F.lit(7)).cast("int")


def normalize_interval(interval: str | None) -> str:
    """'hour', 'day', 'week' or 'month'; anything else means 'day'."""
    return interval if interval in INTERVALS else "day"


def time_bucket(ts: Column, interval: str = "day") -> Column:
    """UTC bucket key: 'YYYY-MM-DD-HH', 'YYYY-MM-DD', 'YYYY-WW' or 'YYYY-MM'."""
    interval = normalize_interval(interval)
    d = utc_date(ts)
    if interval == "hour":
        return F.concat(F.date_format(d, "yyyy-MM-dd"), F.lit("-"),
                        F.lpad(utc_hour(ts).cast("string"), 2, "0"))
    if interval == "week":
        return F.concat(F.date_format(d, "yyyy"), F.lit("-"),
                        F.lpad(sunday_week(d).cast("string"), 2, "0"))
    if interval == "month":
        return F.date_format(d, "yyyy-MM")
    return F.date_format(d, "yyyy-MM-dd")


def bucket_label(ts: Column, interval: str = "day") -> Column:
    """Chart label of the bucket holding ``ts``.

    Month 'Jan 2024'; week 'Week 05, 2024'; day and hour 'Jan 5'.
    """
    interval = normalize_interval(interval)
    d = utc_date(ts)
    if interval == "month":
        return F.date_format(d, "MMM yyyy")
    if interval == "week":
        return F.concat(F.lit("Week "), F.lpad(sunday_week(d).cast("string"), 2, "0"),
                        F.lit(", "), F.date_format(d, "yyyy"))
    return F.date_format(d, "MMM d")


def display_time(ts: Column) -> Column:
    """'Dec 31, 2024 11:05 PM' in UTC: 12-hour clock, no leading zeros."""
    hour = utc_hour(ts)
    h12 = F.when(F.pmod(hour, F.lit(12)) == 0, F.lit(12)).otherwise(F.pmod(hour, F.lit(12)))
    return F.concat(F.date_format(utc_date(ts), "MMM d, yyyy"), F.lit(" "),
                    h12.cast("string"), F.lit(":"),
                    F.lpad(utc_minute(ts).cast("string"), 2, "0"), F.lit(" "),
                    F.when(hour < 12, F.lit("AM")).otherwise(F.lit("PM")))


def as_instant(value) -> Column:
    """A timestamp literal or column; naive datetimes and strings are UTC."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        micros = int(value.timestamp()) * 1_000_000 + value.microsecond
        return F.timestamp_micros(F.lit(micros))
    raise TypeError(f"not an instant: {value!r}")


def lookback_cutoff(as_of: Column, days: int) -> Column:
    """``as_of`` minus ``days`` times 24 hours."""
    return F.timestamp_micros(F.unix_micros(as_of) - F.lit(int(days) * MICROS_PER_DAY))
