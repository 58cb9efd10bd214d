"""Zoneless trip times, hour of day and the Monday-start week key.

Everything here is a native Column expression, so it stays inside whole-stage
codegen and never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a trip time: exactly "yyyy-MM-dd HH:mm:ss", nothing around it.
TRIP_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Shape of a request date: 4-digit year, 1- or 2-digit month and day.
REQUEST_DATE_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"


def parse_trip_time(text: Column) -> Column:
    """Zoneless timestamp of ``yyyy-MM-dd HH:mm:ss`` text, else null.

    The shape guard rejects ISO ``T``, fractions, zones, padding and bare
    dates; ``try_cast`` to ``timestamp_ntz`` then rejects impossible calendar
    values (Feb 30, hour 25) without consulting the session zone.
    """
    return F.when(text.rlike(TRIP_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def trip_hour(ts: Column) -> Column:
    """Hour field, 0-23, of a zoneless time."""
    return F.hour(ts)


def week_number(day: Column) -> Column:
    """Monday-start week of the calendar year; days before the first Monday are 0.

    With d the day of the year from 0 and w the weekday from Monday 0, the week
    is floor((d + 7 - w) / 7). This is not the ISO week.
    """
    return F.floor((F.dayofyear(day) + F.lit(6) - F.weekday(day)) / F.lit(7)).cast("int")


def week_year(day: Column) -> Column:
    """Week key ``WW_YYYY`` of a date or zoneless time."""
    return F.format_string("%02d_%04d", week_number(day), F.year(day))


def parse_request_date(text: Column) -> Column:
    """Date of ``YYYY-M-D`` text with 1- or 2-digit month and day, else null."""
    y = F.regexp_extract(text, REQUEST_DATE_PATTERN, 1)
    m = F.regexp_extract(text, REQUEST_DATE_PATTERN, 2)
    d = F.regexp_extract(text, REQUEST_DATE_PATTERN, 3)
    canonical = F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    return F.when(text.rlike(REQUEST_DATE_PATTERN), canonical.try_cast("date"))


def micros_since_epoch_ntz(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a zoneless time, read as UTC."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)
