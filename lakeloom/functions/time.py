"""Time-of-day and calendar columns computed in UTC, whatever the session zone.

The values are derived from epoch microseconds, so they do not depend on
``spark.sql.session.timeZone`` and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since the epoch, truncated toward the past (a long)."""
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("long")


def seconds_of_day(ts: Column) -> Column:
    """Seconds since UTC midnight, 0 to 86399."""
    return F.pmod(epoch_seconds(ts), F.lit(SECONDS_PER_DAY)).cast("int")


def format_seconds_of_day(sod: Column) -> Column:
    """``HH:mm:ss`` text of a second of the day (0 to 86399)."""
    return F.format_string(
        "%02d:%02d:%02d",
        F.floor(sod / 3600).cast("int"),
        F.floor(F.pmod(sod, F.lit(3600)) / 60).cast("int"),
        F.pmod(sod, F.lit(60)).cast("int"),
    )


def time_of_day(ts: Column) -> Column:
    """UTC time of day as ``HH:mm:ss``, always with seconds; null stays null.

    For grouping large inputs, group on :func:`seconds_of_day` and format the
    groups afterwards; the text is then built once per group, not per row.
    """
    return format_seconds_of_day(seconds_of_day(ts))


def epoch_hours(ts: Column) -> Column:
    """Whole UTC hours since the epoch (a long), a compact date-and-hour key."""
    return F.floor(epoch_seconds(ts) / F.lit(3600)).cast("long")


def date_of_epoch_hour(hours: Column) -> Column:
    """UTC date of an epoch-hour key."""
    return F.date_from_unix_date(F.floor(hours / F.lit(24)).cast("int"))


def hour_of_epoch_hour(hours: Column) -> Column:
    """UTC hour of day (0 to 23) of an epoch-hour key."""
    return F.pmod(hours, F.lit(24)).cast("int")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(epoch_seconds(ts) / F.lit(SECONDS_PER_DAY)).cast("int")
    )


def utc_hour(ts: Column) -> Column:
    """UTC hour of day, 0 to 23."""
    return F.floor(seconds_of_day(ts) / 3600).cast("int")
