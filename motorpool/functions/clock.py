"""Dates, clock times and wall-clock instants.

Bookings store a date and an ``HH:mm:ss`` text per end; the interval is the half-open
wall-clock range [start, end).  Instants are ``timestamp_ntz`` built with
``make_timestamp_ntz`` after a strict pattern check, so bad text yields null, never an error.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict patterns, up to the very end of the text: four-digit year, two-digit month and day; two-digit 24-hour clock.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
HMS_PATTERN = r"^([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\z"
HM_OR_HMS_PATTERN = r"^([01][0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?\z"


def parse_iso_date(text: Column) -> Column:
    """``yyyy-MM-dd`` text to a date; null for any other shape or an impossible day."""
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def normalize_clock(text: Column) -> Column:
    """``HH:mm`` or ``HH:mm:ss`` text to ``HH:mm:ss``; null when it is neither."""
    return F.when(
        text.rlike(HM_OR_HMS_PATTERN),
        F.when(F.length(text) == 5, F.concat(text, F.lit(":00"))).otherwise(text),
    )


def strict_hms(text: Column) -> Column:
    """The text itself when it is a valid ``HH:mm:ss`` clock time, else null."""
    return F.when(text.rlike(HMS_PATTERN), text)


def instant(day: Column, hms: Column) -> Column:
    """Wall-clock ``timestamp_ntz`` of a date and a valid ``HH:mm:ss`` text (null if either is)."""
    return F.make_timestamp_ntz(
        F.year(day),
        F.month(day),
        F.dayofmonth(day),
        F.substring(hms, 1, 2).try_cast("int"),
        F.substring(hms, 4, 2).try_cast("int"),
        F.substring(hms, 7, 2).try_cast("int"),
    )


def wall_seconds(day: Column, hms: Column) -> Column:
    """Wall-clock seconds from 1970-01-01 to a date and a valid ``HH:mm:ss`` text."""
    part = [F.substring(hms, first, 2).try_cast("long") for first in (1, 4, 7)]
    return F.unix_date(day).cast("long") * 86_400 + part[0] * 3600 + part[1] * 60 + part[2]


def started_days(start_ts: Column, end_ts: Column) -> Column:
    """Number of started 24-hour periods of [start, end), at least 1."""
    seconds = F.timestamp_diff("SECOND", start_ts, end_ts)
    return F.greatest(F.lit(1), F.ceil(seconds / F.lit(86400)).cast("int"))


def hh_mm(hms: Column) -> Column:
    """``HH:mm`` display text of an ``HH:mm:ss`` clock time."""
    return F.substring(hms, 1, 5)


def iso_text(day: Column) -> Column:
    return F.date_format(day, "yyyy-MM-dd")


def monday_of(day: Column) -> Column:
    """The Monday on or before a date."""
    return F.trunc(day, "week")


def weekday_sunday0(day: Column) -> Column:
    """Weekday number with Sunday as 0 and Saturday as 6."""
    return F.dayofweek(day) - 1


def utc_instant(moment: dt.datetime) -> Column:
    """A literal UTC instant, independent of the session time zone."""
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    micros = int(round(moment.timestamp() * 1_000_000))
    return F.timestamp_micros(F.lit(micros))


def day_literal(day: dt.date | str) -> Column:
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return F.make_date(F.lit(day.year), F.lit(day.month), F.lit(day.day))
