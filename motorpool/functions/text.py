"""Text helpers for defaults and display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank(text: Column) -> Column:
    """Null or the empty string (white space alone is not blank)."""
    return text.isNull() | (text == F.lit(""))


def or_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def or_default(text: Column, default: Column) -> Column:
    """The text, or ``default`` when it is null or empty."""
    return F.when(blank(text), default).otherwise(text)


def booking_code(booking_id: Column) -> Column:
    """Booking id zero-padded to at least five digits: 7 gives 00007, 123456 stays."""
    return F.format_string("%05d", booking_id)


def path_only(path: Column) -> Column:
    """A request path without its query string."""
    return F.split_part(path, F.lit("?"), F.lit(1))
