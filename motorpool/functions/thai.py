"""Thai calendar labels for schedule headers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Short Thai weekday names, Sunday first.
THAI_WEEKDAYS_SHORT = ["อา.", "จ.", "อ.", "พ.", "พฤ.", "ศ.", "ส."]

# Short Thai month names, January first.
THAI_MONTHS_SHORT = ["ม.ค.", "ก.พ.", "มี.ค.", "เม.ย.", "พ.ค.", "มิ.ย.", "ก.ค.", "ส.ค.", "ก.ย.", "ต.ค.", "พ.ย.", "ธ.ค."]

# Buddhist-era years run 543 ahead of the Gregorian year.
BUDDHIST_ERA_OFFSET = 543


def weekday_label(day: Column) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in THAI_WEEKDAYS_SHORT]), F.dayofweek(day))


def month_label(day: Column) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in THAI_MONTHS_SHORT]), F.month(day))


def buddhist_year(day: Column) -> Column:
    return F.year(day) + F.lit(BUDDHIST_ERA_OFFSET)


def day_label(day: Column) -> Column:
    """``<weekday> <day> <month>``, as a schedule sheet heads a day."""
    return F.concat_ws(" ", weekday_label(day), F.dayofmonth(day).cast("string"), month_label(day))
