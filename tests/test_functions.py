"""Small column functions and helpers: parameters, renames, calendars, codes and clocks."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from motorpool.functions.clock import normalize_clock, parse_iso_date
from motorpool.functions.text import booking_code
from motorpool.operators.analytics import parse_range_days
from motorpool.operators.catalog import BOOKING_RESPONSE_FIELDS, bookings_response, rename_columns
from motorpool.sources import load_table
from tests.conftest import table_folder


@pytest.mark.parametrize("text, days", [("30", 30), ("15abc", 15), (" 7", 7), ("abc", 30), ("", 30), (None, 30),
                                        ("0", 30), ("-5", -5), (14, 14), (0, 30)])
def test_look_back_parameter(text, days):
    assert parse_range_days(text) == days


def test_camel_case_round_trip(spark):
    bookings = load_table(spark, table_folder("odd"), "bookings")
    camel = bookings_response(bookings)
    assert "carTypeIcon" in camel.columns and "pickupLocation" in camel.columns and "userId" in camel.columns
    back = rename_columns(camel, "snake")
    assert back.columns == BOOKING_RESPONSE_FIELDS
    want = load_table(spark, table_folder("odd"), "bookings").select(*BOOKING_RESPONSE_FIELDS).dropDuplicates(["id"])
    assert Counter(back.collect()) == Counter(want.collect())


def test_codes_and_clock_parsing(spark):
    df = spark.createDataFrame([(7, "2026-05-11", "09:00"), (123456, "2026/05/11", "9:00"),
                                (42, "2026-02-30", "23:59:59"), (1, "2026-05-11", "24:00")],
                               "id long, d string, t string")
    rows = df.select(booking_code(F.col("id")).alias("code"), parse_iso_date(F.col("d")).alias("day"),
                     normalize_clock(F.col("t")).alias("clock")).collect()
    assert [r["code"] for r in rows] == ["00007", "123456", "00042", "00001"]
    assert [r["day"] for r in rows] == [dt.date(2026, 5, 11), None, None, dt.date(2026, 5, 11)]
    assert [r["clock"] for r in rows] == ["09:00:00", None, "23:59:59", None]


def test_empty_bookings(spark):
    import datetime as _dt

    from motorpool.operators import analytics

    empty = load_table(spark, table_folder("sf0.001"), "bookings").limit(0)
    as_of = _dt.datetime(2026, 6, 1, tzinfo=_dt.timezone.utc)
    assert [tuple(r) for r in analytics.status_totals(empty).collect()] == [(0, 0, 0, 0, 0)]
    for rows in (analytics.top_cars(empty, as_of), analytics.top_drivers(empty, as_of), analytics.peak_hours(empty, as_of),
                 analytics.status_breakdown(empty, as_of), analytics.weekly_trend(empty, as_of)):
        assert rows.count() == 0


def test_times_that_end_in_a_line_feed_do_not_parse(spark):
    from motorpool.functions.clock import instant, normalize_clock, strict_hms

    df = spark.createDataFrame([("09:00\n",), ("09:00:00\n",), ("xx:00:00",), ("09:00:00",)], "t string")
    rows = df.select(normalize_clock(F.col("t")).alias("n"), strict_hms(F.col("t")).alias("s"),
                     instant(F.lit(dt.date(2026, 5, 11)), F.col("t")).isNull().alias("none")).collect()
    assert [(r["n"], r["s"]) for r in rows] == [(None, None)] * 3 + [("09:00:00", "09:00:00")]
    assert [r["none"] for r in rows][2:] == [True, False]
    days = spark.createDataFrame([("2026-05-11\n",)], "d string").select(parse_iso_date(F.col("d")).alias("d"))
    assert days.first()["d"] is None
