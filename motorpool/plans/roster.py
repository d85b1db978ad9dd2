"""Roster jobs: trip search, trip dates and the driver page over the drivers as viewers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motorpool.operators import roster, trip_drivers
from motorpool.plans.params import AGENDA_DATE, DRIVER_SEARCH, TRIP_DATE, TRIP_SEARCH_WEEK, WEEK_START
from motorpool.sources import load_table


def search_trips(spark: SparkSession, root: str, week_start=WEEK_START, driver_name: str = DRIVER_SEARCH) -> DataFrame:
    """Roster trips of a seven-day week whose driver name contains a text, ignoring case."""
    return roster.search_trips(load_table(spark, root, "trips"), week_start=week_start, driver_name=driver_name)


def trips_on_date(spark: SparkSession, root: str, date=TRIP_DATE, week_start=TRIP_SEARCH_WEEK) -> DataFrame:
    """Roster trips of one exact date; the date wins over a week given with it."""
    return roster.search_trips(load_table(spark, root, "trips"), date=date, week_start=week_start)


def driver_trips(spark: SparkSession, root: str, week_start=WEEK_START) -> DataFrame:
    """Each driver's matches among the week's roster trips (first word of the name contained in the trip's driver)."""
    return roster.driver_trips(load_table(spark, root, "trips"), load_table(spark, root, "drivers"), week_start)


def driver_day_agenda(spark: SparkSession, root: str, date=AGENDA_DATE) -> DataFrame:
    """Each driver's matched trips of one day, ranked by pickup time."""
    return roster.driver_day_agenda(load_table(spark, root, "trips"), load_table(spark, root, "drivers"), date)


def driver_week_counts(spark: SparkSession, root: str, date=AGENDA_DATE) -> DataFrame:
    """Each driver's matched trips per day of the Monday-to-Sunday week, zero-filled."""
    return roster.driver_week_counts(load_table(spark, root, "trips"), load_table(spark, root, "drivers"), date)


def driver_trip_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Matched trips per driver and date over the whole roster, with the first pickup time."""
    return roster.driver_trip_calendar(load_table(spark, root, "trips"), load_table(spark, root, "drivers"))


def link_trip_drivers(spark: SparkSession, root: str) -> DataFrame:
    """The driver record each roster trip means by its free-text driver name."""
    return trip_drivers.link_trip_drivers(load_table(spark, root, "trips"), load_table(spark, root, "drivers"))


def roster_booking_clashes(spark: SparkSession, root: str) -> DataFrame:
    """Roster trips whose driver is out on a car booking at pickup time."""
    return trip_drivers.roster_booking_clashes(*[load_table(spark, root, name) for name in ("trips", "drivers", "bookings")])
