"""Dashboard jobs: rankings, peak hours, status mix, weekly trend, totals and fleet counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motorpool.operators import analytics
from motorpool.plans.params import AS_OF, EXPORT_FIRST_MONDAY, EXPORT_LAST_MONDAY, RANGE_DAYS
from motorpool.sources import load_table


def top_cars(spark: SparkSession, root: str, as_of=AS_OF, range_days: int = RANGE_DAYS) -> DataFrame:
    """The eight snapshot car names with the most confirmed or completed bookings created in
    the look-back, with their booked days."""
    return analytics.top_cars(load_table(spark, root, "bookings"), as_of, range_days)


def top_drivers(spark: SparkSession, root: str, as_of=AS_OF, range_days: int = RANGE_DAYS) -> DataFrame:
    """The eight snapshot driver names with the most confirmed or completed bookings created in the look-back."""
    return analytics.top_drivers(load_table(spark, root, "bookings"), as_of, range_days)


def peak_hours(spark: SparkSession, root: str, as_of=AS_OF, range_days: int = RANGE_DAYS) -> DataFrame:
    """Bookings created in the look-back, any status, counted by the hour their start time falls in."""
    return analytics.peak_hours(load_table(spark, root, "bookings"), as_of, range_days)


def status_breakdown(spark: SparkSession, root: str, as_of=AS_OF, range_days: int = RANGE_DAYS) -> DataFrame:
    """Bookings created in the look-back counted per status value exactly as stored."""
    return analytics.status_breakdown(load_table(spark, root, "bookings"), as_of, range_days)


def weekly_trend(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Bookings per Monday week of their start date, from eight weeks before today onward."""
    return analytics.weekly_trend(load_table(spark, root, "bookings"), as_of)


def status_totals(spark: SparkSession, root: str) -> DataFrame:
    """One row: all bookings and the count in each of the four statuses."""
    return analytics.status_totals(load_table(spark, root, "bookings"))


def dashboard_stats(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """The admin dashboard row: status totals plus cars, drivers, car types and today's roster trips."""
    return analytics.dashboard_stats(
        load_table(spark, root, "bookings"), load_table(spark, root, "cars"),
        load_table(spark, root, "drivers"), load_table(spark, root, "car_types"),
        load_table(spark, root, "trips"), as_of,
    )


def trip_dates(spark: SparkSession, root: str) -> DataFrame:
    """Trip counts of the 90 latest roster dates, for the date picker."""
    return analytics.trip_dates(load_table(spark, root, "trips"))


def fleet_availability(spark: SparkSession, root: str) -> DataFrame:
    """One row: cars and drivers flagged available, and the number of car types."""
    return analytics.fleet_availability(
        load_table(spark, root, "cars"), load_table(spark, root, "drivers"), load_table(spark, root, "car_types")
    )


def usage_analytics(spark: SparkSession, root: str, as_of=AS_OF, range_param: str = "30") -> DataFrame:
    """The five dashboard parts over one snapshot as one long table."""
    return analytics.usage_analytics(load_table(spark, root, "bookings"), as_of, range_param)


def car_utilization(spark: SparkSession, root: str, first_monday=EXPORT_FIRST_MONDAY,
                    last_monday=EXPORT_LAST_MONDAY) -> DataFrame:
    """Booked hours per car and Monday week over the booking period."""
    return analytics.car_utilization(load_table(spark, root, "bookings"), first_monday, last_monday)


def booking_lead_times(spark: SparkSession, root: str) -> DataFrame:
    """How far ahead bookings are made, per week of creation."""
    return analytics.booking_lead_times(load_table(spark, root, "bookings"))


def fleet_peak_demand(spark: SparkSession, root: str) -> DataFrame:
    """The most cars of each type needed at one moment of each week, beside those available."""
    return analytics.fleet_peak_demand(load_table(spark, root, "bookings"), load_table(spark, root, "cars"))
