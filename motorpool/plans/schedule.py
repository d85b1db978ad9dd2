"""Schedule jobs: the public week, one car's week, export rows, the grid and the weekly export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from motorpool.operators import schedule
from motorpool.plans.params import CAR_ID, EXPORT_FIRST_MONDAY, EXPORT_LAST_MONDAY, WEEK_START
from motorpool.session import output_folder
from motorpool.sources import load_table


def week_schedule(spark: SparkSession, root: str, week_start=WEEK_START) -> DataFrame:
    """The public week: visible bookings overlapping the seven days, dates and times as display text."""
    return schedule.week_schedule(load_table(spark, root, "bookings"), week_start)


def car_bookings(spark: SparkSession, root: str, car_id: int = CAR_ID, week_start=WEEK_START) -> DataFrame:
    """One car's bookings that start within the seven days, any status."""
    return schedule.car_bookings(load_table(spark, root, "bookings"), car_id, week_start)


def schedule_export_rows(spark: SparkSession, root: str, week_start=WEEK_START) -> DataFrame:
    """Export rows: the week's visible bookings with the car's and the booking type's current names."""
    return schedule.schedule_export_rows(
        load_table(spark, root, "bookings"), load_table(spark, root, "cars"),
        load_table(spark, root, "car_types"), week_start,
    )


def schedule_grid(spark: SparkSession, root: str, week_start=WEEK_START) -> DataFrame:
    """The week as a grid: one row per visible booking with seven day cells."""
    return schedule.schedule_grid(load_table(spark, root, "bookings"), load_table(spark, root, "car_types"), week_start)


GRID_COLUMNS = ["id", "type_name", "car_name", "driver_name", "user_name",
                *[f"day_{k}" for k in range(7)], "pickup_location", "status"]

WEEKLY_GRID_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in GRID_COLUMNS[1:]]
    + [T.StructField("week_start", T.DateType())]
)


def export_schedule_weeks(spark: SparkSession, root: str, first_monday=EXPORT_FIRST_MONDAY,
                          last_monday=EXPORT_LAST_MONDAY, out_dir: str | None = None) -> DataFrame:
    """Write every week's grid under a folder partitioned by ``week_start`` and return the
    rows read back from it."""
    grids = schedule.weekly_grids(load_table(spark, root, "bookings"), load_table(spark, root, "car_types"),
                                  first_monday, last_monday)
    path = output_folder(spark, "schedule-weeks", out_dir)
    schedule.export_schedule(grids, path, weeks=(first_monday, last_monday))
    back = spark.read.schema(WEEKLY_GRID_SCHEMA).parquet(path)
    return back.select("week_start", *GRID_COLUMNS)


def schedule_headers(spark: SparkSession, root: str, first_monday=EXPORT_FIRST_MONDAY,
                     last_monday=EXPORT_LAST_MONDAY) -> DataFrame:
    """Thai title and day headings for the sheet of every exported week."""
    return schedule.schedule_headers(load_table(spark, root, "bookings"), first_monday, last_monday)
