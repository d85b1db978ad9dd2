"""Weekly schedules: the public week view, one car's week, export rows and the day grid.

Two week rules coexist: the schedule and export keep bookings whose dates *overlap* the
seven days (closed on dates), one car's week keeps bookings that *start* in it.  The grid
is built from column expressions only: no pivot and no shuffle beyond the booking
de-duplication.  The multi-week export explodes each booking into the Monday weeks its
dates touch instead of joining bookings with a calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motorpool.functions.clock import day_literal, hh_mm, iso_text, monday_of
from motorpool.functions.statuses import VISIBLE
from motorpool.functions.text import or_empty
from motorpool.functions.thai import buddhist_year, day_label

# Cell text for a day strictly inside a multi-day booking.
THROUGH_MARK = "◄►"


def _week_overlap(week_start: Column) -> Column:
    return (F.col("start_date") <= F.date_add(week_start, 6)) & (F.col("end_date") >= week_start)


def visible_in_week(bookings: DataFrame, week_start: dt.date) -> DataFrame:
    """Visible bookings (pending, confirmed, completed) whose dates overlap the week, once per id."""
    ws = day_literal(week_start)
    return bookings.filter(F.col("status").isin(*VISIBLE) & _week_overlap(ws)).dropDuplicates(["id"])


def week_schedule(bookings: DataFrame, week_start: dt.date) -> DataFrame:
    """The public week view with dates as ``yyyy-MM-dd`` and times as ``HH:mm`` text."""
    rows = visible_in_week(bookings, week_start)
    return rows.select(
        "id", "car_id", "car_name", "car_type_id", "car_type_name", "car_type_icon", "driver_name",
        "user_name",
        iso_text(F.col("start_date")).alias("start_date"),
        iso_text(F.col("end_date")).alias("end_date"),
        hh_mm(F.col("start_time")).alias("start_time"),
        hh_mm(F.col("end_time")).alias("end_time"),
        "status", "pickup_location", "dropoff_location", "notes", "days",
    ).orderBy("car_id", "start_date", "start_time", "id")


def car_bookings(bookings: DataFrame, car_id: int, week_start: dt.date | None = None) -> DataFrame:
    """One car's bookings, optionally only those starting within [week_start, week_start + 6]."""
    rows = bookings.filter(F.col("car_id") == F.lit(car_id))
    if week_start is not None:
        ws = day_literal(week_start)
        rows = rows.filter(F.col("start_date").between(ws, F.date_add(ws, 6)))
    return rows.dropDuplicates(["id"]).orderBy("start_date", "start_time", "id")


def _type_names(car_types: DataFrame) -> DataFrame:
    return car_types.select(F.col("id").alias("_type_id"), F.col("name").alias("type_name"))


def schedule_export_rows(bookings: DataFrame, cars: DataFrame, car_types: DataFrame,
                         week_start: dt.date) -> DataFrame:
    """Export rows: the week's visible bookings with the car's current name and the current
    name of the booking's own type."""
    rows = visible_in_week(bookings, week_start)
    car_names = cars.select(F.col("id").alias("_car_id"), F.col("name").alias("car_name_full"))
    return (
        rows.join(car_names, F.col("car_id") == F.col("_car_id"), "left")
        .join(_type_names(car_types), F.col("car_type_id") == F.col("_type_id"), "left")
        .select("id", "car_id", "car_name", "car_name_full", "car_type_id", "type_name", "driver_name",
                "user_name", "start_date", "start_time", "end_date", "end_time", "status", "pickup_location")
        .orderBy("car_name", "start_date", "start_time", "id")
    )


def day_cell(day: Column) -> Column:
    """Grid cell of one day: start time on the start day, else end time on the end day, else
    the through-mark inside the span, else empty."""
    inside = (F.col("start_date") <= day) & (day <= F.col("end_date"))
    return (
        F.when(~inside, F.lit(""))
        .when(day == F.col("start_date"), hh_mm(F.col("start_time")))
        .when(day == F.col("end_date"), hh_mm(F.col("end_time")))
        .otherwise(F.lit(THROUGH_MARK))
    )


def _grid_columns(week_start: Column) -> list[Column]:
    return [
        "id",
        or_empty(F.col("type_name")).alias("type_name"),
        or_empty(F.col("car_name")).alias("car_name"),
        or_empty(F.col("driver_name")).alias("driver_name"),
        or_empty(F.col("user_name")).alias("user_name"),
        *[day_cell(F.date_add(week_start, k)).alias(f"day_{k}") for k in range(7)],
        or_empty(F.col("pickup_location")).alias("pickup_location"),
        "status",
    ]


def schedule_grid(bookings: DataFrame, car_types: DataFrame, week_start: dt.date) -> DataFrame:
    """One row per visible booking of the week with seven day cells."""
    rows = visible_in_week(bookings, week_start).join(
        _type_names(car_types), F.col("car_type_id") == F.col("_type_id"), "left")
    return rows.select(*_grid_columns(day_literal(week_start))).orderBy("car_name", "id")


def weekly_grids(bookings: DataFrame, car_types: DataFrame, first_monday: dt.date,
                 last_monday: dt.date) -> DataFrame:
    """The grid of every Monday week from ``first_monday`` to ``last_monday``: each visible
    booking once per week its dates overlap."""
    lo = monday_of(F.col("start_date"))
    hi = monday_of(F.col("end_date"))
    weeks = F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 7 DAYS")))
    visible = bookings.filter(F.col("status").isin(*VISIBLE)).dropDuplicates(["id"])
    exploded = (
        visible.withColumn("week_start", F.explode(weeks))
        .filter(F.col("week_start").between(day_literal(first_monday), day_literal(last_monday)))
        .join(_type_names(car_types), F.col("car_type_id") == F.col("_type_id"), "left")
    )
    return exploded.select("week_start", *_grid_columns(F.col("week_start")))


def export_schedule(grids: DataFrame, path: str, fmt: str = "parquet", partitions: int | None = None,
                    weeks: tuple[dt.date, dt.date] | None = None) -> None:
    """Write grids partitioned by week; a rerun replaces the weeks it writes, not others.

    Rows are range-partitioned on (week, id) before the write: each task writes a
    contiguous run of weeks, so the file count stays near the task count instead of tasks
    times weeks, and a busy week is still split over several tasks by the id bound.  With
    ``weeks``, the first and last Monday of the export, a week in that range that has no rows
    any more is overwritten with none.
    """
    stale = _weeks_at(grids.sparkSession, path, fmt, weeks) - _weeks_in(grids) if weeks else set()
    n = partitions or int(grids.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        grids.repartitionByRange(n, "week_start", "id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("week_start")
        .format(fmt)
        .save(path)
    )
    for week in sorted(stale):
        grids.drop("week_start").limit(0).write.mode("overwrite").format(fmt).save(f"{path}/week_start={week}")


def _weeks_in(grids: DataFrame) -> set[str]:
    return {str(row.week_start) for row in grids.select("week_start").distinct().collect()}


def _weeks_at(spark: SparkSession, path: str, fmt: str, weeks: tuple[dt.date, dt.date]) -> set[str]:
    """The weeks within the given Mondays that the folder holds rows of."""
    try:
        held = spark.read.format(fmt).schema("week_start date").load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()
    return _weeks_in(held.filter(F.col("week_start").between(*map(day_literal, weeks))))


# "Weekly car schedule", the title of every exported sheet.
SHEET_TITLE = "ตารางรถประจำสัปดาห์"


def schedule_headers(bookings: DataFrame, first_monday: dt.date, last_monday: dt.date) -> DataFrame:
    """Title and day headings of every exported week that has a visible booking."""
    lo, hi = monday_of(F.col("start_date")), monday_of(F.col("end_date"))
    spans = bookings.filter(F.col("status").isin(*VISIBLE) & (lo <= hi)).select(lo.alias("lo"), hi.alias("hi")).distinct()
    weeks = spans.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week_start")).distinct().filter(
        F.col("week_start").between(day_literal(first_monday), day_literal(last_monday)))
    days = {f"day_{k}": day_label(F.date_add("week_start", k)) for k in range(7)}
    title = F.concat(F.lit(f"{SHEET_TITLE}  "), days["day_0"], F.lit(" – "), days["day_6"], F.lit(" "),
                     buddhist_year(F.col("week_start")).cast("string"))
    return weeks.select("week_start", title.alias("title"), *[label.alias(name) for name, label in days.items()])
