"""Grid cells for hand-built bookings, the two week rules, and the weekly export's rerun."""

from __future__ import annotations

import datetime as dt

from motorpool.operators import schedule
from motorpool.plans import schedule as schedule_jobs
from motorpool.sources import schemas
from tests.conftest import table_folder

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 5, 1, tzinfo=UTC)
MONDAY = dt.date(2026, 5, 11)


def _booking(i, start, start_time, end, end_time, status="confirmed"):
    return (i, 1, "Car One", 1, "Sedan", "🚗", None, None, 1, "Desk", "desk@example.test", start, start_time, end,
            end_time, 1, None, "B", None, status, T0, T0)


def test_grid_cells(spark):
    d = dt.date
    bookings = spark.createDataFrame([
        _booking(1, d(2026, 5, 12), "09:00:00", d(2026, 5, 14), "17:00:00"),
        _booking(2, d(2026, 5, 13), "09:00:00", d(2026, 5, 13), "17:00:00"),
        _booking(3, d(2026, 5, 9), "09:00:00", d(2026, 5, 12), "10:00:00"),
        _booking(4, d(2026, 5, 17), "22:00:00", d(2026, 5, 18), "02:00:00"),
        _booking(5, d(2026, 5, 12), "09:00:00", d(2026, 5, 12), "10:00:00", status="cancelled"),
    ], schemas.BOOKINGS)
    types = spark.createDataFrame([(1, "Sedan", "🚗", None, T0)], schemas.CAR_TYPES)
    grid = {r["id"]: [r[f"day_{k}"] for k in range(7)] for r in schedule.schedule_grid(bookings, types, MONDAY).collect()}
    assert grid == {
        1: ["", "09:00", "◄►", "17:00", "", "", ""],
        2: ["", "", "09:00", "", "", "", ""],
        3: ["◄►", "10:00", "", "", "", "", ""],
        4: ["", "", "", "", "", "", "22:00"],
    }
    row = schedule.schedule_grid(bookings, types, MONDAY).filter("id = 1").collect()[0]
    assert (row["pickup_location"], row["driver_name"], row["type_name"]) == ("", "", "Sedan")
    starts_in_week = {r["id"] for r in schedule.car_bookings(bookings, 1, MONDAY).collect()}
    assert starts_in_week == {1, 2, 4, 5}


def test_weekly_export_rerun_replaces_weeks(spark, scratch):
    root = table_folder("sf0.01")
    out = str(scratch / "weeks")
    first = schedule_jobs.export_schedule_weeks(spark, root, out_dir=out).count()
    again = schedule_jobs.export_schedule_weeks(spark, root, out_dir=out)
    assert again.count() == first
    assert again.select("week_start", "id").distinct().count() == first


def test_weekly_export_as_csv_reads_back(spark, scratch):
    from motorpool.sources import load_table

    root = table_folder("odd")
    grids = schedule.weekly_grids(load_table(spark, root, "bookings"), load_table(spark, root, "car_types"),
                                  dt.date(2024, 7, 1), dt.date(2026, 6, 29))
    path = str(scratch / "weeks-csv")
    schedule.export_schedule(grids, path, fmt="csv")
    back = spark.read.schema(schedule_jobs.WEEKLY_GRID_SCHEMA).option("emptyValue", "").csv(path)
    assert back.count() == grids.count()
    assert back.select("week_start", "id").distinct().count() == grids.count()


def test_weekly_export_forgets_weeks_without_bookings(spark, scratch):
    from motorpool.sources import load_table

    root, path = table_folder("sf0.01"), str(scratch / "weeks-gone")
    bookings, types = load_table(spark, root, "bookings"), load_table(spark, root, "car_types")
    weeks = dt.date(2026, 5, 4), dt.date(2026, 5, 11)
    grids = lambda rows, last: schedule.weekly_grids(rows, types, weeks[0], last)
    schedule.export_schedule(grids(bookings, dt.date(2026, 5, 18)), path, weeks=(weeks[0], dt.date(2026, 5, 18)))
    outside = grids(bookings, dt.date(2026, 5, 18)).filter("week_start = '2026-05-18'").count()
    left = grids(bookings.filter("end_date < '2026-05-11'"), weeks[1])
    schedule.export_schedule(left, path, weeks=weeks)
    back = spark.read.schema(schedule_jobs.WEEKLY_GRID_SCHEMA).parquet(path)
    counts = {str(r["week_start"]): r["count"] for r in back.groupBy("week_start").count().collect()}
    assert counts == {"2026-05-04": left.count(), "2026-05-18": outside} and outside


def test_headers_name_every_exported_week(spark):
    root = table_folder("sf0.01")
    rows = {str(r["week_start"]): r for r in schedule_jobs.schedule_headers(spark, root).collect()}
    weeks = schedule_jobs.export_schedule_weeks(spark, root).select("week_start").distinct().collect()
    assert set(rows) == {str(r["week_start"]) for r in weeks}
    row = rows["2026-05-11"]
    assert (row["day_0"], row["day_6"]) == ("จ. 11 พ.ค.", "อา. 17 พ.ค.")
    assert row["title"] == "ตารางรถประจำสัปดาห์  จ. 11 พ.ค. – อา. 17 พ.ค. 2569"
