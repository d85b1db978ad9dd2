"""Inserts, edits, reloads and audits of whole tables, by value."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from motorpool.operators import analytics, dimensions
from motorpool.operators.ids import rank_within
from motorpool.plans import dashboard, upkeep
from motorpool.sources import load_table, schemas
from tests.conftest import table_folder

WHEN = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def test_over_long_roles_and_statuses(spark):
    root = table_folder("odd")
    names = ["car_types", "cars", "drivers", "users", "bookings", "trips"]
    tables = {name: load_table(spark, root, name).limit(3) for name in names}
    for name, column in (("users", "role"), ("bookings", "status"), ("trips", "status")):
        tables[name] = tables[name].withColumn(column, F.lit("x" * (11 if column == "role" else 21)))
    broken = dimensions.constraint_violations(tables).filter(F.col("rule").isin("max_length:role", "max_length:status"))
    assert {r.table_name for r in broken.collect()} == {"users", "bookings", "trips"}


def test_usage_analytics_joins_the_five_parts(spark):
    root = table_folder("sf0.01")
    bookings, as_of = load_table(spark, root, "bookings"), dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    found = dashboard.usage_analytics(spark, root, as_of=as_of, range_param="45 days")
    want = {("top_cars", r.car_name, r.bookings, r.total_days) for r in analytics.top_cars(bookings, as_of, 45).collect()}
    want |= {("top_drivers", r.driver_name, r.trips, None) for r in analytics.top_drivers(bookings, as_of, 45).collect()}
    want |= {("peak_hours", str(r.hour), r.cnt, None) for r in analytics.peak_hours(bookings, as_of, 45).collect()}
    want |= {("status_breakdown", r.status, r.cnt, None) for r in analytics.status_breakdown(bookings, as_of, 45).collect()}
    want |= {("weekly_trend", r.week_start.isoformat(), r.cnt, None) for r in analytics.weekly_trend(bookings, as_of).collect()}
    assert {tuple(r) for r in found.collect()} == {(*row, 45) for row in want}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") == 1


def test_ranks_within_a_hot_group(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 50 == 0, F.col("id") % 7).otherwise(99).alias("viewer"),
                                    (F.col("id") % 13).alias("time"), "id")
    got = {(r.viewer, r.id): r.place for r in rank_within(rows, "viewer", ["time", "id"], "place").collect()}
    groups: dict = {}
    for r in rows.collect():
        groups.setdefault(r.viewer, []).append((r.time, r.id))
    assert got == {(viewer, key): place for viewer, members in groups.items() for place, (_, key) in enumerate(sorted(members), 1)}


def test_reloads_empty_what_depends_on_them(spark):
    root = table_folder("odd")
    rows = {(r.reloaded, r.table_name): r for r in upkeep.reload_tables(spark, root).collect()}
    emptied = {"car_types": {"cars", "bookings"}, "cars": {"bookings"}, "drivers": {"bookings"}, "users": {"bookings"}}
    assert len(rows) == 36
    for (name, other), row in rows.items():
        ids = {r.id for r in load_table(spark, root, other).select("id").collect()}
        want = (("reloaded", len(ids), len(ids)) if name == other
                else ("emptied", 0, None) if other in emptied.get(name, ()) else ("kept", len(ids), max(ids)))
        assert (row.outcome, row.row_count, row.max_id) == want


def _cars(spark):
    types = spark.createDataFrame([(1, "Van", "x", "", WHEN)], schemas.CAR_TYPES)
    return types, spark.createDataFrame([(7, "Old", 1, 4, True, "", WHEN, WHEN, None), (8, "Two", 1, 5, True, "", WHEN, WHEN, "P")],
                                        schemas.CARS)


def test_new_cars_take_defaults(spark):
    types, cars = _cars(spark)
    rows = spark.createDataFrame([(1, "A", 1, 0, None), (2, "B", 1, 6, "d"), (3, "", 1, 2, ""), (4, "C", 9, 2, ""), (5, "D", 1, -1, "")],
                                 "request_id long, name string, car_type_id long, seats int, description string")
    found = dimensions.append_cars(cars, types, rows, WHEN)
    assert {tuple(r)[:6] for r in found.table.filter("id > 8").collect()} == {(9, "A", 1, 4, True, ""), (10, "B", 1, 6, True, "d")}
    assert {r.request_id: (r.outcome, r.id) for r in found.report.collect()} == {
        1: ("inserted", 9), 2: ("inserted", 10), 3: ("missing_field", None), 4: ("unknown_type", None), 5: ("bad_seats", None)}


def test_full_car_edits_replace_every_field(spark):
    types, cars = _cars(spark)
    edits = spark.createDataFrame(
        [(1, 7, "New", 1, 9, False, None), (2, 7, "Bad", 9, 9, False, ""), (3, 8, None, 1, 3, True, ""), (4, 50, "No", 1, 3, True, "")],
        "seq long, id long, name string, car_type_id long, seats int, available boolean, description string")
    found = dimensions.replace_cars(cars, types, edits, WHEN, "seq")
    assert {tuple(r)[:6] for r in found.table.collect()} == {(7, "New", 1, 9, False, None), (8, "Two", 1, 5, True, "")}
