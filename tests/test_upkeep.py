"""Booking change merges equal a plain sequential replay; guards, inserts and edits behave."""

from __future__ import annotations

import datetime as dt

import pytest

from motorpool.functions.statuses import BOOKING_STATUSES
from motorpool.operators import dimensions, upkeep
from motorpool.plans import upkeep as upkeep_jobs
from motorpool.sources import load_table, schemas
from tests.conftest import normal, table_folder

UTC = dt.timezone.utc


def apply_change(row: dict, kind: str, ch: dict, cars: set, drivers: set) -> bool:
    """Apply one change to a plain booking row, as the live service did; false if it is refused."""
    if kind == "status":
        if ch["status"] not in BOOKING_STATUSES:
            return False
        row["status"], row["updated_at"] = ch["status"], ch["changed_at"]
        return True
    named = list(ch["set_columns"] or [])
    if any(c not in upkeep.PATCHABLE for c in named):
        return False
    if any(ch[c] is None for c in named if c not in upkeep.NULLABLE_PATCH):
        return False
    if "status" in named and ch["status"] not in BOOKING_STATUSES:
        return False
    if "car_id" in named and ch["car_id"] not in cars:
        return False
    if "driver_id" in named and ch["driver_id"] is not None and ch["driver_id"] not in drivers:
        return False
    start = ch["start_date"] if "start_date" in named else row["start_date"]
    end = ch["end_date"] if "end_date" in named else row["end_date"]
    if end < start:
        return False
    row.update({c: ch[c] for c in named}, updated_at=ch["patched_at"])
    return True


def _replay(spark, root, with_status: bool):
    """Apply every change one at a time to plain Python rows."""
    bookings = {r["id"]: r.asDict() for r in load_table(spark, root, "bookings").dropDuplicates(["id"]).collect()}
    cars = {r["id"] for r in load_table(spark, root, "cars").select("id").collect()}
    drivers = {r["id"] for r in load_table(spark, root, "drivers").select("id").collect()}
    events = []
    for p in load_table(spark, root, "booking_patches").dropDuplicates(["seq"]).collect():
        key = (p["patched_at"], 1, p["seq"]) if with_status else (dt.datetime(1970, 1, 1, tzinfo=UTC), 1, p["seq"])
        events.append((p["id"], key, "patch", p.asDict()))
    if with_status:
        for c in load_table(spark, root, "status_changes").dropDuplicates(["seq"]).collect():
            events.append((c["id"], (c["changed_at"], 0, c["seq"]), "status", c.asDict()))
    events.sort(key=lambda e: (e[0], e[1]))
    for bid, _, kind, ch in events:
        if bid in bookings:
            apply_change(bookings[bid], kind, ch, cars, drivers)
    return {bid: tuple(normal(row[c]) for c in upkeep.BOOKING_COLUMNS) for bid, row in bookings.items()}


def _rows(df):
    return {r["id"]: tuple(normal(r[c]) for c in upkeep.BOOKING_COLUMNS) for r in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_patches_equal_sequential_replay(spark, scale):
    root = table_folder(scale)
    got, _ = upkeep.patch_bookings(load_table(spark, root, "bookings"), load_table(spark, root, "booking_patches"),
                                   load_table(spark, root, "cars"), load_table(spark, root, "drivers"))
    assert _rows(got) == _replay(spark, root, with_status=False)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_merged_changes_equal_sequential_replay(spark, scale):
    root = table_folder(scale)
    got = upkeep_jobs.apply_booking_changes(spark, root)
    assert _rows(got) == _replay(spark, root, with_status=True)


def _booking(spark, start, end, status="confirmed"):
    t = dt.datetime(2026, 5, 1, tzinfo=UTC)
    return spark.createDataFrame([(1, 1, "Car One", 1, "Sedan", "🚗", None, None, 1, "Desk", "desk@example.test",
                                   start, "09:00:00", end, "17:00:00", 1, "Gate A", "Gate A", "", status, t, t)],
                                 schemas.BOOKINGS)


def _patch(seq, cols, **values):
    base = {c: None for c in ["car_id", "driver_id", "driver_name", "start_date", "end_date", "start_time",
                              "end_time", "pickup_location", "dropoff_location", "notes", "status"]}
    base.update(values)
    return dict(id=1, seq=seq, patched_at=dt.datetime(2026, 5, 2, tzinfo=UTC) + dt.timedelta(minutes=seq),
                set_columns=cols, **base)


def test_patch_date_rule_sees_earlier_patches(spark):
    d = dt.date
    bookings = _booking(spark, d(2026, 5, 11), d(2026, 5, 12))
    patches = spark.createDataFrame([
        _patch(1, ["end_date"], end_date=d(2026, 5, 20)),
        _patch(2, ["start_date"], start_date=d(2026, 5, 18)),    # valid only after patch 1
        _patch(3, ["notes; --"], notes="x"),                       # an unsafe column name, made up for the test
        _patch(4, ["pickup_location"], pickup_location=None),     # null in a required column
        _patch(5, ["driver_name", "notes"], driver_name=None, notes=None),
        _patch(6, ["status"], status="Confirmed"),
        _patch(7, ["end_date"], end_date=d(2026, 5, 17)),         # before the patched start
    ], schemas.BOOKING_PATCHES)
    cars = spark.createDataFrame([(1,)], "id long")
    drivers = spark.createDataFrame([(1,)], "id long")
    result, rejects = upkeep.patch_bookings(bookings, patches, cars, drivers)
    row = result.collect()[0]
    assert (row["start_date"], row["end_date"], row["notes"], row["pickup_location"]) == (
        d(2026, 5, 18), d(2026, 5, 20), None, "Gate A")
    assert row["updated_at"] == dt.datetime(2026, 5, 2, 0, 5)
    assert {r["seq"]: r["reason"] for r in rejects.collect()} == {
        3: "unknown_column", 4: "null_value", 6: "invalid_status", 7: "bad_dates"}


def test_status_changes_last_seq_wins_and_rejects(spark):
    bookings = _booking(spark, dt.date(2026, 5, 11), dt.date(2026, 5, 11))
    t = dt.datetime(2026, 5, 3, tzinfo=UTC)
    changes = spark.createDataFrame([
        (1, "cancelled", 5, t, t), (1, "confirmed", 3, t + dt.timedelta(hours=1), t),
        (1, "canceled", 9, t, t), (42, "pending", 7, t, t), (1, "cancelled", 5, t, t),
    ], schemas.STATUS_CHANGES)
    result, rejects = upkeep.apply_status_changes(bookings, changes)
    row = result.collect()[0]
    assert (row["status"], row["applied_changes"]) == ("cancelled", 2)
    assert {r["seq"]: r["reason"] for r in rejects.collect()} == {9: "invalid_status", 7: "unknown_booking"}


def test_delete_guard_and_unknown_ids(spark):
    types = spark.createDataFrame([(1, "Sedan", "🚗", None, None), (2, "Van", "🚐", "", None)], schemas.CAR_TYPES)
    refs = spark.createDataFrame([(1,)], "id long")
    requests = spark.createDataFrame([(1,), (2,), (99,)], "id long")
    result = dimensions.delete_rows(types, requests, [refs])
    assert {r["id"]: r["outcome"] for r in result.report.collect()} == {1: "blocked", 2: "deleted", 99: "absent"}
    assert [r["id"] for r in result.table.collect()] == [1]


def test_register_users_first_attempt_wins(spark):
    t = dt.datetime(2026, 5, 1, tzinfo=UTC)
    users = spark.createDataFrame([(1, "Desk", "desk@example.test", None, "admin", t)], schemas.USERS)
    attempts = spark.createDataFrame([
        (10, t + dt.timedelta(minutes=3), "Ann", "ann@example.test", ""),
        (11, t + dt.timedelta(minutes=1), "Ann", "ann@example.test", "0800"),
        (12, t, "Bob", "Desk@example.test", None),
        (13, t, "Cid", "desk@example.test", None),
        (14, t, "", "dee@example.test", None),
        (15, t, "Eve", " eve@example.test", None),
    ], schemas.REGISTRATIONS)
    result = dimensions.register_users(users, attempts)
    got = {r["attempt_id"]: (r["outcome"], r["user_id"]) for r in result.report.collect()}
    # Order is (requested_at, attempt_id): 12 and 15 at t come before 11 at t + 1 minute.
    assert got == {10: ("email_taken", None), 11: ("created", 4), 12: ("created", 2), 13: ("email_taken", None),
                   14: ("missing_field", None), 15: ("created", 3)}


def test_backfill_is_idempotent(spark):
    df = spark.createDataFrame([(1, "08:00:00")], "id long, start_time string")
    once = dimensions.backfill_columns(df, dimensions.BOOKING_TIME_DEFAULTS)
    twice = dimensions.backfill_columns(once, dimensions.BOOKING_TIME_DEFAULTS)
    assert once.collect() == twice.collect() == [(1, "08:00:00", "17:00:00")]


def test_roster_csv_round_trip(spark, scratch):
    from motorpool.sources.roster_csv import read_roster_csv

    lines = load_table(spark, table_folder("odd"), "trip_roster")
    path = str(scratch / "roster-csv")
    # Spark's CSV writer trims surrounding spaces unless told not to; roster text keeps them.
    (lines.write.option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))
    back = read_roster_csv(spark, path)
    # CSV has one spelling for null and empty text; the import treats both as missing.
    text = [c for c in lines.columns if c != "roster_line"]
    want, got = lines.na.fill("", text), back.na.fill("", text)
    assert back.count() == lines.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_insert_if_absent_first_row_wins_and_is_idempotent(spark):
    t = dt.datetime(2026, 5, 1, tzinfo=UTC)
    types = spark.createDataFrame([(1, "Sedan", "🚗", None, t)], schemas.CAR_TYPES)
    rows = spark.createDataFrame([(2, "Van", "🚐", "b", t), (3, "Van", "🚐", "a", t), (4, "Sedan", "🚗", None, t),
                                  (5, "sedan", "🚗", None, t)], schemas.CAR_TYPES)
    once = dimensions.insert_if_absent(types, rows, "name", ["id"])
    assert sorted((r["id"], r["outcome"]) for r in once.report.collect()) == [
        (2, "inserted"), (3, "repeated"), (4, "exists"), (5, "inserted")]
    twice = dimensions.insert_if_absent(once.table, rows, "name", ["id"])
    assert twice.table.count() == once.table.count() == 3


def test_type_edits_take_names_in_order(spark):
    types = spark.createDataFrame([(1, "Van", "v", "", None), (2, "Bus", "b", "", None), (3, "Car", "c", "", None)],
                                  schemas.SCHEMAS["car_types"])
    edits = spark.createDataFrame([
        (1, 999, "Truck", "t"), (2, 3, "Truck", None), (3, 2, "Truck", "t"), (4, 1, "Truck", "t"),
        (5, 3, "Bus", "c"), (6, 2, "Lorry", "l"), (7, 2, "Coach", "k")], "seq long, id long, name string, icon string")
    write = dimensions.replace_car_types(types, edits.selectExpr("*", "'' AS description"), "seq")
    assert sorted((r["id"], r["name"], r["icon"]) for r in write.table.collect()) == [
        (1, "Van", "v"), (2, "Coach", "k"), (3, "Car", "c")]
    assert sorted((r["id"], r["outcome"]) for r in write.report.collect()) == [
        (1, "duplicate"), (2, "replaced"), (2, "replaced"), (2, "replaced"), (3, "duplicate"), (3, "not_null"), (999, "absent")]


def test_the_last_full_edit_of_a_driver_wins(spark):
    drivers = spark.createDataFrame([(1, "A", "1", "L", True, "n", None, None, "P")], schemas.SCHEMAS["drivers"])
    edits = spark.createDataFrame([(3, 1, "C", "3", True), (2, 1, "B", "2", False), (4, 1, None, "4", True)],
                                  "seq long, id long, name string, phone string, available boolean")
    edits = edits.selectExpr("*", "CAST(NULL AS string) AS license", "CAST(NULL AS string) AS note")
    row = dimensions.replace_drivers(drivers, edits, dt.datetime(2026, 6, 1), "seq").table.first()
    assert (row["name"], row["phone"], row["license"], row["available"], row["note"]) == ("C", "3", None, True, None)
