"""Free cars and drivers, against every stored booking one by one."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from motorpool.operators import free_gaps, free_time
from motorpool.operators.admission import blocking_intervals, checkable_requests
from motorpool.plans import admission
from motorpool.plans.params import AS_OF
from motorpool.sources import load_table
from tests.conftest import table_folder

BOOKING = ("id long, driver_id long, status string, start_date date, start_time string, end_date date, "
           "end_time string")


def overlaps(a, b):
    return a[0] < b[1] and b[0] < a[1]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_offers_are_the_lowest_free_cars(spark, scale):
    root = table_folder(scale)
    busy = {}
    for b in blocking_intervals(load_table(spark, root, "bookings")).collect():
        busy.setdefault(b["car_id"], []).append((b["b_start"], b["b_end"]))
    valid = {r["request_id"] for r in admission.validate_requests(spark, root).filter("failure is null").collect()}
    cars = load_table(spark, root, "cars").collect()
    types = {c["id"]: c["car_type_id"] for c in cars}

    def free(car, span):
        return not any(overlaps(span, other) for other in busy.get(car, []))

    want = {}
    for r in checkable_requests(load_table(spark, root, "booking_requests")).collect():
        span = (r["r_start"], r["r_end"])
        if r["request_id"] in valid and not free(r["car_id"], span):
            want[r["request_id"]] = min(
                (c["id"] for c in cars if c["available"] and c["car_type_id"] == types[r["car_id"]] and free(c["id"], span)),
                default=None)
    got = [tuple(row) for row in admission.offer_free_cars(spark, root).collect()]
    assert len(got) == len(want) > 0 and dict(got) == want


def check_assignment(bookings, drivers, rows):
    """No driver works twice at once, and nobody waits while a driver is free."""
    spans = {b["id"]: b for b in bookings}
    busy = {}
    for b in bookings:
        if b["driver_id"] is not None:
            busy.setdefault(b["driver_id"], []).append((b["start_ts"], b["end_ts"]))
    given = [(row["driver_id"], (spans[row["booking_id"]]["start_ts"], spans[row["booking_id"]]["end_ts"])) for row in rows]
    for driver, span in given:
        if driver is not None:
            assert driver in drivers and not any(overlaps(span, other) for other in busy.get(driver, []))
            busy.setdefault(driver, []).append(span)
    for driver, span in given:
        assert driver is not None or all(any(overlaps(span, o) for o in busy.get(d, [])) for d in drivers)


def timed(bookings):
    stamp = "to_timestamp_ntz(concat({0}_date, ' ', {0}_time))"
    return bookings.filter("status in ('pending', 'confirmed')").select(
        "id", "driver_id", F.expr(stamp.format("start")).alias("start_ts"), F.expr(stamp.format("end")).alias("end_ts")
    ).distinct().filter("start_ts < end_ts").collect()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_upcoming_bookings_get_free_drivers(spark, scale):
    root = table_folder(scale)
    bookings = timed(load_table(spark, root, "bookings"))
    drivers = {d["id"] for d in load_table(spark, root, "drivers").filter("available").collect()}
    rows = admission.assign_drivers(spark, root).collect()
    upcoming = [b["id"] for b in bookings if b["driver_id"] is None and b["start_ts"] >= AS_OF.replace(tzinfo=None)]
    assert sorted(r["booking_id"] for r in rows) == sorted(upcoming)
    check_assignment(bookings, drivers, rows)


def test_more_bookings_than_drivers(spark):
    day = dt.date(2026, 6, 2)
    rows = [(n, None, "pending", day, f"{8 + n % 5:02d}:00:00", day, f"{10 + n % 5:02d}:00:00") for n in range(60)]
    rows.append((100, 3, "confirmed", day, "00:00:00", day, "23:00:00"))
    bookings = spark.createDataFrame(rows, BOOKING)
    drivers = spark.createDataFrame([(n, n != 5) for n in range(1, 13)], "id long, available boolean")
    got = free_time.assign_drivers(bookings, drivers, AS_OF).collect()
    assert len(got) == 60 and any(r["driver_id"] is None for r in got)
    check_assignment(timed(bookings), {n for n in range(1, 13) if n != 5}, got)


def test_no_driver_at_all(spark):
    day = dt.date(2026, 6, 2)
    bookings = spark.createDataFrame([(1, None, "pending", day, "08:00:00", day, "09:00:00")], BOOKING)
    drivers = spark.createDataFrame([], "id long, available boolean")
    assert [tuple(r) for r in free_time.assign_drivers(bookings, drivers, AS_OF).collect()] == [(1, None)]


def test_next_free_time_equals_trying_every_end(spark):
    """Short, long, empty and reversed bookings, and requests of every length."""
    rng = random.Random(4)
    year = 365 * 86_400
    busy = [(car, start, start + rng.choice([-40, 0, 600, 7_200, 90_000, 3_000_000]))
            for car in range(4) for start in rng.choices(range(-year, 40 * year, 50), k=150)]
    busy += [(0, n * 100, n * 100 + 90) for n in range(2_000)]
    wanted = [(n, rng.randrange(4), rng.randrange(-year, 40 * year, 50), rng.choice([5, 10, 20, 3_600, 10_000_000, year]))
              for n in range(300)] + [(1_000 + n, 0, n * 700, n) for n in range(1, 200)]
    blocked = lambda car, at, length: any(c == car and s < at + length and at < e for c, s, e in busy)
    wanted = [row for row in wanted if blocked(*row[1:])]
    want = {n: min(e for c, _, e in busy if c == car and e > start and not blocked(car, e, length))
            for n, car, start, length in wanted}
    tree = free_gaps.stretch_tree(free_gaps.free_stretches(
        spark.createDataFrame(busy, "car_id long, start long, end long")))
    got = free_gaps.next_free(spark.createDataFrame(wanted, "id long, car_id long, start long, length long"), tree)
    rows = [tuple(row) for row in got.collect()]
    assert len(rows) == len(want) > 100 and dict(rows) == want


def check_moves(bookings, cars, rows, as_of):
    """``bookings`` are (id, car, start, end); every move must be needed and possible."""
    spans = {b[0]: b for b in bookings}
    types = {c["id"]: c["car_type_id"] for c in cars}
    by_car = {}
    for b in bookings:
        by_car.setdefault(b[1], []).append(b)
    paired = {a[0] for group in by_car.values() for a in group for b in group if a[0] != b[0] and overlaps(a[2:], b[2:])}
    where = {r["booking_id"]: r["car_id"] for r in rows}
    assert len(rows) == len(where)
    assert set(where) == {n for n in paired if spans[n][2] >= as_of and spans[n][1] in types}
    final = {}
    for n, car, start, end in bookings:
        final.setdefault(where.get(n, car), []).append((n, (start, end)))
    final.pop(None, None)

    def busy(car, n):
        return any(other != n and overlaps(spans[n][2:], span) for other, span in final.get(car, []))

    for n, car in where.items():
        stored = spans[n][1]
        others = {c["id"] for c in cars if c["available"] and c["car_type_id"] == types[stored]}
        if car is None:
            assert all(busy(c, n) for c in others | {stored})
        else:
            assert not busy(car, n) and (car == stored or car in others and busy(stored, n))


def placed_bookings(bookings):
    stamp = "to_timestamp_ntz(concat({0}_date, ' ', {0}_time))"
    return [tuple(r) for r in bookings.filter("status in ('pending', 'confirmed')").selectExpr(
        "id", "car_id", stamp.format("start") + " s", stamp.format("end") + " e").distinct().filter("s < e").collect()]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_double_bookings_move_to_free_cars(spark, scale, tmp_path):
    root, out = table_folder(scale), str(tmp_path / "moved")
    stored = load_table(spark, root, "bookings")
    rows = admission.move_double_bookings(spark, root, out_dir=out).collect()
    check_moves(placed_bookings(stored), load_table(spark, root, "cars").collect(), rows, AS_OF.replace(tzinfo=None))
    written = spark.read.parquet(f"{out}/bookings")
    assert written.count() == stored.count() and written.schema == stored.schema
    moved = {r["booking_id"]: r["car_id"] for r in rows if r["car_id"] is not None}
    assert all(moved.get(r["id"], r["old"]) == r["car_id"] for r in written.select("id", "car_id").distinct().join(
        stored.select("id", F.col("car_id").alias("old")).distinct(), "id").collect())


def test_crowded_cars_keep_what_fits(spark):
    rng, day = random.Random(8), dt.date(2026, 6, 2)
    rows = []
    for n in range(80):
        hour = rng.randrange(0, 20)
        rows.append((n, rng.randrange(1, 6), "pending", day - dt.timedelta(days=2 * (n % 7 == 0)), f"{hour:02d}:00:00",
                     day, f"{hour + rng.randint(1, 3):02d}:30:00"))
    bookings = spark.createDataFrame(rows, BOOKING.replace("driver_id", "car_id"))
    cars = spark.createDataFrame([(n, n % 2, n != 3) for n in range(1, 12) if n != 5],
                                 "id long, car_type_id long, available boolean")
    got = free_time.move_double_bookings(bookings, cars, AS_OF).collect()
    assert any(r["car_id"] is None for r in got) and any(r["car_id"] is not None for r in got)
    check_moves(placed_bookings(bookings), cars.collect(), got, AS_OF.replace(tzinfo=None))
