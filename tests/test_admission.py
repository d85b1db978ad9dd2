"""Batch admission equals a plain sequential model, and the hand-derived booking cases hold."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from motorpool.operators import admission
from motorpool.plans import admission as admission_jobs
from motorpool.session import cut_lineage
from motorpool.sources import load_table
from motorpool.sources import schemas
from tests.conftest import table_folder

UTC = dt.timezone.utc


def _slots(row, start: dt.datetime, end: dt.datetime):
    yield start, end
    days = row["recurring_days"]
    if row["recurring"] is True and days is not None and len(days) > 0:
        base_dow = (start.date().weekday() + 1) % 7
        for w in range(1, 9):
            for d in days:
                shift = dt.timedelta(days=(int(d) - base_dow + 7) % 7 + 7 * w)
                yield start + shift, end + shift


def sequential_model(requests: pd.DataFrame, failures: dict, stored_conflicts: set, first_id: int,
                     order: str = "requested_at") -> dict:
    """Judge requests one by one, as the live service did, and return request_id -> outcome row."""
    reqs = requests.drop_duplicates("request_id").sort_values([order, "request_id"])
    occupied: dict[int, list] = {}
    out, next_id = {}, first_id
    for _, r in reqs.iterrows():
        rid = int(r["request_id"])
        if failures.get(rid):
            out[rid] = (failures[rid], None, 0)
            continue
        start = dt.datetime.combine(dt.date.fromisoformat(r["start_date"]), dt.time.fromisoformat(r["start_time"]))
        end = dt.datetime.combine(dt.date.fromisoformat(r["end_date"]), dt.time.fromisoformat(r["end_time"]))
        taken = occupied.setdefault(int(r["car_id"]), [])
        if rid in stored_conflicts or any(s < end and start < e for s, e in taken):
            out[rid] = ("conflict", None, 0)
            continue
        slots = list(_slots(r, start, end))
        taken.extend(slots)
        out[rid] = ("accepted", next_id, len(slots))
        next_id += len(slots)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_admission_equals_sequential_model(spark, scale):
    root = table_folder(scale)
    result = admission_jobs._admit(spark, root)
    got = {r["request_id"]: (r["outcome"], r["first_booking_id"], r["slots"]) for r in result.outcomes.collect()}

    failures = {r["request_id"]: r["failure"] for r in admission_jobs.validate_requests(spark, root).collect()}
    stored = {r["request_id"] for r in admission_jobs.booking_conflicts(spark, root).collect()}
    requests = load_table(spark, root, "booking_requests").toPandas()
    max_id = load_table(spark, root, "bookings").agg(F.max("id")).first()[0]
    want = sequential_model(requests, failures, stored, max_id + 1)
    assert got == want

    rows = result.rows.collect()
    accepted_slots = sum(v[2] for v in want.values())
    assert len(rows) == accepted_slots
    ids = sorted(r["id"] for r in rows)
    assert ids == list(range(max_id + 1, max_id + 1 + accepted_slots))


# -- hand-built cases; 2026-05-11 is a Monday -------------------------------------------

def _requests(spark, rows):
    base = dict(requested_at=None, received_at=None, user_id=1, car_id=1, driver_id=1, start_date="2026-05-11",
                start_time="09:00", end_date="2026-05-11", end_time="10:00", pickup_location="Gate A",
                dropoff_location=None, notes=None, recurring=False, recurring_days=None)
    out = []
    for i, r in enumerate(rows, start=1):
        row = dict(base, request_id=i, **r)
        moment = dt.datetime(2026, 5, 1, 8, 0, tzinfo=UTC) + dt.timedelta(minutes=i)
        row["requested_at"] = row["requested_at"] or moment
        row["received_at"] = row["received_at"] or moment
        out.append(row)
    return spark.createDataFrame(out, schemas.BOOKING_REQUESTS)


def _dimensions(spark):
    created = dt.datetime(2026, 1, 1, tzinfo=UTC)
    types = spark.createDataFrame([(1, "Sedan", "🚗", None, created)], schemas.CAR_TYPES)
    cars = spark.createDataFrame([(1, "Car One", 1, 4, True, "", created, created, None),
                                  (2, "Car Two", 1, 4, True, "", created, created, None),
                                  (3, "Car Orphan", 99, 4, True, "", created, created, None)], schemas.CARS)
    drivers = spark.createDataFrame([(1, "Mr. Ash", "0800000000", "", True, "", created, created, None)],
                                    schemas.DRIVERS)
    users = spark.createDataFrame([(1, "Desk", "desk@example.test", None, "user", created)], schemas.USERS)
    return cars, types, drivers, users


def _stored(spark, status="confirmed"):
    created = dt.datetime(2026, 5, 1, tzinfo=UTC)
    row = (1, 1, "Car One", 1, "Sedan", "🚗", 1, "Mr. Ash", 1, "Desk", "desk@example.test",
           dt.date(2026, 5, 11), "09:00:00", dt.date(2026, 5, 11), "17:00:00", 1, "Gate A", "Gate A", "",
           status, created, created)
    return spark.createDataFrame([row, row], schemas.BOOKINGS)  # a repeated stored row, as in the tables


def _admit(spark, requests, stored):
    cars, types, drivers, users = _dimensions(spark)
    result = admission.admit_bookings(requests, stored, cars, types, drivers, users)
    return {r["request_id"]: r["outcome"] for r in result.outcomes.collect()}, result


def test_touching_ends_do_not_conflict(spark):
    reqs = _requests(spark, [dict(start_time="08:00", end_time="09:00"),
                             dict(start_time="17:00", end_time="18:00"),
                             dict(start_time="16:30", end_time="18:00"),
                             dict(start_time="10:00", end_time="11:00"),
                             dict(start_time="08:00", end_time="18:00")])
    outcomes, _ = _admit(spark, reqs, _stored(spark))
    assert outcomes == {1: "accepted", 2: "accepted", 3: "conflict", 4: "conflict", 5: "conflict"}


@pytest.mark.parametrize("status", ["cancelled", "completed", "Confirmed"])
def test_non_blocking_status_does_not_conflict(spark, status):
    reqs = _requests(spark, [dict(start_time="10:00", end_time="11:00")])
    outcomes, _ = _admit(spark, reqs, _stored(spark, status))
    assert outcomes == {1: "accepted"}


def test_chain_in_one_batch_accepts_first_and_third(spark):
    reqs = _requests(spark, [dict(car_id=2, start_time="09:00", end_time="11:00"),
                             dict(car_id=2, start_time="10:00", end_time="13:00"),
                             dict(car_id=2, start_time="12:00", end_time="14:00")])
    outcomes, result = _admit(spark, reqs, _stored(spark))
    assert outcomes == {1: "accepted", 2: "conflict", 3: "accepted"}
    ids = {r["request_id"]: r["first_booking_id"] for r in result.outcomes.collect()}
    assert ids == {1: 2, 2: None, 3: 3}


def test_long_chain_takes_few_rounds(spark, monkeypatch):
    # Each request overlaps the next, so every second one is accepted.
    from motorpool.operators import first_come

    rounds = []
    monkeypatch.setattr(first_come, "cut_lineage", lambda df: rounds.append(1) or cut_lineage(df))
    rows = [(1, i, i, False, i * 3000, i * 3000 + 3600) for i in range(200)]
    slots = spark.createDataFrame(rows, "resource long, request_id long, judged_at long, repeat boolean, start long, end long")
    got = {r["request_id"]: r["granted"] for r in first_come.first_come(slots).collect()}
    assert got == {i: i % 2 == 0 for i in range(200)}
    assert len(rounds) <= 5


def test_first_come_equals_one_by_one_judging(spark):
    import random

    from motorpool.operators.first_come import BLOCK_SECONDS, first_come

    pick = random.Random(5)
    rows = []
    for rid in range(1500):
        car, start = pick.choice([1, 1, 1, 2, 3]), pick.randrange(12 * BLOCK_SECONDS)
        length = pick.choice([600, 7200, 86_400, BLOCK_SECONDS, 3 * BLOCK_SECONDS]) if rid % 5 == 0 else 3600
        length = 250_000_000_000 if rid == 1400 else length  # ends thousands of years later
        shifts = [0, *(w * BLOCK_SECONDS + 86_400 for w in range(1, 9))] if rid % 3 == 0 else [0]
        rows += [(car, rid, rid // 4, n > 0, start + s, start + s + length) for n, s in enumerate(shifts)]
    want, taken = {}, {1: [], 2: [], 3: []}
    for rid in range(1500):
        mine = [r for r in rows if r[1] == rid]
        car, start, end = mine[0][0], mine[0][4], mine[0][5]
        want[rid] = not any(s < end and start < e for s, e in taken[car])
        if want[rid]:
            taken[car] += [(r[4], r[5]) for r in mine]
    pick.shuffle(rows)
    slots = spark.createDataFrame(rows, "resource long, request_id long, judged_at long, repeat boolean, start long, end long")
    assert {r["request_id"]: r["granted"] for r in first_come(slots).collect()} == want


def test_validation_order_and_unknown_driver(spark):
    reqs = _requests(spark, [dict(end_time="09:00"),
                             dict(pickup_location="", driver_id=None),
                             dict(car_id=77, end_time="08:00"),
                             dict(car_id=3),
                             dict(car_id=2, driver_id=555, start_time="9:00"),
                             dict(car_id=2, driver_id=555, start_date="2026/05/12"),
                             dict(car_id=2, driver_id=555, start_time="12:00", end_time="13:00:00"),
                             dict(car_id=2, user_id=404, start_time="14:00", end_time="15:00")])
    outcomes, result = _admit(spark, reqs, _stored(spark))
    assert outcomes == {1: "bad_interval", 2: "missing_field", 3: "unknown_car", 4: "unknown_car",
                        5: "bad_interval", 6: "bad_interval", 7: "accepted", 8: "unknown_user"}
    row = result.rows.collect()[0]
    assert row["driver_id"] is None and row["driver_name"] is None
    assert (row["start_time"], row["end_time"], row["dropoff_location"], row["notes"]) == ("12:00:00", "13:00:00", "Gate A", "")


def test_recurrence_dates(spark):
    wed = "2026-05-13"
    reqs = _requests(spark, [dict(start_date=wed, end_date=wed, recurring=True, recurring_days=[]),
                             dict(start_date=wed, end_date=wed, recurring=True, recurring_days=[3]),
                             dict(start_date=wed, end_date=wed, recurring=True, recurring_days=[1, 5]),
                             dict(start_date=wed, end_date=wed, recurring=True, recurring_days=[3, 3]),
                             dict(start_date=wed, end_date=wed, recurring=False, recurring_days=[3])])
    slots = admission.expand_recurrence(reqs).collect()
    by_req: dict[int, list] = {}
    for s in slots:
        by_req.setdefault(s["request_id"], []).append(s)
    assert {k: len(v) for k, v in by_req.items()} == {1: 1, 2: 9, 3: 17, 4: 17, 5: 1}
    repeats = sorted(s["start_date"] for s in by_req[3] if s["slot_no"] > 0)
    assert (repeats[0], repeats[-1]) == (dt.date(2026, 5, 22), dt.date(2026, 7, 13))
    twice = sorted(s["start_date"] for s in by_req[4] if s["slot_no"] > 0)
    assert twice[:2] == [dt.date(2026, 5, 20)] * 2 and twice[-1] == dt.date(2026, 7, 8)
    assert sorted(s["slot_no"] for s in by_req[3]) == list(range(17))


def test_duration_in_started_days(spark):
    rows = [(1, "2026-05-11", "09:00:00", "2026-05-11", "09:30:00"),
            (2, "2026-05-11", "09:00:00", "2026-05-12", "09:00:00"),
            (3, "2026-05-11", "09:00:00", "2026-05-12", "09:01:00"),
            (4, "2026-05-11", "23:00:00", "2026-05-12", "01:00:00"),
            (5, "2026-05-11", "10:00:00", "2026-05-11", "09:00:00"),
            (6, "2026-05-11", "9:00", "2026-05-11", "10:00:00")]
    df = spark.createDataFrame(rows, "id long, sd string, start_time string, ed string, end_time string").select(
        "id", F.to_date("sd").alias("start_date"), "start_time", F.to_date("ed").alias("end_date"), "end_time")
    got = {r["id"]: r["duration_days"] for r in admission.with_duration(df).collect()}
    assert got == {1: 1, 2: 1, 3: 2, 4: 1, 5: 1, 6: None}


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_notifications_follow_admission(spark, scale):
    root = table_folder(scale)
    outbox = admission_jobs.booking_notifications(spark, root).collect()
    outcomes = {r["request_id"]: r for r in admission_jobs._admit(spark, root).outcomes.collect()}
    new = [m for m in outbox if m["kind"] == "new"]
    assert {m["event_id"] for m in new} == {k for k, v in outcomes.items() if v["outcome"] == "accepted"}
    for m in new:
        o = outcomes[m["event_id"]]
        assert m["booking_id"] == o["first_booking_id"]
        assert m["code"] == f"{o['first_booking_id']:05d}"
        assert m["repeat_count"] == (o["slots"] if o["slots"] > 1 else None)
    changes = load_table(spark, root, "status_changes").dropDuplicates(["seq"]).toPandas()
    ids = {r["id"] for r in load_table(spark, root, "bookings").select("id").collect()}
    want = set(changes[changes["status"].isin(["pending", "confirmed", "cancelled", "completed"])
                       & changes["id"].isin(ids)]["seq"])
    assert {m["event_id"] for m in outbox if m["kind"] == "status"} == want


def test_inverted_stored_booking_blocks_a_spanning_request(spark):
    # A stored booking whose end precedes its start (a rule break kept in the table) still
    # meets "booking start < request end and request start < booking end" for a request
    # that spans it, so it conflicts, as the plain predicate says.
    created = dt.datetime(2026, 5, 1, tzinfo=UTC)
    inverted = (1, 1, "Car One", 1, "Sedan", "🚗", 1, "Mr. Ash", 1, "Desk", "desk@example.test",
                dt.date(2026, 5, 12), "09:00:00", dt.date(2026, 5, 10), "09:00:00", 1, "Gate A", "Gate A", "",
                "pending", created, created)
    stored = spark.createDataFrame([inverted], schemas.BOOKINGS)
    reqs = _requests(spark, [dict(start_date="2026-05-09", end_date="2026-05-13"),
                             dict(start_date="2026-05-11", end_date="2026-05-11", start_time="10:00", end_time="11:00")])
    pairs = {r["request_id"] for r in admission.booking_conflicts(reqs, stored).collect()}
    assert pairs == {1}
    outcomes, _ = _admit(spark, reqs, stored)
    assert outcomes == {1: "conflict", 2: "accepted"}
    assert admission.double_bookings(stored.unionByName(stored)).count() == 0


def test_batch_with_nothing_accepted(spark):
    reqs = _requests(spark, [dict(pickup_location=""), dict(car_id=None), dict(start_time="10:00", end_time="11:00")])
    outcomes, result = _admit(spark, reqs, _stored(spark))
    assert outcomes == {1: "missing_field", 2: "missing_field", 3: "conflict"}
    assert result.rows.count() == 0
    empty = reqs.limit(0)
    outcomes, result = _admit(spark, empty, _stored(spark))
    assert outcomes == {} and result.rows.count() == 0


def test_outcome_mix_adds_up(spark):
    from collections import Counter

    root = table_folder("sf0.01")
    result = admission_jobs._admit(spark, root)
    mix = admission_jobs.admission_outcome_mix(spark, root).collect()
    by_outcome = Counter()
    for r in mix:
        by_outcome[r["outcome"]] += r["requests"]
    assert by_outcome == Counter(r["outcome"] for r in result.outcomes.collect())
    weeks = {}
    for r in mix:
        weeks.setdefault(r["week_start"], 0.0)
        weeks[r["week_start"]] += r["share"]
    assert all(abs(total - 1.0) < 1e-3 for total in weeks.values())
    assert all(w.weekday() == 0 for w in weeks)
