"""Booking versions and replayed requests equal a plain replay of all events, one by one."""

from __future__ import annotations

import datetime as dt

import pytest

from motorpool.functions.statuses import BLOCKING
from motorpool.operators import upkeep
from motorpool.plans import admission as admission_jobs
from motorpool.plans import history as history_jobs
from motorpool.sources import load_table, schemas
from tests.conftest import normal, table_folder
from tests.test_admission import _slots
from tests.test_upkeep import apply_change


def _interval(row):
    return tuple(dt.datetime.combine(row[f"{end}_date"], dt.time.fromisoformat(row[f"{end}_time"])) for end in ("start", "end"))


class Replay:
    """All events of the stored tables, taken in order."""

    def __init__(self, spark, root):
        def rows(name, key):
            return [r.asDict() for r in load_table(spark, root, name).dropDuplicates([key]).collect()]

        self.bookings = {r["id"]: r for r in rows("bookings", "id")}
        self.next_id = max(self.bookings) + 1
        cars, drivers = ({r["id"] for r in rows(name, "id")} for name in ("cars", "drivers"))
        failures = {r.request_id: r.failure for r in admission_jobs.validate_requests(spark, root).collect()}
        events = [(r["changed_at"], 0, r["seq"], r) for r in rows("status_changes", "seq")]
        events += [(r["patched_at"], 1, r["seq"], r) for r in rows("booking_patches", "seq")]
        events += [(r["deleted_at"], 2, r["seq"], r) for r in rows("deletions", "seq")]
        events += [(r["requested_at"], 3, r["request_id"], r) for r in rows("booking_requests", "request_id")]
        self.outcomes, self.refused, self.slots = {}, set(), {}
        self.versions = {bid: [[None, None, None, None, self._values(row)]] for bid, row in self.bookings.items()}
        self.by_car: dict = {}
        for bid, row in self.bookings.items():
            self.by_car.setdefault(row["car_id"], set()).add(bid)
        for at, kind, seq, event in sorted(events, key=lambda e: e[:3]):
            if kind == 3:
                self.outcomes[seq] = self.judge(event, failures[seq])
            elif kind == 2:
                if self.bookings.pop(event["booking_id"], None):
                    self.versions[event["booking_id"]][-1][1] = at
            else:
                row = self.bookings.get(event["id"])
                if row and apply_change(row, ("status", "patch")[kind], event, cars, drivers):
                    self.versions[event["id"]][-1][1] = at
                    self.versions[event["id"]].append([at, None, ("status", "patch")[kind], seq, self._values(row)])
                    self.by_car.setdefault(row["car_id"], set()).add(event["id"])
                else:
                    self.refused.add((("status_changes", "booking_patches")[kind], seq))

    @staticmethod
    def _values(row):
        return tuple(row[c] for c in upkeep.PATCHABLE)

    def judge(self, request, failure):
        if failure:
            return failure, None, 0
        start, end = (dt.datetime.combine(dt.date.fromisoformat(request[f"{e}_date"]), dt.time.fromisoformat(request[f"{e}_time"]))
                      for e in ("start", "end"))
        car = request["car_id"]
        taken = [_interval(row) for row in map(self.bookings.get, self.by_car.get(car, ()))
                 if row and row["car_id"] == car and row["status"] in BLOCKING]
        if any(s < end and start < e for s, e in taken + self.slots.get(car, [])):
            return "conflict", None, 0
        slots = list(_slots(request, start, end))
        self.slots.setdefault(car, []).extend(slots)
        self.next_id += len(slots)
        return "accepted", self.next_id - len(slots), len(slots)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_equals_one_by_one_replay(spark, scale, scratch):
    root = table_folder(scale)
    want = Replay(spark, root)
    folder = f"{scratch}/history-{scale}"
    outcomes = history_jobs.replay_booking_history(spark, root, out_dir=folder)
    assert {r.request_id: (r.outcome, r.first_booking_id, r.slots) for r in outcomes.collect()} == want.outcomes
    plain = {r.request_id: r.outcome for r in admission_jobs.admit_bookings(spark, root, out_dir=f"{folder}/plain").collect()}
    assert any(plain[rid] != outcome for rid, (outcome, _, _) in want.outcomes.items())  # the history matters

    final = spark.read.schema(schemas.BOOKINGS).parquet(f"{folder}/bookings").collect()
    kept = {r.id: tuple(normal(r[c]) for c in upkeep.BOOKING_COLUMNS) for r in final}
    assert len(kept) == len(final) == len(want.bookings) + sum(slots for _, _, slots in want.outcomes.values())
    assert {bid: kept[bid] for bid in want.bookings} == {
        bid: tuple(normal(row[c]) for c in upkeep.BOOKING_COLUMNS) for bid, row in want.bookings.items()}
    rejects = spark.read.parquet(f"{folder}/rejects")
    assert {(r.source, r.seq) for r in rejects.collect()} == want.refused

    versions = history_jobs.booking_versions(spark, root, out_dir=f"{folder}/versions").collect()
    assert {(r.booking_id, r.version): tuple(r)[2:] for r in versions} == {
        (bid, i): (*times, *values) for bid, states in want.versions.items() for i, (*times, values) in enumerate(states, 1)}
