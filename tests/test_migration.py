"""Legacy stores merged entry by entry, in plain Python, give the same outcomes, ids and references."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from motorpool.operators.migration import migrate_stores
from motorpool.sources import load_table, schemas
from tests.conftest import table_folder

TABLES = ["car_types", "drivers", "cars", "users", "bookings"]
WHEN = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

# Stores made up for the test: repeated and missing ids, missing arrays and fields, broken documents.
ODD_STORES = [
    json.dumps({"carTypes": [{"id": 1, "name": "Tram"}, {"id": 1, "name": "Boat"}, {"id": 2, "name": ""}, {"id": 3}, None],
                "cars": [{"id": 1, "name": "A", "carTypeId": 1}, {"id": 2, "name": "B", "carTypeId": 2}, {"id": 3, "carTypeId": 9},
                         {"id": 1, "name": "C", "carTypeId": 1}],
                "users": [{"id": 5, "email": "New@x", "password": "made up"}, {"id": 6, "email": None}, {"id": 7, "email": "new@x"}],
                "bookings": [{"id": 1, "carId": 1, "userId": 5, "driverId": 4, "startDate": "2025-02-01", "endDate": "2025-02-02"},
                             {"id": 2, "carId": 2, "userId": 5}, {"id": 3, "carId": 1, "userId": 6}]}),
    json.dumps({"carTypes": [{"id": 1, "name": "Boat"}, {"id": 2, "name": "tram"}], "drivers": [{"id": 4, "name": "D"}],
                "cars": [{"id": 1, "name": "A", "carTypeId": 1, "seats": 6}], "users": [{"id": 5, "email": "New@x"}],
                "bookings": [{"carId": 1, "userId": 5, "driverId": 4, "startDate": "2025-02-01", "endDate": "2025-02-01",
                              "startTime": "10:30", "endTime": "12:00"}]}),
    '{"carTypes": [{"id": 1, "name": "Lost"}', '{"cars": []} {}', "[1]", "", "{}",
]


def merge_one_by_one(stores, tables):
    """``(store_id, kind, position) -> (outcome, new_id)`` and the references of each new row."""
    report, references = {}, {}
    next_id = {name: max((row["id"] for row in rows), default=0) + 1 for name, rows in tables.items()}
    known = {"carTypes": {}, "users": {}}
    for kind, table, key in (("carTypes", "car_types", "name"), ("users", "users", "email")):
        for row in sorted(tables[table], key=lambda row: row["id"]):
            known[kind].setdefault(row[key], row["id"])
    documents = {}
    for store_id, text in stores:
        try:
            documents[store_id] = json.loads(text)
        except ValueError:
            continue
    documents = {sid: doc for sid, doc in documents.items() if isinstance(doc, dict)}
    new_ids = {}

    def refer(sid, kind, old):
        return new_ids.get((sid, kind), {}).get(old) if old is not None else None

    for kind, table in (("carTypes", "car_types"), ("drivers", "drivers"), ("users", "users"), ("cars", "cars"), ("bookings", "bookings")):
        for sid in sorted(documents):
            for at, entry in enumerate(documents[sid].get(kind) or [], 1):
                entry = entry or {}
                outcome, new, links = "inserted", None, ()
                if kind in known:
                    key = entry.get({"carTypes": "name", "users": "email"}[kind])
                    outcome = "rejected" if not key else "matched" if key in known[kind] else "inserted"
                    new = known[kind].get(key)
                elif kind == "cars":
                    links = (refer(sid, "carTypes", entry.get("carTypeId")),)
                    outcome = "inserted" if links[0] else "rejected"
                elif kind == "bookings":
                    links = tuple(refer(sid, k, entry.get(f)) for k, f in (("cars", "carId"), ("users", "userId"), ("drivers", "driverId")))
                    outcome = "inserted" if links[0] and links[1] else "rejected"
                if outcome == "inserted":
                    new = next_id[table]
                    next_id[table] += 1
                    references[table, new] = links
                    if kind in known:
                        known[kind][key] = new
                report[sid, kind, at] = (outcome, new)
                new_ids.setdefault((sid, kind), {}).setdefault(entry.get("id"), new)
    return report, references


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_stores_merge_as_one_by_one(spark, scale):
    tables = {name: load_table(spark, table_folder(scale), name) for name in TABLES}
    stored = load_table(spark, table_folder(scale), "legacy_store")
    made_up = [(10_000 + i, WHEN, text) for i, text in enumerate(ODD_STORES)]
    stores = stored.unionByName(spark.createDataFrame(made_up, schemas.LEGACY_STORE))
    merged = migrate_stores(stores, *[tables[name] for name in TABLES])
    keys = {"car_types": ["id", "name"], "users": ["id", "email"]}
    plain = {name: [row.asDict() for row in tables[name].select(*keys.get(name, ["id"])).collect()] for name in TABLES}
    want, references = merge_one_by_one([(row.store_id, row.document) for row in stores.collect()], plain)
    assert {(r.store_id, r.kind, r.position): (r.outcome, r.new_id) for r in merged.report.collect()} == want
    assert {row.store_id for row in merged.unreadable.collect()} >= {10_002, 10_003, 10_004, 10_005}

    links = {"cars": ["car_type_id"], "bookings": ["car_id", "user_id", "driver_id"]}
    for name, table in merged.tables.items():
        assert table.schema.names == tables[name].schema.names
        old = max((row["id"] for row in plain[name]), default=0)
        new = table.filter(table.id > old).collect()
        assert {row.id: tuple(row[c] for c in links.get(name, [])) for row in new} == {
            key: value for (kind, key), value in references.items() if kind == name}
        assert table.count() == len(plain[name]) + len(new)
    days, hours = [[tuple(row)[11:16] for row in merged.tables["bookings"].filter(f"created_at = '2025-01-01' and days {days}").collect()]
                   for days in ("= 2", "= 1")]
    assert days == [(dt.date(2025, 2, 1), "09:00:00", dt.date(2025, 2, 2), "17:00:00", 2)]
    assert (dt.date(2025, 2, 1), "10:30:00", dt.date(2025, 2, 1), "12:00:00", 1) in hours
