"""Fleet edits, against applying them one by one."""

from __future__ import annotations

import datetime as dt

import pytest

from motorpool.operators import fleet_edits
from motorpool.sources import load_table
from tests.conftest import table_folder

LIMITS = {"name": 100, "phone": 20, "license": 20, "icon": 10}


def apply_one_by_one(edits, cars, drivers, car_types):
    tables = {"car": cars, "driver": drivers, "car_type": car_types}
    needed = {"car": ["name", "seats", "available"], "driver": ["name", "phone", "available"], "car_type": ["name", "icon"]}
    written = {"car": fleet_edits.EDITED["cars"], "driver": fleet_edits.EDITED["drivers"],
               "car_type": fleet_edits.EDITED["car_types"]}
    report = {}
    for edit in sorted(edits, key=lambda e: (e["edited_at"], e["seq"])):
        form, new = edit["form"], edit["form"] == "new_car"
        kind = "car" if new else form
        if kind not in tables:
            continue
        table, values = tables[kind], {c: edit[c] for c in written[kind]}
        record = None if new else edit[f"{kind}_id"]
        if new:
            values |= {"available": True, "seats": edit["seats"] or 4, "description": edit["description"] or ""}
        limits = LIMITS | ({"name": 50} if kind == "car_type" else {})
        broken = (any(values[c] is None for c in needed[kind])
                  or any(len(values.get(c) or "") > limit for c, limit in limits.items())
                  or kind == "car" and (values["car_type_id"] not in car_types or not 1 <= values["seats"] <= 32767)
                  or kind == "car_type" and any(i != record and t["name"] == values["name"] for i, t in table.items()))
        if new and not (edit["name"] and edit["car_type_id"]):
            outcome = "missing_field"
        elif not new and record not in table:
            outcome = "absent"
        elif broken:
            outcome = "broken_rule"
        else:
            outcome, record = "applied", max(table) + 1 if new else record
            table.setdefault(record, {}).update(values)
            if kind != "car_type":
                table[record]["updated_at"] = edit["edited_at"]
        report[edit["seq"]] = (outcome, record)
    return report


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("block_rows", [7, 100_000])
def test_edits_apply_in_order(spark, scale, block_rows, monkeypatch):
    monkeypatch.setattr(fleet_edits.free_names, "__defaults__", (block_rows,))
    edits, *stored = [load_table(spark, table_folder(scale), n) for n in ("fleet_edits", "cars", "drivers", "car_types")]
    model = [{r["id"]: r.asDict() for r in df.collect()} for df in stored]
    want = apply_one_by_one(edits.collect(), *model)
    tables, report = fleet_edits.apply_fleet_edits(edits, *stored)
    assert sorted((r["seq"], r["outcome"], r["id"]) for r in report.collect()) == sorted((s, *o) for s, o in want.items())
    for name, rows in zip(("cars", "drivers", "car_types"), model):
        columns = ["id", *fleet_edits.EDITED[name], *(["updated_at"] if name != "car_types" else [])]
        got = {r["id"]: tuple(r) for r in tables[name].select(*columns).collect()}
        assert got == {i: (i, *[row[c] for c in columns[1:]]) for i, row in rows.items()}


def test_types_that_share_a_stored_name(spark):
    when = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    types = spark.createDataFrame([(1, "Van"), (2, "Van"), (3, "Bus")], "id long, name string")
    renames = [(1, 3, "Van"), (2, 1, "Car"), (3, 3, "Van"), (4, 2, "Cab"), (5, 3, "Van"), (6, 2, "Van")]
    edits = spark.createDataFrame([(seq, when, *rest) for seq, *rest in renames], "seq long, edited_at timestamp, id long, name string")
    free = {r.seq: r.free for r in fleet_edits.free_names(edits, types).collect()}
    assert free == {1: False, 2: True, 3: False, 4: True, 5: True, 6: False}
