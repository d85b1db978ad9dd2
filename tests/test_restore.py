"""Restoring a snapshot, against a row-by-row load."""

from __future__ import annotations

import pytest

from motorpool.operators.dimensions import FOREIGN_KEYS, UNIQUE
from motorpool.operators.restore import LOAD_ORDER, restore_snapshot
from motorpool.plans import oracle_sql
from motorpool.sources import load_table
from tests.conftest import duck, table_folder


def load_one_by_one(tables, own):
    loaded, refused = {name: set() for name in tables}, set()
    for name in LOAD_ORDER:
        values = set()
        for row in sorted({r["id"]: r for r in tables[name]}.values(), key=lambda r: r["id"]):
            parents = [(row[c], p) for (t, c), p in FOREIGN_KEYS.items() if t == name and row[c] is not None]
            value = row[UNIQUE[name]] if name in UNIQUE else row["id"]
            cause = ("own" if (name, row["id"]) in own else "taken" if value in values
                     else "parent" if any(i not in loaded[p] for i, p in parents) else None)
            if cause:
                refused.add((name, row["id"], cause))
            else:
                loaded[name].add(row["id"])
                values.add(value)
    return loaded, refused


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_restore_loads_what_a_row_by_row_load_does(spark, scale):
    tables = {name: load_table(spark, table_folder(scale), name) for name in LOAD_ORDER}
    # One car type too many and one over-long name, so that names clash and a refusal cascades.
    types = tables["car_types"]
    tables["car_types"] = types.selectExpr(
        "id", "if(id = 2, repeat('x', 51), name) name", "icon", "description", "created_at").union(
        types.filter("id = 1").selectExpr("id + 500", "name", "icon", "description", "created_at"))
    own = {(t, i) for t, i, rule in duck(scale).execute(oracle_sql("constraint_violations")).fetchall()
           if not rule.startswith(("unique", "foreign_key"))} | {("car_types", 2)}
    want_loaded, want_refused = load_one_by_one({n: df.collect() for n, df in tables.items()}, own)
    loaded, refused = restore_snapshot(tables)
    got = [tuple(r) for r in refused.collect()]
    assert len(got) == len(want_refused) and set(got) == want_refused
    assert {cause for _, _, cause in got} == {"own", "taken", "parent"}
    for name, rows in loaded.items():
        assert rows.columns == tables[name].columns
        assert sorted(r["id"] for r in rows.select("id").collect()) == sorted(want_loaded[name])
