"""Console edits of the fleet, applied in the order they were made.

Only car types depend on each other, through their unique names; all other edits are judged by
joins alone.  Renames are judged in blocks of successive edits, all at once, each block starting
from the names assumed for it.  Blocks are judged again until every assumption holds.  Each round
settles at least one more block, and most settle at once, as few renames reach far.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from motorpool.functions.text import blank, or_empty
from motorpool.operators.dimensions import broken_row_rules
from motorpool.operators.ids import assign_dense_ids, next_id_after
from motorpool.session import cut_lineage

MISSING_FIELD = "missing_field"
ABSENT = "absent"
BROKEN_RULE = "broken_rule"
APPLIED = "applied"

# The columns that a full edit overwrites.
EDITED = {
    "cars": ["name", "car_type_id", "seats", "available", "description"],
    "drivers": ["name", "phone", "license", "available", "note"],
    "car_types": ["name", "icon", "description"],
}
RENAMES_PER_BLOCK = 100_000


def _written(edits: DataFrame, table: str, stored: DataFrame, record: Column) -> DataFrame:
    """The edits as rows of their table, with ``seq``, ``edited_at`` and whether a row breaks a rule."""
    values = {"id": record, "created_at": F.col("edited_at"), "updated_at": F.col("edited_at"),
              **{column: F.col(column) for column in EDITED[table]}}
    return edits.select("seq", "edited_at", *[
        values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in stored.schema.fields
    ]).withColumn("broken", F.size(broken_row_rules(table)) > 0)


def _judge_renames(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows arrive by block and place; those before place 0 hold the names a block starts from."""
    current = None
    for rows in batches:
        verdicts = []
        for block, place, record, name in zip(rows["block"], rows["place"], rows["id"], rows["name"]):
            if block != current:
                current, names, holders = block, {}, {}
            held = holders.setdefault(name, set())  # stored types may share a name
            free = place < 0 or held <= {record}
            if free:
                holders.get(names.get(record), set()).discard(record)
                names[record] = name
                held.add(record)
            if place >= 0:
                verdicts.append((block, place, record, name, free))
        if verdicts:
            yield pd.DataFrame(verdicts, columns=["block", "place", "id", "name", "free"])


def free_names(renames: DataFrame, car_types: DataFrame, block_rows: int = RENAMES_PER_BLOCK) -> DataFrame:
    """``seq, free``: whether no other type holds the new name when its turn comes.

    ``renames`` has ``seq``, ``edited_at``, ``id`` and ``name``; a rename that is not free changes nothing.
    """
    placed = cut_lineage(assign_dense_ids(renames, ["edited_at", "seq"], 0, id_col="place").withColumn(
        "block", F.floor(F.col("place") / block_rows).cast("long")))
    last = placed.agg(F.coalesce(F.max("block"), F.lit(0).cast("long"))).scalar()
    stored = cut_lineage(car_types.select("id", "name").distinct().withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), last))))
    starts = stored
    before = Window.partitionBy("id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    while True:
        judged = cut_lineage(
            placed.select("block", "place", "id", "name")
            .unionByName(starts.withColumn("place", F.lit(-1).cast("long")))
            .repartition("block").sortWithinPartitions("block", "place")
            .mapInPandas(_judge_renames, "block long, place long, id long, name string, free boolean"))
        ends = judged.filter("free").groupBy("block", "id").agg(F.max_by("name", "place").alias("_end"))
        reached = cut_lineage(stored.join(ends, ["block", "id"], "left").select(
            "id", F.coalesce(F.last("_end", ignorenulls=True).over(before), "name").alias("name"), "block"))
        if reached.exceptAll(starts).isEmpty():
            return placed.select("seq", "place").join(judged.select("place", "free"), "place").drop("place")
        starts = reached


def _merge(stored: DataFrame, applied: DataFrame, table: str) -> DataFrame:
    """The stored rows with the values of each row's last applied edit."""
    changed = [c for c in [*EDITED[table], "updated_at"] if c in stored.columns]
    latest = applied.groupBy("id").agg(
        F.max_by(F.struct(*changed), F.struct("edited_at", "seq")).alias("_edit"))
    return stored.join(latest, "id", "left").select(*[
        F.when(F.col("_edit").isNotNull(), F.col(f"_edit.{c}")).otherwise(F.col(c)).alias(c) if c in changed else c
        for c in stored.columns])


def apply_fleet_edits(edits: DataFrame, cars: DataFrame, drivers: DataFrame,
                      car_types: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """The edited ``cars``, ``drivers`` and ``car_types``, and ``seq, outcome, id`` of every edit.

    Edits apply by ``edited_at``, then ``seq``.  An outcome is ``missing_field`` (a new car without name
    or type), ``absent`` (no such record at that time), ``broken_rule`` (a value the schema refuses;
    nothing changes) or ``applied``.  ``id`` is the record named by the edit or the new car's.
    """
    type_ids = car_types.select(F.col("id").alias("car_type_id"), F.lit(True).alias("_type")).distinct()

    new = edits.filter(F.col("form") == "new_car").withColumns({
        "available": F.lit(True), "description": or_empty(F.col("description")),
        "seats": F.when(F.col("seats").isNull() | (F.col("seats") == 0), 4).otherwise(F.col("seats")).cast("int")})
    missing = blank(F.col("name")) | F.col("car_type_id").isNull() | (F.col("car_type_id") == 0)
    new = cut_lineage(_written(new, "cars", cars, F.lit(0)).join(type_ids, "car_type_id", "left").withColumn(
        "outcome", F.when(missing, MISSING_FIELD).when(F.col("broken") | F.col("_type").isNull(), BROKEN_RULE)
        .otherwise(APPLIED)))
    entered = cut_lineage(assign_dense_ids(
        new.filter(F.col("outcome") == APPLIED).drop("id"), ["edited_at", "seq"], next_id_after(cars)))
    new_report = new.select("seq", "outcome").join(entered.select("seq", "id"), "seq", "left")

    turn = F.struct("edited_at", "seq")
    known_cars = cars.select("id", F.lit(None).cast(entered.select(turn.alias("t")).schema["t"].dataType).alias("_since")) \
        .distinct().unionByName(entered.select("id", turn.alias("_since"))).withColumn("_known", F.lit(True))
    car_edits = (
        _written(edits.filter(F.col("form") == "car"), "cars", cars, F.col("car_id"))
        .join(known_cars, "id", "left").join(type_ids, "car_type_id", "left")
        .withColumn("_known", F.col("_known") & (F.col("_since").isNull() | (F.col("_since") < turn)))
        .withColumn("broken", F.col("broken") | F.col("_type").isNull()))
    driver_edits = _written(edits.filter(F.col("form") == "driver"), "drivers", drivers, F.col("driver_id")).join(
        drivers.select("id", F.lit(True).alias("_known")).distinct(), "id", "left")
    type_edits = cut_lineage(
        _written(edits.filter(F.col("form") == "car_type"), "car_types", car_types, F.col("car_type_id")).join(
            car_types.select("id", F.lit(True).alias("_known")).distinct(), "id", "left"))
    names = free_names(type_edits.filter(F.col("_known") & ~F.col("broken")).select("seq", "edited_at", "id", "name"),
                       car_types)
    type_edits = type_edits.join(names, "seq", "left").withColumn("broken", F.col("broken") | ~F.col("free"))

    outcome = F.when(~F.coalesce("_known", F.lit(False)), ABSENT).when(F.col("broken"), BROKEN_RULE).otherwise(APPLIED)
    tables, report = {}, new_report
    stored = {"cars": cars.unionByName(entered.select(*cars.columns)), "drivers": drivers, "car_types": car_types}
    for table, judged in (("cars", car_edits), ("drivers", driver_edits), ("car_types", type_edits)):
        judged = cut_lineage(judged.withColumn("outcome", outcome))
        tables[table] = _merge(stored[table], judged.filter(F.col("outcome") == APPLIED), table)
        report = report.unionByName(judged.select("seq", "outcome", "id"))
    return tables, report
