"""Merges the JSON stores of many sites into the current tables.

Ids of a store hold only inside it.  Each kind of record is therefore numbered for all stores at
once, and references follow a table from (store, old id) to the new id.  Car types and accounts
that exist already, in the tables or in a store taken earlier, are matched instead of inserted.
Kinds are taken in the order in which they refer to each other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorpool.functions.clock import instant, normalize_clock, parse_iso_date, started_days
from motorpool.operators.dimensions import DEFAULT_TYPE_ICON
from motorpool.operators.ids import assign_dense_ids, next_id_after
from motorpool.session import cut_lineage
from motorpool.sources.legacy_stores import field, read_entries

PLACE = ["store_id", "position"]
INSERTED, MATCHED, REJECTED = "inserted", "matched", "rejected"
# Old bookings were for whole days; these are the hours they stand for.
DAY_START, DAY_END = "09:00:00", "17:00:00"


@dataclass
class Migration:
    tables: dict[str, DataFrame]  # the extended tables
    report: DataFrame  # store_id, kind, position, outcome, new_id
    unreadable: DataFrame  # the stores whose document is not one complete JSON object


def _insert_all(entries: DataFrame, table: DataFrame, usable: Column) -> DataFrame:
    """Number the usable entries after the table's highest id."""
    numbered = assign_dense_ids(entries.filter(usable), PLACE, next_id_after(table), id_col="new_id")
    ids = numbered.select(*PLACE, "new_id")
    return entries.join(ids, PLACE, "left").withColumn(
        "outcome", F.when(F.col("new_id").isNull(), REJECTED).otherwise(INSERTED))


def _match_or_insert(entries: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Entries whose ``key`` the table or an earlier entry holds are matched with the lowest such
    id, the others inserted; entries without a key are rejected."""
    keyed = entries.withColumn("_key", F.nullif(field(key), F.lit("")))
    held = table.groupBy(F.col(key).alias("_key")).agg(F.min("id").alias("new_id"))
    firsts = keyed.filter("_key is not null").groupBy("_key").agg(F.min(F.struct(*PLACE)).alias("_first"))
    new = firsts.join(held, "_key", "left_anti").select("_key", "_first.*")
    numbered = assign_dense_ids(new, PLACE, next_id_after(table), id_col="new_id")
    known = numbered.select("_key", "new_id", F.struct(*PLACE).alias("_first")).unionByName(held, allowMissingColumns=True)
    first = F.coalesce(F.struct(*PLACE) == F.col("_first"), F.lit(False))
    return keyed.join(known, "_key", "left").withColumn(
        "outcome", F.when(F.col("new_id").isNull(), REJECTED).when(first, INSERTED).otherwise(MATCHED)).drop("_key", "_first")


def _refer(entries: DataFrame, to: DataFrame, name: str, new_name: str) -> DataFrame:
    """Add the new id of the entry of the same store that the field names; of several with one
    id, the first counts."""
    targets = to.select("store_id", field("id", "long").alias("_old"), "position", "new_id").filter("_old is not null").groupBy(
        "store_id", "_old").agg(F.min_by("new_id", "position").alias(new_name))
    return entries.withColumn("_old", field(name, "long")).join(targets, ["store_id", "_old"], "left").drop("_old")


def migrate_stores(stores: DataFrame, car_types: DataFrame, drivers: DataFrame, cars: DataFrame, users: DataFrame,
                   bookings: DataFrame) -> Migration:
    """Merge all stores, taken by store and place in the array.

    A car needs a type, a booking a car and an account that were not rejected; a booking whose
    driver is missing has none.  New rows carry the time of the export.
    """
    entries = cut_lineage(read_entries(stores))
    of = lambda kind: entries.filter(F.col("kind") == kind)
    types = cut_lineage(_match_or_insert(of("carTypes"), car_types, "name"))
    people = cut_lineage(_match_or_insert(of("users"), users, "email"))
    crew = cut_lineage(_insert_all(of("drivers"), drivers, F.lit(True)))
    fleet = cut_lineage(_insert_all(_refer(of("cars"), types, "carTypeId", "car_type_id"), cars, F.col("car_type_id").isNotNull()))
    referring = _refer(_refer(_refer(of("bookings"), fleet, "carId", "car_id"), people, "userId", "user_id"), crew, "driverId", "driver_id")
    booked = cut_lineage(_insert_all(referring, bookings, F.col("car_id").isNotNull() & F.col("user_id").isNotNull()))

    text = lambda name, default="": F.coalesce(field(name), F.lit(default)).alias(name)
    stamp = F.col("exported_at")
    inserted = lambda rows: rows.filter(F.col("outcome") == INSERTED).withColumn("id", F.col("new_id"))
    available = F.coalesce(field("available", "boolean"), F.lit(True)).alias("available")
    plate = F.lit(None).cast("string").alias("registration_plate")
    tables = {
        "car_types": car_types.unionByName(inserted(types).select(
            "id", text("name"), text("icon", DEFAULT_TYPE_ICON), text("description"), stamp.alias("created_at"))),
        "drivers": drivers.unionByName(inserted(crew).select(
            "id", text("name"), text("phone"), text("license"), available, text("note"), stamp.alias("created_at"),
            stamp.alias("updated_at"), plate)),
        "cars": cars.unionByName(inserted(fleet).select(
            "id", text("name"), "car_type_id", F.coalesce(field("seats", "int"), F.lit(4)).alias("seats"), available,
            text("description"), stamp.alias("created_at"), stamp.alias("updated_at"), plate)),
        "users": users.unionByName(inserted(people).select(
            "id", text("name"), text("email"), field("phone").alias("phone"), text("role", "user"), stamp.alias("created_at"))),
    }
    tables["bookings"] = bookings.unionByName(_booking_rows(inserted(booked), tables).select(*bookings.columns))
    report = None
    for rows in (types, crew, fleet, people, booked):
        part = rows.select("store_id", "kind", "position", "outcome", "new_id")
        report = part if report is None else report.unionByName(part)
    unreadable = stores.join(entries.filter("kind is null").select("store_id"), "store_id", "left_semi")
    return Migration(tables, report, unreadable)


def _booking_rows(rows: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Full booking rows: names as the store kept them, else those of the records referred to."""
    named = lambda table, prefix, *columns: tables[table].select(
        F.col("id").alias(f"{prefix}_id"), *[F.col(c).alias(f"_{prefix}_{c}") for c in columns]).dropDuplicates([f"{prefix}_id"])
    fleet = tables["cars"].select(F.col("id").alias("car_id"), F.col("name").alias("_car_name"), "car_type_id").dropDuplicates(["car_id"])
    joined = (rows.join(fleet, "car_id", "left").join(named("car_types", "car_type", "name", "icon"), "car_type_id", "left")
              .join(named("users", "user", "name", "email"), "user_id", "left").join(named("drivers", "driver", "name"), "driver_id", "left"))
    kept = lambda name, other: F.coalesce(field(name), other)
    clock = lambda name, default: F.coalesce(normalize_clock(field(name)), F.lit(default))
    start, end = parse_iso_date(field("startDate")), parse_iso_date(field("endDate"))
    start_time, end_time = clock("startTime", DAY_START), clock("endTime", DAY_END)
    pickup = kept("pickupLocation", F.lit(""))
    return joined.select(
        "id", "car_id", kept("carName", F.col("_car_name")).alias("car_name"), "car_type_id",
        kept("carTypeName", F.col("_car_type_name")).alias("car_type_name"),
        kept("carTypeIcon", F.col("_car_type_icon")).alias("car_type_icon"), "driver_id",
        F.when(F.col("driver_id").isNotNull(), kept("driverName", F.col("_driver_name"))).alias("driver_name"), "user_id",
        kept("userName", F.col("_user_name")).alias("user_name"), kept("userEmail", F.col("_user_email")).alias("user_email"),
        start.alias("start_date"), start_time.alias("start_time"), end.alias("end_date"), end_time.alias("end_time"),
        F.coalesce(field("days", "int"), started_days(instant(start, start_time), instant(end, end_time)), F.lit(1)).alias("days"),
        pickup.alias("pickup_location"), kept("dropoffLocation", pickup).alias("dropoff_location"),
        kept("notes", F.lit("")).alias("notes"), kept("status", F.lit("pending")).alias("status"),
        F.col("exported_at").alias("created_at"), F.col("exported_at").alias("updated_at"))
