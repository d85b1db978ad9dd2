"""Upkeep of dimension tables, accounts and the roster: inserts with defaults and dense ids,
full-row edits, guarded deletes, reloads, backfills, sign-ups and the constraint audit."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorpool.functions.clock import parse_iso_date, utc_instant
from motorpool.functions.statuses import BOOKING_STATUSES, TRIP_STATUSES, USER_ROLES
from motorpool.functions.text import blank, or_empty
from motorpool.operators.ids import assign_dense_ids, next_id_after
from motorpool.sources.schemas import ROSTER_TEXT_COLUMNS

# Default icon of a new car type (U+1F697).
DEFAULT_TYPE_ICON = "🚗"
DEFAULT_SEATS = 4
SEATS_RANGE = (1, 32767)
DAYS_RANGE = (1, 32767)


@dataclass
class Write:
    table: DataFrame  # the new snapshot
    report: DataFrame  # one row per input row: its outcome (and new id when inserted)


# ---------------------------------------------------------------- references and deletes

def unreferenced_rows(car_types: DataFrame, cars: DataFrame, drivers: DataFrame, bookings: DataFrame) -> DataFrame:
    """Car types, cars and drivers nothing references (any booking status counts)."""
    type_refs = cars.select(F.col("car_type_id").alias("id")).unionByName(
        bookings.select(F.col("car_type_id").alias("id")).distinct()).filter(F.col("id").isNotNull())
    free_types = car_types.select("id").distinct().join(type_refs, "id", "left_anti")
    free_cars = cars.select("id").distinct().join(bookings.select(F.col("car_id").alias("id")).distinct(), "id", "left_anti")
    free_drivers = drivers.select("id").distinct().join(
        bookings.select(F.col("driver_id").alias("id")).distinct().filter(F.col("id").isNotNull()), "id", "left_anti")
    return (
        free_types.select(F.lit("car_types").alias("table_name"), "id")
        .unionByName(free_cars.select(F.lit("cars").alias("table_name"), "id"))
        .unionByName(free_drivers.select(F.lit("drivers").alias("table_name"), "id"))
    )


def delete_rows(table: DataFrame, requests: DataFrame, references: list[DataFrame] = ()) -> Write:
    """Delete by id.  Each request gets ``absent`` (no such row, a no-op), ``blocked`` (some
    reference names it) or ``deleted``.  ``references`` are one-column frames of ids in use."""
    asked = requests.select("id").filter(F.col("id").isNotNull()).distinct()
    existing = table.select("id").distinct().withColumn("_exists", F.lit(True))
    report = asked.join(existing, "id", "left")
    if references:
        used = references[0].toDF("id")
        for ref in references[1:]:
            used = used.unionByName(ref.toDF("id"))
        used = used.filter(F.col("id").isNotNull()).distinct().withColumn("_used", F.lit(True))
        report = report.join(used, "id", "left")
    else:
        report = report.withColumn("_used", F.lit(None).cast("boolean"))
    report = report.select(
        "id",
        F.when(F.col("_exists").isNull(), F.lit("absent"))
        .when(F.col("_used"), F.lit("blocked"))
        .otherwise(F.lit("deleted")).alias("outcome"),
    )
    gone = report.filter(F.col("outcome") == "deleted").select("id")
    return Write(table=table.join(gone, "id", "left_anti"), report=report)


# ---------------------------------------------------------------- inserts

def insert_if_absent(table: DataFrame, rows: DataFrame, key: str, order_by: list[str]) -> Write:
    """Insert rows whose ``key`` the table does not hold yet, comparing exactly; of several
    rows with one new key the first in ``order_by`` wins.  The report gives each row's
    outcome: ``inserted``, ``exists`` or ``repeated``.  Running it again inserts nothing."""
    fresh = rows.join(table.select(key).distinct(), key, "left_anti")
    first = fresh.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.min(F.struct(*order_by)).alias("_first"))
    winners = fresh.join(first, key).filter(F.struct(*order_by) == F.col("_first")).drop("_first")
    exists = rows.join(table.select(key).distinct(), key, "left_semi")
    report = (
        winners.select(*order_by, key, F.lit("inserted").alias("outcome"))
        .unionByName(exists.select(*order_by, key, F.lit("exists").alias("outcome")))
        .unionByName(fresh.join(winners.select(*order_by), order_by, "left_anti")
                     .select(*order_by, key, F.lit("repeated").alias("outcome")))
    )
    return Write(table=table.unionByName(winners.select(*table.columns)), report=report)


def append_car_types(car_types: DataFrame, names: DataFrame, as_of: dt.datetime) -> Write:
    """Insert named types, taken in ascending name order: ``missing_field`` (empty),
    ``too_long`` (over 50 characters), ``duplicate`` (an existing name, compared exactly),
    else inserted with the next dense id, the default icon and an empty description.
    Names are de-duplicated first, so a name repeated in the batch is inserted once."""
    existing = car_types.select(F.col("name").alias("_name")).distinct().withColumn("_taken", F.lit(True))
    tagged = names.select("name").distinct().join(existing, F.col("name") == F.col("_name"), "left").withColumn(
        "outcome",
        F.when(blank(F.col("name")), F.lit("missing_field"))
        .when(F.length("name") > 50, F.lit("too_long"))
        .when(F.col("_taken"), F.lit("duplicate"))
        .otherwise(F.lit("inserted")),
    ).select("name", "outcome")
    inserted = assign_dense_ids(tagged.filter(F.col("outcome") == "inserted"), ["name"], next_id_after(car_types))
    new_rows = inserted.select(
        "id", "name", F.lit(DEFAULT_TYPE_ICON).alias("icon"), F.lit("").alias("description"),
        utc_instant(as_of).alias("created_at"))
    report = tagged.join(inserted.select("name", "id"), "name", "left").select("name", "outcome", "id")
    return Write(table=car_types.unionByName(new_rows), report=report)


def append_drivers(drivers: DataFrame, rows: DataFrame, as_of: dt.datetime) -> Write:
    """Insert drivers with name and phone required; license and note empty, available, no plate.
    Names may repeat: drivers have no unique rule.  ``rows`` holds ``driver_name, phone``."""
    pairs = rows.select("driver_name", "phone").distinct()
    tagged = pairs.withColumn(
        "outcome",
        F.when(blank(F.col("driver_name")) | blank(F.col("phone")), F.lit("missing_field"))
        .when((F.length("driver_name") > 100) | (F.length("phone") > 20), F.lit("too_long"))
        .otherwise(F.lit("inserted")),
    )
    order = [F.asc_nulls_first("driver_name"), F.asc_nulls_first("phone")]
    inserted = assign_dense_ids(tagged.filter(F.col("outcome") == "inserted"), order, next_id_after(drivers))
    stamp = utc_instant(as_of)
    new_rows = inserted.select(
        "id", F.col("driver_name").alias("name"), "phone", F.lit("").alias("license"), F.lit(True).alias("available"),
        F.lit("").alias("note"), stamp.alias("created_at"), stamp.alias("updated_at"),
        F.lit(None).cast("string").alias("registration_plate"))
    report = tagged.join(inserted.select("driver_name", "phone", "id"), ["driver_name", "phone"], "left") \
        .select("driver_name", "phone", "outcome", "id")
    return Write(table=drivers.unionByName(new_rows), report=report)


def append_cars(cars: DataFrame, car_types: DataFrame, rows: DataFrame, as_of: dt.datetime,
                order_by: list[str] | None = None) -> Write:
    """Insert cars with name and type required; seats default to 4 when missing or zero, the
    description to empty, available to true.  Rejects: ``missing_field``, ``unknown_type``,
    ``bad_seats`` (outside 1..32767 after the default), ``too_long`` (name over 100)."""
    types = car_types.select(F.col("id").alias("car_type_id")).distinct().withColumn("_type_ok", F.lit(True))
    seats = F.when(F.col("seats").isNull() | (F.col("seats") == 0), F.lit(DEFAULT_SEATS)).otherwise(F.col("seats"))
    tagged = rows.join(types, "car_type_id", "left").withColumn("seats", seats.cast("int")).withColumn(
        "outcome",
        F.when(blank(F.col("name")) | F.col("car_type_id").isNull() | (F.col("car_type_id") == 0), F.lit("missing_field"))
        .when(F.length("name") > 100, F.lit("too_long"))
        .when(F.col("_type_ok").isNull(), F.lit("unknown_type"))
        .when(~F.col("seats").between(*SEATS_RANGE), F.lit("bad_seats"))
        .otherwise(F.lit("inserted")),
    ).drop("_type_ok")
    order = order_by or ["request_id"]
    inserted = assign_dense_ids(tagged.filter(F.col("outcome") == "inserted"), order, next_id_after(cars))
    stamp = utc_instant(as_of)
    new_rows = inserted.select(
        "id", "name", "car_type_id", "seats", F.lit(True).alias("available"),
        F.coalesce(F.col("description"), F.lit("")).alias("description"),
        stamp.alias("created_at"), stamp.alias("updated_at"), F.lit(None).cast("string").alias("registration_plate"))
    report = tagged.join(inserted.select(*order, "id"), order, "left")
    return Write(table=cars.unionByName(new_rows), report=report)


# ---------------------------------------------------------------- full-row edits

def replace_rows(table: DataFrame, edits: DataFrame, editable: list[str], checks: list[tuple[str, Column]],
                 as_of: dt.datetime | None, order_by: str) -> Write:
    """Overwrite every editable column by id; an omitted column arrives as null.  An edit
    breaking a check is rejected whole and leaves the row as it was; of several passing
    edits of one id the last (by ``order_by``) wins.  Unknown ids do nothing.  When the table
    has ``updated_at`` it is set to ``as_of`` on every edited row."""
    reason = F.lit(None).cast("string")
    for name, broken in reversed(checks):
        reason = F.when(broken, F.lit(name)).otherwise(reason)
    known = edits.join(table.select("id").distinct(), "id", "left_semi")
    tagged = known.withColumn("reason", reason)
    passed = tagged.filter(F.col("reason").isNull())
    last = F.max_by(F.struct(*editable), F.col(order_by))
    winners = passed.groupBy("id").agg(last.alias("_last")).select(
        "id", *[F.col(f"_last.{c}").alias(f"_new_{c}") for c in editable])
    merged = table.join(winners.withColumn("_edited", F.lit(True)), "id", "left")
    cols = []
    for c in table.columns:
        if c in editable:
            cols.append(F.when(F.col("_edited"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        elif c == "updated_at" and as_of is not None:
            cols.append(F.when(F.col("_edited"), utc_instant(as_of)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    report = tagged.select("id", F.coalesce(F.col("reason"), F.lit("replaced")).alias("outcome"))
    report = report.unionByName(edits.join(table.select("id").distinct(), "id", "left_anti")
                                .select("id", F.lit("absent").alias("outcome")))
    return Write(table=merged.select(*cols), report=report)


def _too_long(column: str, limit: int) -> Column:
    return F.length(F.col(column)) > limit


def replace_car_types(car_types: DataFrame, edits: DataFrame, order_by: str) -> Write:
    """Full edits of car types: name required, at most 50 characters and unique; icon required
    (at most 10 characters).  A name another type holds is a duplicate.  When edits of several
    types want one new name, the first by ``order_by`` takes it; edits that fail for another
    reason, or name no type, take nothing."""
    others = car_types.select(F.col("id").alias("_other_id"), F.col("name").alias("_other_name"))
    clash = edits.join(others, (F.col("name") == F.col("_other_name")) & (F.col("id") != F.col("_other_id")), "left_semi") \
        .select("id", "name").withColumn("_clash", F.lit(True))
    missing = F.col("name").isNull() | F.col("icon").isNull()
    too_long = _too_long("name", 50) | _too_long("icon", 10)
    flagged = edits.join(clash.distinct(), ["id", "name"], "left").withColumn("_clash", F.coalesce("_clash", F.lit(False)))
    takers = flagged.filter(~(missing | too_long | F.col("_clash"))).join(car_types.select("id"), "id", "left_semi") \
        .groupBy("name").agg(F.min_by("id", order_by).alias("_taker"))
    checks = [
        ("not_null", missing),
        ("too_long", too_long),
        ("duplicate", F.col("_clash") | (F.col("_taker") != F.col("id"))),
    ]
    return replace_rows(car_types, flagged.join(takers, "name", "left"), ["name", "icon", "description"], checks, None,
                        order_by)


def replace_drivers(drivers: DataFrame, edits: DataFrame, as_of: dt.datetime, order_by: str) -> Write:
    """Full edits of drivers: name, phone and available are required; length limits apply."""
    checks = [
        ("not_null", F.col("name").isNull() | F.col("phone").isNull() | F.col("available").isNull()),
        ("too_long", _too_long("name", 100) | _too_long("phone", 20) | _too_long("license", 20)),
    ]
    return replace_rows(drivers, edits, ["name", "phone", "license", "available", "note"], checks, as_of, order_by)


def replace_cars(cars: DataFrame, car_types: DataFrame, edits: DataFrame, as_of: dt.datetime, order_by: str) -> Write:
    """Full edits of cars: name, type, seats and available required; the type must exist and
    seats lie in 1..32767."""
    types = car_types.select(F.col("id").alias("car_type_id")).distinct().withColumn("_type_ok", F.lit(True))
    flagged = edits.join(types, "car_type_id", "left")
    checks = [
        ("not_null", F.col("name").isNull() | F.col("car_type_id").isNull() | F.col("seats").isNull()
         | F.col("available").isNull()),
        ("too_long", _too_long("name", 100)),
        ("bad_seats", ~F.col("seats").between(*SEATS_RANGE)),
        ("unknown_type", F.col("_type_ok").isNull()),
    ]
    return replace_rows(cars, flagged, ["name", "car_type_id", "seats", "available", "description"], checks, as_of, order_by)


def replace_trips(trips: DataFrame, edits: DataFrame, as_of: dt.datetime, order_by: str) -> Write:
    """Full edits of roster trips from ten text fields: the date must be a real ``yyyy-MM-dd``
    day and passenger, pickup and drop-off present (empty allowed); the six optional texts
    become empty when null; status resets to ``scheduled``; ``updated_at`` becomes ``as_of``."""
    parsed = edits.select(
        "id",
        F.col(order_by).alias("_order"),
        parse_iso_date(F.col("trip_date")).alias("trip_date"),
        F.col("trip_date").alias("_raw_date"),
        *[or_empty(F.col(c)).alias(c) for c in ["car_type_label", "driver_name", "registration_plate", "phone",
                                                  "pickup_time", "remarks"]],
        "passenger_name", "pickup_location", "dropoff_location",
        F.lit("scheduled").alias("status"),
    )
    checks = [
        ("bad_date", F.col("trip_date").isNull()),
        ("missing_field", F.col("passenger_name").isNull() | F.col("pickup_location").isNull()
         | F.col("dropoff_location").isNull()),
    ]
    editable = ["trip_date", *[c for c in ROSTER_TEXT_COLUMNS if c != "trip_date"], "status"]
    return replace_rows(trips, parsed, editable, checks, as_of, "_order")


# ---------------------------------------------------------------- roster import and reloads

def parse_roster_lines(lines: DataFrame) -> DataFrame:
    """Adds ``parsed_date`` and ``reason``: ``bad_date`` or ``missing_field`` (null when accepted)."""
    return lines.withColumn("parsed_date", parse_iso_date(F.col("trip_date"))).withColumn(
        "reason",
        F.when(F.col("parsed_date").isNull(), F.lit("bad_date"))
        .when(blank(F.col("passenger_name")) | blank(F.col("pickup_location")) | blank(F.col("dropoff_location")),
              F.lit("missing_field")),
    )


def import_roster(trips: DataFrame, lines: DataFrame, as_of: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """New trips from accepted roster lines (ids continue from the trips maximum in
    ``roster_line`` order) and the quarantined lines with their reason."""
    parsed = parse_roster_lines(lines)
    accepted = assign_dense_ids(parsed.filter(F.col("reason").isNull()), ["roster_line"], next_id_after(trips))
    stamp = utc_instant(as_of)
    new_trips = accepted.select(
        "id", "roster_line", F.col("parsed_date").alias("trip_date"),
        *[or_empty(F.col(c)).alias(c) for c in ["car_type_label", "driver_name", "registration_plate", "phone"]],
        "passenger_name", "pickup_location", "dropoff_location",
        or_empty(F.col("pickup_time")).alias("pickup_time"), or_empty(F.col("remarks")).alias("remarks"),
        F.lit("scheduled").alias("status"), stamp.alias("created_at"), stamp.alias("updated_at"),
    )
    quarantine = parsed.filter(F.col("reason").isNotNull()).drop("parsed_date")
    return new_trips, quarantine


def assign_trip_ids(trips: DataFrame, lines: DataFrame) -> DataFrame:
    """Dense trip ids for every roster line in ``roster_line`` order, after the trips maximum."""
    return assign_dense_ids(lines.select("roster_line"), ["roster_line"], next_id_after(trips), id_col="trip_id")


def reload_drivers(rows: DataFrame) -> DataFrame:
    """A new drivers table from ``name, phone, registration_plate`` rows, numbered from 1 in
    ascending order of name, phone, then plate (nulls first); available, no license or note."""
    distinct = rows.select("name", "phone", "registration_plate").distinct()
    order = [F.asc_nulls_first(c) for c in ("name", "phone", "registration_plate")]
    numbered = assign_dense_ids(distinct, order, 1)
    return numbered.select("id", "name", "phone", F.lit(None).cast("string").alias("license"),
                           F.lit(True).alias("available"), F.lit(None).cast("string").alias("note"),
                           "registration_plate")


def backfill_columns(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Add each missing column with its default; present columns are left alone (idempotent)."""
    missing = {c: F.lit(v) for c, v in defaults.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df


# Defaults the bookings table gained when time columns were added.
BOOKING_TIME_DEFAULTS = {"start_time": "09:00:00", "end_time": "17:00:00"}


# ---------------------------------------------------------------- accounts

def register_users(users: DataFrame, attempts: DataFrame) -> Write:
    """Sign-ups in ``(requested_at, attempt_id)`` order: ``missing_field`` without name or
    email, ``email_taken`` when an account or an earlier created attempt has exactly that
    email, else ``created`` with the next dense user id."""
    valid = attempts.filter(~(blank(F.col("name")) | blank(F.col("email"))))
    fresh = valid.join(users.select("email"), "email", "left_anti")
    # The first attempt per new email wins; an aggregate, so a hot email combines map-side.
    winners = fresh.groupBy("email").agg(F.min(F.struct("requested_at", "attempt_id")).alias("_w")) \
        .select(F.col("_w.attempt_id").alias("attempt_id"))
    created = attempts.join(winners, "attempt_id", "left_semi")
    numbered = assign_dense_ids(created, ["requested_at", "attempt_id"], next_id_after(users), id_col="user_id")
    report = attempts.join(numbered.select("attempt_id", "user_id"), "attempt_id", "left").select(
        "attempt_id",
        F.when(blank(F.col("name")) | blank(F.col("email")), F.lit("missing_field"))
        .when(F.col("user_id").isNull(), F.lit("email_taken"))
        .otherwise(F.lit("created")).alias("outcome"),
        "user_id",
    )
    new_users = numbered.select(
        F.col("user_id").alias("id"), "name", "email",
        F.when(blank(F.col("phone")), F.lit(None).cast("string")).otherwise(F.col("phone")).alias("phone"),
        F.lit("user").alias("role"), F.col("requested_at").alias("created_at"))
    return Write(table=users.unionByName(new_users), report=report)


# ---------------------------------------------------------------- constraint audit

# Required (not null) columns of each table.
REQUIRED = {
    "car_types": ["id", "name", "icon", "created_at"],
    "cars": ["id", "name", "car_type_id", "seats", "available", "created_at", "updated_at"],
    "drivers": ["id", "name", "phone", "available", "created_at", "updated_at"],
    "users": ["id", "name", "email", "role", "created_at"],
    "bookings": ["id", "car_id", "car_name", "user_id", "user_name", "user_email", "start_date", "start_time",
                 "end_date", "end_time", "days", "pickup_location", "dropoff_location", "status", "created_at",
                 "updated_at"],
    "trips": ["id", "trip_date", "car_type_label", "passenger_name", "pickup_location", "dropoff_location",
              "status", "created_at", "updated_at"],
}

# Character limits of text columns.
MAX_LENGTH = {
    "car_types": {"name": 50, "icon": 10},
    "cars": {"name": 100, "registration_plate": 60},
    "drivers": {"name": 100, "phone": 20, "license": 20, "registration_plate": 60},
    "users": {"name": 100, "email": 150, "phone": 20, "role": 10},
    "bookings": {"car_name": 100, "car_type_name": 50, "car_type_icon": 10, "driver_name": 100, "user_name": 100,
                 "user_email": 150, "status": 20},
    "trips": {"car_type_label": 100, "driver_name": 100, "registration_plate": 60, "phone": 20,
              "passenger_name": 200, "pickup_time": 20, "status": 20},
}

RANGES = {"cars": {"seats": SEATS_RANGE}, "bookings": {"days": DAYS_RANGE}}
ENUMS = {"bookings": {"status": BOOKING_STATUSES}, "users": {"role": USER_ROLES}, "trips": {"status": TRIP_STATUSES}}
UNIQUE = {"car_types": "name", "users": "email"}
# (table, column) -> parent table whose id it names.
FOREIGN_KEYS = {
    ("cars", "car_type_id"): "car_types",
    ("bookings", "car_id"): "cars",
    ("bookings", "car_type_id"): "car_types",
    ("bookings", "driver_id"): "drivers",
    ("bookings", "user_id"): "users",
}


def broken_row_rules(table: str) -> Column:
    """Array of the rules a row of ``table`` breaks by itself: not null, length, range, enum, date order."""
    rules = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in REQUIRED.get(table, [])]
    rules += [F.when(F.length(c) > limit, F.lit(f"max_length:{c}")) for c, limit in MAX_LENGTH.get(table, {}).items()]
    rules += [F.when(~F.col(c).between(lo, hi), F.lit(f"range:{c}")) for c, (lo, hi) in RANGES.get(table, {}).items()]
    rules += [F.when(~F.col(c).isin(*values), F.lit(f"enum:{c}")) for c, values in ENUMS.get(table, {}).items()]
    if table == "bookings":
        rules.append(F.when(F.col("end_date") < F.col("start_date"), F.lit("date_order:end_date")))
    return F.filter(F.array(*rules), lambda r: r.isNotNull())


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, id, rule)`` for every broken schema rule, ``rule`` being ``kind:column``.

    Row-local rules (not null, length, range, enum, date order) are one pass per table that
    explodes an array of broken rules; uniqueness is an aggregate; foreign keys are anti-joins.
    """
    parts = []
    for name, df in tables.items():
        broken = df.select("id", broken_row_rules(name).alias("_rules"))
        parts.append(broken.select(F.lit(name).alias("table_name"), "id", F.explode("_rules").alias("rule")))
        if name in UNIQUE:
            col = UNIQUE[name]
            shared = df.groupBy(col).agg(F.count_distinct("id").alias("_ids")).filter(F.col("_ids") > 1).select(col)
            parts.append(df.join(shared, col, "left_semi").select(
                F.lit(name).alias("table_name"), "id", F.lit(f"unique:{col}").alias("rule")))
    for (name, col), parent in FOREIGN_KEYS.items():
        if name in tables and parent in tables:
            refs = tables[name].select("id", F.col(col).alias("_ref")).filter(F.col("_ref").isNotNull())
            orphans = refs.join(tables[parent].select(F.col("id").alias("_ref")), "_ref", "left_anti")
            parts.append(orphans.select(F.lit(name).alias("table_name"), "id", F.lit(f"foreign_key:{col}").alias("rule")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()
