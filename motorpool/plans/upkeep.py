"""Upkeep jobs: merges of booking changes, sign-ups, roster import, audits and guards.

Jobs that produce a new table write it, with its rejects, under a new folder (``out_dir``,
else a fresh folder under the session's checkpoint folder) and never over a table being
read; they return the rows read back from what they wrote.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorpool.operators import dimensions, fleet_edits, migration, reload, restore, upkeep
from motorpool.plans.params import AS_OF
from motorpool.session import output_folder
from motorpool.sources import load_table


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def apply_status_changes(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Merge admin status updates: writes ``bookings``, ``rejects`` and ``applied_changes`` (the
    number per changed booking); returns id, status, updated_at and that number per booking."""
    stored, changes = load_table(spark, root, "bookings"), load_table(spark, root, "status_changes")
    bookings, rejects = upkeep.apply_status_changes(stored, changes)
    valid, _ = upkeep.valid_status_changes(stored, changes)
    folder = output_folder(spark, "status-changes", out_dir)
    _write(rejects, f"{folder}/rejects")
    counts = _write(upkeep.latest_status(valid).select("id", "applied_changes"), f"{folder}/applied_changes")
    merged = _write(bookings.drop("applied_changes"), f"{folder}/bookings")
    return merged.join(counts, "id", "left").select(
        "id", "status", "updated_at", F.coalesce("applied_changes", F.lit(0).cast("long")).alias("applied_changes"))


def patch_bookings(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Partial booking edits applied in sequence order; writes bookings and rejects, returns bookings."""
    bookings, rejects = upkeep.patch_bookings(
        load_table(spark, root, "bookings"), load_table(spark, root, "booking_patches"),
        load_table(spark, root, "cars"), load_table(spark, root, "drivers"))
    folder = output_folder(spark, "patches", out_dir)
    _write(rejects, f"{folder}/rejects")
    return _write(bookings, f"{folder}/bookings")


def apply_booking_changes(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Status updates and partial edits merged in event-time order; writes bookings and rejects."""
    bookings, rejects = upkeep.apply_booking_changes(
        load_table(spark, root, "bookings"), load_table(spark, root, "status_changes"),
        load_table(spark, root, "booking_patches"), load_table(spark, root, "cars"),
        load_table(spark, root, "drivers"))
    folder = output_folder(spark, "booking-changes", out_dir)
    _write(rejects, f"{folder}/rejects")
    return _write(bookings, f"{folder}/bookings")


def register_users(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Sign-ups: writes the extended ``users`` table and returns each attempt's outcome."""
    result = dimensions.register_users(load_table(spark, root, "users"), load_table(spark, root, "registrations"))
    folder = output_folder(spark, "sign-ups", out_dir)
    report = _write(result.report, f"{folder}/outcomes")
    result.table.write.parquet(f"{folder}/users")
    return report


def import_roster(spark: SparkSession, root: str, as_of=AS_OF, out_dir: str | None = None) -> DataFrame:
    """Roster import: writes the extended ``trips`` table and the ``quarantine``; returns the new trips."""
    trips = load_table(spark, root, "trips")
    new_trips, quarantine = dimensions.import_roster(trips, load_table(spark, root, "trip_roster"), as_of)
    folder = output_folder(spark, "roster-import", out_dir)
    added = _write(new_trips, f"{folder}/new_trips")
    _write(quarantine, f"{folder}/quarantine")
    trips.unionByName(added.drop("roster_line")).write.parquet(f"{folder}/trips")
    return added


def assign_trip_ids(spark: SparkSession, root: str) -> DataFrame:
    """Dense trip ids for every roster line, continuing after the highest trip id."""
    return dimensions.assign_trip_ids(load_table(spark, root, "trips"), load_table(spark, root, "trip_roster"))


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Every broken not-null, length, range, enum, date-order, unique and foreign-key rule."""
    names = ["car_types", "cars", "drivers", "users", "bookings", "trips"]
    return dimensions.constraint_violations({n: load_table(spark, root, n) for n in names})


def unreferenced_rows(spark: SparkSession, root: str) -> DataFrame:
    """Car types, cars and drivers nothing references, the only ones that may be deleted."""
    return dimensions.unreferenced_rows(load_table(spark, root, "car_types"), load_table(spark, root, "cars"),
                                        load_table(spark, root, "drivers"), load_table(spark, root, "bookings"))


def restore_snapshot(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load the six tables into an empty schema with all constraints: writes the loaded tables
    and ``refused``; returns the refused rows, each with its cause."""
    loaded, refused = restore.restore_snapshot({name: load_table(spark, root, name) for name in restore.LOAD_ORDER})
    folder = output_folder(spark, "restore", out_dir)
    for name, rows in loaded.items():
        _write(rows, f"{folder}/{name}")
    return _write(refused, f"{folder}/refused")


def apply_fleet_edits(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Console edits of the fleet in the order they were made: writes ``cars``, ``drivers``,
    ``car_types`` and ``outcomes``; returns every edit's outcome."""
    names = ["fleet_edits", "cars", "drivers", "car_types"]
    tables, report = fleet_edits.apply_fleet_edits(*[load_table(spark, root, name) for name in names])
    folder = output_folder(spark, "fleet-edits", out_dir)
    for name, rows in tables.items():
        _write(rows, f"{folder}/{name}")
    return _write(report, f"{folder}/outcomes")


def migrate_legacy_stores(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The JSON stores of old sites merged into the current tables: writes the five extended tables,
    the ``outcomes`` of all entries and the ``unreadable`` documents; returns the outcomes."""
    names = ["legacy_store", "car_types", "drivers", "cars", "users", "bookings"]
    merged = migration.migrate_stores(*[load_table(spark, root, name) for name in names])
    folder = output_folder(spark, "legacy-stores", out_dir)
    for name, rows in merged.tables.items():
        _write(rows, f"{folder}/{name}")
    _write(merged.unreadable, f"{folder}/unreadable")
    return _write(merged.report, f"{folder}/outcomes")


def reload_tables(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Each of the six tables replaced by its own rows, renumbered, in turn: writes the reloaded table
    and those it empties under a folder per reload; returns what became of every table."""
    tables = {name: load_table(spark, root, name) for name in restore.LOAD_ORDER}
    folder = output_folder(spark, "reload", out_dir)
    kept = {name: reload.describe(table) for name, table in tables.items()}
    report = []
    for name, table in tables.items():
        changed = {changed: _write(rows, f"{folder}/{name}/{changed}")
                   for changed, rows in reload.reload_table(tables, name, table).items()}
        for other in tables:
            outcome = "reloaded" if other == name else "emptied" if other in changed else "kept"
            size = reload.describe(changed[other]) if other in changed else kept[other]
            report.append(size.select(F.lit(name).alias("reloaded"), F.lit(other).alias("table_name"),
                                      F.lit(outcome).alias("outcome"), "row_count", "max_id"))
    return _write(reduce(DataFrame.unionByName, report), f"{folder}/report")
