"""Booking changes: admin status updates and partial edits merged into the bookings table.

A snapshot and change tables go in; a new snapshot and a table of rejects with reasons
come out.  Plain Parquet tables have no UPDATE or MERGE, so an update is a left join with
``when``.  "Last change wins" per column is an aggregate (``max_by`` over the change
order), which Spark combines map-side, so one hot booking with many changes does not pile
up in one task.  The only order-dependent rule, that an edit may not leave the end date
before the start date, is decided by a streaming fold over the few bookings it can
affect (see ``decide_date_order``).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motorpool.functions.statuses import BOOKING_STATUSES
from motorpool.session import cut_lineage
from motorpool.sources.schemas import BOOKINGS

BOOKING_COLUMNS = BOOKINGS.names

# Booking columns a partial edit may set; the ones that may be set to null.
PATCHABLE = ["car_id", "driver_id", "driver_name", "start_date", "start_time", "end_date", "end_time",
             "pickup_location", "dropoff_location", "notes", "status"]
NULLABLE_PATCH = ["driver_id", "driver_name", "notes"]


# ---------------------------------------------------------------- status changes

def valid_status_changes(bookings: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split distinct changes (by ``seq``) into applicable ones and rejects with a reason."""
    unique = changes.distinct()
    ids = bookings.select("id").distinct().withColumn("_known", F.lit(True))
    tagged = unique.join(ids, "id", "left").withColumn(
        "reason",
        F.when(~F.coalesce(F.col("status").isin(*BOOKING_STATUSES), F.lit(False)), F.lit("invalid_status"))
        .when(F.col("_known").isNull(), F.lit("unknown_booking")),
    ).drop("_known")
    return tagged.filter(F.col("reason").isNull()).drop("reason"), tagged.filter(F.col("reason").isNotNull())


def latest_status(valid: DataFrame) -> DataFrame:
    """Per booking: the status and time of the highest-seq change and how many applied."""
    return valid.groupBy("id").agg(
        F.max_by("status", "seq").alias("_new_status"),
        F.max_by("changed_at", "seq").alias("_new_updated_at"),
        F.count_distinct("seq").alias("applied_changes"),
    )


def apply_status_changes(bookings: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bookings after the valid changes (last seq wins, ``updated_at`` touched) and the rejects.

    The result has every booking column plus ``applied_changes``.
    """
    valid, rejects = valid_status_changes(bookings, changes)
    latest = latest_status(valid)
    merged = bookings.dropDuplicates(["id"]).join(latest, "id", "left")
    out = merged.select(
        *[
            F.coalesce(F.col("_new_status"), F.col("status")).alias("status") if c == "status"
            else F.coalesce(F.col("_new_updated_at"), F.col("updated_at")).alias("updated_at") if c == "updated_at"
            else F.col(c)
            for c in BOOKING_COLUMNS
        ],
        F.coalesce(F.col("applied_changes"), F.lit(0)).cast("long").alias("applied_changes"),
    )
    return out, rejects.select("id", "seq", "status", "changed_at", "reason")


# ---------------------------------------------------------------- partial edits

def _sets(column: str) -> Column:
    return F.array_contains(F.col("set_columns"), F.lit(column))


def screen_patches(patches: DataFrame, cars: DataFrame, drivers: DataFrame) -> DataFrame:
    """Adds ``reason``: the first rule a patch breaks that does not depend on the booking's
    current values (unknown column name, null in a required column, invalid status,
    unknown car or driver), else null."""
    car_ids = cars.select(F.col("id").alias("car_id")).distinct().withColumn("_car_ok", F.lit(True))
    driver_ids = drivers.select(F.col("id").alias("driver_id")).distinct().withColumn("_driver_ok", F.lit(True))
    allowed = F.array(*[F.lit(c) for c in PATCHABLE])
    unknown_name = F.size(F.array_except(F.coalesce(F.col("set_columns"), F.array().cast("array<string>")), allowed)) > 0
    null_required = F.lit(False)
    for c in PATCHABLE:
        if c not in NULLABLE_PATCH:
            null_required = null_required | (_sets(c) & F.col(c).isNull())
    bad_status = _sets("status") & ~F.coalesce(F.col("status").isin(*BOOKING_STATUSES), F.lit(False))
    joined = patches.join(car_ids, "car_id", "left").join(driver_ids, "driver_id", "left")
    reason = (
        F.when(unknown_name, F.lit("unknown_column"))
        .when(null_required, F.lit("null_value"))
        .when(bad_status, F.lit("invalid_status"))
        .when(_sets("car_id") & F.col("_car_ok").isNull(), F.lit("unknown_car"))
        .when(_sets("driver_id") & F.col("driver_id").isNotNull() & F.col("_driver_ok").isNull(), F.lit("unknown_driver"))
    )
    return joined.withColumn("reason", reason).drop("_car_ok", "_driver_ok")


_DATE_FOLD_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("_key", T.StringType()), T.StructField("accepted", T.BooleanType()),
])


def _fold_dates(batches):
    """The date-order check over rows sorted by booking, then change order, streamed batch by
    batch: a change is refused when the dates it would leave have the end before the start;
    refused changes leave the dates alone.  Only the current booking's two dates are held."""
    current, start, end = None, None, None
    for rows in batches:
        decisions = []
        for bid, sets_start, new_start, sets_end, new_end, base_start, base_end in zip(
                rows["id"], rows["_sets_start"], rows["_new_start"], rows["_sets_end"], rows["_new_end"],
                rows["_base_start"], rows["_base_end"]):
            if bid != current:
                current, start, end = bid, base_start, base_end
            after_start = new_start if sets_start else start
            after_end = new_end if sets_end else end
            ok = pd.isna(after_start) or pd.isna(after_end) or not (after_end < after_start)
            if ok:
                start, end = after_start, after_end
            decisions.append(bool(ok))
        yield pd.DataFrame({"id": rows["id"].values, "_key": rows["_key"].values, "accepted": decisions})


def decide_date_order(changes: DataFrame, bookings: DataFrame) -> DataFrame:
    """``id, _key, accepted`` for screened partial edits, deciding the date rule.

    ``changes`` needs ``id``, ``_key`` (unique), ``_order`` (struct of time ``t``, kind ``k``
    and sequence ``s``), ``_sets_start``/``_sets_end`` and ``_new_start``/``_new_end``.

    An accepted edit always leaves the end on or after the start, so a booking whose stored
    dates are in order and whose edits never touch a date accepts every edit; that common
    case is decided in Spark.  Only bookings with a date edit, or with stored dates out of
    order, need the order-dependent fold: their few columns are hash-partitioned by
    booking, sorted by change order and folded in one streaming pass per partition that
    keeps only the current booking's dates, so no booking's edits are gathered in memory.
    """
    base = bookings.select("id", F.col("start_date").alias("_base_start"), F.col("end_date").alias("_base_end"))
    compact = changes.select(
        "id", "_key", F.col("_order.t").alias("_o_time"), F.col("_order.k").alias("_o_kind"),
        F.col("_order.s").alias("_o_seq"), "_sets_start", "_sets_end", "_new_start", "_new_end",
    ).join(base, "id", "inner")
    dated = compact.filter(F.col("_sets_start") | F.col("_sets_end")).select("id")
    out_of_order = base.filter(F.col("_base_end") < F.col("_base_start")).select("id")
    sequential = dated.unionByName(out_of_order).distinct()
    plain = compact.join(sequential, "id", "left_anti").select("id", "_key", F.lit(True).alias("accepted"))
    ordered = (
        compact.join(sequential, "id", "left_semi")
        .repartition("id")
        .sortWithinPartitions("id", "_o_time", "_o_kind", "_o_seq")
    )
    return plain.unionByName(ordered.mapInPandas(_fold_dates, _DATE_FOLD_SCHEMA))


def last_writer_wins(bookings: DataFrame, accepted: DataFrame, columns: list[str]) -> DataFrame:
    """Each column takes the value of the last accepted change that sets it (by ``_order``),
    null included; ``updated_at`` takes the last accepted change's time."""
    aggs = []
    for c in columns:
        aggs.append(F.max(F.when(F.col(f"_set_{c}"), F.lit(True))).alias(f"_any_{c}"))
        aggs.append(F.max_by(F.col(f"_val_{c}"), F.when(F.col(f"_set_{c}"), F.col("_order"))).alias(f"_win_{c}"))
    aggs.append(F.max_by(F.col("_at"), F.col("_order")).alias("_touched"))
    winners = accepted.groupBy("id").agg(*aggs)
    merged = bookings.join(winners, "id", "left")
    out = []
    for c in BOOKING_COLUMNS:
        if c in columns:
            out.append(F.when(F.col(f"_any_{c}"), F.col(f"_win_{c}")).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            out.append(F.coalesce(F.col("_touched"), F.col("updated_at")).alias("updated_at"))
        else:
            out.append(F.col(c))
    return merged.select(*out)


def change_order(time: Column, kind: int, seq: Column) -> Column:
    """Sort key of a change: event time, then kind (status changes before edits), then seq."""
    return F.struct(time.cast("timestamp").alias("t"), F.lit(kind).alias("k"), seq.cast("long").alias("s"))


def _patch_changes(patches: DataFrame, order: Column) -> DataFrame:
    cols = [
        F.col("id"), F.concat(F.lit("patch:"), F.col("seq").cast("string")).alias("_key"), order.alias("_order"),
        F.lit(True).alias("_check"),
        _sets("start_date").alias("_sets_start"), _sets("end_date").alias("_sets_end"),
        F.col("start_date").alias("_new_start"), F.col("end_date").alias("_new_end"),
        F.col("patched_at").alias("_at"),
    ]
    for c in PATCHABLE:
        cols.append(_sets(c).alias(f"_set_{c}"))
        cols.append(F.col(c).alias(f"_val_{c}"))
    return patches.select(*cols)


def _refuse_bad_dates(bookings: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The changes left when edits that would put the end before the start are removed, and those
    edits (``id, seq, reason``).  Status changes never move dates, so only edits are checked."""
    # The decisions (one small row per edit) feed both the new table and the rejects, so
    # they are materialized once rather than folded again for each output.
    decisions = cut_lineage(decide_date_order(changes.filter(F.col("_check")), bookings))
    refused = decisions.filter(~F.col("accepted")).select("id", "_key")
    seq = F.split_part("_key", F.lit(":"), F.lit(2)).cast("long").alias("seq")
    return changes.join(refused, ["id", "_key"], "left_anti"), refused.select("id", seq, F.lit("bad_dates").alias("reason"))


def patch_bookings(bookings: DataFrame, patches: DataFrame, cars: DataFrame, drivers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bookings after partial edits applied per booking in ``seq`` order, and the rejects
    (``id, seq, reason``).  ``days`` and snapshot names are never recomputed."""
    unique = bookings.dropDuplicates(["id"])
    screened = screen_patches(patches.dropDuplicates(["seq"]), cars, drivers)
    known = screened.join(unique.select("id"), "id", "left_semi")
    passed = known.filter(F.col("reason").isNull())
    changes = _patch_changes(passed, change_order(F.timestamp_seconds(F.lit(0)), 1, F.col("seq")))
    accepted, bad_dates = _refuse_bad_dates(unique, changes)
    rejects = (
        screened.join(unique.select("id"), "id", "left_anti").select("id", "seq", F.lit("unknown_booking").alias("reason"))
        .unionByName(known.filter(F.col("reason").isNotNull()).select("id", "seq", "reason"))
        .unionByName(bad_dates)
    )
    return last_writer_wins(unique, accepted, PATCHABLE), rejects


def apply_booking_changes(bookings: DataFrame, status_changes: DataFrame, patches: DataFrame, cars: DataFrame,
                          drivers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Status updates and partial edits merged per booking in event-time order (a status
    change first at equal times, then lower seq); returns bookings and rejects
    (``source, id, seq, reason``)."""
    unique = bookings.dropDuplicates(["id"])
    accepted, rejects = judge_changes(unique, status_changes, patches, cars, drivers)
    return last_writer_wins(unique, accepted, PATCHABLE), rejects


def judge_changes(unique: DataFrame, status_changes: DataFrame, patches: DataFrame, cars: DataFrame,
                  drivers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The changes that distinct bookings accept, as ``last_writer_wins`` takes them, and the rejects."""
    valid_status, status_rejects = valid_status_changes(unique, status_changes)
    screened = screen_patches(patches.dropDuplicates(["seq"]), cars, drivers)
    known = screened.join(unique.select("id"), "id", "left_semi")
    passed = known.filter(F.col("reason").isNull())
    patch_part = _patch_changes(passed, change_order(F.col("patched_at"), 1, F.col("seq")))
    status_cols = [
        F.col("id"), F.concat(F.lit("status:"), F.col("seq").cast("string")).alias("_key"),
        change_order(F.col("changed_at"), 0, F.col("seq")).alias("_order"),
        F.lit(False).alias("_check"), F.lit(False).alias("_sets_start"), F.lit(False).alias("_sets_end"),
        F.lit(None).cast("date").alias("_new_start"), F.lit(None).cast("date").alias("_new_end"),
        F.col("changed_at").alias("_at"),
    ]
    for c in PATCHABLE:
        is_status = c == "status"
        status_cols.append(F.lit(is_status).alias(f"_set_{c}"))
        status_cols.append((F.col("status") if is_status else F.lit(None)).cast(patches.schema[c].dataType).alias(f"_val_{c}"))
    status_part = valid_status.select(*status_cols)
    accepted, bad_dates = _refuse_bad_dates(unique, status_part.unionByName(patch_part))
    rejects = (
        status_rejects.select(F.lit("status_changes").alias("source"), "id", "seq", "reason")
        .unionByName(screened.join(unique.select("id"), "id", "left_anti")
                     .select(F.lit("booking_patches").alias("source"), "id", "seq", F.lit("unknown_booking").alias("reason")))
        .unionByName(known.filter(F.col("reason").isNotNull())
                     .select(F.lit("booking_patches").alias("source"), "id", "seq", "reason"))
        .unionByName(bad_dates.select(F.lit("booking_patches").alias("source"), "id", "seq", "reason"))
    )
    return accepted, rejects
