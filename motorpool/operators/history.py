"""The history of bookings: every state a booking went through, and requests judged by the state
of their moment.

Accepted status changes and partial edits each start a new version of a booking; a deletion ends
the last one.  A request meets only the versions that held when it was made, so a cancelled or
moved booking no longer blocks its old place, and a reopened one blocks again.  That turns a replay
of all events in order into one interval join over booked time with a condition on event time,
followed by the judging of requests among themselves.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motorpool.operators.admission import Admission, admit_bookings, as_booking_rows
from motorpool.operators.ids import next_id_after
from motorpool.operators.upkeep import BOOKING_STATUSES, PATCHABLE, judge_changes, last_writer_wins
from motorpool.session import cut_lineage

VERSION_COLUMNS = ["booking_id", "version", "valid_from", "valid_to", "source", "seq", *PATCHABLE]


@dataclass
class History:
    opening: DataFrame  # the distinct bookings before any change
    accepted: DataFrame  # the changes that took effect, as ``last_writer_wins`` takes them
    rejects: DataFrame  # source, id, seq, reason
    deleted: DataFrame  # id, deleted_at: the first deletion of each deleted booking


def judge_history(bookings: DataFrame, status_changes: DataFrame, patches: DataFrame, deletions: DataFrame,
                  cars: DataFrame, drivers: DataFrame) -> History:
    """Sort all changes into those that took effect and those refused.

    Changes follow ``apply_booking_changes``; at equal times, changes come before deletions.  After
    its deletion a booking is unknown, so later changes are refused with that reason.
    """
    opening = bookings.dropDuplicates(["id"])
    deleted = cut_lineage(
        deletions.filter(F.col("booking_id").isNotNull()).groupBy(F.col("booking_id").alias("id"))
        .agg(F.min("deleted_at").alias("deleted_at")).join(opening.select("id"), "id", "left_semi"))

    def split(changes: DataFrame, time: str) -> tuple[DataFrame, DataFrame]:
        after = changes.join(deleted, "id", "left").withColumn(
            "_after", F.coalesce(F.col(time) > F.col("deleted_at"), F.lit(False))).drop("deleted_at")
        return after.filter(~F.col("_after")).drop("_after"), after.filter("_after")

    status_changes, late_status = split(status_changes.dropDuplicates(["seq"]), "changed_at")
    patches, late_patches = split(patches.dropDuplicates(["seq"]), "patched_at")
    accepted, rejects = judge_changes(opening, status_changes, patches, cars, drivers)
    known_status = F.coalesce(F.col("status").isin(*BOOKING_STATUSES), F.lit(False))
    late = late_status.select(
        F.lit("status_changes").alias("source"), "id", "seq",
        F.when(known_status, F.lit("unknown_booking")).otherwise(F.lit("invalid_status")).alias("reason"),
    ).unionByName(late_patches.select(F.lit("booking_patches").alias("source"), "id", "seq",
                                      F.lit("unknown_booking").alias("reason")))
    return History(opening, cut_lineage(accepted), rejects.unionByName(late), deleted)


def booking_versions(history: History) -> DataFrame:
    """One row per state of each booking, numbered from 1 (``VERSION_COLUMNS``).

    ``valid_from`` is null for the first version and ``valid_to`` for one that still holds.
    """
    first = history.opening.select(
        "id", F.lit(None).cast("struct<t: timestamp, k: int, s: bigint>").alias("_order"),
        *[F.struct(F.col(c).alias("value")).alias(c) for c in PATCHABLE])
    changed = history.accepted.select(
        "id", "_order", *[F.when(F.col(f"_set_{c}"), F.struct(F.col(f"_val_{c}").alias("value"))).alias(c) for c in PATCHABLE])
    in_order = Window.partitionBy("id").orderBy(F.col("_order").asc_nulls_first())
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = first.unionByName(changed).select(
        F.col("id").alias("booking_id"), F.row_number().over(in_order).alias("version"),
        F.col("_order.t").alias("valid_from"), F.lead("_order").over(in_order)["t"].alias("_next"),
        F.when(F.col("_order.k") == 0, "status").when(F.col("_order.k") == 1, "patch").alias("source"),
        F.col("_order.s").alias("seq"),
        *[F.last(c, ignorenulls=True).over(so_far)["value"].alias(c) for c in PATCHABLE])
    ends = history.deleted.withColumnRenamed("id", "booking_id")
    return rows.join(ends, "booking_id", "left").withColumn("valid_to", F.coalesce("_next", "deleted_at")).select(*VERSION_COLUMNS)


def replay_requests(history: History, requests: DataFrame, cars: DataFrame, car_types: DataFrame, drivers: DataFrame,
                    users: DataFrame) -> tuple[Admission, DataFrame]:
    """Judge every distinct request against the bookings as they stood when it was made; returns
    the admission and the final bookings, accepted slots included.

    At equal times, changes and deletions come before requests.  Accepted slots block from then on,
    and their ids continue from the highest opening id, whether or not it was deleted.
    """
    versions = cut_lineage(booking_versions(history).withColumnRenamed("booking_id", "id"))
    admission = admit_bookings(requests, versions, cars, car_types, drivers, users, first_id=next_id_after(history.opening))
    admission.rows = cut_lineage(admission.rows)
    stored = last_writer_wins(history.opening, history.accepted, PATCHABLE).join(history.deleted, "id", "left_anti")
    return admission, stored.unionByName(as_booking_rows(admission.rows))
