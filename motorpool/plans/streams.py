"""Streaming jobs run to completion over the stored inputs (``availableNow``), returning
the final state of their sinks.  The same starters run continuously with a
processing-time trigger when ``available_now`` is false."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motorpool.session import output_folder
from motorpool.sources import load_table, table_path
from motorpool.streaming import admission as admission_stream
from motorpool.streaming import quotas as quota_stream
from motorpool.streaming import status as status_stream


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {n: load_table(spark, root, n) for n in ("bookings", "cars", "car_types", "drivers", "users")}


def quota_breaches_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Quota breaches detected as a stream over the request log, late rows included."""
    folder = output_folder(spark, "quota-stream", out_dir)
    query = quota_stream.start_quota_breaches(spark, table_path(root, "request_log"), f"{folder}/sink",
                                              f"{folder}/checkpoint")
    query.awaitTermination()
    return quota_stream.read_breaches(spark, f"{folder}/sink")


def apply_status_changes_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Status updates applied as a stream; returns the bookings' final status and counts."""
    folder = output_folder(spark, "status-stream", out_dir)
    bookings = load_table(spark, root, "bookings")
    query = status_stream.start_status_changes(spark, bookings, table_path(root, "status_changes"),
                                               f"{folder}/sink", f"{folder}/checkpoint")
    query.awaitTermination()
    return status_stream.read_status_view(spark, bookings, f"{folder}/sink")


def admit_bookings_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Admission run as a stream over the request table; returns the final outcomes."""
    folder = output_folder(spark, "admission-stream", out_dir)
    query = admission_stream.start_admission(spark, lambda: _tables(spark, root), table_path(root, "booking_requests"),
                                             f"{folder}/sink", f"{folder}/checkpoint")
    query.awaitTermination()
    return admission_stream.read_outcomes(spark, f"{folder}/sink")


def booking_notifications_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The notification outbox kept current from request and status-change streams."""
    folder = output_folder(spark, "notification-stream", out_dir)
    # The two streams are independent (status messages read only stored bookings), so they
    # run side by side.
    requests = admission_stream.start_admission(spark, lambda: _tables(spark, root), table_path(root, "booking_requests"),
                                                f"{folder}/sink", f"{folder}/checkpoint-requests",
                                                outbox=f"{folder}/outbox")
    changes = admission_stream.start_status_messages(spark, load_table(spark, root, "bookings"), table_path(root, "status_changes"),
                                                     f"{folder}/outbox", f"{folder}/checkpoint-changes")
    requests.awaitTermination()
    changes.awaitTermination()
    return admission_stream.read_outbox(spark, f"{folder}/sink", f"{folder}/outbox")
