"""Admission jobs: validation, durations, conflicts, snapshots, recurrence and batch admission."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorpool.operators import admission, booking_posts, free_gaps, free_time
from motorpool.plans.params import AS_OF
from motorpool.session import cut_lineage, output_folder
from motorpool.sources import load_table, request_bodies


def validate_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct booking request with its first validation failure, or null."""
    v = admission.validate_requests(load_table(spark, root, "booking_requests"), load_table(spark, root, "cars"),
                                    load_table(spark, root, "car_types"), load_table(spark, root, "users"))
    return v.select("request_id", "failure")


def with_duration(spark: SparkSession, root: str) -> DataFrame:
    """Every booking's start and end instants and its length in started 24-hour periods."""
    return admission.with_duration(load_table(spark, root, "bookings"))


def booking_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of requests and stored pending or confirmed bookings of the same car that overlap."""
    return admission.booking_conflicts(load_table(spark, root, "booking_requests"), load_table(spark, root, "bookings"))


def free_requests(spark: SparkSession, root: str) -> DataFrame:
    """Valid requests no stored pending or confirmed booking of their car overlaps."""
    return admission.free_requests(load_table(spark, root, "booking_requests"), load_table(spark, root, "bookings"))


def double_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of pending or confirmed bookings of one car whose intervals overlap."""
    return admission.double_bookings(load_table(spark, root, "bookings"))


def driver_double_assignments(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of pending or confirmed bookings that give one driver overlapping intervals."""
    return admission.driver_double_assignments(load_table(spark, root, "bookings"))


def enrich_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests with the snapshot names and defaults an inserted booking would carry."""
    e = admission.enrich_requests(
        load_table(spark, root, "booking_requests"), load_table(spark, root, "cars"),
        load_table(spark, root, "car_types"), load_table(spark, root, "drivers"), load_table(spark, root, "users"))
    return e.select("request_id", "car_id", "car_name", "car_type_id", "car_type_name", "car_type_icon",
                    e["snap_driver_id"].alias("driver_id"), "driver_name", "user_id", "user_name", "user_email",
                    "pickup_location", e["snap_dropoff"].alias("dropoff_location"), e["snap_notes"].alias("notes"))


def expand_recurrence(spark: SparkSession, root: str) -> DataFrame:
    """Each request's base slot and weekly repeats over the following eight weeks."""
    return admission.expand_recurrence(load_table(spark, root, "booking_requests"))


def _admit(spark: SparkSession, root: str) -> admission.Admission:
    return admission.admit_bookings(
        load_table(spark, root, "booking_requests"), load_table(spark, root, "bookings"),
        load_table(spark, root, "cars"), load_table(spark, root, "car_types"),
        load_table(spark, root, "drivers"), load_table(spark, root, "users"),
    )


def admit_bookings(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Admit the request batch: writes ``bookings`` (stored rows plus accepted slots) and
    ``outcomes`` to a new folder, never over the table being read, and returns the outcomes."""
    result = _admit(spark, root)
    folder = output_folder(spark, "admission", out_dir)
    rows = cut_lineage(result.rows)
    stored = load_table(spark, root, "bookings")
    stored.unionByName(admission.as_booking_rows(rows)).write.mode("errorifexists").parquet(f"{folder}/bookings")
    result.outcomes.write.mode("errorifexists").parquet(f"{folder}/outcomes")
    return spark.read.schema(result.outcomes.schema).parquet(f"{folder}/outcomes")


def admitted_booking_rows(spark: SparkSession, root: str) -> DataFrame:
    """The booking rows admission inserts, one per slot of each accepted request."""
    return _admit(spark, root).rows


def booking_notifications(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The outbox for one batch: messages for accepted requests and applied status changes,
    appended to ``outbox`` under the output folder; returns the messages written."""
    from motorpool.operators import notifications

    result = _admit(spark, root)
    requests = load_table(spark, root, "booking_requests")
    rows = cut_lineage(result.rows)
    messages = notifications.new_booking_messages(requests, result.outcomes, rows).unionByName(
        notifications.status_messages(load_table(spark, root, "status_changes"), load_table(spark, root, "bookings")))
    folder = output_folder(spark, "notifications", out_dir)
    messages.write.mode("append").parquet(f"{folder}/outbox")
    return spark.read.schema(messages.schema).parquet(f"{folder}/outbox")


def notification_messages(spark: SparkSession, root: str) -> DataFrame:
    """The chat messages for new bookings and status updates, as their recipients read them."""
    from motorpool.operators import notifications

    return notifications.message_texts(booking_notifications(spark, root))


def admission_outcome_mix(spark: SparkSession, root: str) -> DataFrame:
    """How the request batch fared: requests per week and outcome, with each outcome's share."""
    requests = load_table(spark, root, "booking_requests")
    judged = admission.judge_requests(
        requests, load_table(spark, root, "bookings"), load_table(spark, root, "cars"),
        load_table(spark, root, "car_types"), load_table(spark, root, "users"))
    return admission.outcome_mix(requests, judged.select("request_id", "outcome"))


def decode_booking_bodies(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Booking form posts as typed requests: writes ``requests`` and, with their text, the
    ``quarantine`` of broken bodies; returns every body's fields and problem."""
    return _decode(spark, load_table(spark, root, "booking_bodies"), output_folder(spark, "request-bodies", out_dir))


def _decode(spark: SparkSession, bodies: DataFrame, folder: str) -> DataFrame:
    decoded = request_bodies.decode_booking_bodies(bodies)
    decoded.write.mode("errorifexists").parquet(f"{folder}/requests")
    decoded = spark.read.schema(decoded.schema).parquet(f"{folder}/requests")
    request_bodies.broken_bodies(bodies, decoded).write.mode("errorifexists").parquet(f"{folder}/quarantine")
    return decoded


def answer_booking_posts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every booking form post decoded, judged in order of arrival and answered.

    Writes ``bookings`` (stored rows plus accepted slots), ``replies``, the decoded ``requests``
    and the ``quarantine`` of broken bodies; returns the replies.
    """
    bodies, stored = load_table(spark, root, "booking_bodies"), load_table(spark, root, "bookings")
    folder = output_folder(spark, "booking-posts", out_dir)
    decoded = _decode(spark, bodies, folder)
    result = admission.admit_bookings(
        booking_posts.posted_requests(bodies, decoded), stored, load_table(spark, root, "cars"),
        load_table(spark, root, "car_types"), load_table(spark, root, "drivers"), load_table(spark, root, "users"))
    result.rows = cut_lineage(result.rows)
    stored.unionByName(admission.as_booking_rows(result.rows)).write.mode("errorifexists").parquet(f"{folder}/bookings")
    replies = booking_posts.post_replies(decoded, result)
    replies.write.mode("errorifexists").parquet(f"{folder}/replies")
    return spark.read.schema(replies.schema).parquet(f"{folder}/replies")


def offer_free_times(spark: SparkSession, root: str) -> DataFrame:
    """For each valid request whose car is taken, the next time that car is free for as long."""
    return free_gaps.offer_free_times(
        load_table(spark, root, "booking_requests"), load_table(spark, root, "bookings"),
        load_table(spark, root, "cars"), load_table(spark, root, "car_types"), load_table(spark, root, "users"))


def move_double_bookings(spark: SparkSession, root: str, as_of=AS_OF, out_dir: str | None = None) -> DataFrame:
    """Upcoming double bookings moved to free cars of the same type: writes ``bookings`` with the
    new cars and returns where each of them ends up, null if no car is free."""
    bookings = load_table(spark, root, "bookings")
    folder = output_folder(spark, "moved-bookings", out_dir)
    placed = cut_lineage(free_time.move_double_bookings(bookings, load_table(spark, root, "cars"), as_of))
    new_cars = placed.select(F.col("booking_id").alias("id"), F.col("car_id").alias("new_car_id"))
    moved = bookings.join(new_cars, "id", "left").withColumn("car_id", F.coalesce("new_car_id", "car_id"))
    moved.select(*bookings.columns).write.mode("errorifexists").parquet(f"{folder}/bookings")
    return placed


def offer_free_cars(spark: SparkSession, root: str) -> DataFrame:
    """For each valid request whose car is taken, the first free car of the same type."""
    return free_time.offer_free_cars(
        load_table(spark, root, "booking_requests"), load_table(spark, root, "bookings"),
        load_table(spark, root, "cars"), load_table(spark, root, "car_types"), load_table(spark, root, "users"))


def assign_drivers(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """A free driver for every upcoming booking that lacks one."""
    return free_time.assign_drivers(load_table(spark, root, "bookings"), load_table(spark, root, "drivers"), as_of)
