"""Booking admission: validation, durations, conflicts, snapshots, recurrence and the
order-dependent acceptance of a whole batch of requests.

Acceptance depends on order: a request conflicts with stored blocking bookings and with
every slot (base and weekly repeats) of *earlier accepted* requests of the same car.  If A
blocks B and B blocks C, A and C are accepted, so a plain self-join would be wrong.

1. Validation and the stored-booking conflict are order-free: a ``when`` chain and a
   bucketed interval semi-join.
2. The remaining requests are judged in order, car by car and week by week (see
   ``first_come``).
3. Accepted slots get dense ids in judging order then slot order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorpool.functions.clock import (
    instant,
    normalize_clock,
    parse_iso_date,
    started_days,
    strict_hms,
    wall_seconds,
    weekday_sunday0,
)
from motorpool.functions.statuses import BLOCKING
from motorpool.functions.text import blank, or_default
from motorpool.operators.first_come import first_come
from motorpool.operators.ids import assign_dense_ids, next_id_after
from motorpool.operators.intervals import overlap_join, overlapping
from motorpool.session import cut_lineage
from motorpool.sources.schemas import BOOKINGS

RECURRENCE_WEEKS = 8

# Outcomes, in the order the checks apply.
MISSING_FIELD = "missing_field"
MISSING_DRIVER = "missing_driver"
UNKNOWN_CAR = "unknown_car"
BAD_INTERVAL = "bad_interval"
UNKNOWN_USER = "unknown_user"
CONFLICT = "conflict"
ACCEPTED = "accepted"


# ---------------------------------------------------------------- parsing and validation

def with_request_interval(requests: DataFrame) -> DataFrame:
    """Adds parsed ``sd``/``ed`` dates, ``st``/``et`` ``HH:mm:ss`` times and the
    ``start_ts``/``end_ts`` instants of the base slot (null when unparseable)."""
    return (
        requests.withColumn("sd", parse_iso_date(F.col("start_date")))
        .withColumn("ed", parse_iso_date(F.col("end_date")))
        .withColumn("st", normalize_clock(F.col("start_time")))
        .withColumn("et", normalize_clock(F.col("end_time")))
        .withColumn("start_ts", instant(F.col("sd"), F.col("st")))
        .withColumn("end_ts", instant(F.col("ed"), F.col("et")))
    )


def valid_interval(start_ts: str = "start_ts", end_ts: str = "end_ts") -> Column:
    return F.col(start_ts).isNotNull() & F.col(end_ts).isNotNull() & (F.col(end_ts) > F.col(start_ts))


def known_cars(cars: DataFrame, car_types: DataFrame) -> DataFrame:
    """Ids of cars whose type exists (the inner join the booking form resolves a car with)."""
    types = car_types.select(F.col("id").alias("car_type_id")).distinct()
    return cars.join(types, "car_type_id", "left_semi").select(F.col("id").alias("car_id")).distinct()


def validate_requests(requests: DataFrame, cars: DataFrame, car_types: DataFrame, users: DataFrame) -> DataFrame:
    """Every distinct request with ``failure``: the first failed check, or null when valid."""
    reqs = with_request_interval(requests.dropDuplicates(["request_id"]))
    car_ok = known_cars(cars, car_types).withColumn("_car_known", F.lit(True))
    user_ok = users.select(F.col("id").alias("user_id")).distinct().withColumn("_user_known", F.lit(True))
    tagged = reqs.join(car_ok, "car_id", "left").join(user_ok, "user_id", "left")
    missing = (
        F.col("car_id").isNull() | (F.col("car_id") == 0)
        | blank(F.col("start_date")) | blank(F.col("start_time"))
        | blank(F.col("end_date")) | blank(F.col("end_time"))
        | blank(F.col("pickup_location"))
    )
    failure = (
        F.when(missing, F.lit(MISSING_FIELD))
        .when(F.col("driver_id").isNull() | (F.col("driver_id") == 0), F.lit(MISSING_DRIVER))
        .when(F.col("_car_known").isNull(), F.lit(UNKNOWN_CAR))
        .when(~valid_interval(), F.lit(BAD_INTERVAL))
        .when(F.col("_user_known").isNull(), F.lit(UNKNOWN_USER))
    )
    return tagged.withColumn("failure", failure).drop("_car_known", "_user_known")


def with_duration(bookings: DataFrame) -> DataFrame:
    """Distinct bookings with wall-clock ``start_ts``/``end_ts`` and started 24-hour periods."""
    unique = bookings.select("id", "start_date", "start_time", "end_date", "end_time").distinct()
    start_ts = instant(F.col("start_date"), strict_hms(F.col("start_time")))
    end_ts = instant(F.col("end_date"), strict_hms(F.col("end_time")))
    return unique.select(
        "id",
        start_ts.alias("start_ts"),
        end_ts.alias("end_ts"),
        F.when(start_ts.isNotNull() & end_ts.isNotNull(), started_days(start_ts, end_ts)).alias("duration_days"),
    )


def blocking_intervals(bookings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Distinct pending or confirmed bookings with parseable instants: ``id, car_id, b_start, b_end``
    and the columns to ``keep``."""
    rows = bookings.filter(F.col("status").isin(*BLOCKING)).select(
        "id", "car_id", "start_date", "start_time", "end_date", "end_time", *keep).distinct()
    return rows.select(
        "id", "car_id", *keep,
        instant(F.col("start_date"), strict_hms(F.col("start_time"))).alias("b_start"),
        instant(F.col("end_date"), strict_hms(F.col("end_time"))).alias("b_end"),
    ).filter(F.col("b_start").isNotNull() & F.col("b_end").isNotNull())


def checkable_requests(requests: DataFrame) -> DataFrame:
    """Distinct requests with a car and a valid interval: ``request_id, car_id, r_start, r_end``."""
    reqs = with_request_interval(requests.dropDuplicates(["request_id"]))
    return reqs.filter(F.col("car_id").isNotNull() & valid_interval()).select(
        "request_id", "car_id", F.col("start_ts").alias("r_start"), F.col("end_ts").alias("r_end"))


def within_envelope(bookings: DataFrame, requests: DataFrame) -> DataFrame:
    """Stored bookings that can overlap some request at all: those ending on or after the
    earliest requested start date and starting on or before the latest requested end date.

    The envelope is one scalar subquery over the raw requests (a partial aggregate, no
    shuffle), so a batch of new requests does not bucket years of booking history into
    the interval join.  Unparseable dates are ignored; a wider envelope only keeps more
    rows, never fewer.
    """
    env = requests.select(F.struct(
        F.min(parse_iso_date(F.col("start_date"))).alias("lo"),
        F.max(parse_iso_date(F.col("end_date"))).alias("hi"),
    )).scalar()
    return bookings.filter((F.col("end_date") >= env.getField("lo")) & (F.col("start_date") <= env.getField("hi")))


def booking_conflicts(requests: DataFrame, bookings: DataFrame) -> DataFrame:
    """(request, stored blocking booking) pairs of one car whose half-open intervals overlap."""
    checkable = checkable_requests(requests)
    stored = blocking_intervals(within_envelope(bookings, requests))
    pairs = overlap_join(checkable, stored, "car_id", ("r_start", "r_end"), ("b_start", "b_end"), literal_right=True)
    return pairs.select("request_id", F.col("id").alias("booking_id"), "car_id")


def free_requests(requests: DataFrame, bookings: DataFrame) -> DataFrame:
    """Checkable requests that no stored blocking booking of their car overlaps."""
    checkable = checkable_requests(requests)
    return checkable.join(taken_requests(checkable, requests, bookings), "request_id", "left_anti").select("request_id", "car_id")


def taken_requests(checkable: DataFrame, requests: DataFrame, bookings: DataFrame) -> DataFrame:
    """Ids of the checkable requests that some stored blocking booking overlaps.

    If ``bookings`` holds versions, each valid from ``valid_from`` up to ``valid_to`` (null: open),
    a request only meets those of the moment ``asked_at`` it was made.
    """
    near = within_envelope(bookings, requests)
    valid = None
    if "valid_from" in bookings.columns:
        valid = ((F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("asked_at")))
                 & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("asked_at"))))
    stored = blocking_intervals(near, ["valid_from", "valid_to"] if valid is not None else [])
    return overlapping(checkable, stored, "car_id", ("r_start", "r_end"), ("b_start", "b_end"), extra=valid,
                       literal_right=True).select("request_id").distinct()


def refused_requests(requests: DataFrame, bookings: DataFrame, cars: DataFrame, car_types: DataFrame,
                     users: DataFrame) -> DataFrame:
    """Valid requests whose car is taken by a stored booking: ``request_id, car_id, r_start, r_end``."""
    valid = validate_requests(requests, cars, car_types, users).filter(F.col("failure").isNull()).select(
        "request_id", "car_id", F.col("start_ts").alias("r_start"), F.col("end_ts").alias("r_end"))
    return valid.join(taken_requests(valid, requests, bookings), "request_id", "left_semi")


def double_bookings(bookings: DataFrame) -> DataFrame:
    """Pairs of distinct blocking bookings of one car whose half-open intervals overlap."""
    blocking = blocking_intervals(bookings)
    first = blocking.select(F.col("id").alias("first_id"), "car_id", F.col("b_start").alias("a_start"),
                            F.col("b_end").alias("a_end"))
    second = blocking.select(F.col("id").alias("second_id"), "car_id", "b_start", "b_end")
    pairs = overlap_join(first, second, "car_id", ("a_start", "a_end"), ("b_start", "b_end"),
                         extra=F.col("first_id") < F.col("second_id"))
    return pairs.select("car_id", "first_id", "second_id")


def driver_double_assignments(bookings: DataFrame) -> DataFrame:
    """Pairs of blocking bookings that give one driver overlapping intervals.  Admission only
    checks the car, so a driver can be booked twice at once; this audit lists those pairs."""
    rows = bookings.filter(F.col("status").isin(*BLOCKING) & F.col("driver_id").isNotNull()).select(
        "id", "driver_id", "start_date", "start_time", "end_date", "end_time").distinct()
    spans = rows.select(
        "id", "driver_id",
        instant(F.col("start_date"), strict_hms(F.col("start_time"))).alias("s"),
        instant(F.col("end_date"), strict_hms(F.col("end_time"))).alias("e"),
    ).filter(F.col("s").isNotNull() & F.col("e").isNotNull())
    first = spans.select(F.col("id").alias("first_id"), "driver_id", F.col("s").alias("a_start"), F.col("e").alias("a_end"))
    second = spans.select(F.col("id").alias("second_id"), "driver_id", F.col("s").alias("b_start"), F.col("e").alias("b_end"))
    pairs = overlap_join(first, second, "driver_id", ("a_start", "a_end"), ("b_start", "b_end"),
                         extra=F.col("first_id") < F.col("second_id"))
    return pairs.select("driver_id", "first_id", "second_id")


# ---------------------------------------------------------------- snapshots and recurrence

def enrich_requests(requests: DataFrame, cars: DataFrame, car_types: DataFrame, drivers: DataFrame,
                    users: DataFrame) -> DataFrame:
    """Snapshot names and defaults an inserted booking would carry; requests whose car (with
    an existing type) or user is unknown are dropped, an unknown driver gives nulls."""
    reqs = requests.dropDuplicates(["request_id"])
    car = cars.select(F.col("id").alias("car_id"), F.col("name").alias("car_name"),
                      F.col("car_type_id"))
    types = car_types.select(F.col("id").alias("car_type_id"), F.col("name").alias("car_type_name"),
                                         F.col("icon").alias("car_type_icon"))
    driver = drivers.select(F.col("id").alias("driver_id"), F.col("id").alias("_driver_id"),
                            F.col("name").alias("driver_name"))
    user = users.select(F.col("id").alias("user_id"), F.col("name").alias("user_name"),
                        F.col("email").alias("user_email"))
    joined = (
        reqs.join(car, "car_id", "inner")
        .join(types, "car_type_id", "inner")
        .join(user, "user_id", "inner")
        .join(driver, "driver_id", "left")
    )
    return joined.select(
        "*",
        F.col("_driver_id").alias("snap_driver_id"),
        or_default(F.col("dropoff_location"), F.col("pickup_location")).alias("snap_dropoff"),
        or_default(F.col("notes"), F.lit("")).alias("snap_notes"),
    )


def slot_count(recurring: Column, days: Column) -> Column:
    """1, or 1 + 8 per listed weekday (repeats kept) for a recurring request."""
    repeats = F.when(recurring & days.isNotNull() & (F.size(days) > 0), F.size(days)).otherwise(0)
    return (F.lit(1) + F.lit(RECURRENCE_WEEKS) * repeats).cast("int")


def expand_slots(requests: DataFrame, start: str = "sd", end: str = "ed") -> DataFrame:
    """One row per slot: slot 0 is the request's own dates; a recurring request adds, for
    weeks 1..8 and each listed weekday in list order, a slot shifted by
    ``(d - weekday(start) + 7) % 7 + 7w`` days.  Adds ``slot_no``, ``slot_start``, ``slot_end``."""
    n = F.when(F.col("recurring") & F.col("recurring_days").isNotNull(), F.size("recurring_days")).otherwise(0)
    base = requests.select("*", F.lit(0).alias("slot_no"), F.lit(0).alias("_shift"))
    listed = (
        requests.filter(n > 0)
        .select("*", F.posexplode("recurring_days").alias("_pos", "_dow"), F.size("recurring_days").alias("_n"))
        .withColumn("_week", F.explode(F.sequence(F.lit(1), F.lit(RECURRENCE_WEEKS))))
        .withColumn("slot_no", (F.lit(1) + (F.col("_week") - 1) * F.col("_n") + F.col("_pos")).cast("int"))
        .withColumn("_shift", (F.col("_dow") - weekday_sunday0(F.col(start)) + 7) % 7 + 7 * F.col("_week"))
        .drop("_pos", "_dow", "_n", "_week")
    )
    return (
        base.unionByName(listed)
        .withColumn("slot_start", F.date_add(F.col(start), F.col("_shift")))
        .withColumn("slot_end", F.date_add(F.col(end), F.col("_shift")))
        .drop("_shift")
    )


def expand_recurrence(requests: DataFrame) -> DataFrame:
    """Base and weekly repeat dates of every request whose dates parse."""
    reqs = requests.dropDuplicates(["request_id"]).withColumn("sd", parse_iso_date(F.col("start_date"))) \
        .withColumn("ed", parse_iso_date(F.col("end_date"))).filter(F.col("sd").isNotNull() & F.col("ed").isNotNull())
    return expand_slots(reqs).select("request_id", "slot_no", F.col("slot_start").alias("start_date"),
                                     F.col("slot_end").alias("end_date"))


# ---------------------------------------------------------------- batch admission

@dataclass
class Admission:
    outcomes: DataFrame  # request_id, outcome, first_booking_id, slots
    rows: DataFrame  # one row per inserted slot, booking columns plus request_id and slot_no


def judge_requests(requests: DataFrame, bookings: DataFrame, cars: DataFrame, car_types: DataFrame,
                   users: DataFrame, order_by: str = "requested_at") -> DataFrame:
    """Every distinct request with its parsed interval and its ``outcome``, judged in
    ``(order_by, request_id)`` order against stored and newly accepted bookings.

    ``bookings`` may hold the versions each booking went through (see ``taken_requests``).
    """
    validated = cut_lineage(validate_requests(requests, cars, car_types, users))
    valid = validated.filter(F.col("failure").isNull())
    checkable = valid.select("request_id", "car_id", F.col("start_ts").alias("r_start"), F.col("end_ts").alias("r_end"),
                             F.col(order_by).alias("asked_at"))
    slots = expand_slots(valid.join(taken_requests(checkable, requests, bookings), "request_id", "left_anti"))
    decided = first_come(slots.select(
        F.col("car_id").alias("resource"), "request_id", F.col(order_by).alias("judged_at"),
        (F.col("slot_no") > 0).alias("repeat"), wall_seconds(F.col("slot_start"), F.col("st")).alias("start"),
        wall_seconds(F.col("slot_end"), F.col("et")).alias("end")))
    outcome = F.coalesce(F.col("failure"), F.when(F.col("granted"), F.lit(ACCEPTED)).otherwise(F.lit(CONFLICT)))
    return validated.join(decided, "request_id", "left").withColumn("outcome", outcome).drop("failure", "granted")


def admit_bookings(requests: DataFrame, bookings: DataFrame, cars: DataFrame, car_types: DataFrame,
                   drivers: DataFrame, users: DataFrame, order_by: str = "requested_at",
                   first_id: Column | int | None = None) -> Admission:
    """Judge every distinct request (see ``judge_requests``); accepted ones insert their slots
    as pending bookings, with ids from ``first_id`` or after the highest of ``bookings``."""
    judged = cut_lineage(judge_requests(requests, bookings, cars, car_types, users, order_by))
    accepted = judged.filter(F.col("outcome") == ACCEPTED).drop("outcome")
    accepted_slots = expand_slots(enrich_requests(accepted, cars, car_types, drivers, users))
    start = first_id if first_id is not None else next_id_after(bookings)
    numbered = assign_dense_ids(accepted_slots, [order_by, "request_id", "slot_no"], start)
    rows = numbered.select(
        "id", "request_id", "slot_no", "car_id", "car_name", "car_type_id", "car_type_name", "car_type_icon",
        F.col("snap_driver_id").alias("driver_id"), "driver_name", "user_id", "user_name", "user_email",
        F.col("slot_start").alias("start_date"), F.col("st").alias("start_time"),
        F.col("slot_end").alias("end_date"), F.col("et").alias("end_time"),
        started_days(F.col("start_ts"), F.col("end_ts")).alias("days"),
        "pickup_location", F.col("snap_dropoff").alias("dropoff_location"), F.col("snap_notes").alias("notes"),
        F.lit("pending").alias("status"), F.col("requested_at").alias("created_at"),
    )

    first_ids = rows.filter(F.col("slot_no") == 0).select("request_id", F.col("id").alias("first_booking_id"))
    outcomes = judged.join(first_ids, "request_id", "left").select(
        "request_id", "outcome", "first_booking_id",
        F.when(F.col("outcome") == ACCEPTED, slot_count(F.col("recurring"), F.col("recurring_days")))
        .otherwise(0).cast("int").alias("slots"),
    )
    return Admission(outcomes=outcomes, rows=rows)


def as_booking_rows(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Admitted slot rows in the bookings table's column order (``updated_at`` = ``created_at``),
    followed by the columns to ``keep``."""
    return rows.withColumn("updated_at", F.col("created_at")).select(*BOOKINGS.names, *keep)


def outcome_mix(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Requests per Monday week of request (UTC) and outcome, and each outcome's share of
    the week, from an admission result.  The window is per week over a few outcome rows."""
    from pyspark.sql import Window

    from motorpool.functions.clock import monday_of

    utc_day = F.date_from_unix_date(F.floor(F.unix_micros("requested_at") / F.lit(86_400_000_000)).cast("int"))
    weeks = requests.select("request_id", "requested_at").distinct().select(
        "request_id", monday_of(utc_day).alias("week_start"))
    counts = outcomes.join(weeks, "request_id").groupBy("week_start", "outcome").agg(
        F.count(F.lit(1)).alias("requests"))
    week_total = F.sum("requests").over(Window.partitionBy("week_start"))
    return counts.withColumn("share", F.round(F.col("requests") / week_total, 4))
