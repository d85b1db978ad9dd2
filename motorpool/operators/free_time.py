"""Find a car or driver that is free for a whole interval.

Each interval asks for the next few members of its pool, and only the intervals that found all
of them busy ask for more, four times as many each round.  So most intervals meet a handful of
members, and neither a pool nor its busy times are ever gathered in one place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorpool.functions.clock import instant, strict_hms, wall_seconds
from motorpool.functions.statuses import BLOCKING
from motorpool.operators.admission import (
    blocking_intervals,
    double_bookings,
    refused_requests,
    within_envelope,
)
from motorpool.operators.first_come import first_come
from motorpool.operators.ids import assign_dense_ids
from motorpool.operators.intervals import overlapping
from motorpool.session import cut_lineage

FIRST_TRIES = 8


def place_in_pools(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``members`` (``pool``, ``member``) numbered by pool and member, and each pool's first
    number and size."""
    places = cut_lineage(assign_dense_ids(members.distinct(), ["pool", "member"], 0, id_col="place"))
    return places, places.groupBy("pool").agg(F.min("place").alias("first_place"), F.count(F.lit(1)).alias("size"))


def first_free(wanted: DataFrame, places: DataFrame, pools: DataFrame, busy: DataFrame,
               offset: Column | None = None) -> DataFrame:
    """``id, member``: the first member of the pool that is free from ``r_start`` to ``r_end``.

    ``wanted`` has ``id``, ``pool`` and that interval, ``busy`` has ``member``, ``b_start`` and
    ``b_end``.  The search starts at the pool's lowest member, or ``offset`` members later, and
    goes round.  Intervals without a free member are absent.
    """
    waiting = wanted.join(pools, "pool").withColumn("_offset", offset if offset is not None else F.lit(0))
    waiting = cut_lineage(waiting)
    found, tried, tries = None, 0, FIRST_TRIES
    while not waiting.isEmpty():
        last = F.least(F.lit(tried + tries), F.col("size")) - 1
        asked = waiting.withColumn("step", F.explode(F.sequence(F.lit(tried).cast("long"), last))).withColumn(
            "place", F.col("first_place") + F.pmod(F.col("_offset") + F.col("step"), F.col("size")))
        asked = asked.join(places.select("place", "member"), "place").select("id", "step", "member", "r_start", "r_end")
        met = overlapping(asked, busy, "member", ("r_start", "r_end"), ("b_start", "b_end"), literal_right=True)
        free = asked.join(met.select("id", "step").distinct(), ["id", "step"], "left_anti")
        first = free.groupBy("id").agg(F.min(F.struct("step", "member"))["member"].alias("member"))
        found = cut_lineage(first if found is None else found.unionByName(first))
        tried, tries = tried + tries, tries * 4
        waiting = waiting.filter(F.col("size") > tried).join(found, "id", "left_anti")
    return found if found is not None else wanted.select("id", F.lit(None).cast("long").alias("member")).limit(0)


def offer_free_cars(requests: DataFrame, bookings: DataFrame, cars: DataFrame, car_types: DataFrame,
                    users: DataFrame) -> DataFrame:
    """``request_id, offered_car_id`` for every valid request whose car is taken: the lowest
    available car of the same type that no stored booking blocks, or null."""
    types = cars.select(F.col("id").alias("car_id"), F.col("car_type_id").alias("pool")).distinct()
    refused = cut_lineage(
        refused_requests(requests, bookings, cars, car_types, users).join(types, "car_id")
        .select(F.col("request_id").alias("id"), "pool", "r_start", "r_end"))
    places, pools = place_in_pools(
        cars.filter("available").select(F.col("car_type_id").alias("pool"), F.col("id").alias("member")))
    busy = cut_lineage(blocking_intervals(within_envelope(bookings, requests)).select(
        F.col("car_id").alias("member"), "b_start", "b_end"))
    offers = first_free(refused, places, pools, busy)
    return refused.join(offers, "id", "left").select(
        F.col("id").alias("request_id"), F.col("member").alias("offered_car_id"))


def _timed(bookings: DataFrame, member: str) -> DataFrame:
    """Distinct blocking bookings that take time: ``id``, their ``member``, and their interval as
    instants (``r_start``, ``r_end``) and in seconds (``start``, ``end``)."""
    spans = bookings.filter(F.col("status").isin(*BLOCKING)).select(
        "id", F.col(member).alias("member"), "start_date", "start_time", "end_date", "end_time").distinct()
    start, end = strict_hms(F.col("start_time")), strict_hms(F.col("end_time"))
    return spans.select(
        "id", "member", instant(F.col("start_date"), start).alias("r_start"),
        instant(F.col("end_date"), end).alias("r_end"), wall_seconds(F.col("start_date"), start).alias("start"),
        wall_seconds(F.col("end_date"), end).alias("end"),
    ).filter(F.col("r_end") > F.col("r_start"))


def _as_busy(spans: DataFrame) -> DataFrame:
    return spans.select("member", F.col("r_start").alias("b_start"), F.col("r_end").alias("b_end"))


def _earliest_first(picks: DataFrame) -> DataFrame:
    """Ids of the ``picks`` that get their ``member``, judged by start and id."""
    return first_come(picks.select(
        F.col("member").alias("resource"), F.col("id").alias("request_id"), F.col("start").alias("judged_at"),
        F.lit(False).alias("repeat"), "start", "end")).filter("granted").select(F.col("request_id").alias("id"))


def share_out(wanted: DataFrame, members: DataFrame, busy: DataFrame) -> DataFrame:
    """``id, member``: a free member of its pool for every interval, as long as there is one.

    Each round, every waiting interval picks a free member, starting at one drawn from its id so
    that few pick the same one, and the earliest of those that clash gets it.  An interval is
    absent only when all members of its pool are busy at some time of it.
    """
    places, pools = place_in_pools(members)
    given, waiting, turn = wanted.select("id", F.lit(None).cast("long").alias("member")).limit(0), wanted, 0
    while True:
        drawn = F.pmod(F.xxhash64("id", F.lit(turn)), F.col("size"))
        picks = cut_lineage(waiting.join(first_free(waiting, places, pools, busy, drawn), "id"))
        if picks.isEmpty():
            return given
        granted = _earliest_first(picks)
        won = picks.join(granted, "id", "left_semi")
        given = cut_lineage(given.unionByName(won.select("id", "member")))
        busy = cut_lineage(busy.unionByName(_as_busy(won)))
        waiting, turn = picks.join(granted, "id", "left_anti").drop("member"), turn + 1


def _first_second(as_of: dt.datetime) -> int:
    return int(as_of.replace(tzinfo=dt.timezone.utc).timestamp())


def assign_drivers(bookings: DataFrame, drivers: DataFrame, as_of: dt.datetime) -> DataFrame:
    """``booking_id, driver_id`` for every blocking booking from ``as_of`` on that has no driver.

    A booking stays without a driver only when all available drivers are busy at some time of it.
    """
    spans, first = _timed(bookings, "driver_id"), _first_second(as_of)
    upcoming = cut_lineage(spans.filter(F.col("member").isNull() & (F.col("start") >= first)).drop("member")
                           .withColumn("pool", F.lit(0)))
    busy = cut_lineage(_as_busy(spans.filter(F.col("member").isNotNull() & (F.col("end") > first))))
    available = drivers.filter("available").select(F.lit(0).alias("pool"), F.col("id").alias("member"))
    return upcoming.join(share_out(upcoming, available, busy), "id", "left").select(
        F.col("id").alias("booking_id"), F.col("member").alias("driver_id"))


def move_double_bookings(bookings: DataFrame, cars: DataFrame, as_of: dt.datetime) -> DataFrame:
    """``booking_id, car_id`` for every double-booked booking of a known car from ``as_of`` on.

    On each car, bookings that can't move stay, and of the others the earliest that fit beside
    them.  The rest move to available cars of the same type, or get null when none is free.
    """
    types = cars.select(F.col("id").alias("member"), F.col("car_type_id").alias("pool"))
    paired = double_bookings(bookings).select(F.explode(F.array("first_id", "second_id")).alias("id")).distinct()
    spans, first = cut_lineage(_timed(bookings, "car_id")), _first_second(as_of)
    open_ones = cut_lineage(
        spans.filter(F.col("start") >= first).join(paired, "id", "left_semi").join(types, "member"))
    fixed = cut_lineage(_as_busy(spans.filter(F.col("end") > first).join(open_ones, "id", "left_anti")))
    blocked = overlapping(open_ones, fixed, "member", ("r_start", "r_end"), ("b_start", "b_end")).select("id").distinct()
    staying = cut_lineage(_earliest_first(open_ones.join(blocked, "id", "left_anti")))
    stays = open_ones.join(staying, "id", "left_semi")
    moving = cut_lineage(open_ones.join(staying, "id", "left_anti").drop("member"))
    available = cars.filter("available").select(F.col("car_type_id").alias("pool"), F.col("id").alias("member"))
    moved = share_out(moving, available, cut_lineage(fixed.unionByName(_as_busy(stays))))
    placed = stays.select("id", "member").unionByName(moved)
    return open_ones.select("id").join(placed, "id", "left").select(
        F.col("id").alias("booking_id"), F.col("member").alias("car_id"))
