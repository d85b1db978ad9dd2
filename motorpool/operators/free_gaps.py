"""When a car is next free for as long as asked.

A car can be taken from the end of some booking until the earliest start among the bookings that
end later.  These stretches are kept in a tree over time: days of one car, then 64 days, 64 times
64 days and so on, each with the longest stretch of every part.  A search climbs from the day
asked for until a later part holds a long enough stretch, then descends to the first one.  So a
request meets a few small nodes, however long the car stays busy, and no task needs all bookings
of one car.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorpool.operators.admission import blocking_intervals, refused_requests
from motorpool.session import cut_lineage

DAY_SECONDS = 86_400
# Days are counted from the year 0, so four levels of 64 parts reach beyond the year 9999.
DAYS_BEFORE_1970 = 719_528
LEVELS = 4
PART_BITS = 6
FOREVER = 2**62


def _epoch() -> Column:
    return F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def _seconds(ts: str) -> Column:
    return F.timestamp_diff("SECOND", _epoch(), F.col(ts))


def _moment(seconds: Column) -> Column:
    days = F.floor(seconds / DAY_SECONDS).cast("int")
    return _epoch() + F.make_dt_interval(days, F.lit(0), F.lit(0), F.pmod(seconds, F.lit(DAY_SECONDS)))


def _day(seconds: Column) -> Column:
    return F.floor(seconds / DAY_SECONDS) + DAYS_BEFORE_1970


def _part(day: Column, level: Column) -> Column:
    """The part of a level that holds the day; a part of level 0 is the day itself."""
    return F.call_function("shiftright", day, (level * PART_BITS).cast("int"))


def free_stretches(busy: DataFrame) -> DataFrame:
    """``car_id, day, at, room``: the seconds a car stays free from the end ``at`` of a booking.

    ``busy`` has ``car_id`` and ``start`` and ``end`` in seconds.  A booking that ends before it
    starts only blocks intervals that reach over both its ends, so stretches may then overlap.
    """
    ends = busy.groupBy("car_id", F.col("end").alias("at")).agg(F.min("start").alias("start")).withColumn(
        "day", _day(F.col("at")))
    later_days = Window.partitionBy("car_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = ends.groupBy("car_id", "day").agg(F.min("start").alias("start")).select(
        "car_id", "day", F.min("start").over(later_days).alias("later"))
    same_day = Window.partitionBy("car_id", "day").orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, -1)
    until = F.least(F.min("start").over(same_day), F.col("later"))
    return ends.join(days, ["car_id", "day"]).select(
        "car_id", "day", "at", F.coalesce(until - F.col("at"), F.lit(FOREVER)).alias("room")).filter("room > 0")


def stretch_tree(stretches: DataFrame) -> DataFrame:
    """``car_id, level, block, parts``: for each block of time its parts in order, with the longest
    stretch that begins in each; the parts of a day are the stretches themselves."""
    days = stretches.groupBy("car_id", "day").agg(F.max("room").alias("room"))
    level = F.col("level")
    above = days.withColumn("level", F.explode(F.sequence(F.lit(1), F.lit(LEVELS)))).select(
        "car_id", "level", _part(F.col("day"), level).alias("block"), _part(F.col("day"), level - 1).alias("at"), "room")
    above = above.groupBy("car_id", "level", "block", "at").agg(F.max("room").alias("room"))
    lowest = stretches.select("car_id", F.lit(0).alias("level"), F.col("day").alias("block"), "at", "room")
    return lowest.unionByName(above).groupBy("car_id", "level", "block").agg(
        F.sort_array(F.collect_list(F.struct("at", "room"))).alias("parts"))


def next_free(wanted: DataFrame, tree: DataFrame) -> DataFrame:
    """``id, at``: the first end of a booking after ``start`` from which the car is free for ``length``.

    ``wanted`` has ``id``, ``car_id``, ``start`` and ``length`` in seconds.
    """
    def first_fit(parts: Column) -> Column:
        return F.get(F.filter(parts, lambda part: part["room"] >= F.col("length")), F.lit(0))["at"]

    level, day = F.col("level"), _day(F.col("start"))
    asked = wanted.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS)))).withColumns({
        "block": _part(day, level), "own": F.when(level == 0, F.col("start")).otherwise(_part(day, F.greatest(level - 1, F.lit(0))))})
    later = F.filter("parts", lambda part: part["at"] > F.col("own"))
    found = (
        asked.join(tree, ["car_id", "level", "block"]).withColumn("at", first_fit(later)).filter(F.col("at").isNotNull())
        .groupBy("id", "car_id", "length").agg(F.min(F.struct("level", "at")).alias("hit"))
        .select("id", "car_id", "length", "hit.*")
    )
    below = tree.select("car_id", (level + 1).alias("level"), F.col("block").alias("at"), "parts")
    for _ in range(LEVELS):
        found = found.join(below, ["car_id", "level", "at"], "left").select(
            "id", "car_id", "length", F.when(F.col("parts").isNull(), level).otherwise(level - 1).alias("level"),
            F.coalesce(first_fit(F.col("parts")), F.col("at")).alias("at"))
    return found.select("id", "at")


def offer_free_times(requests: DataFrame, bookings: DataFrame, cars: DataFrame, car_types: DataFrame,
                     users: DataFrame) -> DataFrame:
    """``request_id, free_from, free_until`` for every valid request whose car is taken: the next
    time at which no stored booking blocks that car for as long as asked."""
    refused = cut_lineage(refused_requests(requests, bookings, cars, car_types, users))
    wanted = refused.select(F.col("request_id").alias("id"), "car_id", _seconds("r_start").alias("start"),
                            (_seconds("r_end") - _seconds("r_start")).alias("length"))
    earliest = refused.select(F.min("r_start")).scalar()
    busy = blocking_intervals(bookings).filter(F.col("b_end") > earliest).join(
        refused.select("car_id").distinct(), "car_id", "left_semi")
    tree = cut_lineage(stretch_tree(free_stretches(
        busy.select("car_id", _seconds("b_start").alias("start"), _seconds("b_end").alias("end")))))
    offers = next_free(wanted, tree).select(F.col("id").alias("request_id"), _moment(F.col("at")).alias("free_from"))
    return refused.join(offers, "request_id").select(
        "request_id", "free_from", (F.col("free_from") + (F.col("r_end") - F.col("r_start"))).alias("free_until"))
