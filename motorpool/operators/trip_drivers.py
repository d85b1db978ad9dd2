"""Which driver record a roster trip means, as trips name their driver in free text, and trips whose
driver is out on a car booking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorpool.functions.clock import instant, strict_hms
from motorpool.functions.statuses import VISIBLE
from motorpool.operators.intervals import overlap_join

# Titles that may stand before a name, lower-cased.
TITLES = ("mr.", "ms.", "khun", "นาย", "นาง")


def compared_name(name: Column) -> Column:
    """The name in lower case, with single spaces and without one leading title."""
    spaced = F.regexp_replace(F.lower(name), r"\p{IsWhite_Space}+", " ")
    title = "|".join(t.replace(".", r"\.") for t in TITLES)
    return F.regexp_replace(F.trim(spaced), f"^({title}) ", "")


def link_trip_drivers(trips: DataFrame, drivers: DataFrame) -> DataFrame:
    """``trip_id, match, driver_id``: the driver whose compared name equals the trip's.

    Among namesakes the trip's plate decides, then its phone; a test that no namesake passes is
    skipped.  Drivers are counted per name, with and without plate and phone, before the join,
    so namesakes never multiply trips.
    """
    known = drivers.select("id", compared_name(F.col("name")).alias("_name"), "registration_plate", "phone").distinct()
    linked = trips.select("id", compared_name(F.col("driver_name")).alias("_name"), "registration_plate", "phone")
    # From the strictest test to the plain name.
    tests = [["registration_plate", "phone"], ["registration_plate"], ["phone"], []]
    for number, test in enumerate(tests):
        keys = ["_name", *test]
        counted = known.dropna(subset=keys).filter(F.col("_name") != "").groupBy(*keys).agg(
            F.struct(F.count(F.lit(1)).alias("drivers"), F.min("id").alias("id")).alias(f"_found{number}"))
        linked = linked.join(counted, keys, "left")
    found = F.coalesce(*[F.col(f"_found{number}") for number in range(len(tests))])
    one = found["drivers"] == 1
    return linked.select(
        F.col("id").alias("trip_id"),
        F.when(found.isNull(), "unknown").when(one, "linked").otherwise("ambiguous").alias("match"),
        F.when(one, found["id"]).alias("driver_id"))


# An hour, maybe a dot or colon, and two digits of minutes at the beginning of the text.
PICKUP_PATTERN = r"^\p{IsWhite_Space}*([01]?[0-9]|2[0-3])[.:]?([0-5][0-9])(?![0-9])"


def pickup_instant(day: Column, text: Column) -> Column:
    """The wall-clock pickup of a trip from its free-text time; null if the text has none."""
    hour, minute = (F.regexp_extract(text, PICKUP_PATTERN, group) for group in (1, 2))
    return F.when(hour != "", instant(day, F.concat(F.lpad(hour, 2, "0"), F.lit(":"), minute, F.lit(":00"))))


def roster_booking_clashes(trips: DataFrame, drivers: DataFrame, bookings: DataFrame) -> DataFrame:
    """``trip_id, booking_id, driver_id, pickup_at`` where a trip's driver has a booking at pickup time.

    Only trips linked to one driver and not cancelled count, and pending, confirmed or completed bookings.
    """
    linked = link_trip_drivers(trips, drivers).filter(F.col("match") == "linked").select("trip_id", "driver_id")
    pickups = trips.filter(F.coalesce(F.col("status") != "cancelled", F.lit(True))).select(
        F.col("id").alias("trip_id"), pickup_instant(F.col("trip_date"), F.col("pickup_time")).alias("pickup_at"))
    at = pickups.join(linked, "trip_id").withColumn("after", F.col("pickup_at") + F.expr("INTERVAL 1 MICROSECOND"))
    out = bookings.filter(F.col("status").isin(*VISIBLE)).select(
        "id", "driver_id", "start_date", "start_time", "end_date", "end_time").distinct().select(
        F.col("id").alias("booking_id"), "driver_id", instant(F.col("start_date"), strict_hms(F.col("start_time"))).alias("b_start"),
        instant(F.col("end_date"), strict_hms(F.col("end_time"))).alias("b_end"))
    return overlap_join(at, out, "driver_id", ("pickup_at", "after"), ("b_start", "b_end")).select(
        "trip_id", "booking_id", "driver_id", "pickup_at")
