"""Usage analytics over the bookings snapshot: rankings, peak hours, status mix, trends, totals.

Every operator filters first (the filters reach the Parquet scan), projects the columns
it needs, then removes repeated booking rows with ``distinct`` and aggregates.  Rows that
share a booking id are identical copies, so a plain ``distinct`` (a hash aggregate,
combined map-side) is exact, and filtering before it gives the same result with less data;
keeping "the first row per id" instead would plan a sort-based aggregate over every
column.  The aggregates are counts and sums, planned as partial plus final hash
aggregates, so a hot group is combined map-side before the shuffle.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorpool.functions.clock import day_literal, monday_of, utc_instant
from motorpool.functions.statuses import BOOKING_STATUSES, USED

DEFAULT_RANGE_DAYS = 30
TREND_DAYS = 56
TOP_K = 8
TRIP_DATE_LIMIT = 90


def parse_range_days(text: str | int | None) -> int:
    """The look-back parameter as the dashboard reads it: leading integer digits, where a
    missing, non-numeric or zero value becomes 30 and a negative value is kept."""
    if isinstance(text, int):
        return text or DEFAULT_RANGE_DAYS
    match = re.match(r"^\s*([+-]?\d+)", text or "")
    value = int(match.group(1)) if match else 0
    return value or DEFAULT_RANGE_DAYS


def _recent(bookings: DataFrame, as_of: dt.datetime, range_days: int) -> DataFrame:
    cutoff = as_of - dt.timedelta(days=range_days)
    return bookings.filter(F.col("created_at") >= utc_instant(cutoff))


def top_cars(bookings: DataFrame, as_of: dt.datetime, range_days: int = DEFAULT_RANGE_DAYS,
             k: int = TOP_K) -> DataFrame:
    """The ``k`` snapshot car names with the most recent used bookings, and their booked days."""
    used = _recent(bookings.filter(F.col("status").isin(*USED)), as_of, range_days)
    return (
        used.select("id", "car_name", "days").distinct()
        .groupBy("car_name")
        .agg(F.count(F.lit(1)).alias("bookings"), F.sum("days").cast("long").alias("total_days"))
        .orderBy(F.desc("bookings"), F.asc("car_name"))
        .limit(k)
    )


def top_drivers(bookings: DataFrame, as_of: dt.datetime, range_days: int = DEFAULT_RANGE_DAYS,
                k: int = TOP_K) -> DataFrame:
    """The ``k`` snapshot driver names with the most recent used bookings (``trips`` counts bookings)."""
    used = _recent(bookings.filter(F.col("status").isin(*USED) & F.col("driver_name").isNotNull()),
                   as_of, range_days)
    return (
        used.select("id", "driver_name").distinct()
        .groupBy("driver_name")
        .agg(F.count(F.lit(1)).alias("trips"))
        .orderBy(F.desc("trips"), F.asc("driver_name"))
        .limit(k)
    )


def peak_hours(bookings: DataFrame, as_of: dt.datetime, range_days: int = DEFAULT_RANGE_DAYS) -> DataFrame:
    """Recent bookings of any status per start hour; hours without bookings are absent."""
    hour = F.split_part(F.col("start_time"), F.lit(":"), F.lit(1)).try_cast("int")
    recent = _recent(bookings.filter(F.col("start_time").isNotNull()), as_of, range_days)
    return (
        recent.select("id", "start_time").distinct()
        .groupBy(hour.alias("hour"))
        .agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy("hour")
    )


def status_breakdown(bookings: DataFrame, as_of: dt.datetime, range_days: int = DEFAULT_RANGE_DAYS) -> DataFrame:
    """Recent bookings per status value exactly as stored; no zero rows."""
    recent = _recent(bookings, as_of, range_days)
    return (
        recent.select("id", "status").distinct()
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy("status")
    )


def weekly_trend(bookings: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Bookings per Monday week of their start date, from 56 days before today onward."""
    today = as_of.astimezone(dt.timezone.utc).date() if as_of.tzinfo else as_of.date()
    since = bookings.filter(F.col("start_date") >= day_literal(today - dt.timedelta(days=TREND_DAYS)))
    return (
        since.select("id", "start_date").distinct()
        .groupBy(monday_of(F.col("start_date")).alias("week_start"))
        .agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy("week_start")
    )


def status_totals(bookings: DataFrame) -> DataFrame:
    """One row: all distinct bookings and the count of each of the four statuses (zero-filled)."""
    unique = bookings.select("id", "status").distinct()
    counts = [F.count_if(F.col("status") == F.lit(s)).alias(s) for s in BOOKING_STATUSES]
    return unique.agg(F.count(F.lit(1)).alias("total_bookings"), *counts)


def _count_ids(table: DataFrame):
    return table.select(F.count_distinct("id")).scalar()


def dashboard_stats(bookings: DataFrame, cars: DataFrame, drivers: DataFrame, car_types: DataFrame,
                    trips: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The admin dashboard row: status totals plus fleet sizes and today's roster trips.

    The extra counts are scalar subqueries over one-row aggregates, so no join is planned.
    """
    today = as_of.astimezone(dt.timezone.utc).date() if as_of.tzinfo else as_of.date()
    trips_today = trips.filter(F.col("trip_date") == day_literal(today)).select(F.count(F.lit(1))).scalar()
    return status_totals(bookings).select(
        "*",
        _count_ids(cars).alias("total_cars"),
        _count_ids(drivers).alias("total_drivers"),
        _count_ids(car_types).alias("total_car_types"),
        trips_today.alias("trips_today"),
    )


def trip_dates(trips: DataFrame, k: int = TRIP_DATE_LIMIT) -> DataFrame:
    """Trip counts of the ``k`` latest dates that have trips, with the date as text."""
    return (
        trips.groupBy("trip_date").agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy(F.desc("trip_date"))
        .limit(k)
        .select(F.date_format("trip_date", "yyyy-MM-dd").alias("trip_date"), "cnt")
    )


def fleet_availability(cars: DataFrame, drivers: DataFrame, car_types: DataFrame) -> DataFrame:
    """One row: cars and drivers flagged available, and the number of car types."""
    avail_cars = cars.select(F.count_distinct(F.when(F.col("available"), F.col("id")))).scalar()
    avail_drivers = drivers.select(F.count_distinct(F.when(F.col("available"), F.col("id")))).scalar()
    return car_types.select(F.count_distinct("id").alias("car_types")).select(
        avail_cars.alias("available_cars"), avail_drivers.alias("available_drivers"), "car_types"
    )


def usage_analytics(bookings: DataFrame, as_of: dt.datetime, range_param: str | int | None = None,
                    k: int = TOP_K) -> DataFrame:
    """The dashboard's five parts from one pass over the bookings: ``part``, ``label``, ``value``,
    ``extra`` and ``range_days``.

    The parts are those of ``top_cars`` (with the booked days as ``extra``), ``top_drivers``,
    ``peak_hours``, ``status_breakdown`` and ``weekly_trend``.  Each booking is turned into the
    entries it counts for, and a single aggregate counts the entries of all parts.
    """
    days = parse_range_days(range_param)
    today = as_of.astimezone(dt.timezone.utc).date() if as_of.tzinfo else as_of.date()
    recent = F.col("created_at") >= utc_instant(as_of - dt.timedelta(days=days))
    used = recent & F.col("status").isin(*USED)
    hour = F.split_part(F.col("start_time"), F.lit(":"), F.lit(1)).try_cast("int")

    def entry(part: str, counts: Column, label: Column, extra: Column | None = None) -> Column:
        extra = F.lit(None) if extra is None else extra
        return F.when(counts, F.struct(F.lit(part).alias("part"), label.cast("string").alias("label"),
                                       extra.cast("long").alias("extra")))

    entries = F.array(
        entry("top_cars", used, F.col("car_name"), F.col("days")),
        entry("top_drivers", used & F.col("driver_name").isNotNull(), F.col("driver_name")),
        entry("peak_hours", recent & F.col("start_time").isNotNull(), hour),
        entry("status_breakdown", recent, F.col("status")),
        entry("weekly_trend", F.col("start_date") >= day_literal(today - dt.timedelta(days=TREND_DAYS)),
              F.date_format(monday_of(F.col("start_date")), "yyyy-MM-dd")),
    )
    counted = (
        bookings.select("id", "car_name", "driver_name", "days", "start_date", "start_time", "status", "created_at").distinct()
        .select(F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("e"))
        .groupBy("e.part", "e.label").agg(F.count(F.lit(1)).alias("value"), F.sum("e.extra").alias("extra"))
    )
    # Only the labels are ranked: names, hours, statuses and weeks, not bookings.
    place = F.row_number().over(Window.partitionBy("part").orderBy(F.desc("value"), "label"))
    return (counted.withColumn("_place", place)
            .filter((F.col("_place") <= k) | ~F.col("part").isin("top_cars", "top_drivers")).drop("_place")
            .withColumn("range_days", F.lit(days)))


WEEK_HOURS = 7 * 24


def car_utilization(bookings: DataFrame, first_monday: dt.date, last_monday: dt.date) -> DataFrame:
    """Per car and Monday week: visible bookings touching the week, their hours clipped to
    the week, and those hours as a share of the week's 168.

    Each booking is exploded into the weeks its interval touches (no join with a calendar);
    bookings whose times do not parse or whose end is not after the start are skipped.
    Overlapping bookings of one car each count their own hours.
    """
    from motorpool.functions.clock import instant, strict_hms
    from motorpool.functions.statuses import VISIBLE

    spans = (
        bookings.filter(F.col("status").isin(*VISIBLE))
        .select("id", "car_id", "start_date", "start_time", "end_date", "end_time").distinct()
        .select("id", "car_id",
                instant(F.col("start_date"), strict_hms(F.col("start_time"))).alias("s"),
                instant(F.col("end_date"), strict_hms(F.col("end_time"))).alias("e"))
        .filter(F.col("s") < F.col("e"))
    )
    last_instant = F.col("e") - F.expr("INTERVAL 1 MICROSECOND")
    weeks = spans.withColumn("week_start", F.explode(F.sequence(
        monday_of(F.to_date("s")), monday_of(F.to_date(last_instant)), F.expr("INTERVAL 7 DAYS"))))
    weeks = weeks.filter(F.col("week_start").between(day_literal(first_monday), day_literal(last_monday)))
    week_open = F.to_timestamp_ntz(F.col("week_start").cast("string"))
    week_close = week_open + F.expr("INTERVAL 7 DAYS")
    clipped = F.timestamp_diff("SECOND", F.greatest(F.col("s"), week_open), F.least(F.col("e"), week_close))
    return (
        weeks.groupBy("car_id", "week_start")
        .agg(F.count(F.lit(1)).alias("bookings"), (F.sum(clipped) / F.lit(3600.0)).alias("booked_hours"))
        .withColumn("utilization", F.col("booked_hours") / F.lit(float(WEEK_HOURS)))
    )


def fleet_peak_demand(bookings: DataFrame, cars: DataFrame) -> DataFrame:
    """Per car type and Monday week with bookings: the most of them that run at one moment, the
    first such moment of the week, and how many available cars the type has.

    Starts and ends are first added up per moment, then summed in order within each type and
    week.  Overlapping bookings of one car all count, as each needs a car.
    """
    from motorpool.functions.clock import instant, strict_hms
    from motorpool.functions.statuses import VISIBLE

    fleet = cars.select(F.col("id").alias("car_id"), "car_type_id", "available").distinct()
    spans = (
        bookings.filter(F.col("status").isin(*VISIBLE))
        .select("id", "car_id", "start_date", "start_time", "end_date", "end_time").distinct()
        .select("car_id", instant(F.col("start_date"), strict_hms(F.col("start_time"))).alias("s"),
                instant(F.col("end_date"), strict_hms(F.col("end_time"))).alias("e"))
        .filter(F.col("s") < F.col("e")).join(fleet, "car_id")
    )
    last_instant = F.col("e") - F.expr("INTERVAL 1 MICROSECOND")
    weeks = spans.withColumn("week_start", F.explode(F.sequence(
        monday_of(F.to_date("s")), monday_of(F.to_date(last_instant)), F.expr("INTERVAL 7 DAYS"))))
    opens = F.greatest(F.col("s"), F.col("week_start").cast("timestamp_ntz"))
    # An end counts in its own week only; the next week then starts without the booking.
    closes = F.when(F.col("e") < F.date_add("week_start", 7).cast("timestamp_ntz"), F.struct(F.col("e").alias("at"), F.lit(-1).alias("change")))
    changes = F.filter(F.array(F.struct(opens.alias("at"), F.lit(1).alias("change")), closes), lambda c: c.isNotNull())
    moments = (weeks.select("car_type_id", "week_start", F.explode(changes).alias("c"))
               .groupBy("car_type_id", "week_start", "c.at").agg(F.sum("c.change").alias("change")))
    so_far = Window.partitionBy("car_type_id", "week_start").orderBy("at")
    running = moments.withColumn("running", F.sum("change").over(so_far))
    into_week = F.timestamp_diff("SECOND", F.col("week_start").cast("timestamp_ntz"), F.col("at"))
    peaks = running.groupBy("car_type_id", "week_start").agg(
        F.max("running").alias("peak"), F.max_by("at", F.struct("running", -into_week)).alias("peak_from"))
    available = fleet.groupBy("car_type_id").agg(F.count_if("available").alias("available_cars"))
    return peaks.join(available, "car_type_id").select(
        "car_type_id", "week_start", "peak", "peak_from", "available_cars")


def booking_lead_times(bookings: DataFrame) -> DataFrame:
    """Per Monday week of creation (UTC): bookings made, their average, shortest and longest
    lead time in hours from creation to the booked start (the wall-clock start read as UTC),
    rounded to 4 decimals, and how many were created after the booked start had passed.
    Epoch arithmetic keeps it independent of the session time zone."""
    from motorpool.functions.clock import strict_hms

    hms = strict_hms(F.col("start_time"))
    start_s = (F.unix_date(F.col("start_date")).cast("long") * 86400
               + F.substring(hms, 1, 2).cast("long") * 3600 + F.substring(hms, 4, 2).cast("long") * 60
               + F.substring(hms, 7, 2).cast("long"))
    created_us = F.unix_micros(F.col("created_at"))
    lead = (start_s * F.lit(1_000_000) - created_us) / F.lit(3_600_000_000.0)
    created_day = F.date_from_unix_date(F.floor(created_us / F.lit(86_400_000_000)).cast("int"))
    rows = (
        bookings.select("id", "start_date", "start_time", "created_at").distinct()
        .select(monday_of(created_day).alias("week_start"), lead.alias("lead_hours"))
    )
    return rows.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.round(F.avg("lead_hours"), 4).alias("avg_lead_hours"),
        F.round(F.min("lead_hours"), 4).alias("min_lead_hours"),
        F.round(F.max("lead_hours"), 4).alias("max_lead_hours"),
        F.count_if(F.col("lead_hours") < 0).alias("created_after_start"),
    )
