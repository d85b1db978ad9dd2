"""The passenger roster: trip search, the driver page's matching, agendas and calendars.

The driver page matches a viewer to a trip when the trip's lower-cased driver name
contains the first word of the viewer's lower-cased name.  Containment is not an
equi-join, and a nested loop over viewers and trips grows as their product.  Instead the
distinct trip names are cut into their substrings of every length that some token has
(the lengths come as one small array from a scalar subquery), and those substrings are
equi-joined to the distinct tokens; an empty token matches every name.  What is found for a
token then goes to each of its viewers, spread over all tasks however many share the token; the
calendar aggregates per token before that.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorpool.functions.clock import day_literal
from motorpool.operators.ids import rank_within

TRIP_COLUMNS = [
    "id", "trip_date", "car_type_label", "driver_name", "registration_plate", "phone",
    "passenger_name", "pickup_location", "dropoff_location", "pickup_time", "remarks", "status",
    "created_at", "updated_at",
]


BLOCK = 1000  # viewers, or rows found for them, of one token in a block, about


def search_trips(trips: DataFrame, date: dt.date | None = None, week_start: dt.date | None = None,
                 driver_name: str | None = None) -> DataFrame:
    """Trips of one date, else of the seven days from ``week_start`` (an exact date wins), with
    an optional case-insensitive driver-name pattern where ``%`` and ``_`` are wildcards."""
    if date is not None:
        trips = trips.filter(F.col("trip_date") == day_literal(date))
    elif week_start is not None:
        ws = day_literal(week_start)
        trips = trips.filter(F.col("trip_date").between(ws, F.date_add(ws, 6)))
    if driver_name:
        trips = trips.filter(F.col("driver_name").ilike(f"%{driver_name}%"))
    return trips.orderBy(F.asc_nulls_last("trip_date"), F.asc_nulls_last("pickup_time"), "id")


def viewer_tokens(viewers: DataFrame) -> DataFrame:
    """``viewer_id`` and ``token``: the text before the first space of the lower-cased name."""
    return viewers.select(
        F.col("id").alias("viewer_id"),
        F.split_part(F.lower(F.coalesce(F.col("name"), F.lit(""))), F.lit(" "), F.lit(1)).alias("token"),
    )


def matched_name(driver_name: Column) -> Column:
    return F.lower(F.coalesce(driver_name, F.lit("")))


def token_matches(tokens: DataFrame, names: DataFrame) -> DataFrame:
    """Pairs (``token``, ``name``) where ``name`` contains ``token``, from distinct tokens and names."""
    distinct_tokens = tokens.select("token").distinct()
    # The distinct token lengths, as one array (at most the longest name's length entries).
    lengths = distinct_tokens.select(
        F.collect_set(F.when(F.length("token") > 0, F.length("token")))).scalar()
    distinct_names = names.select("name").distinct()
    # Every substring of each name whose length is some token's length.
    cut = (
        distinct_names.withColumn("len", F.explode(lengths))
        .filter(F.length("name") >= F.col("len"))
        .withColumn("pos", F.explode(F.sequence(F.lit(1), F.length("name") - F.col("len") + 1)))
        .select("name", F.substring(F.col("name"), F.col("pos"), F.col("len")).alias("token"))
        .distinct()
    )
    nonempty = cut.join(distinct_tokens.filter(F.length("token") > 0), "token", "inner")
    # An empty token is contained in every name; whether some viewer has one is a scalar.
    has_empty = distinct_tokens.select(F.max(F.col("token") == "")).scalar()
    empty = distinct_names.filter(F.coalesce(has_empty, F.lit(False))).select(F.lit("").alias("token"), "name")
    return nonempty.select("token", "name").unionByName(empty)


def _matched(viewers: DataFrame, trips: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    tokens = viewer_tokens(viewers)
    named = trips.withColumn("name", matched_name(F.col("driver_name")))
    matches = token_matches(tokens, named)
    return tokens, named, matches


def _per_viewer(tokens: DataFrame, found: DataFrame) -> DataFrame:
    """Each row found for a token, once for every viewer with that token.

    Many viewers share a title such as "Mr." as their token, and many trips contain it, so one
    token can make most of the result.  Its viewers and its rows are cut into blocks, and the pairs
    of blocks are dealt to all tasks and joined there.
    """
    tasks = int(tokens.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pair = ["token", "viewer_block", "found_block"]

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("token").agg(F.ceil(F.count(F.lit(1)) / F.lit(BLOCK)).alias(name))

    sizes = blocks(tokens, "viewer_blocks").join(blocks(found, "found_blocks"), "token")

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one block of its own side, beside every block of the other."""
        block = F.pmod(F.xxhash64(*[c for c in rows.columns if c != "token"]), F.col(f"{own}_blocks"))
        others = F.sequence(F.lit(0).cast("long"), F.col(f"{other}_blocks") - 1)
        return rows.join(sizes, "token").select(
            *rows.columns, block.alias(f"{own}_block"), F.explode(others).alias(f"{other}_block")).repartition(tasks, *pair)

    # A merge join keeps to this dealing; a broadcast would leave the pairs where the rows were found.
    return dealt(found, "found", "viewer").join(dealt(tokens, "viewer", "found").hint("merge"), pair).select(
        "viewer_id", *[c for c in found.columns if c != "token"])


def driver_trips(trips: DataFrame, viewers: DataFrame, week_start: dt.date) -> DataFrame:
    """(viewer, trip) pairs for the week's trips whose driver name contains the viewer's token."""
    ws = day_literal(week_start)
    week = trips.filter(F.col("trip_date").between(ws, F.date_add(ws, 6)))
    tokens, named, matches = _matched(viewers, week)
    found = named.select(F.col("id").alias("trip_id"), "name").join(matches, "name")
    return _per_viewer(tokens, found.select("token", "trip_id"))


def driver_day_agenda(trips: DataFrame, viewers: DataFrame, date: dt.date) -> DataFrame:
    """Each viewer's matched trips of one day, ranked by pickup-time text (null as empty), then id."""
    day = trips.filter(F.col("trip_date") == day_literal(date))
    tokens, named, matches = _matched(viewers, day)
    found = named.select(F.col("id").alias("trip_id"), "name", "pickup_time").join(matches, "name")
    pairs = _per_viewer(tokens, found.select("token", "trip_id", "pickup_time")).withColumn(
        "_time", F.coalesce(F.col("pickup_time"), F.lit("")))
    ranked = rank_within(pairs, "viewer_id", ["_time", "trip_id"], "agenda_rank")
    return ranked.select("viewer_id", "trip_id", "agenda_rank", "pickup_time")


def _per_token_day(named: DataFrame, matches: DataFrame) -> DataFrame:
    """Trips per (token, date) with the smallest pickup text, aggregated before the fan-out."""
    per_name_day = named.groupBy("name", "trip_date").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.min(F.coalesce(F.col("pickup_time"), F.lit(""))).alias("first_pickup"),
    )
    return (
        per_name_day.join(matches, "name")
        .groupBy("token", "trip_date")
        .agg(F.sum("cnt").alias("cnt"), F.min("first_pickup").alias("first_pickup"))
    )


def driver_week_counts(trips: DataFrame, viewers: DataFrame, date: dt.date) -> DataFrame:
    """Matched trips per viewer for each day of the Monday-to-Sunday week around ``date``, zero-filled."""
    monday = date - dt.timedelta(days=date.weekday())
    ws = day_literal(monday)
    week = trips.filter(F.col("trip_date").between(ws, F.date_add(ws, 6)))
    tokens, named, matches = _matched(viewers, week)
    counts = _per_token_day(named, matches).select("token", F.col("trip_date").alias("on_date"), "cnt")
    days = tokens.withColumn("on_date", F.explode(F.sequence(ws, F.date_add(ws, 6))))
    return (
        days.join(counts, ["token", "on_date"], "left")
        .select("viewer_id", "on_date", F.coalesce(F.col("cnt"), F.lit(0)).cast("long").alias("cnt"))
        .withColumn("has_trips", F.col("cnt") > 0)
    )


def driver_trip_calendar(trips: DataFrame, viewers: DataFrame) -> DataFrame:
    """Matched trips per (viewer, date) over the whole roster, with the first pickup text."""
    tokens, named, matches = _matched(viewers, trips)
    return _per_viewer(tokens, _per_token_day(named, matches)).select(
        "viewer_id", "trip_date", F.col("cnt").cast("long"), "first_pickup")
