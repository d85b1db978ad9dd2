"""Dimension lists, the car catalog, exact-key lookups and booking lists.

Joins leave the strategy to Catalyst, which broadcasts a side only when its
estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorpool.functions.text import blank


def list_dimension(df: DataFrame) -> DataFrame:
    """All rows of a dimension table, ordered by id."""
    return df.orderBy("id")


def car_catalog(cars: DataFrame, car_types: DataFrame, type_id: int | None = None,
                car_id: int | None = None) -> DataFrame:
    """Every car whose type exists, with the type's name and icon; unavailable cars included."""
    if type_id is not None:
        cars = cars.filter(F.col("car_type_id") == F.lit(type_id))
    if car_id is not None:
        cars = cars.filter(F.col("id") == F.lit(car_id))
    types = car_types.select(F.col("id").alias("_type_id"), F.col("name").alias("type_name"),
                             F.col("icon").alias("type_icon"))
    return (
        cars.join(types, F.col("car_type_id") == F.col("_type_id"), "inner")
        .drop("_type_id")
        .orderBy("id")
    )


def fleet_roster(cars: DataFrame, car_types: DataFrame) -> DataFrame:
    """The schedule's car axis: cars with a listed type, ordered by type name then car name."""
    types = car_types.select(F.col("id").alias("type_id"), F.col("name").alias("type_name"),
                             F.col("icon").alias("type_icon"))
    return (
        cars.select("id", "name", "seats", "description", "car_type_id")
        .join(types, F.col("car_type_id") == F.col("type_id"), "inner")
        .select("id", "name", "seats", "description", "type_id", "type_name", "type_icon")
        .orderBy(F.asc_nulls_last("type_name"), F.asc_nulls_last("name"), "id")
    )


def lookup(df: DataFrame, column: str, keys: DataFrame, key_column: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``column`` equals one of the ``keys`` (a semi-join, so a key
    listed many times still returns each row once)."""
    key_column = key_column or column
    probe = keys.select(F.col(key_column).alias(column)).filter(F.col(column).isNotNull())
    return df.join(probe, column, "left_semi")


def users_by_email(users: DataFrame, probes: DataFrame, probe_id: str = "attempt_id") -> DataFrame:
    """One row per (probe, account) with exactly equal email; null or empty probes find nothing."""
    wanted = probes.filter(~blank(F.col("email"))).select(probe_id, "email")
    accounts = users.select(F.col("id").alias("user_id"), F.col("name").alias("user_name"), "role", "email")
    return wanted.join(accounts, "email", "inner").select(probe_id, "user_id", "user_name", "role")


def list_bookings(bookings: DataFrame, user_id: int | None = None) -> DataFrame:
    """One account's bookings, or all of them, once per id, newest first."""
    if user_id is not None:
        bookings = bookings.filter(F.col("user_id") == F.lit(user_id))
    return bookings.dropDuplicates(["id"]).orderBy(F.desc("created_at"), F.desc("id"))


def camel_case(name: str) -> str:
    head, *rest = name.split("_")
    return head + "".join(part[:1].upper() + part[1:] for part in rest)


def snake_case(name: str) -> str:
    return re.sub(r"(?<!^)([A-Z])", lambda m: "_" + m.group(1).lower(), name)


def rename_columns(df: DataFrame, style: str) -> DataFrame:
    """Rename every column to ``camel`` or ``snake`` case; the two styles round-trip."""
    convert = {"camel": camel_case, "snake": snake_case}[style]
    return df.withColumnsRenamed({c: convert(c) for c in df.columns if convert(c) != c})


# The booking fields of an API response, in response order.
BOOKING_RESPONSE_FIELDS = [
    "id", "car_id", "car_name", "car_type_icon", "car_type_name", "driver_id", "driver_name",
    "user_id", "user_name", "user_email", "start_date", "start_time", "end_date", "end_time",
    "days", "pickup_location", "dropoff_location", "notes", "status",
]


def bookings_response(bookings: DataFrame) -> DataFrame:
    """Bookings as the API returns them: one row per id, the response fields in camelCase."""
    return rename_columns(bookings.select(*BOOKING_RESPONSE_FIELDS).dropDuplicates(["id"]), "camel")
