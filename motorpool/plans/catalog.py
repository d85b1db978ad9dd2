"""Catalog jobs: table scans, dimension lists, lookups, booking lists and the car catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motorpool.operators import catalog
from motorpool.plans.params import USER_ID
from motorpool.sources import load_table


def load_bookings(spark: SparkSession, root: str) -> DataFrame:
    """The bookings table as stored, with its declared 22 columns; repeated rows are kept."""
    return load_table(spark, root, "bookings")


def list_car_types(spark: SparkSession, root: str) -> DataFrame:
    """Every car type as stored, ordered by id."""
    return catalog.list_dimension(load_table(spark, root, "car_types"))


def list_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Every driver as stored, ordered by id."""
    return catalog.list_dimension(load_table(spark, root, "drivers"))


def car_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every car whose type exists, with the type's name and icon, for the booking form."""
    return catalog.car_catalog(load_table(spark, root, "cars"), load_table(spark, root, "car_types"))


def fleet_roster(spark: SparkSession, root: str) -> DataFrame:
    """The schedule's car axis: cars with a listed type, their seats, description and type fields."""
    return catalog.fleet_roster(load_table(spark, root, "cars"), load_table(spark, root, "car_types"))


def lookup_users_by_email(spark: SparkSession, root: str) -> DataFrame:
    """Accounts found by each sign-up attempt's email, as login and sign-up look them up."""
    return catalog.users_by_email(load_table(spark, root, "users"), load_table(spark, root, "registrations"))


def lookup_bookings_by_id(spark: SparkSession, root: str) -> DataFrame:
    """The stored bookings named by status updates, once per id."""
    found = catalog.lookup(load_table(spark, root, "bookings"), "id", load_table(spark, root, "status_changes"))
    return found.dropDuplicates(["id"]).select("id", "user_name", "car_name", "start_date", "start_time", "status")


def list_user_bookings(spark: SparkSession, root: str, user_id: int = USER_ID) -> DataFrame:
    """One account's bookings, any status, newest first."""
    return catalog.list_bookings(load_table(spark, root, "bookings"), user_id)


def list_all_bookings(spark: SparkSession, root: str) -> DataFrame:
    """The admin booking list: every booking once, newest first."""
    return catalog.list_bookings(load_table(spark, root, "bookings")).select(
        "id", "car_id", "car_name", "driver_name", "user_id", "user_name", "start_date", "start_time",
        "end_date", "end_time", "days", "status", "created_at",
    )


def bookings_camel_case(spark: SparkSession, root: str) -> DataFrame:
    """Bookings as the API answers with them: the response fields in camelCase."""
    return catalog.bookings_response(load_table(spark, root, "bookings"))
