"""Declared schemas of every table and input.  Nothing is inferred from the data."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, B, D, TS = StringType(), LongType(), IntegerType(), BooleanType(), DateType(), TimestampType()

CAR_TYPES = _schema(("id", L), ("name", S), ("icon", S), ("description", S), ("created_at", TS))

CARS = _schema(
    ("id", L), ("name", S), ("car_type_id", L), ("seats", I), ("available", B),
    ("description", S), ("created_at", TS), ("updated_at", TS), ("registration_plate", S),
)

DRIVERS = _schema(
    ("id", L), ("name", S), ("phone", S), ("license", S), ("available", B), ("note", S),
    ("created_at", TS), ("updated_at", TS), ("registration_plate", S),
)

USERS = _schema(("id", L), ("name", S), ("email", S), ("phone", S), ("role", S), ("created_at", TS))

BOOKINGS = _schema(
    ("id", L), ("car_id", L), ("car_name", S), ("car_type_id", L), ("car_type_name", S),
    ("car_type_icon", S), ("driver_id", L), ("driver_name", S), ("user_id", L), ("user_name", S),
    ("user_email", S), ("start_date", D), ("start_time", S), ("end_date", D), ("end_time", S),
    ("days", I), ("pickup_location", S), ("dropoff_location", S), ("notes", S), ("status", S),
    ("created_at", TS), ("updated_at", TS),
)

TRIPS = _schema(
    ("id", L), ("trip_date", D), ("car_type_label", S), ("driver_name", S),
    ("registration_plate", S), ("phone", S), ("passenger_name", S), ("pickup_location", S),
    ("dropoff_location", S), ("pickup_time", S), ("remarks", S), ("status", S),
    ("created_at", TS), ("updated_at", TS),
)

# The ten text columns a roster line carries, in spreadsheet order.
ROSTER_TEXT_COLUMNS = [
    "trip_date", "car_type_label", "driver_name", "registration_plate", "phone",
    "passenger_name", "pickup_location", "dropoff_location", "pickup_time", "remarks",
]

TRIP_ROSTER = _schema(("roster_line", L), *[(c, S) for c in ROSTER_TEXT_COLUMNS])

BOOKING_REQUESTS = _schema(
    ("request_id", L), ("requested_at", TS), ("received_at", TS), ("user_id", L), ("car_id", L),
    ("driver_id", L), ("start_date", S), ("start_time", S), ("end_date", S), ("end_time", S),
    ("pickup_location", S), ("dropoff_location", S), ("notes", S), ("recurring", B),
    ("recurring_days", ArrayType(I, True)),
)

STATUS_CHANGES = _schema(("id", L), ("status", S), ("seq", L), ("changed_at", TS), ("received_at", TS))

BOOKING_PATCHES = _schema(
    ("id", L), ("seq", L), ("patched_at", TS), ("set_columns", ArrayType(S, True)),
    ("car_id", L), ("driver_id", L), ("driver_name", S), ("start_date", D), ("end_date", D),
    ("start_time", S), ("end_time", S), ("pickup_location", S), ("dropoff_location", S),
    ("notes", S), ("status", S),
)

REQUEST_LOG = _schema(("client", S), ("ts", TS), ("method", S), ("path", S), ("status_code", I))

REGISTRATIONS = _schema(("attempt_id", L), ("requested_at", TS), ("name", S), ("email", S), ("phone", S))

BOOKING_BODIES = _schema(("body_id", L), ("received_at", TS), ("user_id", L), ("body", S))

FLEET_EDITS = _schema(
    ("seq", L), ("edited_at", TS), ("form", S), ("car_id", L), ("driver_id", L), ("car_type_id", L), ("name", S),
    ("seats", I), ("available", B), ("description", S), ("phone", S), ("license", S), ("note", S), ("icon", S),
)

DELETIONS = _schema(("seq", L), ("deleted_at", TS), ("booking_id", L), ("trip_id", L))

LEGACY_STORE = _schema(("store_id", L), ("exported_at", TS), ("document", S))

SCHEMAS: dict[str, StructType] = {
    "car_types": CAR_TYPES,
    "cars": CARS,
    "drivers": DRIVERS,
    "users": USERS,
    "bookings": BOOKINGS,
    "trips": TRIPS,
    "trip_roster": TRIP_ROSTER,
    "booking_requests": BOOKING_REQUESTS,
    "status_changes": STATUS_CHANGES,
    "booking_patches": BOOKING_PATCHES,
    "request_log": REQUEST_LOG,
    "registrations": REGISTRATIONS,
    "booking_bodies": BOOKING_BODIES,
    "fleet_edits": FLEET_EDITS,
    "deletions": DELETIONS,
    "legacy_store": LEGACY_STORE,
}
