"""Import of the legacy JSON store: documents holding camelCase arrays of car types,
drivers, cars, bookings and users plus next-id counters.

Every file in the folder is one document, parsed by its own task with a declared schema;
the arrays are turned into rows with ``inline`` and renamed to snake_case.  Fields a
document lacks (timestamps, plates) come out null; passwords are never read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from motorpool.operators.catalog import camel_case
from motorpool.sources import schemas

# Document array -> (table, declared table schema, counter field).
LEGACY_ARRAYS = {
    "carTypes": ("car_types", schemas.CAR_TYPES, "nextCarTypeId"),
    "drivers": ("drivers", schemas.DRIVERS, "nextDriverId"),
    "cars": ("cars", schemas.CARS, "nextCarId"),
    "bookings": ("bookings", schemas.BOOKINGS, "nextBookingId"),
    "users": ("users", schemas.USERS, "nextUserId"),
}


def _camel_struct(schema: StructType) -> StructType:
    return StructType([StructField(camel_case(f.name), f.dataType, True) for f in schema.fields])


LEGACY_SCHEMA = StructType(
    [StructField(key, ArrayType(_camel_struct(schema), True), True) for key, (_, schema, _) in LEGACY_ARRAYS.items()]
    + [StructField(counter, LongType(), True) for _, (_, _, counter) in LEGACY_ARRAYS.items()]
)


# Timestamps are written and read with microseconds and an offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


@dataclass
class Snapshot:
    tables: dict[str, DataFrame]
    counters: DataFrame  # one row: table_name -> next id, as ``table_name, next_id``


def import_json_snapshot(spark: SparkSession, path: str) -> Snapshot:
    docs = (spark.read.schema(LEGACY_SCHEMA).option("multiLine", True)
            .option("timestampFormat", TIMESTAMP_FORMAT).json(path))
    tables = {}
    for key, (name, schema, _) in LEGACY_ARRAYS.items():
        rows = docs.select(F.inline(key))
        tables[name] = rows.select(*[F.col(camel_case(f.name)).alias(f.name) for f in schema.fields])
    counters = docs.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("table_name"), F.col(counter).alias("next_id"))
        for _, (name, _, counter) in LEGACY_ARRAYS.items()
    ]))).groupBy("table_name").agg(F.max("next_id").alias("next_id"))
    return Snapshot(tables=tables, counters=counters)


def snapshot_summary(snapshot: Snapshot) -> DataFrame:
    """Rows, highest id and next-id counter per imported table."""
    parts = [df.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"), F.max("id").alias("max_id"))
             for name, df in snapshot.tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.join(snapshot.counters, "table_name", "left")
