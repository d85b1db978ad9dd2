"""Typed scan of any car-pool table stored as Parquet under one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from motorpool.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(name: str, stored: StructType, declared: StructType) -> None:
    found = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def load_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema.

    The footer schema is checked first (a metadata read), so a missing or retyped column
    fails the job instead of silently producing nulls; then the scan runs with the
    declared schema, which lets Catalyst prune columns and push filters into Parquet.
    """
    declared = schema if schema is not None else SCHEMAS[name]
    path = table_path(root, name)
    check_schema(name, spark.read.parquet(path).schema, declared)
    return spark.read.schema(declared).parquet(path)


def load_jdbc_table(spark: SparkSession, url: str, name: str, properties: dict[str, str] | None = None,
                    partition_column: str | None = None, bounds: tuple[int, int] | None = None,
                    partitions: int | None = None, schema: StructType | None = None) -> DataFrame:
    """Read a live relational table over JDBC with the declared column types.

    ``customSchema`` fixes the Spark types, so nothing is inferred from the database;
    clock times come back as ``HH:mm:ss`` text like the Parquet tables.  For a large table
    give ``partition_column`` (a numeric key such as ``id``), ``bounds`` and ``partitions``
    so the read runs as parallel range queries instead of one connection.
    """
    declared = schema if schema is not None else SCHEMAS[name]
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", name)
        .option("customSchema", ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in declared.fields))
    )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        if bounds is None or partitions is None:
            raise ValueError("a partitioned read needs the column's bounds and a number of partitions")
        lower, upper = bounds
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    df = reader.load()
    check_schema(name, df.schema, declared)
    return df.select(*declared.fieldNames())
