"""Replace a whole table and restart its ids, which empties every table that depends on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorpool.operators.dimensions import FOREIGN_KEYS
from motorpool.operators.ids import assign_dense_ids


def dependants(name: str) -> set[str]:
    """The tables that reference a table, directly or through other tables."""
    found, last = set(), {name}
    while last:
        last = {table for (table, _), parent in FOREIGN_KEYS.items() if parent in last} - found
        found |= last
    return found - {name}


def reload_table(tables: dict[str, DataFrame], name: str, rows: DataFrame) -> dict[str, DataFrame]:
    """The tables that change when ``rows`` replace table ``name``: the table itself, numbered from 1
    in the order of the rows' ids, copies once, and its dependants without rows."""
    old = rows.dropDuplicates(["id"]).withColumnRenamed("id", "_old")
    numbered = assign_dense_ids(old, ["_old"], 1).select(*rows.columns)
    return {name: numbered, **{table: tables[table].limit(0) for table in sorted(dependants(name))}}


def describe(table: DataFrame) -> DataFrame:
    """One row: the number of distinct ids and the highest."""
    return table.agg(F.count_distinct("id").alias("row_count"), F.max("id").cast("long").alias("max_id"))
