"""Restore a snapshot into an empty schema that enforces every constraint."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorpool.operators.dimensions import FOREIGN_KEYS, UNIQUE, broken_row_rules
from motorpool.session import cut_lineage

# Parents come before the tables that name them.
LOAD_ORDER = ("car_types", "drivers", "cars", "users", "bookings", "trips")


def _judge(name: str, rows: DataFrame, loaded: dict[str, DataFrame]) -> DataFrame:
    """The distinct rows with ``cause``: why the schema refuses the row, or null."""
    rows = rows.dropDuplicates(["id"]).withColumn("_own", F.size(broken_row_rules(name)) > 0)
    taken = F.lit(False)
    if name in UNIQUE:
        value = UNIQUE[name]
        holders = rows.filter(~F.col("_own")).groupBy(value).agg(F.min("id").alias("_holder"))
        rows = rows.join(holders, value, "left")
        taken = F.col("id") != F.col("_holder")
    orphan = F.lit(False)
    for (table, column), parent in FOREIGN_KEYS.items():
        if table == name:
            # Only the distinct references meet the parent table, so a hot parent costs nothing.
            missing = rows.select(column).dropna().distinct().join(
                loaded[parent].select(F.col("id").alias(column)), column, "left_anti")
            rows = rows.join(missing.withColumn(f"_no_{column}", F.lit(True)), column, "left")
            orphan = orphan | F.col(f"_no_{column}").isNotNull()
    cause = F.when(F.col("_own"), "own").when(taken, "taken").when(orphan, "parent")
    return rows.withColumn("cause", cause)


def restore_snapshot(tables: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """The loaded rows of every table, and ``table_name, id, cause`` of every refused row.

    Tables load parents first, each by ascending id, copies once.  A row is refused for a rule it
    breaks by itself (``own``), a unique value that a loaded row holds (``taken``) or a reference
    to a row that was not loaded (``parent``).  A refused row holds no unique value and is no parent.
    """
    loaded, refused = {}, []
    for name in LOAD_ORDER:
        judged = cut_lineage(_judge(name, tables[name], loaded))
        loaded[name] = judged.filter(F.col("cause").isNull()).select(*tables[name].columns)
        refused.append(judged.filter(F.col("cause").isNotNull()).select(F.lit(name).alias("table_name"), "id", "cause"))
    return loaded, reduce(DataFrame.unionByName, refused)
