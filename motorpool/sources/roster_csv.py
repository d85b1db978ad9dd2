"""Roster spreadsheets exported as CSV: a line number and the ten roster columns, all text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motorpool.sources.schemas import TRIP_ROSTER


def read_roster_csv(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Read roster lines with the declared all-text schema (the line number is a long);
    nothing is inferred, and malformed lines keep their text for the import to judge."""
    return (
        spark.read.schema(TRIP_ROSTER)
        .option("header", header)
        .option("mode", "PERMISSIVE")
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
