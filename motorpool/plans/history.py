"""History jobs: the states bookings went through, and requests judged by the state of their moment.

Both write their tables under a new folder (``out_dir``, else a fresh folder under the session's
checkpoint folder) and return rows read back from what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motorpool.operators import history
from motorpool.session import output_folder
from motorpool.sources import load_table


def _history(spark: SparkSession, root: str) -> history.History:
    names = ["bookings", "status_changes", "booking_patches", "deletions", "cars", "drivers"]
    return history.judge_history(*[load_table(spark, root, name) for name in names])


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def booking_versions(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every state each booking has been in and how long it held; writes ``versions``."""
    folder = output_folder(spark, "booking-versions", out_dir)
    return _write(history.booking_versions(_history(spark, root)), f"{folder}/versions")


def replay_booking_history(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """All changes, deletions and requests replayed in time order: writes the final ``bookings``, the
    ``rejects`` among the changes and the requests' ``outcomes``; returns the outcomes."""
    past = _history(spark, root)
    admission, bookings = history.replay_requests(
        past, *[load_table(spark, root, name) for name in ("booking_requests", "cars", "car_types", "drivers", "users")])
    folder = output_folder(spark, "booking-history", out_dir)
    _write(bookings, f"{folder}/bookings")
    _write(past.rejects, f"{folder}/rejects")
    return _write(admission.outcomes, f"{folder}/outcomes")
