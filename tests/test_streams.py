"""Streams, fed their input in several files and restarted halfway, end as the batch jobs do."""

from __future__ import annotations

import os
import tempfile
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from motorpool.operators import admission, quotas, upkeep
from motorpool.sources import load_table, table_path
from motorpool.streaming import admission as admission_stream
from motorpool.streaming import quotas as quota_stream
from motorpool.streaming import status as status_stream
from motorpool.streaming.common import BatchStore
from tests.conftest import normal, table_folder

PARTS = 4


def _split(root: str, name: str, folder: str) -> list[str]:
    """The stored table cut into PARTS files in stored order, with increasing times."""
    table = pq.read_table(table_path(root, name))
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // PARTS)
    paths = []
    for i in range(PARTS):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        stamp = time.time() - 100 + i
        os.utime(path, (stamp, stamp))
        paths.append(path)
    return paths


def _feed(paths: list[str], source: str, upto: int) -> None:
    os.makedirs(source, exist_ok=True)
    for p in paths[:upto]:
        target = os.path.join(source, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)


def _run_in_two_halves(start, paths, source):
    _feed(paths, source, PARTS // 2)
    start().awaitTermination()
    _feed(paths, source, PARTS)
    start().awaitTermination()


def _rows(df, cols):
    return sorted(tuple(normal(r[c]) for c in cols) for r in df.collect())


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quota_stream_equals_batch(spark, scale, work):
    root = table_folder(scale)
    paths = _split(root, "request_log", os.path.join(work, "parts"))
    source = os.path.join(work, "source")
    _run_in_two_halves(lambda: quota_stream.start_quota_breaches(
        spark, source, f"{work}/sink", f"{work}/ck", max_files_per_trigger=1), paths, source)
    got = quota_stream.read_breaches(spark, f"{work}/sink")
    want = quotas.quota_breaches(load_table(spark, root, "request_log"))
    cols = ["client", "rule", "window_start", "requests"]
    assert _rows(got, cols) == _rows(want, cols)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_status_stream_equals_batch(spark, scale, work):
    root = table_folder(scale)
    bookings = load_table(spark, root, "bookings")
    paths = _split(root, "status_changes", os.path.join(work, "parts"))
    source = os.path.join(work, "source")
    _run_in_two_halves(lambda: status_stream.start_status_changes(
        spark, bookings, source, f"{work}/sink", f"{work}/ck", max_files_per_trigger=1), paths, source)
    got = status_stream.read_status_view(spark, bookings, f"{work}/sink")
    want, _ = upkeep.apply_status_changes(bookings, load_table(spark, root, "status_changes"))
    cols = ["id", "status", "updated_at", "applied_changes"]
    assert _rows(got, cols) == _rows(want, cols)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_admission_stream_equals_arrival_order_batch(spark, scale, work):
    root = table_folder(scale)
    tables = {n: load_table(spark, root, n) for n in ("bookings", "cars", "car_types", "drivers", "users")}
    requests = load_table(spark, root, "booking_requests")
    paths = _split(root, "booking_requests", os.path.join(work, "parts"))
    source = os.path.join(work, "source")
    _run_in_two_halves(lambda: admission_stream.start_admission(
        spark, lambda: tables, source, f"{work}/sink", f"{work}/ck", max_files_per_trigger=1), paths, source)
    got = admission_stream.read_outcomes(spark, f"{work}/sink")
    # The odd requests are not stored in the order they were received.
    want = admission.admit_bookings(requests, tables["bookings"], tables["cars"], tables["car_types"],
                                    tables["drivers"], tables["users"], order_by="received_at").outcomes
    cols = ["request_id", "outcome", "first_booking_id", "slots"]
    assert _rows(got, cols) == _rows(want, cols)
    added = admission_stream.read_added_bookings(spark, f"{work}/sink")
    assert added.count() == added.select("id").distinct().count()


def test_admission_stream_stopped_between_its_writes(spark, work, monkeypatch):
    root = table_folder("sf0.001")
    tables = {n: load_table(spark, root, n) for n in ("bookings", "cars", "car_types", "drivers", "users")}
    paths = _split(root, "booking_requests", os.path.join(work, "parts"))
    source = os.path.join(work, "source")
    _feed(paths, source, PARTS)

    def start():
        return admission_stream.start_admission(spark, lambda: tables, source, f"{work}/sink", f"{work}/ck",
                                                max_files_per_trigger=2)

    write = BatchStore.write

    def stop_before_outcomes(store, rows, batch_id):
        if batch_id == 1 and store.folder.endswith("outcomes"):
            raise RuntimeError("stopped")
        write(store, rows, batch_id)

    with monkeypatch.context() as patched:
        patched.setattr(BatchStore, "write", stop_before_outcomes)
        with pytest.raises(StreamingQueryException):
            start().awaitTermination()
    start().awaitTermination()
    want = admission.admit_bookings(load_table(spark, root, "booking_requests"), tables["bookings"], tables["cars"],
                                    tables["car_types"], tables["drivers"], tables["users"], order_by="received_at")
    cols = ["request_id", "outcome", "first_booking_id", "slots"]
    assert _rows(admission_stream.read_outcomes(spark, f"{work}/sink"), cols) == _rows(want.outcomes, cols)
    added = admission_stream.read_added_bookings(spark, f"{work}/sink")
    assert _rows(added, ["id"]) == _rows(want.rows, ["id"])


def test_notification_stream_equals_arrival_order_batch(spark, work):
    from motorpool.operators import notifications

    root = table_folder("odd")
    tables = {n: load_table(spark, root, n) for n in ("bookings", "cars", "car_types", "drivers", "users")}
    for name in ("booking_requests", "status_changes"):
        _feed(_split(root, name, f"{work}/{name}-parts"), f"{work}/{name}", PARTS)
    admission_stream.start_admission(spark, lambda: tables, f"{work}/booking_requests", f"{work}/sink", f"{work}/ck-requests",
                                     max_files_per_trigger=2, outbox=f"{work}/outbox").awaitTermination()
    admission_stream.start_status_messages(spark, tables["bookings"], f"{work}/status_changes", f"{work}/outbox",
                                           f"{work}/ck-changes", max_files_per_trigger=2).awaitTermination()
    got = admission_stream.read_outbox(spark, f"{work}/sink", f"{work}/outbox")
    requests = load_table(spark, root, "booking_requests")
    result = admission.admit_bookings(requests, tables["bookings"], tables["cars"], tables["car_types"],
                                      tables["drivers"], tables["users"], order_by="received_at")
    want = notifications.new_booking_messages(requests, result.outcomes, result.rows).unionByName(
        notifications.status_messages(load_table(spark, root, "status_changes"), tables["bookings"]))
    cols = notifications.OUTBOX_COLUMNS
    assert _rows(got, cols) == _rows(want, cols)


def test_batch_store_writes_few_files_per_value(spark, work):
    rows = spark.range(0, 4000, 1, 8).selectExpr("id", "id % 50 as day")
    store = BatchStore(spark, f"{work}/store", rows.schema, by="day")
    store.write(rows, 0)
    files = list(Path(work, "store").rglob("*.parquet"))
    assert len(files) <= 50 + 8  # one per value, and one more where a value is split between tasks
    assert _rows(store.read(), ["id", "day"]) == [(n, n % 50) for n in range(4000)]


def test_batch_store_folds_its_folders(spark, work, monkeypatch):
    from pyspark.sql import functions as F

    monkeypatch.setattr(BatchStore, "FOLD", 3)
    schema = spark.range(0).selectExpr("id", "id % 2 as half").schema
    newest = lambda rows: rows.groupBy("half").agg(F.max("id").alias("id"), F.max("batch").alias("batch"))
    plain, folding = BatchStore(spark, f"{work}/plain", schema, by="half"), BatchStore(spark, f"{work}/newest", schema, fold=newest)
    assert plain.read().count() == 0

    def batch(i):
        return spark.range(2 * i, 2 * i + 2).selectExpr("id", "id % 2 as half")

    def stop(rows):
        raise RuntimeError("stopped")

    for i in range(14):
        if i == 9:  # a stop while folding; the batch then runs again
            stopped = BatchStore(spark, f"{work}/plain", schema, by="half", fold=stop)
            with pytest.raises(RuntimeError):
                stopped.write(batch(i), i)
        for store in (plain, folding):
            store.write(batch(i), i)
            store.write(batch(i), i)
    assert plain.folders(0, 13) == [(0, 9), (9, 3), (12, 1)]
    assert sorted((r.id, r.batch) for r in plain.read(before=13).collect()) == [(n, n // 2) for n in range(26)]
    assert sorted(r.id for r in plain.read().filter("half = 1").collect()) == list(range(1, 28, 2))
    assert {(r.half, r.id) for r in newest(folding.read()).collect()} == {(0, 26), (1, 27)}
    assert folding.read().count() == 8
