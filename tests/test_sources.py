"""Typed scans refuse a table whose stored schema differs from the declared one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from motorpool.sources import load_table
from motorpool.sources.tables import SchemaMismatch
from tests.conftest import table_folder


def test_declared_schema_and_repeats_kept(spark):
    df = load_table(spark, table_folder("odd"), "bookings")
    assert len(df.columns) == 22
    assert df.count() > df.select("id").distinct().count()


def test_missing_column_fails(spark, scratch):
    root = str(scratch / "missing")
    load_table(spark, table_folder("sf0.001"), "cars").drop("seats").write.parquet(f"{root}/cars.parquet")
    with pytest.raises(SchemaMismatch, match="missing column seats"):
        load_table(spark, root, "cars")


def test_retyped_column_fails(spark, scratch):
    root = str(scratch / "retyped")
    cars = load_table(spark, table_folder("sf0.001"), "cars")
    cars.withColumn("seats", F.col("seats").cast("string")).write.parquet(f"{root}/cars.parquet")
    with pytest.raises(SchemaMismatch, match="seats is string"):
        load_table(spark, root, "cars")


def test_messages_read_as_sent(spark):
    from motorpool.operators import notifications

    outbox = spark.createDataFrame([
        ("new", 1, "#BK1", None, "Ann", "Van", None, "2026-05-11 09:00", "2026-05-11 10:00", "Gate", 3),
        ("status", 2, "BK2", "confirmed", "Bo", "Bus", None, "2026-05-12 09:00:00", None, None, None),
    ], "kind string, event_id long, code string, status string, user_name string, car_name string, driver_name string, "
       "start_text string, end_text string, pickup_location string, repeat_count int")
    texts = {r["kind"]: r["message"] for r in notifications.message_texts(outbox).collect()}
    assert texts["new"].split("\n") == ["", "🚗 จองรถใหม่ ##BK1", "👤 Ann", "🚘 Van", "📅 2026-05-11 09:00 → 2026-05-11 10:00",
                                       "📍 Gate", "🔁 Recurring ×3 ครั้ง"]
    assert texts["status"].split("\n") == ["", "📋 อัปเดตการจอง #BK2", "สถานะ: ✅ ยืนยันแล้ว", "👤 Bo  🚗 Bus", "📅 2026-05-12 09:00:00"]
