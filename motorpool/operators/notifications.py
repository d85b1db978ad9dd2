"""The notification outbox: one message per accepted booking request and one per applied
status change of a stored booking, and the text its recipients read.  Delivery is left to
the chat service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorpool.functions.clock import iso_text
from motorpool.functions.statuses import BOOKING_STATUSES
from motorpool.functions.text import booking_code

OUTBOX_COLUMNS = ["kind", "event_id", "booking_id", "code", "status", "user_name", "car_name", "driver_name",
                  "start_text", "end_text", "pickup_location", "repeat_count"]


def _text_join(day: str, clock: str):
    return F.concat_ws(" ", F.col(day), F.col(clock))


def new_booking_messages(requests: DataFrame, outcomes: DataFrame, rows: DataFrame) -> DataFrame:
    """Messages for accepted requests from an admission result: the first booking's code,
    who and what was booked, the interval as typed and the repeat count when above 1."""
    accepted = outcomes.filter(F.col("outcome") == "accepted").select("request_id", "first_booking_id", "slots")
    first = rows.filter(F.col("slot_no") == 0).select("request_id", "user_name", "car_name", "driver_name",
                                                       "pickup_location")
    typed = requests.select("request_id", "start_date", "start_time", "end_date", "end_time").distinct()
    return (
        accepted.join(first, "request_id").join(typed, "request_id")
        .select(
            F.lit("new").alias("kind"), F.col("request_id").alias("event_id"),
            F.col("first_booking_id").alias("booking_id"), booking_code(F.col("first_booking_id")).alias("code"),
            F.lit(None).cast("string").alias("status"), "user_name", "car_name", "driver_name",
            _text_join("start_date", "start_time").alias("start_text"),
            _text_join("end_date", "end_time").alias("end_text"),
            "pickup_location",
            F.when(F.col("slots") > 1, F.col("slots")).cast("int").alias("repeat_count"),
        )
    )


def status_messages(changes: DataFrame, bookings: DataFrame) -> DataFrame:
    """Messages for distinct status changes with a valid status naming a stored booking."""
    valid = changes.distinct().filter(F.col("status").isin(*BOOKING_STATUSES)).select(
        "seq", "id", F.col("status").alias("new_status"))
    info = bookings.select("id", "user_name", "car_name", "start_date", "start_time").distinct()
    return valid.join(info, "id").select(
        F.lit("status").alias("kind"), F.col("seq").alias("event_id"), F.col("id").alias("booking_id"),
        booking_code(F.col("id")).alias("code"), F.col("new_status").alias("status"), "user_name", "car_name",
        F.lit(None).cast("string").alias("driver_name"),
        F.concat_ws(" ", iso_text(F.col("start_date")), F.col("start_time")).alias("start_text"),
        F.lit(None).cast("string").alias("end_text"), F.lit(None).cast("string").alias("pickup_location"),
        F.lit(None).cast("int").alias("repeat_count"),
    )


# What the messages call each status.
STATUS_LABELS = {"pending": "รอดำเนินการ", "confirmed": "✅ ยืนยันแล้ว", "cancelled": "❌ ยกเลิก", "completed": "✔️ เสร็จสิ้น"}


def message_texts(outbox: DataFrame) -> DataFrame:
    """``kind, event_id, message``: each outbox row worded for its chat; null values are left empty."""
    def line(*parts: str) -> Column:
        """A line feed and the parts; a part in braces is a column."""
        return F.concat(F.lit("\n"), *[F.coalesce(p[1:-1], F.lit("")) if p[0] == "{" else F.lit(p) for p in parts])

    driver = F.when(F.col("driver_name").isNotNull(), F.concat(F.lit(" / "), "driver_name")).otherwise("")
    repeats = F.when(F.col("repeat_count").isNotNull(),
                     F.concat(F.lit("\n🔁 Recurring ×"), F.col("repeat_count").cast("string"), F.lit(" ครั้ง"))).otherwise("")
    new = F.concat(line("🚗 จองรถใหม่ #", "{code}"), line("👤 ", "{user_name}"), line("🚘 ", "{car_name}"), driver,
                   line("📅 ", "{start_text}", " → ", "{end_text}"), line("📍 ", "{pickup_location}"), repeats)
    labels = F.create_map(*[F.lit(x) for pair in STATUS_LABELS.items() for x in pair])
    label = F.coalesce(F.try_element_at(labels, "status"), F.lit(""))
    status = F.concat(line("📋 อัปเดตการจอง #", "{code}"), line("สถานะ: "), label,
                      line("👤 ", "{user_name}", "  🚗 ", "{car_name}"), line("📅 ", "{start_text}"))
    return outbox.select("kind", "event_id", F.when(F.col("kind") == "new", new).otherwise(status).alias("message"))
