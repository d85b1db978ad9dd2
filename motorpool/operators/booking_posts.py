"""Booking form posts judged from their decoded bodies, and the JSON replies the form gets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorpool.operators.admission import (
    ACCEPTED,
    BAD_INTERVAL,
    CONFLICT,
    MISSING_DRIVER,
    MISSING_FIELD,
    UNKNOWN_CAR,
    UNKNOWN_USER,
    Admission,
)
from motorpool.operators.catalog import bookings_response
from motorpool.sources.schemas import BOOKING_REQUESTS

BROKEN = "broken"

# What the form shows for a refused request.
MESSAGES = {
    MISSING_FIELD: "กรุณากรอกข้อมูลให้ครบถ้วน",
    MISSING_DRIVER: "กรุณาเลือกคนขับ",
    UNKNOWN_CAR: "ไม่พบรถที่เลือก",
    BAD_INTERVAL: "วันและเวลาคืนรถต้องมากกว่าวันรับรถ",
    UNKNOWN_USER: "กรุณาเข้าสู่ระบบก่อน",
    CONFLICT: "รถมีการจองในช่วงเวลานี้แล้ว กรุณาเลือกเวลาอื่น",
}


def posted_requests(bodies: DataFrame, decoded: DataFrame) -> DataFrame:
    """The readable bodies as booking requests, asked for when they were received."""
    sent = bodies.select("body_id", "received_at", "user_id")
    return decoded.filter(F.col("problem").isNull()).join(sent, "body_id").withColumns({
        "request_id": F.col("body_id"), "requested_at": F.col("received_at")}).select(*BOOKING_REQUESTS.names)


def post_replies(decoded: DataFrame, admission: Admission) -> DataFrame:
    """``body_id, outcome, first_booking_id, slots, response`` for every decoded body.

    An accepted post is answered with its first booking and the number of bookings made, a
    refused one with a message, and a ``broken`` one with nothing.
    """
    first = admission.rows.filter("slot_no = 0")
    booking = bookings_response(first)
    booked = booking.select(F.col("id").alias("first_booking_id"), F.struct(*booking.columns).alias("booking"))
    as_text = {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}
    message = F.create_map(*[F.lit(text) for pair in MESSAGES.items() for text in pair])[F.col("outcome")]
    response = F.when(
        F.col("outcome") == ACCEPTED,
        F.to_json(F.struct(F.lit(True).alias("success"), F.col("slots").alias("count"), "booking"), as_text),
    ).when(F.col("outcome") != BROKEN, F.to_json(F.struct(F.lit(False).alias("success"), message.alias("message")), as_text))
    outcomes = admission.outcomes.withColumnRenamed("request_id", "body_id")
    return (
        decoded.select("body_id").join(outcomes, "body_id", "left").join(booked, "first_booking_id", "left")
        .withColumns({"outcome": F.coalesce("outcome", F.lit(BROKEN)), "slots": F.coalesce("slots", F.lit(0))})
        .select("body_id", "outcome", "first_booking_id", "slots", response.alias("response"))
    )
