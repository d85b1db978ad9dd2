"""Answers to booking form posts, against posts judged one by one."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from motorpool.operators import admission as operators
from motorpool.operators.booking_posts import MESSAGES, posted_requests
from motorpool.plans import admission
from motorpool.sources import load_table
from motorpool.sources.request_bodies import decode_booking_bodies
from tests.conftest import table_folder
from tests.test_admission import sequential_model


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_posts_are_answered_in_order_of_arrival(spark, scale, tmp_path):
    root, out = table_folder(scale), str(tmp_path / "posts")
    replies = {r["body_id"]: r for r in admission.answer_booking_posts(spark, root, out_dir=out).collect()}
    bodies, stored = load_table(spark, root, "booking_bodies"), load_table(spark, root, "bookings")
    requests = posted_requests(bodies, decode_booking_bodies(bodies)).cache()
    tables = [load_table(spark, root, name) for name in ("cars", "car_types", "users")]
    failures = {r["request_id"]: r["failure"] for r in operators.validate_requests(requests, *tables).collect()}
    conflicts = {r["request_id"] for r in operators.booking_conflicts(requests, stored).collect()}
    first_id = stored.agg(F.max("id")).first()[0] + 1
    want = sequential_model(requests.toPandas(), failures, conflicts, first_id)

    assert len(replies) == bodies.count()
    written = {r["id"]: r for r in spark.read.parquet(f"{out}/bookings").filter(F.col("id") >= first_id).collect()}
    assert len(written) == sum(slots for _, _, slots in want.values())
    for body_id, row in replies.items():
        outcome, booking_id, slots = want.get(body_id, ("broken", None, 0))
        assert (row["outcome"], row["first_booking_id"], row["slots"]) == (outcome, booking_id, slots)
        if outcome == "broken":
            assert row["response"] is None
        elif outcome == "accepted":
            b = written[booking_id]
            names = ("id", "car_id", "car_name", "car_type_icon", "car_type_name", "driver_id", "driver_name", "user_id",
                     "user_name", "user_email", "start_date", "start_time", "end_date", "end_time", "days",
                     "pickup_location", "dropoff_location", "notes", "status")
            camel = lambda name: "".join(part.title() if i else part for i, part in enumerate(name.split("_")))
            booking = {camel(name): str(b[name]) if name.endswith("_date") else b[name] for name in names}
            reply = {"success": True, "count": slots, "booking": booking}
            assert row["response"] == json.dumps(reply, ensure_ascii=False, separators=(",", ":"))
        else:
            assert row["response"] == f'{{"success":false,"message":"{MESSAGES[outcome]}"}}'
    assert {"accepted", "conflict", "broken"} <= {row["outcome"] for row in replies.values()}
    broken = {r["body_id"] for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert broken == {n for n, row in replies.items() if row["outcome"] == "broken"}
