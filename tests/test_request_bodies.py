"""Booking form posts; all bodies are made up for the test."""

from __future__ import annotations

import pytest

from motorpool.sources.request_bodies import broken_bodies, decode_body, decode_booking_bodies


@pytest.mark.parametrize("body, problem", [
    (None, "not_json"), ("", "not_json"), ("{'carId': 1}", "not_json"), ('{"carId": 1,}', "not_json"),
    ('{"carId": 1}{"carId": 2}', "not_json"), ('{"carId": NaN}', "not_json"), ('{"carId": 01}', "not_json"),
    ("carId=1&startTime=09:00", "not_json"), ('{"notes": "a\nb"}', "not_json"),
    ("null", "not_object"), ('[{"carId": 1}]', "not_object"), ('"{}"', "not_object"), (" 12 ", "not_object"),
])
def test_problems(body, problem):
    assert decode_body(body) == {"problem": problem}


@pytest.mark.parametrize("text, car_id", [
    ("7", 7), ("-7", -7), ('"007"', 7), ('"-7"', None), ('"٧"', None), ('" 7"', None), ("7.0", None), ("7e0", None),
    ("true", None), ("9223372036854775807", 2**63 - 1), ("9223372036854775808", None), ("9" * 5000, None),
    ('"' + "0" * 5000 + '5"', 5), ("[7]", None),
])
def test_ids(text, car_id):
    assert decode_body('{"carId": %s}' % text)["car_id"] == car_id


def test_deep_nesting():
    n = 100_000
    deep = "[" * n + "1" + "]" * n
    assert decode_body(deep) == {"problem": "not_object"}
    fields = '{"carId": 7, "x": %s, "notes": "a ] \\" {", "recurringDays": [1, 2]}'
    found = decode_body(fields % deep)
    assert (found["car_id"], found["notes"], found["recurring_days"]) == (7, 'a ] " {', [1, 2])
    assert decode_body('{"recurringDays": [%s]}' % deep)["recurring_days"] is None
    for broken in (deep[1:], deep[:-1], deep + "]", "[" * n + "01" + "]" * n, "[" * n + "}" * n, deep.replace("1", '"'), deep + deep):
        assert decode_body(broken) == {"problem": "not_json"}


def test_fields(spark):
    rows = [
        (1, ' {"carId": 1, "carId": 2, "CarId": 9, "startTime": "9:00", "notes": "\\u0e01\\n", "recurring": true, '
            '"recurringDays": [5, 1, 5], "endDate": 20260101} \n'),
        (2, '{"recurring": "true", "recurringDays": [1, "2"], "notes": "\\ud800", "pickupLocation": ""}'),
        (3, '{"recurringDays": [1, 2147483648]}'),
        (4, "broken"),
    ]
    bodies = spark.createDataFrame(rows, "body_id long, body string")
    decoded = decode_booking_bodies(bodies)
    got = {r["body_id"]: {k: v for k, v in r.asDict().items() if v is not None and k != "body_id"}
           for r in decoded.collect()}
    assert got == {
        1: {"car_id": 2, "start_time": "9:00", "notes": "ก\n", "recurring": True, "recurring_days": [5, 1, 5]},
        2: {"notes": "?", "pickup_location": ""}, 3: {}, 4: {"problem": "not_json"},
    }
    assert [tuple(r) for r in broken_bodies(bodies, decoded).collect()] == [(4, "broken", "not_json")]
