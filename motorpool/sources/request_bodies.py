"""Booking form posts: JSON bodies, as received, turned into typed booking requests."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NOT_JSON = "not_json"
NOT_OBJECT = "not_object"

DECODED = (
    "body_id long, problem string, car_id long, driver_id long, start_date string, start_time string, "
    "end_date string, end_time string, pickup_location string, dropoff_location string, notes string, "
    "recurring boolean, recurring_days array<int>"
)

_DIGITS = re.compile(r"[0-9]+")


def _refuse_constant(name: str) -> None:
    raise ValueError(f"{name} is not standard JSON")


def _whole_number(text: str) -> int | None:
    """The number when it can fit 64 bits; longer texts cannot, as JSON has no leading zeros."""
    return int(text) if len(text) <= 20 else None


def _integer(value: object, bits: int) -> int | None:
    return value if type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


def _record_id(value: object) -> int | None:
    if isinstance(value, str) and _DIGITS.fullmatch(value):
        value = _whole_number(value.lstrip("0") or "0")
    return _integer(value, 64)


def _text(value: object) -> str | None:
    """The string; half of a surrogate pair, which no UTF-8 text can hold, becomes ``?``."""
    return value.encode("utf-8", "replace").decode("utf-8") if isinstance(value, str) else None


def _flag(value: object) -> bool | None:
    return value if isinstance(value, bool) else None


def _weekdays(value: object) -> list[int] | None:
    if isinstance(value, list) and all(_integer(day, 32) is not None for day in value):
        return value
    return None


# Field of the form -> column and reader of its value.
FIELDS = {
    "carId": ("car_id", _record_id),
    "driverId": ("driver_id", _record_id),
    "startDate": ("start_date", _text),
    "startTime": ("start_time", _text),
    "endDate": ("end_date", _text),
    "endTime": ("end_time", _text),
    "pickupLocation": ("pickup_location", _text),
    "dropoffLocation": ("dropoff_location", _text),
    "notes": ("notes", _text),
    "recurring": ("recurring", _flag),
    "recurringDays": ("recurring_days", _weekdays),
}


_STRINGS_AND_BRACKETS = re.compile(r'"(?:[^"\\]|\\.)*"|[\[\]{}]', re.DOTALL)


def _parse(text: str) -> object:
    """The value of a standard JSON text.  Numbers with a fraction or an exponent fit no field, so
    their value is not kept."""
    return json.loads(text, parse_int=_whole_number, parse_float=lambda number: None, parse_constant=_refuse_constant)


def _shallow(text: str) -> str:
    """The text with each array or object inside the values of the outermost one replaced by ``{}``.

    Every replaced part is parsed by itself, from the innermost outwards, so nesting of any depth
    is checked without recursion, and no field reads that far in.
    """
    outer, last = [[]], 0
    for found in _STRINGS_AND_BRACKETS.finditer(text):
        if found[0] in ("[", "{"):
            outer[-1].append(text[last:found.start()])
            outer.append([])
            last = found.start()
        elif found[0] in ("]", "}"):
            if len(outer) == 1:
                raise ValueError("a bracket closes nothing")
            part = "".join([*outer.pop(), text[last:found.end()]])
            if len(outer) > 2:
                _parse(part)
                part = "{}"
            outer[-1].append(part)
            last = found.end()
    if len(outer) > 1:
        raise ValueError("a bracket stays open")
    return "".join([*outer[0], text[last:]])


def decode_body(body: str | None) -> dict[str, object]:
    """The typed fields of one body, or its ``problem``."""
    if body is None:
        return {"problem": NOT_JSON}
    try:
        try:
            form = _parse(body)
        except RecursionError:
            form = _parse(_shallow(body))
    except ValueError:
        return {"problem": NOT_JSON}
    if not isinstance(form, dict):
        return {"problem": NOT_OBJECT}
    return {column: read(form.get(field)) for field, (column, read) in FIELDS.items()}


def decode_booking_bodies(bodies: DataFrame) -> DataFrame:
    """One typed row per body; ``problem`` is set, and every field null, for a broken one.

    A body must be exactly one standard JSON text (``not_json``) and an object
    (``not_object``).  Of a repeated name the last value counts.  A missing field or a value of
    another kind gives null.
    """
    schema = pa.schema([
        ("body_id", pa.int64()), ("problem", pa.string()), ("car_id", pa.int64()), ("driver_id", pa.int64()),
        *[(column, pa.string()) for column, read in FIELDS.values() if read is _text],
        ("recurring", pa.bool_()), ("recurring_days", pa.list_(pa.int32())),
    ])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [{"body_id": row["body_id"], **decode_body(row["body"])} for row in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return bodies.select("body_id", "body").mapInArrow(decode, DECODED)


def broken_bodies(bodies: DataFrame, decoded: DataFrame) -> DataFrame:
    """The bodies that have a problem, as received, with that problem."""
    return bodies.join(decoded.filter(F.col("problem").isNotNull()).select("body_id", "problem"), "body_id")
