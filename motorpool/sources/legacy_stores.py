"""Reads the JSON stores of sites on the old version: one document per site, with an array per kind
of record."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ["carTypes", "drivers", "cars", "users", "bookings"]
_SECRET = {"password"}
_ENTRIES = pa.schema([("store_id", pa.int64()), ("exported_at", pa.timestamp("us", "UTC")), ("kind", pa.string()),
                      ("position", pa.int32()), ("fields", pa.map_(pa.string(), pa.string()))])


def _text(value: object) -> str | None:
    """A plain JSON value as text; null for arrays and objects."""
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, float) and value.is_integer():
        return str(int(value))
    return str(value) if isinstance(value, str | int | float) else None


def document_entries(document: str | None) -> list[tuple[str | None, int, dict[str, str | None]]]:
    """Kind, position from 1 and fields of every array entry.  A document that is not one complete
    JSON object gives a single entry without a kind."""
    try:
        store = json.loads(document or "")
    except (ValueError, RecursionError):
        store = None
    if not isinstance(store, dict):
        return [(None, 0, {})]
    arrays = {kind: store[kind] for kind in KINDS if isinstance(store.get(kind), list)}
    return [(kind, at, {name: _text(value) for name, value in entry.items() if name not in _SECRET} if isinstance(entry, dict) else {})
            for kind, entries in arrays.items() for at, entry in enumerate(entries, 1)]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(batch.num_rows):  # one document at a time, as each may be large
            store = batch.slice(at, 1).to_pylist()[0]
            rows = [{"store_id": store["store_id"], "exported_at": store["exported_at"], "kind": kind, "position": position,
                     "fields": list(fields.items())} for kind, position, fields in document_entries(store["document"])]
            yield pa.RecordBatch.from_pylist(rows, schema=_ENTRIES)


def read_entries(stores: DataFrame) -> DataFrame:
    """``store_id, exported_at, kind, position, fields`` for every entry of every store; passwords
    are left out.  An unreadable document has one row whose ``kind`` is null."""
    return stores.select("store_id", "exported_at", "document").mapInArrow(
        _read, "store_id long, exported_at timestamp, kind string, position int, fields map<string,string>")


def field(name: str, kind: str = "string") -> Column:
    """A field of an entry; null if it is missing or of another kind."""
    return F.try_element_at("fields", F.lit(name)).try_cast(kind)
