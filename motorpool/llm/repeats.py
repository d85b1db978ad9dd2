"""Passages that several documents share, found with a sparse suffix array.

Of all suffixes of all texts only those are kept that begin where the hash of the next words
is the smallest around.  Equal passages select equal places, so a shared passage always
brings two kept suffixes with equal beginnings.  The suffixes are sorted by that beginning;
equal neighbours are compared, and their matches extended to the left and right, by the
hashes of every full-length passage around the selected place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motorpool.llm.texts import whole

PASSAGE_WORDS = 50
_ROWS_AT_ONCE = 1 << 17
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ values >> np.uint64(29)


def _runs_of(hashes: np.ndarray, words: int) -> np.ndarray:
    """The hash of every run of ``words`` neighbours, by doubling."""
    out, length = None, 0
    block, size, power = hashes, 1, _FACTOR
    while words:
        if words & 1:
            out = block.copy() if out is None else out[:len(block) - length] * power + block[length:]
            length += size
        words >>= 1
        if words:
            block = block[:-size] * power + block[size:]
            size, power = 2 * size, np.uint64(int(power) ** 2 % (1 << 64))
    return out


def selected_suffixes(hashes: np.ndarray, words: int) -> tuple[np.ndarray, ...]:
    """The selected places of one text, given its words' hashes.

    Returns, per place, the hash of its first half-passage of words, the start of the first
    passage that selects it, and the number of passages; then the 64-bit hashes of all
    passages in order.
    """
    half = words // 2
    around = words - half + 1
    if len(hashes) < words:
        none = np.zeros(0, np.int64)
        return none.view(np.uint64), none, none, none.view(np.uint64)
    begin = _mixed(_runs_of(hashes, half))
    views = np.lib.stride_tricks.as_strided(begin, (len(begin) - around + 1, around), begin.strides * 2, writeable=False)
    place = views.argmin(axis=1) + np.arange(len(views))
    passages = _mixed(begin[:len(views)] * _FACTOR + begin[half:half + len(views)]
                      + (hashes[words - 1:] if words % 2 else np.uint64(0)))
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    return begin[place[first]], first, np.diff(np.append(first, len(place))), passages


def _suffix_batches(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    from xxhash import xxh3_64_intdigest

    for whole_batch in batches:
        for at in range(0, whole_batch.num_rows, 1000):
            batch = whole_batch.slice(at, 1000)
            parts = []
            for text in batch.column("text").to_pylist():
                found = text.split()
                parts.append(selected_suffixes(np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found)), words))
            key, first, count, passages = map(np.concatenate, zip(*parts, strict=True))
            row = np.repeat(np.arange(len(parts)), [len(p[0]) for p in parts])
            offsets = np.append(0, 8 * np.cumsum(count)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), batch.column("doc_id").take(pa.array(row)),
                 pa.array(first.astype(np.int32)),
                 pa.BinaryArray.from_buffers(pa.binary(), len(key), [None, pa.py_buffer(offsets), pa.py_buffer(passages)])],
                ["key", "doc_id", "first", "passages"])


def _shared(rows: pa.Table, words: int) -> pa.RecordBatch:
    """Runs of passages that other documents also hold, each with one smallest holder."""
    key = rows.column("key").to_numpy()
    equal = key[1:] == key[:-1]
    near = np.flatnonzero(np.append(False, equal) | np.append(equal, False))
    rows = rows.take(pa.array(near)).combine_chunks()
    names = ["doc_id", "start", "end", "first_id"]
    if not len(near):
        return pa.RecordBatch.from_arrays([pa.array([], pa.int64())] * 4, names)
    key, doc, first = (rows.column(c).to_numpy() for c in ("key", "doc_id", "first"))
    passages = pa.concat_arrays(rows.column("passages").chunks)
    offsets = np.frombuffer(passages.buffers()[1], np.int32)[:len(passages) + 1] // 8
    values = np.frombuffer(passages.buffers()[2], np.uint64)[offsets[0]:offsets[-1]]
    count = np.diff(offsets)
    row = np.repeat(np.arange(len(count)), count)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    group = np.cumsum(np.append(False, key[1:] != key[:-1]))
    order = np.argsort(values, kind="stable")  # rows with equal hashes stay in the order of their groups
    value, inside = values[order], group[row[order]]
    begin = np.flatnonzero(np.append(True, (value[1:] != value[:-1]) | (inside[1:] != inside[:-1])))
    size = np.diff(np.append(begin, len(order)))
    lowest = np.minimum.reduceat(doc[row[order]], begin)
    highest = np.maximum.reduceat(doc[row[order]], begin)
    other = np.empty(len(order), np.int64)
    other[order] = np.repeat(lowest, size)
    shared = np.empty(len(order), bool)
    shared[order] = np.repeat(lowest != highest, size)
    at = np.flatnonzero(shared)
    if not len(at):
        return pa.RecordBatch.from_arrays([pa.array([], pa.int64())] * 4, names)
    holder = other[at]
    new = np.flatnonzero(np.append(True, (np.diff(at) != 1) | (row[at][1:] != row[at][:-1]) | (holder[1:] != holder[:-1])))
    last = np.append(new[1:], len(at)) - 1
    start = first[row] + nth
    return pa.RecordBatch.from_arrays(
        [pa.array(x.astype(np.int64)) for x in (doc[row[at[new]]], start[at[new]], start[at[last]] + words, holder[new])], names)


def _match_batches(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Compare the suffixes of one task, which arrive sorted, some at a time but equal ones together."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows < _ROWS_AT_ONCE:
            continue
        table = pa.Table.from_batches(held)
        key = table.column("key").to_numpy()
        last = int(np.searchsorted(key, key[-1]))
        if last:
            yield _shared(table.slice(0, last), words)
        held, rows = table.slice(last).to_batches(), 0
    if held:
        yield _shared(pa.Table.from_batches(held), words)


def shared_passages(docs: DataFrame, words: int = PASSAGE_WORDS) -> DataFrame:
    """One row per stretch of a document that consists of passages other documents hold too.

    Columns: ``doc_id``, ``start_word`` (from 0), ``n_words`` and ``first_id``, the smallest id
    of a document that holds each shared passage of the stretch.  Where that id changes, a new
    stretch begins, which may overlap the one before.  A passage is ``words`` words in a row, at
    least 4; white space between words and repeats within one document do not count.  Null
    and short texts have no passages.  Ids must be whole numbers; rows without one are left out.
    """
    texts = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("bigint").alias("doc_id"), whole("text").cast("binary").alias("text"))
    suffixes = texts.mapInArrow(partial(_suffix_batches, words=words),
                                "key bigint, doc_id bigint, first int, passages binary")
    matches = suffixes.repartition("key").sortWithinPartitions("key").mapInArrow(
        partial(_match_batches, words=words), "doc_id bigint, start bigint, end bigint, first_id bigint")
    earlier = Window.partitionBy("doc_id").orderBy("start", "end", "first_id")
    before = F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    return (
        matches.withColumn("new", F.coalesce((F.col("start") > before) | (F.col("first_id") != F.lag("first_id").over(earlier)),
                                             F.lit(True)).cast("int"))
        .withColumn("stretch", F.sum("new").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "stretch")
        .agg(F.min("start").alias("start_word"), (F.max("end") - F.min("start")).alias("n_words"),
             F.min("first_id").alias("first_id"))
        .drop("stretch")
    )
