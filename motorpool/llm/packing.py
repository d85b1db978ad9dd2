"""Packing of tokenized documents into as few training sequences as possible.

Documents longer than a sequence are cut into full pieces and a rest.  The rests are packed
in rounds: each task places its items best-fit, largest first, and emits the bins that are
nearly full; the underfull bins go on as single items to fewer tasks.  The last round has
one task, or ends early when merging no longer saves bins.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorpool.llm.best_fit import best_fit
from motorpool.llm.bpe import WordEncoder, read_vocabulary
from motorpool.llm.texts import stored, whole

SEQUENCE_TOKENS = 4096
END_TOKEN = 1
NEARLY_FULL = 63 / 64
ITEMS_PER_TASK = 50_000
TEXTS_AT_ONCE = 250  # texts whose words a task holds together

_MEMBER = "struct<doc_id:{id},piece:int,start:bigint,length:bigint,ids_crc32:bigint,offset:bigint>"


def _piece_batches(batches: Iterator[pa.RecordBatch], vocabulary, tokens: int, end: int) -> Iterator[pa.RecordBatch]:
    encoder = WordEncoder(vocabulary.value)
    for whole_batch in batches:
        for first in range(0, whole_batch.num_rows, TEXTS_AT_ONCE):
            batch = whole_batch.slice(first, TEXTS_AT_ONCE)
            encoded = encoder.encode(batch.column("text").to_pylist())
            values, stops = encoded.values.to_numpy(), encoded.offsets.to_numpy()
            row, piece, start, length, crc = [], [], [], [], []
            for at, (a, b) in enumerate(zip(stops[:-1], stops[1:], strict=True)):
                ids = np.append(values[a:b], end).astype("<u4")
                for number, begin in enumerate(range(0, len(ids), tokens)):
                    part = ids[begin:begin + tokens]
                    row.append(at)
                    piece.append(number)
                    start.append(begin)
                    length.append(len(part))
                    crc.append(zlib.crc32(part))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                 *(pa.array(x, pa.int64()) for x in (start, length, crc))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])


def token_pieces(docs: DataFrame, vocabulary_path: str, tokens: int = SEQUENCE_TOKENS, end: int = END_TOKEN) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` per piece of each document's ids and end token."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", whole("text").alias("text")).mapInArrow(
        partial(_piece_batches, vocabulary=vocabulary, tokens=tokens, end=end),
        f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def _bin_batches(batches: Iterator[pa.RecordBatch], capacity: int) -> Iterator[pa.RecordBatch]:
    """Merge one task's items into bins; an item is a list of members that stay together."""
    held = list(batches)
    if not held:
        return
    items = pa.Table.from_batches(held).combine_chunks()
    if not items.num_rows:
        return
    members = items.column("members").combine_chunks()
    members = members.chunk(0) if isinstance(members, pa.ChunkedArray) else members
    sizes = items.column("size").to_numpy()
    order = np.argsort(-sizes, kind="stable")
    bins = np.empty(len(sizes), np.int64)
    placed, used = best_fit(sizes[order].tolist(), capacity)
    bins[order] = placed
    by_bin = order[np.argsort(bins[order], kind="stable")]
    starts, counts = members.offsets.to_numpy()[:-1][by_bin], members.value_lengths().to_numpy()[by_bin]
    stops = np.cumsum(counts)
    flat = members.values.take(pa.array(np.arange(stops[-1]) + np.repeat(starts - stops + counts, counts)))
    lengths = flat.field("length").to_numpy()
    owner = np.repeat(bins[by_bin], counts)
    ends = np.cumsum(np.bincount(owner, minlength=used))
    before = np.cumsum(lengths) - lengths
    first = np.concatenate([[0], ends[:-1]])
    fields = [flat.field(i) for i in range(flat.type.num_fields - 1)] + [pa.array(before - before[first][owner])]
    merged = pa.StructArray.from_arrays(fields, [flat.type.field(i).name for i in range(flat.type.num_fields)])
    full = np.bincount(bins, weights=sizes, minlength=used).astype(np.int64)
    for at in range(0, used, 5000):
        last = min(at + 5000, used)
        offsets = pa.array(np.concatenate([first, ends[-1:]])[at:last + 1].astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [pa.array(full[at:last]), pa.ListArray.from_arrays(offsets, merged)], ["size", "members"])


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, the piece's first place in its sequence, to each piece.

    No sequence exceeds ``capacity``.  Sequence ids are distinct but not consecutive.
    """
    member = _MEMBER.format(id=pieces.schema["doc_id"].dataType.simpleString())
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    items = pieces.select(
        F.col("length").alias("size"),
        F.array(F.struct(*columns, F.lit(0).cast("bigint").alias("offset"))).cast(f"array<{member}>").alias("members"))
    emitted = [items.where(F.col("size") == capacity)]
    left = items.where(F.col("size") < capacity)
    count = left.count()
    while count:
        tasks = -(-count // ITEMS_PER_TASK)
        binned = stored(
            left.repartition(tasks, F.xxhash64("members")).mapInArrow(
                partial(_bin_batches, capacity=capacity), f"size bigint, members array<{member}>"), "bins")
        under = F.col("size") < int(NEARLY_FULL * capacity)
        left, before, count = binned.where(under), count, binned.where(under).count()
        if tasks == 1 or count > 0.95 * before:
            emitted.append(binned)
            break
        emitted.append(binned.where(~under))
    bins = reduce(DataFrame.union, emitted).withColumn("sequence_id", F.monotonically_increasing_id())
    return bins.select("sequence_id", F.inline("members")).select(*columns, "sequence_id", "offset")


def pack_documents(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    A null text counts as empty and is a piece of one end token.  Repeated rows are packed
    separately; other columns are ignored.  An empty table gives an empty result.
    """
    return pack(stored(token_pieces(docs, vocabulary_path), "token-pieces"))
