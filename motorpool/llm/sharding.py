"""Shards of near equal size whose groups are never split.

Documents with equal texts form a group that stays in one shard.  Tasks first place small
groups, largest first, into packets of a fixed fraction of a shard; each enters the packet
with the tightest remaining room.  The number of packets depends on the number of shards
and tasks alone, so the packets themselves are placed the same way on the driver, at the
smallest shard capacity for which they fit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motorpool.llm.best_fit import RoomTree, best_fit
from motorpool.llm.texts import stored, whole
from motorpool.operators.ids import assign_dense_ids

ROW_OVERHEAD = 16
PACKETS_PER_SHARD = 256


def _packet_batches(batches: Iterator[pa.RecordBatch], capacity: int) -> Iterator[pa.RecordBatch]:
    """Place the groups of one task, which arrive largest first."""
    from pyspark import TaskContext

    rooms, used = RoomTree(), TaskContext.get().partitionId() << 32
    for batch in batches:
        packets = []
        for size in batch.column("size").to_pylist():
            found = rooms.take(size)
            if found is None:
                found, used = (capacity, used), used + 1
            room, packet = found
            packets.append(packet)
            if room > size:
                rooms.add(room - size, packet)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(packets, pa.int64())], ["group", "size", "packet"])


def place_packets(sizes: list[int], shards: int) -> list[int]:
    """The shard of each packet, given largest first, with shard sizes as equal as best fit gets them.

    A packet larger than an equal share has a shard to itself, and the others share the rest.
    """
    alone, left = 0, sum(sizes)
    while alone < shards - 1 and alone < len(sizes) and sizes[alone] * (shards - alone) > left:
        left -= sizes[alone]
        alone += 1
    rest, free = sizes[alone:], shards - alone
    if not rest:
        return list(range(alone))
    low, high = max(-(-left // free), rest[0]), max(2 * -(-left // free), rest[0]) + rest[0]
    while low < high:
        middle = (low + high) // 2
        if best_fit(rest, middle)[1] <= free:
            high = middle
        else:
            low = middle + 1
    return [*range(alone), *(alone + b for b in best_fit(rest, high)[0])]


def assign_shards(groups: DataFrame, shards: int, packets_per_shard: int = PACKETS_PER_SHARD) -> DataFrame:
    """``group, shard`` for distinct ``group`` keys with a positive ``size`` each."""
    total = groups.agg(F.sum("size")).first()[0]
    if total is None:
        return groups.select("group", F.lit(0).alias("shard"))
    capacity = max(1, -(-total // (shards * packets_per_shard)))
    kind = groups.schema["group"].dataType.simpleString()
    placed = stored(
        groups.select("group", F.col("size").cast("bigint")).repartition("group")
        .sortWithinPartitions(F.desc("size"), "group")
        .mapInArrow(partial(_packet_batches, capacity=capacity), f"group {kind}, size bigint, packet bigint"),
        "packets",
    )
    packets = placed.groupBy("packet").agg(F.sum("size").alias("size")).orderBy(F.desc("size"), "packet").collect()
    chosen = place_packets([p["size"] for p in packets], shards)
    table = groups.sparkSession.createDataFrame(
        [(p["packet"], shard) for p, shard in zip(packets, chosen, strict=True)], "packet bigint, shard int")
    return placed.join(table, "packet").select("group", "shard")


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """One row per document: ``doc_id, size, text_crc32, shard, slot``.

    ``size`` is the text's UTF-8 bytes plus a fixed overhead per row; a null text has no
    bytes and belongs with the empty ones.  ``slot`` numbers a shard's documents from 0 in
    order of id.  Repeated rows each get a slot.  An empty table gives an empty result.
    """
    text = whole("text")
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + ROW_OVERHEAD).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.md5(text).alias("group")), "shard-rows")
    placed = assign_shards(rows.groupBy("group").agg(F.sum("size").alias("size")), shards)
    sharded = rows.join(placed, "group").drop("group")
    numbered = assign_dense_ids(sharded, ["shard", "doc_id"], 0, id_col="slot")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    firsts = numbered.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    return numbered.join(firsts, "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("slot") - F.col("first")).alias("slot"))
