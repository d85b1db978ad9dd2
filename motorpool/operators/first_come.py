"""First come, first served: which requests get their time on a shared resource.

Requests are judged in order.  One is refused when its own time overlaps any slot of an
earlier granted request of the same resource; a granted request takes all its slots, repeats
included.  Time is cut into blocks of a week.  One pass per resource and block judges the
requests there in order, with the taken time held as disjoint intervals, so memory depends on
the length of a block and not on the number of requests, and no pair of requests is written.

A pass cannot settle a request that waits for another block: its own time runs over a block's
end, or the repeat of a still open request lies in its way.  Only blocks with such requests are
judged again.  The earliest open request is settled in every round, so the rounds end.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorpool.session import cut_lineage

BLOCK_SECONDS = 7 * 86_400


class TakenTime:
    """Disjoint half-open intervals in ascending order."""

    def __init__(self) -> None:
        self.starts: list[int] = []
        self.ends: list[int] = []

    def meets(self, start: int, end: int) -> bool:
        before = bisect_left(self.starts, end)
        return before > 0 and self.ends[before - 1] > start

    def add(self, start: int, end: int) -> None:
        first, last = bisect_left(self.ends, start), bisect_right(self.starts, end)
        if first < last:
            start, end = min(start, self.starts[first]), max(end, self.ends[last - 1])
        self.starts[first:last] = [start]
        self.ends[first:last] = [end]


def _judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Judge the own times of open requests; rows arrive by resource, block and order."""
    place, request, fate = None, None, "open"
    for rows in batches:
        verdicts = []
        for resource, block, rid, repeat, granted, whole, start, end in zip(
                rows["resource"], rows["block"], rows["request_id"], rows["repeat"], rows["granted"],
                rows["whole"], rows["start"], rows["end"]):
            if (resource, block) != place:
                place, request, taken, claimed = (resource, block), None, TakenTime(), TakenTime()
            if rid != request:
                request, fate = rid, "granted" if granted else "open"
            if not repeat and not granted:
                refused = taken.meets(start, end)
                waiting = not refused and claimed.meets(start, end)
                verdicts.append((rid, refused, waiting))
                fate = "refused" if refused else "granted" if whole and not waiting else "open"
            if fate == "granted":
                taken.add(start, end)
            elif fate == "open":
                claimed.add(start, end)
        if verdicts:
            yield pd.DataFrame(verdicts, columns=["request_id", "refused", "waiting"])


def _block(second: Column) -> Column:
    return F.floor(second / F.lit(BLOCK_SECONDS)).cast("long")


def _pieces(slots: DataFrame) -> DataFrame:
    """The part of each slot in every block where some slot of its resource starts.

    Two overlapping slots share the later one's first second, so no other block matters, and
    a slot of many years costs no more rows than there are busy blocks.
    """
    busy = slots.groupBy("resource").agg(F.collect_set(_block(F.col("start"))).alias("_busy"))
    first, last = _block(F.col("start")), _block(F.col("end") - 1)
    return (
        slots.join(busy, "resource")
        .withColumn("_blocks", F.filter("_busy", lambda b: (b >= first) & (b <= last)))
        .select("resource", "request_id", "judged_at", "repeat", (F.size("_blocks") == 1).alias("whole"),
                "start", "end", F.explode("_blocks").alias("block"))
        .withColumn("start", F.greatest("start", F.col("block") * BLOCK_SECONDS))
        .withColumn("end", F.least("end", (F.col("block") + 1) * BLOCK_SECONDS))
    )


def first_come(slots: DataFrame) -> DataFrame:
    """``request_id, granted`` for every request, judged by ``judged_at``, then ``request_id``.

    ``slots`` has ``resource``, ``request_id`` (long), ``judged_at``, ``repeat`` (false on the one
    row with the request's own time) and ``start`` and ``end`` in seconds, the end after the start.
    """
    pieces = cut_lineage(_pieces(slots))
    settled, current = None, pieces.withColumn("granted", F.lit(False))
    while True:
        verdicts = (
            current.repartition("resource", "block")
            .sortWithinPartitions("resource", "block", "judged_at", "request_id", "repeat")
            .mapInPandas(_judge, "request_id long, refused boolean, waiting boolean")
            .groupBy("request_id").agg(F.max("refused").alias("refused"), F.max("waiting").alias("waiting"))
            .select("request_id", F.when(F.col("refused"), False).when(~F.col("waiting"), True).alias("granted"))
        )
        state = cut_lineage(verdicts if settled is None else settled.unionByName(verdicts))
        settled = state.filter(F.col("granted").isNotNull())
        waiting = state.filter(F.col("granted").isNull()).select("request_id")
        if waiting.isEmpty():
            return settled
        again = pieces.filter(~F.col("repeat")).join(waiting, "request_id", "left_semi").select(
            "resource", "block").distinct()
        current = (
            pieces.join(again, ["resource", "block"], "left_semi").join(settled, "request_id", "left")
            .filter(F.coalesce("granted", F.lit(True)))
            .withColumn("granted", F.coalesce("granted", F.lit(False)))
        )
