"""Request quotas over the API log: breaches in clock-aligned windows, and a replay of the
live rate limiters whose windows open at a client's first request.

Breaches are one aggregate: each request is tagged with the rules it counts for (sign-in,
booking, overall), its epoch-aligned window start is computed arithmetically, and
``(client, rule, window_start)`` groups are counted with partial aggregation, so even a
gateway sending a large share of the traffic is combined map-side.

The live limiters are order-dependent: a window opens at the first request that finds no
open window, so window starts form a chain through all of a client's requests.  Time is cut into
stretches of many windows, and each stretch is first summed up on its own: for every request that
could open its first window, where the last one opens.  Chains soon meet, so a few steps say it
all.  Following these steps from stretch to stretch gives the window that is open where each
stretch begins, and then all stretches are cut into windows at once.  So a client that never
pauses spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorpool.functions.text import path_only
from motorpool.session import cut_lineage

# Quota rules: name, window length in seconds, most requests allowed per window.
AUTH_RULE = ("auth", 15 * 60, 20)
BOOKING_RULE = ("booking", 60, 10)
OVERALL_RULE = ("overall", 60, 120)
# The live limiters: the API-wide one sees every /api/ request first.
API_LIMITER = ("api", 60, 120)

LOG_COLUMNS = ["client", "ts", "method", "path", "status_code"]


def is_auth(method: Column, path: Column) -> Column:
    return (method == "POST") & path_only(path).isin("/api/login", "/api/register")


def is_booking(method: Column, path: Column) -> Column:
    return (method == "POST") & (path_only(path) == "/api/bookings")


def is_api(path: Column) -> Column:
    return path_only(path).startswith("/api/")


def window_start(ts: Column, seconds: Column) -> Column:
    """Start of the epoch-aligned window of ``seconds`` length holding ``ts``."""
    size = seconds.cast("long") * F.lit(1_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / size).cast("long") * size)


def tag_rules(log: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per (request, rule it counts for) with the rule's window start and limit;
    ``keep`` names further log columns to carry along (default: client and ts)."""
    m, p = F.col("method"), F.col("path")
    rules = F.array(*[
        F.when(test, F.struct(F.lit(name).alias("rule"), F.lit(seconds).alias("seconds"), F.lit(limit).alias("limit")))
        for test, (name, seconds, limit) in [(is_auth(m, p), AUTH_RULE), (is_booking(m, p), BOOKING_RULE),
                                             (is_api(p), OVERALL_RULE)]
    ])
    carried = keep or ["client", "ts"]
    return (
        log.select(*carried, F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("r"))
        .select(*carried, "r.rule", "r.limit", window_start(F.col("ts"), F.col("r.seconds")).alias("window_start"))
    )


def quota_breaches(log: DataFrame) -> DataFrame:
    """``(client, rule, window_start, requests)`` for every window whose count exceeds its limit."""
    tagged = tag_rules(log.dropDuplicates(LOG_COLUMNS))
    return (
        tagged.groupBy("client", "rule", "window_start")
        .agg(F.count(F.lit(1)).alias("requests"), F.first("limit").alias("_limit"))
        .filter(F.col("requests") > F.col("_limit"))
        .drop("_limit")
    )


STRETCH = 64  # windows in a stretch of time, at least
NONE_OPEN = -(1 << 62)  # earlier than any window


def _groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The rows of each key in turn, from batches sorted by the keys."""
    held = None
    for batch in batches:
        if not len(batch):
            continue
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        same = np.logical_and.reduce([held[key].to_numpy()[1:] == held[key].to_numpy()[:-1] for key in keys])
        cuts = [0, *(np.flatnonzero(~same) + 1).tolist()]
        for start, end in zip(cuts, cuts[1:]):
            yield held.iloc[start:end]
        held = held.iloc[cuts[-1]:]
    if held is not None:
        yield held


def _sum_up(span: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """For each stretch, steps ``upto, last``: if the first window opens by ``upto``, and no earlier
    step holds, the last one opens at ``last``."""
    def steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = []
        for rows in _groups(batches, ["client", "stretch"]):
            times = rows["ts_us"].to_numpy()
            follow = np.searchsorted(times, times + span)  # the request that opens the next window
            last = np.where(follow < len(times), follow, np.arange(len(times)))
            while (last[last] != last).any():
                last = last[last]
            # The window before ends within one span of the stretch, so no later request can be first.
            first = times[:np.searchsorted(times, rows["stretch"].iat[0] * STRETCH * span + span) + 1]
            opens = times[last[:len(first)]]
            ends = np.append(opens[1:] != opens[:-1], True)
            found.append(pd.DataFrame({"client": rows["client"].iat[0], "stretch": rows["stretch"].iat[0],
                                       "upto": first[ends], "last": opens[ends]}))
            if len(found) == 1000:
                yield pd.concat(found)
                found = []
        if found:
            yield pd.concat(found)
    return steps


def _follow(span: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The window open at the beginning of each stretch, from steps in order, or ``NONE_OPEN``."""
    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client, stretch, opened, after = None, None, NONE_OPEN, NONE_OPEN
        for rows in batches:
            found = []
            for who, when, upto, last in zip(rows["client"], rows["stretch"], rows["upto"], rows["last"]):
                if (who, when) != (client, stretch):
                    opened = after if who == client else NONE_OPEN
                    client, stretch, after = who, when, opened
                    found.append((who, when, opened))
                if after == opened and upto >= opened + span:
                    after = last
            yield pd.DataFrame(found, columns=["client", "stretch", "opened"])
    return entries


def _cut(span: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The window of each moment, from moments in order with the window open before their stretch."""
    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, current = None, NONE_OPEN
        for rows in batches:
            found = []
            for who, when, ts, opened in zip(rows["client"], rows["stretch"], rows["ts_us"], rows["opened"]):
                if (who, when) != place:
                    place, current = (who, when), opened
                if ts >= current + span:
                    current = ts
                found.append(current)
            yield rows[["client", "ts_us"]].assign(opened=found)
    return windows


def limiter_windows(requests: DataFrame, seconds: int) -> DataFrame:
    """``client, ts_us, opened``: when the window opened that each moment with a request falls into."""
    span = seconds * 1_000_000
    moments = requests.select("client", "ts_us").distinct().withColumn(
        "stretch", F.floor(F.col("ts_us") / F.lit(STRETCH * span)).cast("long"))
    keys = ["client", "stretch"]
    steps = moments.repartition(*keys).sortWithinPartitions(*keys, "ts_us").mapInPandas(
        _sum_up(span), "client string, stretch long, upto long, last long")
    entries = steps.repartition("client").sortWithinPartitions(*keys, "upto").mapInPandas(
        _follow(span), "client string, stretch long, opened long")
    return moments.join(entries, keys).repartition(*keys).sortWithinPartitions(*keys, "ts_us").mapInPandas(
        _cut(span), "client string, ts_us long, opened long")


def over_limit(requests: DataFrame, rule: tuple[str, int, int]) -> DataFrame:
    """The requests, each with a unique ``request``, that a live limiter refuses; it counts every
    request that reaches it, refused ones included."""
    name, seconds, limit = rule
    # More than the limit in one window is more than half of it in one of two clock-aligned ones.
    aligned = F.floor(F.col("ts_us") / F.lit(seconds * 1_000_000))
    busy = requests.groupBy("client", aligned).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > limit / 2).select("client").distinct()
    asked = requests.join(busy, "client", "left_semi")
    placed = asked.join(limiter_windows(asked, seconds), ["client", "ts_us"])
    full = placed.groupBy("client", "opened").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > limit).drop("n")
    place = F.row_number().over(Window.partitionBy("client", "opened").orderBy("ts_us", "method", "path"))
    return (placed.join(full, ["client", "opened"]).withColumn("_place", place).filter(F.col("_place") > limit)
            .select("request", "client", "ts_us", "method", "path", F.lit(name).alias("limiter")))


def quota_rejections(log: DataFrame) -> DataFrame:
    """Every request the live limiters would have refused, with the limiter that refused it.

    The API-wide limiter sees every request first; only what it lets through reaches the others.
    Times travel as microseconds, so no clock change shifts them.
    """
    api = cut_lineage(log.dropDuplicates(LOG_COLUMNS).filter(is_api(F.col("path"))).select(
        "client", "method", "path", F.unix_micros("ts").alias("ts_us"), F.monotonically_increasing_id().alias("request")))
    refused = cut_lineage(over_limit(api, API_LIMITER))
    passed = api.join(refused, "request", "left_anti")
    method, path = F.col("method"), F.col("path")
    for rule, counts in ((AUTH_RULE, is_auth(method, path)), (BOOKING_RULE, is_booking(method, path))):
        refused = refused.unionByName(over_limit(passed.filter(counts), rule))
    return refused.select("client", F.timestamp_micros("ts_us").alias("ts"), "method", "path", "limiter")
