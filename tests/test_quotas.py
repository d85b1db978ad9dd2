"""Quota breaches match the oracle; the limiter replay equals a per-request simulation."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from motorpool.operators import quotas
from motorpool.plans import quotas as quota_jobs
from motorpool.sources import load_table, schemas
from tests.conftest import normal, table_folder

UTC = dt.timezone.utc


class Limiter:
    """A fixed window opened by the first request, as the live service kept per client."""

    def __init__(self, seconds, limit):
        self.span, self.limit, self.open, self.count = dt.timedelta(seconds=seconds), limit, {}, {}

    def hit(self, client, ts) -> bool:
        start = self.open.get(client)
        if start is None or ts >= start + self.span:
            self.open[client], self.count[client] = ts, 0
        self.count[client] += 1
        return self.count[client] > self.limit


def simulate(log: pd.DataFrame) -> set:
    log = log.drop_duplicates().copy()
    log["p"] = log["path"].str.split("?").str[0]
    log = log[log["p"].str.startswith("/api/")].sort_values(["client", "ts", "method", "path"], kind="stable")
    api, auth, book = Limiter(60, 120), Limiter(900, 20), Limiter(60, 10)
    refused = set()
    for r in log.itertuples(index=False):
        key = (r.client, normal(r.ts.to_pydatetime()), r.method, r.path)
        if api.hit(r.client, r.ts):
            refused.add(key + ("api",))
            continue
        if r.method == "POST" and r.p in ("/api/login", "/api/register") and auth.hit(r.client, r.ts):
            refused.add(key + ("auth",))
        if r.method == "POST" and r.p == "/api/bookings" and book.hit(r.client, r.ts):
            refused.add(key + ("booking",))
    return refused


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rejections_equal_simulation(spark, scale):
    root = table_folder(scale)
    got = {tuple(normal(v) for v in r) for r in quota_jobs.quota_rejections(spark, root).collect()}
    log = load_table(spark, root, "request_log").toPandas()
    assert got == simulate(log)


def test_burst_limits_and_window_edges(spark):
    t0 = dt.datetime(2026, 5, 11, 8, 0, 0, 500000, tzinfo=UTC)
    rows = []
    # 12 booking posts in 59 seconds: the 11th and 12th are refused; a 13th exactly at
    # open + 60 s opens a new window.  Client names are made up for the test.
    for i in range(12):
        rows.append(("cl-a", t0 + dt.timedelta(seconds=5 * i), "POST", "/api/bookings?x=1", 201))
    rows.append(("cl-a", t0 + dt.timedelta(seconds=60), "POST", "/api/bookings", 201))
    rows.append(("cl-a", t0, "GET", "/index.html", 200))
    log = spark.createDataFrame(rows, schemas.REQUEST_LOG)
    got = sorted((r["ts"], r["limiter"]) for r in quotas.quota_rejections(log).collect())
    assert [x[1] for x in got] == ["booking", "booking"]
    breaches = quotas.quota_breaches(log).collect()
    assert [(b["rule"], b["requests"]) for b in breaches] == [("booking", 12)]


def test_a_client_that_never_pauses(spark):
    # Hours of requests of one client, made up for the test; its windows run on through them all.
    pick = random.Random(4)
    t0, rows, second = dt.datetime(2026, 5, 11, 8, tzinfo=UTC), [], 0.0
    for i in range(20_000):
        second += pick.choice([0, 0.1, 0.2, 0.6, 1.3])
        path = pick.choice(["/api/cars", "/api/cars", "/api/login", "/api/bookings"])
        rows.append(("cl-x", t0 + dt.timedelta(seconds=second), "POST", f"{path}?n={i}", 200))
    log = spark.createDataFrame(rows, schemas.REQUEST_LOG)
    got = {tuple(normal(v) for v in r) for r in quotas.quota_rejections(log).collect()}
    assert got == simulate(log.toPandas()) and len({limiter for *_, limiter in got}) == 3

    api = log.select("client", F.unix_micros("ts").alias("ts_us"))
    opened = {r.opened for r in quotas.limiter_windows(api, 60).collect()}
    want, last = set(), -1e18
    for moment in sorted({r.ts_us for r in api.collect()}):
        if moment >= last + 60_000_000:
            last = moment
            want.add(moment)
    assert opened == want


def test_refused_requests_keep_their_time_across_a_clock_change(spark):
    # Posts in the hour that New York repeats when its clocks go back.  Client made up for the test.
    t0 = dt.datetime(2025, 11, 2, 5, 30, tzinfo=UTC)
    rows = [("cl-c", t0 + dt.timedelta(seconds=i), "POST", "/api/bookings", 201) for i in range(12)]
    log = spark.createDataFrame(rows, schemas.REQUEST_LOG)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r[0] for r in quotas.quota_rejections(log).select(F.unix_seconds("ts")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(got) == [int(t0.timestamp()) + 10, int(t0.timestamp()) + 11]
