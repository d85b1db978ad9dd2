"""Driver-page matching and roster search on small hand-built rows (names made up for the test)."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from motorpool.operators import roster
from motorpool.sources import schemas

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 5, 1, tzinfo=UTC)


def _drivers(spark, names):
    return spark.createDataFrame([(i, n, "0800", None, True, None, T0, T0, None) for i, n in enumerate(names, 1)],
                                 schemas.DRIVERS)


def _trips(spark, rows):
    return spark.createDataFrame(
        [(i, d, "Van", name, None, None, "P", "A", "B", pickup, None, "scheduled", T0, T0)
         for i, (d, name, pickup) in enumerate(rows, 1)], schemas.TRIPS)


def test_first_word_matching(spark):
    day = dt.date(2026, 5, 13)
    viewers = _drivers(spark, ["Mr. Ash", "Ms. Oak (Pim)", " Leading Space", "สมชาย ใจดี", "KHUN Dao"])
    trips = _trips(spark, [(day, "Mr. Ash", "06.50"), (day, "mr. elm", "17.00~"), (day, None, None),
                           (day, "คุณ สมชาย", "07.30"), (day, "Khun Dao", ""), (dt.date(2026, 5, 20), "Mr. Ash", "08.00")])
    pairs = {(r["viewer_id"], r["trip_id"]) for r in roster.driver_trips(trips, viewers, dt.date(2026, 5, 11)).collect()}
    # "mr." is in both Mr. names; "ms." in none; the empty token of " Leading Space"
    # matches every trip of the week, null names included; Thai and upper case fold as text.
    assert pairs == {(1, 1), (1, 2), (3, 1), (3, 2), (3, 3), (3, 4), (3, 5), (4, 4), (5, 5)}
    agenda = {(r["viewer_id"], r["trip_id"]): r["agenda_rank"]
              for r in roster.driver_day_agenda(trips, viewers, day).collect()}
    assert agenda[(3, 3)] == 1 and agenda[(3, 5)] == 2 and agenda[(3, 1)] == 3 and agenda[(3, 4)] == 4
    assert agenda[(3, 2)] == 5
    counts = {(r["viewer_id"], r["on_date"]): r["cnt"] for r in roster.driver_week_counts(trips, viewers, day).collect()}
    assert len(counts) == 5 * 7 and counts[(1, day)] == 2 and counts[(2, day)] == 0


def test_a_shared_title_spreads_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(roster, "BLOCK", 10)
    day = dt.date(2026, 5, 13)
    viewers = _drivers(spark, [f"Mr. V{i}" for i in range(100)])
    trips = _trips(spark, [(day, f"Mr. T{i}", None) for i in range(100)])
    pairs = roster.driver_trips(trips, viewers, dt.date(2026, 5, 11)).withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r["viewer_id"], r["trip_id"]) for r in pairs) == [(v, t) for v in range(1, 101) for t in range(1, 101)]
    assert max(Counter(r["task"] for r in pairs).values()) < len(pairs) / 2


def test_search_wildcards_and_date_precedence(spark):
    day = dt.date(2026, 5, 13)
    trips = _trips(spark, [(day, "Khun A", None), (day, "KHUN_B", None), (day, "kxun c", None), (day, None, None),
                           (dt.date(2026, 5, 5), "khun d", None)])
    week = {r["id"] for r in roster.search_trips(trips, week_start=dt.date(2026, 5, 11), driver_name="khun").collect()}
    assert week == {1, 2}
    wild = {r["id"] for r in roster.search_trips(trips, week_start=dt.date(2026, 5, 11), driver_name="k_un").collect()}
    assert wild == {1, 2, 3}
    exact = {r["id"] for r in roster.search_trips(trips, date=day, week_start=dt.date(2026, 5, 4)).collect()}
    assert exact == {1, 2, 3, 4}
