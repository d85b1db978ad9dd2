"""Property tests: random request batches admitted in rounds equal a one-by-one replay."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from motorpool.operators import admission, analytics
from motorpool.sources import schemas
from tests.test_admission import _dimensions, _stored, sequential_model

UTC = dt.timezone.utc

request = st.fixed_dictionaries({
    "car_id": st.sampled_from([1, 2]),
    "day": st.integers(min_value=0, max_value=20),
    "start_half_hour": st.integers(min_value=0, max_value=44),
    "length_half_hours": st.integers(min_value=1, max_value=60),
    "minute_offset": st.integers(min_value=0, max_value=5),
    "recurring_days": st.one_of(st.none(), st.lists(st.integers(min_value=0, max_value=6), max_size=3)),
})


def _build(spark, drawn):
    rows = []
    base = dt.datetime(2026, 5, 4, 0, 0)
    for i, r in enumerate(drawn, start=1):
        start = base + dt.timedelta(days=r["day"], minutes=30 * r["start_half_hour"])
        end = start + dt.timedelta(minutes=30 * r["length_half_hours"])
        moment = dt.datetime(2026, 5, 1, 8, 0, tzinfo=UTC) + dt.timedelta(minutes=r["minute_offset"])
        rows.append(dict(
            request_id=i, requested_at=moment, received_at=moment, user_id=1, car_id=r["car_id"], driver_id=1,
            start_date=start.date().isoformat(), start_time=start.strftime("%H:%M"),
            end_date=end.date().isoformat(), end_time=end.strftime("%H:%M"),
            pickup_location="Gate A", dropoff_location=None, notes=None,
            recurring=r["recurring_days"] is not None, recurring_days=r["recurring_days"],
        ))
    return rows


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(request, min_size=1, max_size=14))
def test_rounds_equal_one_by_one(spark, drawn):
    rows = _build(spark, drawn)
    requests = spark.createDataFrame(rows, schemas.BOOKING_REQUESTS)
    stored = _stored(spark)
    cars, types, drivers, users = _dimensions(spark)
    result = admission.admit_bookings(requests, stored, cars, types, drivers, users)
    got = {r["request_id"]: (r["outcome"], r["first_booking_id"], r["slots"]) for r in result.outcomes.collect()}
    stored_conflicts = {r["request_id"] for r in admission.booking_conflicts(requests, stored).collect()}
    want = sequential_model(requests.toPandas(), {}, stored_conflicts, 2)
    assert got == want


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.sampled_from(["pending", "confirmed", "cancelled", "completed", "Confirmed", " pending"]),
                max_size=20))
def test_status_totals_parts_never_exceed_total(spark, statuses):
    created = dt.datetime(2026, 5, 1, tzinfo=UTC)
    rows = [(i, 1, "Car", None, None, None, None, None, 1, "U", "u@example.test", dt.date(2026, 5, 1), "09:00:00",
             dt.date(2026, 5, 1), "10:00:00", 1, "A", "A", None, s, created, created) for i, s in enumerate(statuses)]
    df = spark.createDataFrame(rows, schemas.BOOKINGS)
    totals = analytics.status_totals(df.unionByName(df)).collect()[0]
    assert totals["total_bookings"] == len(statuses)
    exact = sum(totals[s] for s in ("pending", "confirmed", "cancelled", "completed"))
    assert exact == sum(1 for s in statuses if s in ("pending", "confirmed", "cancelled", "completed"))


interval = st.tuples(st.sampled_from([1, 2]), st.integers(min_value=0, max_value=6 * 48),
                     st.integers(min_value=-96, max_value=200))


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(interval, max_size=25), st.lists(interval, max_size=25), st.booleans())
def test_bucketed_overlap_join_equals_brute_force(spark, left, right, literal):
    from motorpool.operators.intervals import overlap_join

    base = dt.datetime(2026, 5, 11)

    def rows(items):
        return [(i, key, base + dt.timedelta(minutes=30 * s), base + dt.timedelta(minutes=30 * (s + n)))
                for i, (key, s, n) in enumerate(items)]

    lrows = [r for r in rows(left) if r[3] > r[2]]  # left intervals are non-empty, as requests are
    rrows = rows(right)
    schema = "id long, car_id long, s timestamp_ntz, e timestamp_ntz"
    ldf = spark.createDataFrame(lrows, schema).withColumnsRenamed({"id": "lid", "s": "ls", "e": "le"})
    rdf = spark.createDataFrame(rrows, schema).withColumnsRenamed({"id": "rid", "s": "rs", "e": "re"})
    got = sorted((r["lid"], r["rid"]) for r in overlap_join(ldf, rdf, "car_id", ("ls", "le"), ("rs", "re"),
                                                            literal_right=literal).collect())
    want = sorted((a[0], b[0]) for a in lrows for b in rrows
                  if a[1] == b[1] and a[2] < b[3] and b[2] < a[3] and (literal or b[2] < b[3]))
    assert got == want


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(min_value=0, max_value=5), st.integers(min_value=0, max_value=10**6)),
                unique_by=lambda t: t[1], max_size=60),
       st.integers(min_value=1, max_value=7), st.integers(min_value=0, max_value=10**9))
def test_dense_ids_follow_the_order_without_gaps(spark, rows, partitions, start):
    from motorpool.operators.ids import assign_dense_ids

    df = spark.createDataFrame(rows, "group_key int, tie long").repartition(3)
    out = assign_dense_ids(df, ["group_key", "tie"], start + 1, partitions=partitions).collect()
    by_order = sorted(out, key=lambda r: (r["group_key"], r["tie"]))
    assert [r["id"] for r in by_order] == list(range(start + 1, start + 1 + len(rows)))


def test_long_intervals_take_few_rows(spark):
    from motorpool.operators.intervals import _laid, _looked_up, overlap_join

    day = lambda year, month=1: dt.datetime(year, month, 1)
    spans = [(1, day(2026), day(9999)), (2, day(2026, 3), day(2026, 4)), (3, day(1950), day(2026, 2)),
             (4, day(9998), day(9998, 2)), (5, day(1), day(9999))]
    left = spark.createDataFrame([(1, *s) for s in spans], "car_id long, lid long, ls timestamp_ntz, le timestamp_ntz")
    right = left.withColumnsRenamed({"lid": "rid", "ls": "rs", "le": "re"})
    got = {(r.lid, r.rid) for r in overlap_join(left, right, "car_id", ("ls", "le"), ("rs", "re")).collect()}
    assert got == {(a, b) for a, s, e in spans for b, t, f in spans if s < f and t < e}
    laid = _laid(left, "ls", "le")
    assert laid.count() + _looked_up(right, "rs", laid).count() < 10 * len(spans)
