"""Results do not depend on the session time zone: instants are built from epoch values or
wall-clock types, never by formatting a timestamp in the session zone."""

from __future__ import annotations

import pytest

from motorpool.plans import admission, dashboard, oracle_sql, quotas, upkeep
from tests.conftest import assert_same_rows, duck, duck_rows, spark_rows, table_folder

JOBS = {
    "top_cars": dashboard.top_cars,
    "weekly_trend": dashboard.weekly_trend,
    "booking_lead_times": dashboard.booking_lead_times,
    "car_utilization": dashboard.car_utilization,
    "quota_breaches": quotas.quota_breaches,
    "with_duration": admission.with_duration,
    "booking_conflicts": admission.booking_conflicts,
    "apply_status_changes": upkeep.apply_status_changes,
}


@pytest.fixture()
def bangkok(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Bangkok")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_same_result_in_another_zone(bangkok, name):
    got = spark_rows(JOBS[name](bangkok, table_folder("sf0.01")))
    assert_same_rows(got, duck_rows(duck("sf0.01"), oracle_sql(name)))
