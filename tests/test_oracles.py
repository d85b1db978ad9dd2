"""Each job equals its independent DuckDB statement over the same tables."""

from __future__ import annotations

import pytest

from motorpool.plans import oracle_jobs, oracle_sql
from tests.conftest import assert_same_rows, duck, duck_rows, spark_rows, table_folder

from motorpool.plans import admission, catalog, dashboard, quotas, roster, schedule, upkeep

JOBS = {
    "top_cars": dashboard.top_cars,
    "top_drivers": dashboard.top_drivers,
    "peak_hours": dashboard.peak_hours,
    "status_breakdown": dashboard.status_breakdown,
    "weekly_trend": dashboard.weekly_trend,
    "status_totals": dashboard.status_totals,
    "dashboard_stats": dashboard.dashboard_stats,
    "trip_dates": dashboard.trip_dates,
    "fleet_availability": dashboard.fleet_availability,
    "load_bookings": catalog.load_bookings,
    "list_car_types": catalog.list_car_types,
    "list_drivers": catalog.list_drivers,
    "car_catalog": catalog.car_catalog,
    "fleet_roster": catalog.fleet_roster,
    "lookup_users_by_email": catalog.lookup_users_by_email,
    "lookup_bookings_by_id": catalog.lookup_bookings_by_id,
    "list_user_bookings": catalog.list_user_bookings,
    "list_all_bookings": catalog.list_all_bookings,
    "bookings_camel_case": catalog.bookings_camel_case,
    "week_schedule": schedule.week_schedule,
    "car_bookings": schedule.car_bookings,
    "schedule_export_rows": schedule.schedule_export_rows,
    "schedule_grid": schedule.schedule_grid,
    "export_schedule_weeks": schedule.export_schedule_weeks,
    "search_trips": roster.search_trips,
    "trips_on_date": roster.trips_on_date,
    "driver_trips": roster.driver_trips,
    "driver_day_agenda": roster.driver_day_agenda,
    "driver_week_counts": roster.driver_week_counts,
    "driver_trip_calendar": roster.driver_trip_calendar,
    "link_trip_drivers": roster.link_trip_drivers,
    "validate_requests": admission.validate_requests,
    "with_duration": admission.with_duration,
    "booking_conflicts": admission.booking_conflicts,
    "free_requests": admission.free_requests,
    "offer_free_times": admission.offer_free_times,
    "double_bookings": admission.double_bookings,
    "enrich_requests": admission.enrich_requests,
    "expand_recurrence": admission.expand_recurrence,
    "apply_status_changes": upkeep.apply_status_changes,
    "register_users": upkeep.register_users,
    "import_roster": upkeep.import_roster,
    "assign_trip_ids": upkeep.assign_trip_ids,
    "constraint_violations": upkeep.constraint_violations,
    "unreferenced_rows": upkeep.unreferenced_rows,
    "quota_breaches": quotas.quota_breaches,
    "driver_double_assignments": admission.driver_double_assignments,
    "car_utilization": dashboard.car_utilization,
    "booking_lead_times": dashboard.booking_lead_times,
    "fleet_peak_demand": dashboard.fleet_peak_demand,
    "roster_booking_clashes": roster.roster_booking_clashes,
}

SCALES = ["sf0.01", "odd"]
_duck = {}


def _con(scale):
    if scale not in _duck:
        _duck[scale] = duck(scale)
    return _duck[scale]


def test_every_oracle_has_a_job():
    assert set(oracle_jobs()) <= set(JOBS)


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_oracle(spark, name, scale):
    if name not in oracle_jobs():
        pytest.skip("no oracle statement")
    got = spark_rows(JOBS[name](spark, table_folder(scale)))
    want = duck_rows(_con(scale), oracle_sql(name))
    assert_same_rows(got, want)
