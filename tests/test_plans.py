"""Physical plans: interval joins stay equi-joins, filters reach the scan, Python stays in
the two order-dependent folds and no row-at-a-time Python UDF appears anywhere."""

from __future__ import annotations

import pytest

from motorpool.plans import admission, catalog, dashboard, quotas, roster, schedule, upkeep
from tests.conftest import table_folder


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [admission.booking_conflicts, admission.free_requests, admission.double_bookings,
                                 admission.driver_double_assignments])
def test_interval_joins_have_no_nested_loop(spark, job):
    plan = _plan(job(spark, table_folder("sf0.01")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_rankings_push_filters_and_prune_columns(spark):
    plan = _plan(dashboard.top_cars(spark, table_folder("sf0.01")))
    assert "TakeOrderedAndProject" in plan
    assert "In(status, [completed,confirmed])" in plan
    assert "ReadSchema: struct<id:bigint,car_name:string,days:int,status:string,created_at:timestamp>" in plan


@pytest.mark.parametrize("job", [dashboard.top_cars, dashboard.weekly_trend, catalog.car_catalog, schedule.schedule_grid,
                                 roster.driver_trips, roster.driver_trip_calendar, admission.validate_requests,
                                 admission.expand_recurrence, upkeep.constraint_violations, quotas.quota_breaches])
def test_relational_jobs_run_without_python(spark, job):
    plan = _plan(job(spark, table_folder("sf0.01")))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_order_dependent_folds_stream_partitions(spark):
    plan = _plan(quotas.quota_rejections(spark, table_folder("sf0.01")))
    assert "MapInPandas" in plan and "FlatMapGroupsInPandas" not in plan and "BatchEvalPython" not in plan


@pytest.mark.parametrize("job", [roster.driver_trips, roster.driver_trip_calendar, roster.driver_week_counts])
def test_driver_matching_has_no_nested_loop(spark, job):
    plan = _plan(job(spark, table_folder("sf0.01")))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
