"""Plan checks: no job pairs rows without a key, and filters reach the scan."""

import pytest

from citaflow.plans import (availability, quality, rebooking,
                            )


def test_slot_window_is_partitioned_by_calendar_and_day(spark, sf0001):
    plan = availability.free_slots(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(calendar_id" in plan and "day" in plan
    assert "SinglePartition" not in plan.split("Window")[0]


def broadcast_parts(job, spark, folder):
    """The plan below each broadcast, as lines."""
    lines = job(spark, folder)._jdf.queryExecution().executedPlan().toString().splitlines()
    depth = [next((n for n, c in enumerate(line) if c.isalpha() or c == "*"), 0) for line in lines]
    for at, line in enumerate(lines):
        if "BroadcastExchange" in line:
            end = next((n for n in range(at + 1, len(lines)) if depth[n] <= depth[at]), len(lines))
            yield lines[at + 1:end]


def test_no_side_of_a_slot_assignment_is_broadcast(spark):
    blocked = spark.createDataFrame([], "appointment_id long, calendar_id string, appointment_timestamp timestamp_ntz")
    slots = spark.createDataFrame([], "calendar_id string, slot_date date, slot_start timestamp_ntz, slot_end timestamp_ntz")
    with_rows = [df.union(df) for df in (blocked, slots)]
    assert "BroadcastExchange" not in rebooking.assign_slots(*with_rows)._jdf.queryExecution().executedPlan().toString()


def test_short_periods_of_open_days(spark, sf0001):
    from datetime import date, timedelta
    whole = {(r.calendar_id, r.day) for r in availability.doctor_windows(
        spark, sf0001, date(2026, 1, 1), date(2026, 1, 31)).collect()}
    for first, days in ((date(2026, 1, 1), 0), (date(2026, 1, 3), 2), (date(2026, 1, 9), 12)):
        last = first + timedelta(days)
        part = {(r.calendar_id, r.day) for r in availability.doctor_windows(spark, sf0001, first, last).collect()}
        assert part == {(c, d) for c, d in whole if first <= d <= last}
