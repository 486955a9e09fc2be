"""Calendar availability jobs: current events, busy time, free slots.

Every calendar and day of the period is swept at once; the per-request slot
calculator of the booking assistant becomes one window over (calendar, day).
"""

from __future__ import annotations

import os
from datetime import date, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from citaflow.functions.timeofday import day_at, iso_weekday
from citaflow.operators import intervals
from citaflow.operators.hours import opening_spans
from citaflow.plans.common import (AS_OF, PERIOD_FIRST, PERIOD_LAST, doctor_calendar, ts_lit)
from citaflow.session import parallelism, work_dir
from citaflow.sources import calendar as cal
from citaflow.sources.tables import read_table, table_path, write_table


# Tasks, and so files, that hold the slots of one date.
DATE_SHARES = 4


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return cal.read_calendar(spark, table_path(data_dir, "calendar_events"))


def calendar_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event version with clinic-time bounds, all-day and validity flags."""
    return cal.calendar_intervals(_events(spark, data_dir)).select(
        "calendar_id", "event_id", "updated", "start_ts", "end_ts", "all_day", "valid", "status")


def current_calendar_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every event: latest version wins, cancelled ones go."""
    return cal.current_events(_events(spark, data_dir)).drop("valid")


def write_current_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current event table written beside a report of the versions and
    deletions applied, read back."""
    root = work_dir(spark, "calendar")
    counts = apply_calendar_versions(spark, data_dir, os.path.join(root, "events"))
    write_table(spark.createDataFrame([counts], "versions_applied bigint, events bigint, events_deleted bigint"),
                os.path.join(root, "report"))
    return spark.read.parquet(os.path.join(root, "events"))


def apply_calendar_versions(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write the current event table and report versions and deletions
    applied, counted during the write."""
    counts = Observation("calendar versions")
    write_table(cal.observed_events(_events(spark, data_dir), counts).drop("valid"), out_dir)
    return counts.get


def busy_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct busy (start, end) pairs of every calendar with event counts."""
    return cal.busy_intervals(_events(spark, data_dir))


def events_in_window(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF,
                     days_before: int = 2, days_after: int = 14) -> DataFrame:
    """Current events overlapping [as_of - days_before, as_of + days_after)."""
    lo = ts_lit(as_of) - F.make_dt_interval(F.lit(days_before))
    hi = ts_lit(as_of) + F.make_dt_interval(F.lit(days_after))
    events = _events(spark, data_dir)
    current = cal.current_events(events, ["calendar_id", "event_id", "updated", "start_ts", "end_ts", "valid"])
    inside = current.where(F.col("valid") & (F.col("start_ts") < hi) & (F.col("end_ts") > lo))
    # Texts are joined back only for the events inside the window, so the
    # version reduction never moves descriptions around.
    texts = events.select("calendar_id", F.col("id").alias("event_id"), "updated", "summary", "description")
    return (inside.join(texts, ["calendar_id", "event_id", "updated"])
            .dropDuplicates(["calendar_id", "event_id"])
            .select("calendar_id", "event_id", "start_ts", "end_ts", "summary", "description"))


def _day_windows(rows: DataFrame, first, last, open_sec: int, close_sec: int) -> DataFrame:
    days = rows.withColumn("day", F.explode(intervals.days_between(first, last)))
    return days.select(*rows.columns, "day",
                       day_at(F.col("day"), F.lit(open_sec)).alias("open_ts"),
                       day_at(F.col("day"), F.lit(close_sec)).alias("close_ts"))


def _busy_days(events: DataFrame, first, last) -> DataFrame:
    busy = cal.busy_intervals(events).select("calendar_id", "start_ts", "end_ts")
    return intervals.spread_over_days(busy, first, last)


def free_slots(spark: SparkSession, data_dir: str, first: date = PERIOD_FIRST,
               last: date = PERIOD_LAST, open_hour: int = 8, close_hour: int = 18,
               slot_minutes: int = 30, clamp: bool = True) -> DataFrame:
    """Free slots from opening to closing for every calendar and day of the
    period, restarting after each busy end (not on a fixed grid)."""
    events = _events(spark, data_dir)
    calendars = events.select("calendar_id").distinct()
    windows = _day_windows(calendars, first, last, open_hour * 3600, close_hour * 3600)
    return intervals.free_slots_sweep(windows, _busy_days(events, first, last),
                                      ["calendar_id"], slot_minutes, clamp)


def publish_free_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """All free slots written by date, read back."""
    slots = free_slots(spark, data_dir)
    path = write_free_slots(slots, os.path.join(work_dir(spark, "free-slots"), "slots"))
    return spark.read.schema(slots.schema).parquet(path).select(*slots.columns)


def by_date(slots: DataFrame) -> DataFrame:
    """Slots dealt for writing by date.

    A date's slots meet in DATE_SHARES tasks at most, so a date has as few
    files whatever the number of partitions that made its slots.
    """
    share = F.pmod(F.xxhash64("calendar_id"), F.lit(DATE_SHARES))
    return slots.repartition(parallelism(slots.sparkSession), "slot_date", share)


def write_free_slots(slots: DataFrame, path: str) -> str:
    """Persist slots partitioned by date, so a day's look-up prunes files."""
    return write_table(by_date(slots), path, partition_by=["slot_date"])


def doctor_windows(spark: SparkSession, data_dir: str, first, last) -> DataFrame:
    """Opening window of every doctor's calendar on every open day.

    Doctors meet their clinic's hours before the days are laid out.  The
    optimizer doesn't see how many days a row becomes, and would broadcast
    every doctor's whole period.
    """
    doctors = read_table(spark, data_dir, "doctor").select(
        F.col("id").alias("doctor_id"), "clinic_id")
    spans = opening_spans(read_table(spark, data_dir, "clinic_working_hours"))
    start, days = F.lit(str(first)).cast("date"), F.datediff(F.lit(str(last)).cast("date"), F.lit(str(first)).cast("date"))
    weekly = doctors.join(spans, "clinic_id").withColumn("next", F.pmod(F.col("day_of_week") - iso_weekday(start), F.lit(7)))
    # Few bytes become many rows: without an explicit count one task would lay them all out.
    dealt = weekly.where(F.col("next") <= days).repartition(parallelism(spark), "doctor_id")
    open_days = dealt.withColumn("next", F.explode(F.sequence("next", days, F.lit(7)))).withColumn(
        "day", F.date_add(start, F.col("next")))
    return open_days.select(
        doctor_calendar(F.col("doctor_id")).alias("calendar_id"), "doctor_id", "clinic_id", "day",
        day_at(F.col("day"), F.col("open_sec")).alias("open_ts"),
        day_at(F.col("day"), F.col("close_sec")).alias("close_ts"))


def doctor_free_slots(spark: SparkSession, data_dir: str, first: date = PERIOD_FIRST,
                      last: date = PERIOD_LAST, slot_minutes: int = 30, days: DataFrame | None = None) -> DataFrame:
    """Free slots of doctors' calendars inside their clinic's hours, with
    doctor and clinic ids kept for capacity reports.

    ``days`` (calendar_id, day) names the only days wanted, so that no slots
    of others are made.
    """
    windows = doctor_windows(spark, data_dir, first, last)
    if days is not None:
        windows = windows.join(days.hint("merge"), ["calendar_id", "day"], "left_semi")
    busy = _busy_days(_events(spark, data_dir), first, last)
    return intervals.free_slots_sweep(windows, busy, ["calendar_id", "doctor_id", "clinic_id"],
                                      slot_minutes, clamp=True, join_keys=["calendar_id"])


def free_slots_in_hours(spark: SparkSession, data_dir: str, first: date = PERIOD_FIRST,
                        last: date = PERIOD_LAST, slot_minutes: int = 30, days: DataFrame | None = None) -> DataFrame:
    """Free slots of each doctor's calendar inside the clinic's working hours,
    on all days or on ``days`` (calendar_id, day)."""
    return doctor_free_slots(spark, data_dir, first, last, slot_minutes, days).select(
        "calendar_id", "slot_date", "slot_start", "slot_end", "label")


def calendar_utilization(spark: SparkSession, data_dir: str, first: date = PERIOD_FIRST,
                         last: date = PERIOD_LAST, open_hour: int = 8,
                         close_hour: int = 18) -> DataFrame:
    """Busy share of each calendar's day window, overlaps counted once."""
    busy = _busy_days(_events(spark, data_dir), first, last).withColumns({
        "open_ts": day_at(F.col("day"), F.lit(open_hour * 3600)),
        "close_ts": day_at(F.col("day"), F.lit(close_hour * 3600))})
    minutes = (close_hour - open_hour) * 60
    used = intervals.union_length(busy, ["calendar_id"])
    return used.select("calendar_id", "day",
                       (F.col("busy_seconds") / 60).alias("busy_minutes"),
                       (F.col("busy_seconds") / 60 / minutes).alias("utilization"))


def slot_supply_by_clinic_day(spark: SparkSession, data_dir: str, first: date = PERIOD_FIRST,
                              last: date = PERIOD_LAST) -> DataFrame:
    """Free slots per clinic and day across its doctors' calendars."""
    doctors = read_table(spark, data_dir, "doctor")
    staff = doctors.groupBy("clinic_id").agg(F.count(F.lit(1)).alias("doctors"))
    grid = staff.withColumn("day", F.explode(intervals.days_between(first, last)))
    slots = doctor_free_slots(spark, data_dir, first, last)
    per_day = (slots.groupBy("clinic_id", F.col("slot_date").alias("day"))
               .agg(F.count(F.lit(1)).alias("free_slots"),
                    F.count_distinct("doctor_id").alias("doctors_with_slots")))
    return (grid.join(per_day.hint("merge"), ["clinic_id", "day"], "left")
            .select("clinic_id", "day", "doctors",
                    F.coalesce("free_slots", F.lit(0)).alias("free_slots"),
                    F.coalesce("doctors_with_slots", F.lit(0)).alias("doctors_with_slots")))


# Reference SQL (DuckDB dialect) for the calendar parsing and current state.
_INTERVALS_CTE = """
WITH v AS (SELECT DISTINCT ON (calendar_id, id, updated) * FROM calendar_events),
parsed AS (
  SELECT calendar_id, id AS event_id, updated, summary, description, status,
         CASE WHEN "start".dateTime IS NOT NULL
              THEN CAST(timezone('UTC', try_cast("start".dateTime AS TIMESTAMPTZ)) - INTERVAL 6 HOUR AS TIMESTAMP)
              ELSE CAST(try_strptime("start"."date", '%Y-%m-%d') AS TIMESTAMP) END AS start_ts,
         CASE WHEN "end".dateTime IS NOT NULL
              THEN CAST(timezone('UTC', try_cast("end".dateTime AS TIMESTAMPTZ)) - INTERVAL 6 HOUR AS TIMESTAMP)
              ELSE CAST(try_strptime("end"."date", '%Y-%m-%d') AS TIMESTAMP) END AS end_ts,
         ("start".dateTime IS NULL AND "start"."date" IS NOT NULL) AS all_day
  FROM v),
current AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY calendar_id, event_id ORDER BY updated DESC) AS rk
                 FROM parsed) WHERE rk = 1 AND status <> 'cancelled')
"""

CALENDAR_INTERVALS_SQL = _INTERVALS_CTE + """
SELECT calendar_id, event_id, updated, start_ts, end_ts, all_day,
       coalesce(end_ts > start_ts, false) AS valid, status
FROM parsed
"""

CURRENT_CALENDAR_EVENTS_SQL = _INTERVALS_CTE + """
SELECT calendar_id, event_id, summary, description, start_ts, end_ts, all_day, status, updated
FROM current
"""

BUSY_INTERVALS_SQL = _INTERVALS_CTE + """
SELECT calendar_id, start_ts, end_ts, count(*) AS events
FROM current WHERE end_ts > start_ts GROUP BY calendar_id, start_ts, end_ts
"""

EVENTS_IN_WINDOW_SQL = _INTERVALS_CTE + """
SELECT calendar_id, event_id, start_ts, end_ts, summary, description
FROM current
WHERE end_ts > start_ts AND start_ts < TIMESTAMP '2026-03-29 12:00:00' AND end_ts > TIMESTAMP '2026-03-13 12:00:00'
"""
