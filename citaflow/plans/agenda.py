"""The booking assistant's requests, applied to the calendars as exported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citaflow.functions.timeofday import clinic_time, day_at, iso_weekday, slot_label
from citaflow.operators.agenda import decide_agenda, free_times, settle_agenda
from citaflow.operators.calendar_changes import apply_calendar_changes
from citaflow.operators.hours import opening_spans
from citaflow.plans.booking import Materializer
from citaflow.plans.common import APPOINTMENT_MINUTES
from citaflow.session import work_dir
from citaflow.sources import calendar as cal
from citaflow.sources.tables import read_table, table_path

ACTIONS = ["schedule", "reschedule", "cancel"]


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request once, with clinic-time bounds and the reason to refuse it
    whatever the calendar holds.

    Actions count in any letter case.  Without an ``end`` the event lasts
    APPOINTMENT_MINUTES.  ``received_at`` is clinic time.
    """
    start = clinic_time(F.col("start"))
    usual_end = start + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(APPOINTMENT_MINUTES))
    cancel = F.col("action") == "cancel"
    rows = read_table(spark, data_dir, "agenda_requests").dropDuplicates(["seq"]).select(
        "seq", "received_at", F.lower(F.trim("action")).alias("action"), "calendar_id", "clinic_id", "event_id",
        start.alias("start_ts"), F.when(F.col("end").isNull(), usual_end).otherwise(clinic_time(F.col("end")))
        .alias("end_ts")).withColumn("day_of_week", iso_weekday(F.to_date("start_ts")))
    clinics = read_table(spark, data_dir, "clinic").select(F.col("id").alias("clinic_id")).distinct()
    spans = opening_spans(read_table(spark, data_dir, "clinic_working_hours")).select(
        "clinic_id", "day_of_week", "open_sec", "close_sec")
    rows = (rows.join(clinics.withColumn("known", F.lit(True)), "clinic_id", "left")
            .join(spans, ["clinic_id", "day_of_week"], "left"))
    day = F.to_date("start_ts")
    inside = (F.col("start_ts") >= day_at(day, F.col("open_sec"))) & (F.col("end_ts") <= day_at(day, F.col("close_sec")))
    refusal = (F.when(~F.coalesce(F.col("action").isin(ACTIONS), F.lit(False)), "unsupported_action")
               .when(F.col("event_id").isNull() | F.col("calendar_id").isNull(), "no_event_named")
               .when(cancel, None)
               .when(~F.coalesce(F.col("end_ts") > F.col("start_ts"), F.lit(False)), "invalid_interval")
               .when(F.col("start_ts") < F.col("received_at"), "past")
               .when(F.col("known").isNull(), "unknown_clinic")
               .when(~F.coalesce(inside, F.lit(False)), "out_of_hours"))
    return rows.select("seq", "action", "calendar_id", "event_id", "start_ts", "end_ts", refusal.alias("refusal"),
                       day_at(day, F.col("open_sec")).alias("open_ts"), day_at(day, F.col("close_sec")).alias("close_ts"),
                       F.col("received_at").alias("earliest"))


def read_agenda_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request once, with clinic-time bounds and the reason to refuse it
    whatever the calendar holds."""
    return _requests(spark, data_dir).drop("open_ts", "close_ts", "earliest")


def decide_agenda_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision, reason and calendar change of every request of the booking
    assistant, in order of arrival, beside the events already there."""
    keep = Materializer(spark, work_dir(spark, "agenda"))
    events = cal.current_events(cal.read_calendar(spark, table_path(data_dir, "calendar_events")),
                                ["calendar_id", "event_id", "start_ts", "end_ts"])
    return decide_agenda(keep(read_agenda_requests(spark, data_dir), "requests"), events, keep)


def calendar_after_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current events once all accepted requests have been carried out."""
    events = cal.current_events(cal.read_calendar(spark, table_path(data_dir, "calendar_events")))
    changes = decide_agenda_requests(spark, data_dir).where("decision = 'accepted'").select(
        "seq", "change", "calendar_id", "event_id", "start_ts", "end_ts")
    current, _ = apply_calendar_changes(events, changes)
    return current


def agenda_alternatives(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Up to ``k`` free slots for every request refused because its time is
    taken: on the same calendar and day, within the clinic's hours, not before
    the request, and as the calendar stood when it was decided."""
    keep = Materializer(spark, work_dir(spark, "alternatives"))
    events = cal.current_events(cal.read_calendar(spark, table_path(data_dir, "calendar_events")),
                                ["calendar_id", "event_id", "start_ts", "end_ts"])
    requests = keep(_requests(spark, data_dir), "requests")
    _, steps = settle_agenda(requests.drop("open_ts", "close_ts", "earliest"), events, keep)
    found = free_times(steps, requests.where("refusal IS NULL AND action <> 'cancel'"), APPOINTMENT_MINUTES, k)
    end = F.col("slot_start") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(APPOINTMENT_MINUTES))
    return found.select("seq", "rank", "slot_start", end.alias("slot_end"), slot_label(F.col("slot_start"), end).alias("label"))
