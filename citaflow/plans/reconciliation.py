"""Bookings of the store against events on the calendars.

The booking service writes an appointment and its calendar event in separate
steps, so either may be missing or moved.  This job pairs them by the patient
that an event's description names and by day.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citaflow.plans.common import LIVE_STATUSES
from citaflow.plans.scheduling import patient_event_matches
from citaflow.session import work_dir
from citaflow.sources import calendar as cal
from citaflow.sources.tables import read_back, read_table, table_path


def reconcile(bookings: DataFrame, named: DataFrame) -> DataFrame:
    """Pairs of bookings and events, and those of each that stand alone.

    ``bookings``: appointment_id, patient_id, appointment_timestamp.
    ``named``: patient_id, calendar_id, event_id, start_ts, one row per
    patient that an event names.  A booking and an event are partners when
    the event names the booking's patient and starts on its day.
    """
    event = ["calendar_id", "event_id", "start_ts"]
    booked = bookings.withColumn("day", F.to_date("appointment_timestamp"))
    starts = named.withColumn("day", F.to_date("start_ts"))
    state = (F.when(F.col("event_id").isNull(), "no_event")
             .when(F.col("start_ts") == F.col("appointment_timestamp"), "same_time").otherwise("other_time"))
    paired = booked.join(starts, ["patient_id", "day"], "left").select(
        state.alias("state"), "appointment_id", "appointment_timestamp", *event)
    days = booked.select("patient_id", "day").distinct()
    met = starts.join(days, ["patient_id", "day"], "left_semi").select("calendar_id", "event_id")
    alone = (starts.select(*event).distinct().join(met, ["calendar_id", "event_id"], "left_anti")
             .select(F.lit("no_appointment").alias("state"), F.lit(None).cast("long").alias("appointment_id"),
                     F.lit(None).cast("timestamp_ntz").alias("appointment_timestamp"), *event))
    return paired.unionByName(alone)


def reconcile_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live appointments and current calendar events that agree, differ in
    time, or lack their counterpart."""
    events = cal.current_events(cal.read_calendar(spark, table_path(data_dir, "calendar_events")),
                                ["calendar_id", "event_id", "start_ts", "description"])
    patients = read_table(spark, data_dir, "patient").select(
        F.col("id").alias("patient_id"), F.concat("first_name", F.lit(" "), "last_name").alias("full_name"),
        F.col("phone_number_str").alias("phone"))
    named = read_back(patient_event_matches(patients, events), os.path.join(work_dir(spark, "reconcile"), "named"))
    bookings = read_table(spark, data_dir, "appointment").where(F.col("status").isin(LIVE_STATUSES)).select(
        F.col("id").alias("appointment_id"), "patient_id", "appointment_timestamp")
    return reconcile(bookings, named)
