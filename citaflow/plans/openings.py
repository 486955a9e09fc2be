"""Free slots by clinic and specialty, as a job and as functions for SQL."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citaflow.plans.availability import doctor_free_slots
from citaflow.plans.common import AS_OF, PERIOD_FIRST, ts_lit
from citaflow.session import work_dir
from citaflow.sources.tables import read_back, read_table

# The functions' tables, as views of the session.
SLOTS, SPECIALTIES = "doctor_free_slots", "doctor_specialties"


def register_openings(spark: SparkSession, data_dir: str, first=PERIOD_FIRST) -> DataFrame:
    """Let SQL ask for free slots, and return the doctors' free slots.

    The slots from the date ``first`` on are written once, ordered by clinic.
    Two functions read them and may be joined with LATERAL:
    ``free_slots_of(calendar, day)`` gives a calendar's slots of a day, and
    ``specialty_openings(clinic, specialty, after)`` the three earliest of a
    clinic's doctors with a specialty from a time on.
    """
    slots = doctor_free_slots(spark, data_dir, first=first)
    slots = read_back(slots.repartitionByRange("clinic_id", "slot_start").sortWithinPartitions("clinic_id", "slot_start"),
                      os.path.join(work_dir(spark, "openings"), "slots"))
    slots.createOrReplaceTempView(SLOTS)
    read_table(spark, data_dir, "specialty_links").select("doctor_id", "specialty_name").distinct(
    ).createOrReplaceTempView(SPECIALTIES)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION free_slots_of(calendar STRING, day DATE)
        RETURNS TABLE (slot_start TIMESTAMP_NTZ, slot_end TIMESTAMP_NTZ, label STRING) RETURN
        SELECT s.slot_start, s.slot_end, s.label FROM {SLOTS} s WHERE s.calendar_id = calendar AND s.slot_date = day""")
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION specialty_openings(clinic BIGINT, specialty STRING, after TIMESTAMP_NTZ)
        RETURNS TABLE (doctor_id BIGINT, slot_start TIMESTAMP_NTZ, slot_end TIMESTAMP_NTZ) RETURN
        SELECT doctor_id, slot_start, slot_end FROM (
            SELECT s.doctor_id, s.slot_start, s.slot_end,
                   row_number() OVER (PARTITION BY s.clinic_id, p.specialty_name ORDER BY s.slot_start, s.doctor_id) AS place
            FROM {SLOTS} s JOIN {SPECIALTIES} p ON p.doctor_id = s.doctor_id
            WHERE s.clinic_id = clinic AND p.specialty_name = specialty AND s.slot_start >= after)
        WHERE place <= 3""")
    return slots


def specialty_openings(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, k: int = 3) -> DataFrame:
    """The ``k`` earliest free slots from ``as_of`` on of every clinic and
    specialty, over all doctors with that specialty.  Registers the SQL
    functions of :func:`register_openings` over the same slots.

    Of each doctor only the first ``k`` slots can be among them, so no more
    are joined with specialties.
    """
    slots = register_openings(spark, data_dir, max(as_of.date(), PERIOD_FIRST)).where(F.col("slot_start") >= ts_lit(as_of))
    own = F.row_number().over(Window.partitionBy("doctor_id").orderBy("slot_start"))
    first = slots.withColumn("own", own).where(F.col("own") <= k)
    rank = F.row_number().over(Window.partitionBy("clinic_id", "specialty_name").orderBy("slot_start", "doctor_id"))
    return first.join(spark.table(SPECIALTIES), "doctor_id").withColumn("rank", rank).where(F.col("rank") <= k).select(
        "clinic_id", "specialty_name", "rank", "doctor_id", "slot_start", "slot_end")
