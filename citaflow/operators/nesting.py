"""Nested per-clinic lists: branches, working hours and doctors.

Each list is built with one grouped ``collect_list`` and sorted inside the
row with ``array_sort``, so no global sort is needed and a clinic's list
costs one shuffle on clinic_id.  Empty lists stay NULL after the join,
never ``[]``, because the aggregate runs before the outer join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citaflow.operators.hours import day_name


def main_branch(branches: DataFrame) -> DataFrame:
    """Lowest-id branch of every clinic_id, with the clinic's branch count."""
    return (branches.groupBy("clinic_id")
            .agg(F.min_by(F.struct("id", "branch_name", "branch_phone_number", "location_id"),
                          "id").alias("b"),
                 F.count(F.lit(1)).alias("branches"))
            .select("clinic_id", F.col("b.id").alias("branch_id"), "b.branch_name",
                    "b.branch_phone_number", "b.location_id", "branches"))


def nest_hours(hours: DataFrame) -> DataFrame:
    """Per clinic_id, every hours row as {day_of_week, day_name, opening_time,
    closing_time}, ordered by day, then row id."""
    items = F.struct(F.col("day_of_week"), F.col("id"), day_name(F.col("day_of_week")).alias("day_name"),
                     F.col("opening_time"), F.col("closing_time"))
    return (hours.groupBy("clinic_id")
            .agg(F.array_sort(F.collect_list(items)).alias("h"))
            .select("clinic_id", F.transform("h", lambda x: F.struct(
                x["day_of_week"].alias("day_of_week"), x["day_name"].alias("day_name"),
                x["opening_time"].alias("opening_time"),
                x["closing_time"].alias("closing_time"))).alias("working_hours")))


def nest_specialties(links: DataFrame, specialty: DataFrame) -> DataFrame:
    """Per doctor_id, its specialties {specialty_id, specialty_name, is_primary}
    ordered by specialty id; doctors without one are absent."""
    joined = links.join(specialty, links.specialty_id == specialty.id).select(
        "doctor_id", F.struct(links.specialty_id, specialty.name.alias("specialty_name"),
                              links.is_primary).alias("s"))
    return joined.groupBy("doctor_id").agg(F.array_sort(F.collect_list("s")).alias("specialties"))


def nest_doctors(doctor: DataFrame, specialties: DataFrame | None = None) -> DataFrame:
    """Per clinic_id, its doctors ordered by id as {doctor_id, first_name,
    last_name, full_name}; with ``specialties`` (from ``nest_specialties``)
    each doctor also carries its specialty list, NULL when it has none."""
    fields = [F.col("id").alias("doctor_id"), "first_name", "last_name",
              F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name")]
    rows = doctor
    if specialties is not None:
        rows = doctor.join(specialties, doctor.id == specialties.doctor_id, "left")
        fields.append("specialties")
    return (rows.groupBy("clinic_id")
            .agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("doctors")))


def nest_questions(questions: DataFrame) -> DataFrame:
    """Per template_id, active questions {question_id, question_text,
    question_order} in question order."""
    active = questions.where(F.col("is_active"))
    items = F.struct("question_order", "id", "question_text")
    return (active.groupBy("template_id")
            .agg(F.array_sort(F.collect_list(items)).alias("q"))
            .select("template_id", F.transform("q", lambda x: F.struct(
                x["id"].alias("question_id"), x["question_text"].alias("question_text"),
                x["question_order"].alias("question_order"))).alias("questions")))
