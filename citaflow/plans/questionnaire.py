"""Pre-visit questions of the clinics and the answers given for appointments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citaflow.plans.common import LIVE_STATUSES
from citaflow.plans.context import build_context
from citaflow.sources.tables import read_table, read_tables

QUESTION = ["question_clinic_id", "question_order", "question_text"]


def list_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each context clinic's active questions, numbered as the assistant asks them."""
    clinics = build_context(read_tables(spark, data_dir)).select("clinic_id", "clinic_name").distinct()
    questions = read_table(spark, data_dir, "questionnaire").where("appointment_id IS NULL AND active")
    position = F.row_number().over(Window.partitionBy("clinic_id").orderBy("question_order", "id"))
    return questions.join(clinics, "clinic_id").select(
        "clinic_id", "clinic_name", position.cast("int").alias("position"), F.col("id").alias("question_id"),
        "question_order", "question_text")


def evaluation_sheets_of(questionnaire: DataFrame, appointments: DataFrame) -> DataFrame:
    """The questions of every appointment with their answers, and those still open.

    An answer names its question by clinic, order number and text, compared
    exactly with nulls equal.  Of several answers to one question the one with
    the largest id counts; it is 'blank' without a visible character.  Live
    appointments also get their clinic's active questions that they have no
    answer to, as 'open'.  Answers of unknown appointments are left out.
    """
    rows = questionnaire.withColumnRenamed("clinic_id", "question_clinic_id")
    answers = rows.where("appointment_id IS NOT NULL").groupBy("appointment_id", *QUESTION).agg(
        F.max(F.struct("id", "response_text")).alias("given"))
    answers = answers.join(appointments.select(F.col("id").alias("appointment_id")), "appointment_id", "left_semi")
    blank = F.coalesce(F.col("given.response_text").rlike(r"(?U)\A\s*\z"), F.lit(True))
    answered = answers.select("appointment_id", *QUESTION, F.when(blank, "blank").otherwise("answered").alias("state"),
                              F.col("given.id").alias("answer_id"), F.col("given.response_text").alias("response_text"))

    active = rows.where("appointment_id IS NULL AND active").select(*QUESTION).distinct()
    live = appointments.where(F.col("status").isin(LIVE_STATUSES)).select(
        F.col("id").alias("appointment_id"), F.col("clinic_id").alias("question_clinic_id"))
    asked = live.join(active, "question_clinic_id").alias("q")
    known = answers.alias("a")
    same = [F.col(f"q.{c}").eqNullSafe(F.col(f"a.{c}")) for c in ["appointment_id", *QUESTION]]
    still_open = asked.join(known, same, "left_anti").select(
        "appointment_id", *QUESTION, F.lit("open").alias("state"), F.lit(None).cast("long").alias("answer_id"),
        F.lit(None).cast("string").alias("response_text"))
    return answered.unionByName(still_open)


def evaluation_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every appointment's pre-visit questionnaire for its doctor."""
    return evaluation_sheets_of(read_table(spark, data_dir, "questionnaire"), read_table(spark, data_dir, "appointment"))


# Reference SQL (DuckDB dialect).
LIST_QUESTIONS_SQL = """
SELECT c.id AS clinic_id, c.clinic_name,
       CAST(row_number() OVER (PARTITION BY q.clinic_id ORDER BY q.question_order, q.id) AS INTEGER) AS position,
       q.id AS question_id, q.question_order, q.question_text
FROM questionnaire q JOIN clinic c ON c.id = q.clinic_id
WHERE q.appointment_id IS NULL AND q.active AND c.status = 'active'
  AND EXISTS (SELECT 1 FROM clinic_branch b WHERE b.clinic_id = c.id)
"""

EVALUATION_SHEETS_SQL = r"""
WITH answers AS (
  SELECT appointment_id, clinic_id, question_order, question_text, max(id) AS answer_id
  FROM questionnaire WHERE appointment_id IN (SELECT id FROM appointment)
  GROUP BY appointment_id, clinic_id, question_order, question_text)
SELECT a.appointment_id, a.clinic_id AS question_clinic_id, a.question_order, a.question_text,
       CASE WHEN coalesce(regexp_full_match(q.response_text, '[\s\v\x{85}\p{Z}]*'), true) THEN 'blank' ELSE 'answered' END
         AS state, a.answer_id, q.response_text
FROM answers a JOIN questionnaire q ON q.id = a.answer_id
UNION ALL
SELECT p.id, q.clinic_id, q.question_order, q.question_text, 'open', NULL, NULL
FROM appointment p
JOIN (SELECT DISTINCT clinic_id, question_order, question_text FROM questionnaire
      WHERE appointment_id IS NULL AND active) q ON q.clinic_id = p.clinic_id
WHERE p.status IN ('scheduled', 'rescheduled', 'confirmed') AND NOT EXISTS (
  SELECT 1 FROM answers a WHERE a.appointment_id = p.id AND a.clinic_id = q.clinic_id
    AND a.question_order IS NOT DISTINCT FROM q.question_order AND a.question_text IS NOT DISTINCT FROM q.question_text)
"""
