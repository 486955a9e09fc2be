"""Clinic context for the booking assistant, and reports over it.

The context is one nested row per active clinic that has a branch: main
branch, location, working hours and doctors.  The assistant looks it up by
the clinic's WhatsApp number when a message arrives.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citaflow.functions.timeofday import iso_weekday
from citaflow.operators import nesting
from citaflow.operators.intervals import days_between
from citaflow.plans.common import PERIOD_FIRST, PERIOD_LAST
from citaflow.sources.tables import Store, read_tables

CONTEXT_VIEW = "clinic_context"



def build_context(db: Store) -> DataFrame:
    """Context rows of clinics with status exactly 'active' and a branch.

    Questions, subscriptions and specialties join in only when the store
    holds those tables.  Only active templates, questions and subscriptions
    count (their dates are not checked); several active ones give several
    rows, as the store's view does.
    """
    clinics = db["clinic"].where(F.col("status") == "active").select(
        F.col("id").alias("clinic_id"), "clinic_name", F.col("phone_number").alias("clinic_phone"))
    branch = nesting.main_branch(db["clinic_branch"])
    location = db["location"].select(F.col("id").alias("location_id"), "country", "city", "address")
    specialties = None
    if "doctor_specialty" in db and "specialty" in db:
        specialties = nesting.nest_specialties(db["doctor_specialty"], db["specialty"])
    doctors = nesting.nest_doctors(db["doctor"], specialties)
    context = (clinics.join(branch, "clinic_id")
               .join(location, "location_id", "left")
               .join(nesting.nest_hours(db["clinic_working_hours"]), "clinic_id", "left")
               .join(doctors, "clinic_id", "left"))
    columns = ["clinic_id", "clinic_name", "clinic_phone", "branch_id", "branch_name",
               F.col("branch_phone_number").alias("branch_phone"), "location_id", "country",
               "city", "address", "working_hours", "doctors"]
    if "clinic_evaluation_template" in db and "evaluation_question" in db:
        templates = db["clinic_evaluation_template"].where(F.col("is_active")).select(
            "clinic_id", F.col("id").alias("template_id"), "template_name")
        questions = nesting.nest_questions(db["evaluation_question"])
        context = context.join(templates.join(questions, "template_id", "left"), "clinic_id", "left")
        columns += ["template_id", "template_name", "questions"]
    if "clinic_subscription" in db:
        subscriptions = db["clinic_subscription"].where(F.col("status") == "active").select(
            "clinic_id", F.col("id").alias("subscription_id"), "subscription_plan",
            F.col("start_date").alias("subscription_start"), F.col("end_date").alias("subscription_end"))
        context = context.join(subscriptions, "clinic_id", "left")
        columns += ["subscription_id", "subscription_plan", "subscription_start", "subscription_end"]
    return context.select(*columns)


def list_questions_of(context: DataFrame) -> DataFrame:
    """Question text per context clinic in question order; clinics without
    an active template or questions give no rows."""
    if "questions" not in context.columns:
        return context.select("clinic_id", "clinic_name", F.lit(None).cast("int").alias("question_order"),
                              F.lit(None).cast("string").alias("question_text")).where(F.lit(False))
    return context.select("clinic_id", "clinic_name", F.inline("questions")).select(
        "clinic_id", "clinic_name", "question_order", "question_text")


def clinic_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nested context, also registered as the SQL view ``clinic_context``."""
    context = build_context(read_tables(spark, data_dir))
    context.createOrReplaceTempView(CONTEXT_VIEW)
    return context


def main_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clinic's lowest-id branch and its branch count."""
    return nesting.main_branch(read_tables(spark, data_dir)["clinic_branch"])


def nest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clinic's working hours as one day-ordered list with day names."""
    return nesting.nest_hours(read_tables(spark, data_dir)["clinic_working_hours"])


def nest_doctors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clinic's doctors as one id-ordered list with full names."""
    return nesting.nest_doctors(read_tables(spark, data_dir)["doctor"])


def context_by_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Context rows for each inbound WhatsApp number of the CRM sheet."""
    db = read_tables(spark, data_dir)
    phones = (db["crm_clinic_sheet"].where(F.col("whatsapp_phone") != "")
              .select(F.col("whatsapp_phone").alias("phone")).distinct())
    context = build_context(db)
    return phones.join(context, phones.phone == context.clinic_phone).select(
        "phone", "clinic_id", "clinic_name", "branch_name", "city")


def context_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, distinct phones and distinct cities of the context."""
    return build_context(read_tables(spark, data_dir)).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("clinic_phone").alias("distinct_phones"),
        F.count_distinct("city").alias("distinct_cities"))


def branch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branches per clinic, zero for clinics without one."""
    db = read_tables(spark, data_dir)
    counts = db["clinic_branch"].groupBy("clinic_id").agg(F.count(F.lit(1)).alias("branches"))
    clinics = db["clinic"].select(F.col("id").alias("clinic_id"), "clinic_name")
    return clinics.join(counts, "clinic_id", "left").select(
        "clinic_id", "clinic_name", F.coalesce("branches", F.lit(0)).cast("bigint").alias("branches"))


def _roster(context: DataFrame) -> DataFrame:
    doctor_fields = context.schema["doctors"].dataType.elementType.fieldNames()

    def line(d):
        specialty = F.lit("General")
        if "specialties" in doctor_fields:
            primary = F.filter(d["specialties"], lambda s: s["is_primary"])
            specialty = F.coalesce(F.get(primary, 0)["specialty_name"], F.lit("General"))
        return F.concat(F.lit("Dr. "), d["full_name"], F.lit(" - "), specialty)

    return context.select(
        "clinic_id", "clinic_name",
        F.coalesce(F.array_join(F.transform("doctors", line), "\n"), F.lit("")).alias("roster"),
        F.coalesce(F.size("doctors"), F.lit(0)).cast("int").alias("doctor_count"),
        *[c for c in context.columns if c not in ("clinic_id", "clinic_name")])


def doctor_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each context clinic's doctor roster as text lines, and the doctor count."""
    return _roster(build_context(read_tables(spark, data_dir))).select(
        "clinic_id", "clinic_name", "roster", "doctor_count")


def context_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each context clinic has hours, doctors and questions set up."""
    context = build_context(read_tables(spark, data_dir))
    has_questions = (F.coalesce(F.size("questions") > 0, F.lit(False))
                     if "questions" in context.columns else F.lit(False))
    return context.select("clinic_id", "clinic_name",
                          F.col("working_hours").isNotNull().alias("has_hours"),
                          F.col("doctors").isNotNull().alias("has_doctors"),
                          has_questions.alias("has_questions"))


def open_status_by_date(spark: SparkSession, data_dir: str, first: date = PERIOD_FIRST,
                        last: date = PERIOD_LAST) -> DataFrame:
    """Open ('Abierto') or closed ('Cerrado') per context clinic and date."""
    context = build_context(read_tables(spark, data_dir)).select("clinic_id", "working_hours")
    days = context.withColumn("day", F.explode(days_between(first, last)))
    today = F.get(F.filter("working_hours", lambda h: h["day_of_week"] == iso_weekday(F.col("day"))), 0)
    return days.select("clinic_id", "day",
                       F.when(today.isNotNull(), "Abierto").otherwise("Cerrado").alias("status"),
                       today["opening_time"].alias("opening_time"),
                       today["closing_time"].alias("closing_time"))


def preview_context(spark: SparkSession, data_dir: str, n: int = 1) -> DataFrame:
    """The ``n`` context rows with the smallest clinic ids."""
    context = build_context(read_tables(spark, data_dir))
    return (context.select("clinic_id", "clinic_name", "city", "working_hours", "doctors")
            .orderBy("clinic_id").limit(n))


def list_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each context clinic's hours as flat rows in day order."""
    context = build_context(read_tables(spark, data_dir))
    return context.select("clinic_id", "clinic_name",
                          F.posexplode("working_hours").alias("p", "h")).select(
        "clinic_id", "clinic_name", (F.col("p") + 1).cast("int").alias("pos"),
        "h.day_of_week", "h.day_name", "h.opening_time", "h.closing_time")


def list_doctor_specialties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clinic x doctor x specialty rows; a doctor without specialty keeps one row."""
    context = build_context(read_tables(spark, data_dir))
    doctors = context.select("clinic_id", "clinic_name", F.explode("doctors").alias("d"))
    fields = context.schema["doctors"].dataType.elementType.fieldNames()
    specs = F.col("d.specialties") if "specialties" in fields else F.lit(None).cast(
        "array<struct<specialty_id:bigint,specialty_name:string,is_primary:boolean>>")
    return doctors.select("clinic_id", "clinic_name", F.col("d.doctor_id").alias("doctor_id"),
                          F.col("d.full_name").alias("full_name"),
                          F.explode_outer(specs).alias("s")).select(
        "clinic_id", "clinic_name", "doctor_id", "full_name",
        F.col("s.specialty_name").alias("specialty_name"), F.col("s.is_primary").alias("is_primary"))


def export_context_json(spark: SparkSession, data_dir: str, pretty: bool = False) -> DataFrame:
    """The nested hours and doctors of each context row as JSON text."""
    context = build_context(read_tables(spark, data_dir))
    opts = {"ignoreNullFields": "false", "pretty": str(pretty).lower()}
    return context.select("clinic_id",
                          F.to_json("working_hours", opts).alias("working_hours_json"),
                          F.to_json("doctors", opts).alias("doctors_json"))


def clinic_briefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One plain-text brief per context clinic: place, hours, roster, questions."""
    context = _roster(build_context(read_tables(spark, data_dir)))
    hours = F.array_join(F.transform("working_hours", lambda h: F.concat_ws(
        " ", h["day_name"], F.concat_ws("-", h["opening_time"], h["closing_time"]))), "; ")
    questions = (F.array_join(F.transform("questions", lambda q: q["question_text"]), " | ")
                 if "questions" in context.columns else F.lit(None).cast("string"))
    place = F.concat_ws(", ", "branch_name", "address", "city", "country")
    brief = F.concat_ws(
        "\n",
        F.concat(F.col("clinic_name"), F.lit(" ("), F.coalesce("clinic_phone", F.lit("")), F.lit(")")),
        F.concat(F.lit("Sede: "), place),
        F.concat(F.lit("Horario: "), F.coalesce(hours, F.lit("sin horario"))),
        F.concat(F.lit("Médicos ("), F.col("doctor_count").cast("string"), F.lit("):")),
        F.col("roster"),
        F.concat(F.lit("Preguntas: "), F.coalesce(questions, F.lit("ninguna"))))
    return context.select("clinic_id", "clinic_name", brief.alias("brief"))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled row counts of the patient, appointment and clinic tables."""
    db = read_tables(spark, data_dir)
    parts = [db[name].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name in ("patient", "appointment", "clinic")]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def register_sql(spark: SparkSession, data_dir: str) -> list[str]:
    """Make every store table and the clinic context queryable from SQL."""
    db = read_tables(spark, data_dir)
    names = []
    for name in ("clinic", "location", "clinic_branch", "clinic_working_hours", "doctor",
                 "patient", "appointment", "chat_history"):
        db[name].createOrReplaceTempView(name)
        names.append(name)
    build_context(db).createOrReplaceTempView(CONTEXT_VIEW)
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION patient_id_by_phone_and_name"
        "(phone STRING, first STRING, last STRING) RETURNS BIGINT RETURN "
        "(SELECT max_by(id, struct(updated_at, id)) FROM patient p "
        "WHERE p.phone_number_str = phone AND p.first_name = first AND p.last_name = last)")
    return names + [CONTEXT_VIEW]


# Reference SQL (DuckDB dialect) stating what the flat context reports return.
_CONTEXT_CTE = """
WITH mb AS (
  SELECT clinic_id, arg_min(id, id) AS branch_id, arg_min(branch_name, id) AS branch_name,
         arg_min(location_id, id) AS location_id
  FROM clinic_branch GROUP BY clinic_id),
ctx AS (
  SELECT c.id AS clinic_id, c.clinic_name, c.phone_number AS clinic_phone, mb.branch_id,
         mb.branch_name, l.city
  FROM clinic c JOIN mb ON mb.clinic_id = c.id LEFT JOIN location l ON l.id = mb.location_id
  WHERE c.status = 'active')
"""

TABLE_COUNTS_SQL = """
SELECT 'patient' AS table_name, count(*) AS rows FROM patient
UNION ALL SELECT 'appointment', count(*) FROM appointment
UNION ALL SELECT 'clinic', count(*) FROM clinic
"""

BRANCH_COUNTS_SQL = """
SELECT c.id AS clinic_id, c.clinic_name, count(b.id) AS branches
FROM clinic c LEFT JOIN clinic_branch b ON b.clinic_id = c.id
GROUP BY c.id, c.clinic_name
"""

MAIN_BRANCH_SQL = """
SELECT clinic_id, arg_min(id, id) AS branch_id, arg_min(branch_name, id) AS branch_name,
       arg_min(branch_phone_number, id) AS branch_phone_number,
       arg_min(location_id, id) AS location_id, count(*) AS branches
FROM clinic_branch GROUP BY clinic_id
"""

CONTEXT_SUMMARY_SQL = _CONTEXT_CTE + """
SELECT count(*) AS total_rows, count(DISTINCT clinic_phone) AS distinct_phones,
       count(DISTINCT city) AS distinct_cities FROM ctx
"""

CONTEXT_COMPLETENESS_SQL = _CONTEXT_CTE + """
SELECT clinic_id, clinic_name,
       EXISTS (SELECT 1 FROM clinic_working_hours h WHERE h.clinic_id = ctx.clinic_id) AS has_hours,
       EXISTS (SELECT 1 FROM doctor d WHERE d.clinic_id = ctx.clinic_id) AS has_doctors,
       false AS has_questions
FROM ctx
"""

CONTEXT_BY_PHONE_SQL = _CONTEXT_CTE + """
SELECT DISTINCT s.whatsapp_phone AS phone, ctx.clinic_id, ctx.clinic_name, ctx.branch_name, ctx.city
FROM crm_clinic_sheet s JOIN ctx ON ctx.clinic_phone = s.whatsapp_phone
WHERE s.whatsapp_phone <> ''
"""

DOCTOR_ROSTER_SQL = _CONTEXT_CTE + """
SELECT ctx.clinic_id, ctx.clinic_name,
       coalesce(string_agg('Dr. ' || d.first_name || ' ' || d.last_name || ' - General', chr(10)
                           ORDER BY d.id), '') AS roster,
       CAST(count(d.id) AS INTEGER) AS doctor_count
FROM ctx LEFT JOIN doctor d ON d.clinic_id = ctx.clinic_id
GROUP BY ctx.clinic_id, ctx.clinic_name
"""

LIST_HOURS_SQL = _CONTEXT_CTE + """
SELECT ctx.clinic_id, ctx.clinic_name,
       CAST(row_number() OVER (PARTITION BY h.clinic_id ORDER BY h.day_of_week, h.id) AS INTEGER) AS pos,
       h.day_of_week,
       CASE h.day_of_week WHEN 1 THEN 'Lunes' WHEN 2 THEN 'Martes' WHEN 3 THEN 'Miércoles'
         WHEN 4 THEN 'Jueves' WHEN 5 THEN 'Viernes' WHEN 6 THEN 'Sábado' WHEN 7 THEN 'Domingo' END
         AS day_name,
       h.opening_time, h.closing_time
FROM ctx JOIN clinic_working_hours h ON h.clinic_id = ctx.clinic_id
"""

LIST_DOCTOR_SPECIALTIES_SQL = _CONTEXT_CTE + """
SELECT ctx.clinic_id, ctx.clinic_name, d.id AS doctor_id, d.first_name || ' ' || d.last_name AS full_name,
       CAST(NULL AS VARCHAR) AS specialty_name, CAST(NULL AS BOOLEAN) AS is_primary
FROM ctx JOIN doctor d ON d.clinic_id = ctx.clinic_id
"""

OPEN_STATUS_BY_DATE_SQL = _CONTEXT_CTE + """
, days AS (SELECT CAST(unnest(generate_series(DATE '2026-01-01', DATE '2026-06-30', INTERVAL 1 DAY))
                       AS DATE) AS day),
first_hours AS (SELECT clinic_id, day_of_week, min(id) AS id, arg_min(opening_time, id) AS opening_time,
                       arg_min(closing_time, id) AS closing_time
                FROM clinic_working_hours GROUP BY clinic_id, day_of_week)
SELECT ctx.clinic_id, days.day,
       CASE WHEN h.id IS NULL THEN 'Cerrado' ELSE 'Abierto' END AS status,
       h.opening_time, h.closing_time
FROM ctx CROSS JOIN days
LEFT JOIN first_hours h ON h.clinic_id = ctx.clinic_id AND h.day_of_week = isodow(days.day)
"""
