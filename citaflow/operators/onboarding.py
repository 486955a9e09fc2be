"""Clinic onboarding from CRM sheets: diff, grouping, staging and fan-out.

A clinic is new when its exact name is unknown to the store.  New clinic
rows and their doctors are grouped into one staged record per name, and
each Ready record fans out into ten tables, all or nothing per clinic.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citaflow.functions.text import match_form
from citaflow.functions.timeofday import hhmmss, time_seconds
from citaflow.operators.keys import assign_ids, insert_if_absent, max_id, max_ids
from citaflow.plans.common import ts_lit
from citaflow.sources import schemas

DEFAULT_PLAN = "Basic"
DEFAULT_BRANCH = "Sede Principal"
DEFAULT_OPENING = "08:00"
DEFAULT_CLOSING = "18:00"
DEFAULT_TEMPLATE = "General"
WEEKDAYS = [1, 2, 3, 4, 5]

READY = "Ready"
COMPLETED = "Completed"
ERROR = "Error"


def empty(c) -> F.Column:
    """NULL or the empty string."""
    return F.col(c).isNull() | (F.col(c) == "")


def known_names(clinic: DataFrame) -> DataFrame:
    """Distinct clinic names of the store, any status, with their row count."""
    return clinic.groupBy("clinic_name").agg(F.count(F.lit(1)).alias("clinics"))


def unknown_rows(sheet: DataFrame, known: DataFrame) -> DataFrame:
    """Sheet rows whose clinic_name matches no known name exactly (NULL and
    empty names never match, so they stay)."""
    names = known.select(F.col("clinic_name").alias("_known")).distinct()
    return sheet.join(names, sheet.clinic_name == names._known, "left_anti")


def append_crm_rows(clinics: DataFrame, doctors: DataFrame) -> DataFrame:
    """Both sheets as one item list, clinic rows first: (source, sheet_row)
    orders the items and columns missing from a sheet are NULL."""
    return (clinics.withColumn("source", F.lit(0))
            .unionByName(doctors.withColumn("source", F.lit(1)), allowMissingColumns=True))


def group_clinics(clinics: DataFrame, doctors: DataFrame) -> DataFrame:
    """One onboarding record per new clinic name.

    The first clinic row (by sheet_row) with a name and a city or address
    defines the record; later rows of that name change nothing.  Doctor
    rows with a first name attach to the record of their exact clinic name
    in sheet order; others drop.  Empty cells take the CRM defaults.
    """
    eligible = clinics.where(~empty("clinic_name") & (~empty("city") | ~empty("address")))
    fields = [c for c in clinics.columns if c not in ("clinic_name",)]
    first = (eligible.groupBy("clinic_name")
             .agg(F.min_by(F.struct(*fields), "sheet_row").alias("r"))
             .select("clinic_name", "r.*"))
    staff = (doctors.where(~empty("doc_first_name") & F.col("clinic_name").isNotNull())
             .groupBy("clinic_name")
             .agg(F.array_sort(F.collect_list(F.struct(
                 "sheet_row", F.col("doc_first_name").alias("first_name"),
                 F.col("doc_last_name").alias("last_name"),
                 F.col("doc_specialty").alias("specialty")))).alias("_docs")))

    def default(col, value):
        return F.when(empty(col), F.lit(value)).otherwise(F.col(col))

    joined = first.join(staff, "clinic_name", "left")
    doctors_col = F.coalesce(
        F.transform("_docs", lambda d: F.struct(d["first_name"].alias("first_name"),
                                                d["last_name"].alias("last_name"),
                                                d["specialty"].alias("specialty"))),
        F.array().cast(schemas.DOCTORS_LIST))
    return joined.select(
        "clinic_name", F.col("sheet_row").alias("source_row"),
        F.when(~empty("whatsapp_phone"), F.col("whatsapp_phone")).otherwise(F.col("clinic_phone"))
        .alias("clinic_phone"),
        "country", "city", "address",
        default("subscription_plan", DEFAULT_PLAN).alias("subscription_plan"),
        default("branch_name", DEFAULT_BRANCH).alias("branch_name"),
        default("working_hour_min", DEFAULT_OPENING).alias("opening_time"),
        default("working_hour_max", DEFAULT_CLOSING).alias("closing_time"),
        default("evaluation_name", DEFAULT_TEMPLATE).alias("template_name"),
        F.col("evaluation_template").alias("questions_text"),
        doctors_col.alias("doctors"))


def split_questions(groups: DataFrame, text_col: str = "questions_text",
                    keys: list[str] | None = None) -> DataFrame:
    """Questions split at '\\n', trimmed of ASCII spaces only, blanks dropped
    before numbering from 1.  A '\\r' is kept, as the source does."""
    keys = keys or ["clinic_name"]
    pieces = F.filter(F.transform(F.split(F.col(text_col), "\n"), lambda q: F.trim(q)),
                      lambda q: q != "")
    numbered = F.transform(pieces, lambda q, i: F.struct((i + 1).cast("int").alias("question_order"),
                                                         q.alias("question_text")))
    return groups.where(F.col(text_col).isNotNull()).select(*keys, F.inline(numbered))


def default_hours(groups: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Monday to Friday rows with the staged times as HH:mm:ss; ``valid`` when
    opening is before closing.  Other staged days are ignored."""
    keys = keys or ["clinic_name"]
    opening, closing = hhmmss(F.col("opening_time")), hhmmss(F.col("closing_time"))
    return groups.select(
        *keys, F.explode(F.array(*[F.lit(d) for d in WEEKDAYS])).alias("day_of_week"),
        opening.alias("opening_time"), closing.alias("closing_time"),
        F.coalesce(time_seconds(opening) < time_seconds(closing), F.lit(False)).alias("valid"))


def near_matches(sheet: DataFrame, clinic: DataFrame) -> DataFrame:
    """CRM rows new only because their name differs from a known clinic's in
    case, accents or spacing."""
    forms = (clinic.select("id", match_form(F.col("clinic_name")).alias("form"))
             .groupBy("form").agg(F.min("id").alias("matched_clinic_id"),
                                  F.count(F.lit(1)).alias("candidates")))
    fresh = unknown_rows(sheet.where(~empty("clinic_name")), known_names(clinic))
    return (fresh.select("sheet_row", "clinic_name", match_form(F.col("clinic_name")).alias("form"))
            .join(forms, "form").select("sheet_row", "clinic_name", "matched_clinic_id", "candidates"))


def stage(staging: DataFrame, groups: DataFrame, as_of: datetime) -> DataFrame:
    """Staged rows for grouped clinics with status Ready, ids after the
    staging table's maximum in source-row order."""
    rows = groups.select(
        "source_row", "clinic_name", "clinic_phone", "country", "city", "address", "branch_name",
        "subscription_plan", F.col("doctors").alias("doctors_list"),
        F.col("template_name").alias("evaluation_template_name"),
        F.col("questions_text").alias("evaluation_questions"), "opening_time", "closing_time",
        F.lit("1,2,3,4,5").alias("operating_days"), F.lit(READY).alias("onboarding_status"),
        F.lit(None).cast("string").alias("error_message"), ts_lit(as_of).alias("created_at"))
    staged = assign_ids(rows, ["source_row"], max_id(staging)).drop("source_row")
    return staged.select(*schemas.CLINIC_ONBOARDING.fieldNames())


def process(db, ready: DataFrame, as_of: datetime, materialize=None) -> dict[str, DataFrame]:
    """Fan Ready staged rows out into the clinic tables, all or nothing.

    A row fails when its opening is not before its closing or one of its
    doctors lacks a last name or specialty; failed rows write nothing.
    Every new row gets an id after its table's maximum, ordered by staging
    id (then position).  Returns the rows to add per table and the
    processed staging rows with their final status.  ``materialize(df,
    name)``, when given, persists the id-assigned clinics and doctors that
    every output table reads.
    """
    keep = materialize or (lambda df, name: df)
    now = ts_lit(as_of)
    today = F.lit(as_of.date().isoformat()).cast("date")
    opening, closing = hhmmss(F.col("opening_time")), hhmmss(F.col("closing_time"))
    hours_ok = F.coalesce(time_seconds(opening) < time_seconds(closing), F.lit(False))
    doctors_ok = F.forall("doctors_list", lambda d: d["last_name"].isNotNull() & d["specialty"].isNotNull())
    judged = ready.withColumn("_ok", hours_ok & doctors_ok)
    good = judged.where("_ok").select(F.col("id").alias("stage_id"), *[c for c in ready.columns if c != "id"])

    id_tables = ["clinic", "location", "clinic_branch", "clinic_subscription", "clinic_evaluation_template",
                 "clinic_working_hours", "evaluation_question", "doctor", "specialty", "doctor_specialty"]
    bases = max_ids({name: db[name] for name in id_tables if name in db})

    def base(name):
        return bases.get(name, 0)

    ranked = assign_ids(good, ["stage_id"], 0, id_col="_rank")
    clinics = ranked.select("*", *[(F.lit(base(t)) + F.col("_rank")).alias(c) for t, c in (
        ("clinic", "clinic_id"), ("location", "location_id"), ("clinic_branch", "branch_id"),
        ("clinic_subscription", "subscription_id"), ("clinic_evaluation_template", "template_id"))])
    clinics = keep(clinics, "onboarded_clinics")
    audit = [now.alias("created_at"), now.alias("updated_at")]
    out = {
        "location": clinics.select(F.col("location_id").alias("id"), "country", "city", "address", *audit),
        "clinic": clinics.select(F.col("clinic_id").alias("id"), "clinic_name",
                                 F.col("clinic_phone").alias("phone_number"),
                                 F.lit("active").alias("status"), *audit),
        "clinic_subscription": clinics.select(
            F.col("subscription_id").alias("id"), "clinic_id", "subscription_plan",
            today.alias("start_date"), F.lit(None).cast("date").alias("end_date"),
            F.lit("active").alias("status"), *audit),
        "clinic_branch": clinics.select(
            F.col("branch_id").alias("id"), "branch_name",
            F.col("clinic_phone").alias("branch_phone_number"), "location_id", "clinic_id", *audit),
        "clinic_evaluation_template": clinics.select(
            F.col("template_id").alias("id"), "clinic_id",
            F.col("evaluation_template_name").alias("template_name"),
            F.lit(True).alias("is_active"), *audit),
    }
    hours = default_hours(clinics, keys=["stage_id", "clinic_id"])
    hours = assign_ids(hours, ["stage_id", "day_of_week"], base("clinic_working_hours"))
    out["clinic_working_hours"] = hours.select("id", "clinic_id", "day_of_week", "opening_time",
                                               "closing_time", *audit)
    questions = split_questions(clinics, "evaluation_questions", keys=["stage_id", "template_id"])
    questions = assign_ids(questions, ["stage_id", "question_order"], base("evaluation_question"))
    out["evaluation_question"] = questions.select("id", "template_id", "question_text", "question_order",
                                                  F.lit(True).alias("is_active"), *audit)
    numbered = F.transform("doctors_list", lambda d, i: F.struct((i + 1).alias("pos"), d.alias("d")))
    doctors = clinics.select("stage_id", "clinic_id", F.inline(numbered)).select(
        "stage_id", "clinic_id", "pos", "d.first_name", "d.last_name", "d.specialty")
    doctors = keep(assign_ids(doctors, ["stage_id", "pos"], base("doctor"), id_col="doctor_id"),
                   "onboarded_doctors")
    out["doctor"] = doctors.select(F.col("doctor_id").alias("id"), "first_name", "last_name",
                                   "clinic_id", *audit)
    existing_spec = (db["specialty"].select("id", "name") if "specialty" in db
                     else db.spark.createDataFrame([], "id bigint, name string"))
    uses = doctors.select(F.col("specialty").alias("name"), "stage_id", "pos")
    new_spec = insert_if_absent(existing_spec, uses, ["name"], ["stage_id", "pos"], base("specialty"))
    out["specialty"] = new_spec.select("id", "name", F.lit(None).cast("string").alias("description"), *audit)
    all_spec = existing_spec.unionByName(new_spec.select("id", "name"))
    links = doctors.join(all_spec.withColumnRenamed("id", "specialty_id"),
                         doctors.specialty == all_spec.name)
    links = assign_ids(links, ["stage_id", "pos"], base("doctor_specialty"))
    out["doctor_specialty"] = links.select("id", "doctor_id", "specialty_id",
                                           F.lit(True).alias("is_primary"), *audit)
    done = clinics.select(F.col("stage_id").alias("_sid"), "clinic_id")
    counts_d = doctors.groupBy(F.col("stage_id").alias("_sid")).agg(F.count(F.lit(1)).alias("_nd"))
    counts_q = questions.groupBy(F.col("stage_id").alias("_sid")).agg(F.count(F.lit(1)).alias("_nq"))
    status = (judged.join(done, judged.id == done._sid, "left").drop("_sid")
              .join(counts_d, judged.id == counts_d._sid, "left").drop("_sid")
              .join(counts_q, judged.id == counts_q._sid, "left").drop("_sid"))
    ok = F.col("_ok")
    out["staging"] = status.select(
        *[c for c in ready.columns if c not in ("onboarding_status", "error_message")],
        F.when(ok, F.lit(COMPLETED)).otherwise(F.lit(ERROR)).alias("onboarding_status"),
        F.when(ok, F.concat(F.lit("Clinic ID: "), F.col("clinic_id").cast("string")))
        .otherwise(F.lit("Opening time must be before closing time, and every doctor needs "
                         "a last name and a specialty")).alias("error_message"),
        F.when(ok, F.col("clinic_id")).alias("clinic_id"),
        F.when(ok, F.coalesce("_nd", F.lit(0))).otherwise(F.lit(0)).cast("int").alias("doctors_written"),
        F.when(ok, F.coalesce("_nq", F.lit(0))).otherwise(F.lit(0)).cast("int").alias("questions_written"))
    return out
