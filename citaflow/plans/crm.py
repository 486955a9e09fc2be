"""CRM load jobs: find new clinics in the sheets, group, stage and onboard them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citaflow.operators import onboarding as ob
from citaflow.plans.booking import BOOKING_AS_OF, Materializer
from citaflow.session import work_dir
from citaflow.sources import schemas
from citaflow.sources.crm import read_crm
from citaflow.sources.tables import Store, read_tables

ONBOARDING_TABLES = ["location", "clinic", "clinic_subscription", "clinic_branch",
                     "clinic_working_hours", "clinic_evaluation_template", "evaluation_question",
                     "specialty", "doctor", "doctor_specialty"]


def known_clinic_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct clinic names in the store with their row counts."""
    return ob.known_names(read_tables(spark, data_dir)["clinic"])


def _unknown(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    clinics, doctors = read_crm(spark, data_dir)
    known = ob.known_names(read_tables(spark, data_dir)["clinic"])
    return ob.unknown_rows(clinics, known), ob.unknown_rows(doctors, known)


def unknown_crm_clinics(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRM sheet rows, clinics and doctors, whose clinic name is not in the store."""
    clinics, doctors = _unknown(spark, data_dir)
    return (clinics.select(F.lit("clinic").alias("sheet"), "sheet_row", "clinic_name")
            .unionByName(doctors.select(F.lit("doctor").alias("sheet"), "sheet_row", "clinic_name")))


def group_crm_clinics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One onboarding record per new clinic name, with CRM defaults."""
    return ob.group_clinics(*_unknown(spark, data_dir))


def split_crm_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each grouped clinic's question text split into numbered questions."""
    return ob.split_questions(group_crm_clinics(spark, data_dir))


def default_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monday-to-Friday hours of each grouped clinic."""
    return ob.default_hours(group_crm_clinics(spark, data_dir))


def crm_name_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRM clinic rows that differ from a known name only in case, accents or spacing."""
    clinics, _ = read_crm(spark, data_dir)
    return ob.near_matches(clinics, read_tables(spark, data_dir)["clinic"])


def _empty(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], schemas.TABLES[name])


def current_table(spark: SparkSession, db: Store, name: str) -> DataFrame:
    return db[name] if name in db else _empty(spark, name)


def onboard(spark: SparkSession, db: Store, clinics: DataFrame, doctors: DataFrame,
            as_of: datetime, root: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Stage new clinics as Ready and onboard them; returns the per-clinic
    outcome and the new tables (written under ``root``)."""
    keep = Materializer(spark, root)
    staging = current_table(spark, db, "clinic_onboarding")
    known = (ob.known_names(db["clinic"]).select("clinic_name")
             .unionByName(staging.where("onboarding_status <> 'Error'").select("clinic_name")))
    groups = ob.group_clinics(ob.unknown_rows(clinics, known), ob.unknown_rows(doctors, known))
    staged = keep(ob.stage(staging, groups, as_of), "staged")
    added = ob.process(db, staged, as_of, keep)
    result = keep(added.pop("staging"), "processed")
    final_staging = staging.unionByName(result.select(*schemas.CLINIC_ONBOARDING.fieldNames()))
    frames = {name: current_table(spark, db, name).unionByName(added[name]) for name in ONBOARDING_TABLES}
    frames["clinic_onboarding"] = final_staging
    tables = keep.many(frames)
    outcome = result.select("clinic_name", "onboarding_status", "clinic_id", "doctors_written",
                            "questions_written")
    return outcome, tables


def run_sync(spark: SparkSession, data_dir: str, as_of: datetime = BOOKING_AS_OF,
             out_dir: str | None = None, db: Store | None = None) -> tuple[DataFrame, dict[str, DataFrame]]:
    db = db or read_tables(spark, data_dir)
    clinics, doctors = read_crm(spark, data_dir)
    return onboard(spark, db, clinics, doctors, as_of, out_dir or work_dir(spark, "crm-sync"))


def sync_crm(spark: SparkSession, data_dir: str, as_of: datetime = BOOKING_AS_OF) -> DataFrame:
    """Load new clinics from the CRM sheets into the clinic tables; one
    outcome row per staged clinic.  Running it again on its own output
    stages only the clinics that failed."""
    outcome, _ = run_sync(spark, data_dir, as_of)
    return outcome


# Reference SQL (DuckDB dialect) for the CRM diff reports.
KNOWN_CLINIC_NAMES_SQL = """
SELECT clinic_name, count(*) AS clinics FROM clinic GROUP BY clinic_name
"""

UNKNOWN_CRM_CLINICS_SQL = """
SELECT 'clinic' AS sheet, sheet_row, clinic_name FROM crm_clinic_sheet s
WHERE NOT EXISTS (SELECT 1 FROM clinic c WHERE c.clinic_name = s.clinic_name)
UNION ALL
SELECT 'doctor' AS sheet, sheet_row, clinic_name FROM crm_doctor_sheet s
WHERE NOT EXISTS (SELECT 1 FROM clinic c WHERE c.clinic_name = s.clinic_name)
"""

CRM_NAME_NEAR_MATCHES_SQL = """
WITH f AS (
  SELECT lower(strip_accents(regexp_replace(regexp_replace(clinic_name, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')))
           AS form, min(id) AS matched_clinic_id, count(*) AS candidates
  FROM clinic GROUP BY 1)
SELECT s.sheet_row, s.clinic_name, f.matched_clinic_id, f.candidates
FROM crm_clinic_sheet s
JOIN f ON f.form = lower(strip_accents(regexp_replace(regexp_replace(s.clinic_name, '^\\s+|\\s+$', '', 'g'),
                                                      '\\s+', ' ', 'g')))
WHERE s.clinic_name IS NOT NULL AND s.clinic_name <> ''
  AND NOT EXISTS (SELECT 1 FROM clinic c WHERE c.clinic_name = s.clinic_name)
"""
