"""Integrity rules of the store as data-quality jobs.

The store is merged from regional instances, so keys and references are
not enforced.  These jobs find what the schema would have refused: NOT
NULL, length and CHECK rules, repeated keys and dangling references, and
they apply the cascade/restrict rules of a clinic delete set-wise.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citaflow.functions.timeofday import time_seconds
from citaflow.session import work_dir
from citaflow.sources.tables import Store, read_tables, write_table

STORE_TABLES = ["clinic", "location", "clinic_branch", "clinic_working_hours", "doctor",
                "patient", "appointment", "chat_history"]

# Columns that may be NULL; every other column of the store tables is NOT NULL.
NULLABLE = {("patient", "related_party_phone_number"), ("appointment", "chat_history_id"),
            ("appointment", "appointment_reason")}

# Maximum lengths in characters of the bounded text columns.
MAX_LENGTH = {
    "phone_number": 20, "branch_phone_number": 20, "phone_number_str": 20,
    "related_party_phone_number": 20,
    "status": 50,
    "country": 100, "city": 100, "session_id": 100, "data_source": 100,
    "clinic_name": 255, "branch_name": 255,
}
PERSON_NAME_LENGTH = 100
PERSON_TABLES = ("doctor", "patient")

CLINIC_STATUSES = ["active", "inactive", "maintenance"]
APPOINTMENT_STATUSES = ["scheduled", "rescheduled", "confirmed", "cancelled", "completed"]

# Unique keys besides each table's id.
UNIQUE_KEYS = {
    "clinic_branch": [["location_id", "clinic_id"]],
    "patient": [["first_name", "last_name", "phone_number_str"]],
    "appointment": [["patient_id", "appointment_timestamp"]],
    "clinic_working_hours": [["clinic_id", "day_of_week"]],
}

# Foreign keys: (table, column, referenced table).
FOREIGN_KEYS = [
    ("clinic_branch", "location_id", "location"),
    ("clinic_branch", "clinic_id", "clinic"),
    ("doctor", "clinic_id", "clinic"),
    ("appointment", "clinic_id", "clinic"),
    ("clinic_working_hours", "clinic_id", "clinic"),
    ("appointment", "patient_id", "patient"),
    ("appointment", "doctor_id", "doctor"),
    ("appointment", "chat_history_id", "chat_history"),
]


def _rules(table: str, df: DataFrame) -> list:
    checks = []
    for col in df.columns:
        if (table, col) not in NULLABLE:
            checks.append(F.when(F.col(col).isNull(), F.lit(f"not_null:{col}")))
        limit = MAX_LENGTH.get(col)
        if col in ("first_name", "last_name") and table in PERSON_TABLES:
            limit = PERSON_NAME_LENGTH
        if limit is not None:
            checks.append(F.when(F.char_length(col) > limit, F.lit(f"length:{col}")))
    if table == "clinic":
        checks.append(F.when(~F.col("status").isin(CLINIC_STATUSES), F.lit("check:clinic_status")))
    if table == "appointment":
        checks.append(F.when(~F.col("status").isin(APPOINTMENT_STATUSES),
                             F.lit("check:appointment_status")))
    if table == "clinic_working_hours":
        checks.append(F.when(~F.col("day_of_week").between(1, 7), F.lit("check:day_of_week")))
        checks.append(F.when(time_seconds(F.col("opening_time")) >= time_seconds(F.col("closing_time")),
                             F.lit("check:opening_before_closing")))
    return checks


def broken_rules(table: str, df: DataFrame) -> F.Column:
    """Names of the rules that a row breaks, evaluated together in one scan."""
    return F.array_compact(F.array(*_rules(table, df)))


def check_table(df: DataFrame, table: str) -> DataFrame:
    """Broken rules of one table, one row per row and broken rule."""
    return df.select(F.lit(table).alias("table_name"), F.col("id"),
                     F.explode(broken_rules(table, df)).alias("rule"))


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def check_rows_of(db: Store) -> DataFrame:
    return _union([check_table(db[t], t) for t in STORE_TABLES])


def duplicates_of(db: Store) -> DataFrame:
    parts = []
    for table in STORE_TABLES:
        for key in [["id"]] + UNIQUE_KEYS.get(table, []):
            rows = db[table].where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key]))
            groups = (rows.groupBy(*key)
                      .agg(F.min("id").alias("min_id"), F.sort_array(F.collect_list("id")).alias("ids"),
                           F.count(F.lit(1)).alias("copies"))
                      .where(F.col("copies") > 1))
            parts.append(groups.select(F.lit(table).alias("table_name"),
                                       F.lit(",".join(key)).alias("unique_key"),
                                       "min_id", "ids", "copies"))
    return _union(parts)


def orphans_of(db: Store) -> DataFrame:
    parts = []
    for table, column, parent in FOREIGN_KEYS:
        child = db[table].where(F.col(column).isNotNull())
        keys = db[parent].select(F.col("id").alias("_ref"))
        missing = child.join(keys, child[column] == keys["_ref"], "left_anti")
        parts.append(missing.select(F.lit(table).alias("table_name"), "id",
                                    F.lit(column).alias("column_name"),
                                    F.col(column).cast("bigint").alias("missing")))
    return _union(parts)


def report_of(checks: DataFrame, dups: DataFrame, orphans: DataFrame) -> DataFrame:
    a = checks.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("violations"))
    b = (dups.groupBy("table_name", F.concat(F.lit("unique:"), F.col("unique_key")).alias("rule"))
         .agg(F.sum("copies").alias("violations")))
    c = (orphans.groupBy("table_name", F.concat(F.lit("fk:"), F.col("column_name")).alias("rule"))
         .agg(F.count(F.lit(1)).alias("violations")))
    return _union([a, b, c]).select("table_name", "rule", F.col("violations").cast("bigint"))


def check_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every store row breaking a NOT NULL, length or CHECK rule."""
    return check_rows_of(read_tables(spark, data_dir))


def find_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of rows sharing a primary or unique key value."""
    return duplicates_of(read_tables(spark, data_dir))


def find_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose foreign key points at a missing row (NULL keys pass)."""
    return orphans_of(read_tables(spark, data_dir))


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of broken rows per table and rule over all three checks."""
    db = read_tables(spark, data_dir)
    return report_of(check_rows_of(db), duplicates_of(db), orphans_of(db))


def write_integrity(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the detailed findings and return the summary read back from them."""
    db = read_tables(spark, data_dir)
    paths = {}
    for name, df in (("check_rows", check_rows_of(db)), ("find_duplicates", duplicates_of(db)),
                     ("find_orphans", orphans_of(db))):
        paths[name] = write_table(df, os.path.join(out_dir, name))
    read = {k: spark.read.parquet(v) for k, v in paths.items()}
    return report_of(read["check_rows"], read["find_duplicates"], read["find_orphans"])


def write_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """integrity_report over detailed findings written to a new folder."""
    return write_integrity(spark, data_dir, work_dir(spark, "integrity"))


def cascade_delete_of(db: Store, root_status: str = "inactive") -> tuple[DataFrame, dict]:
    """Outcome per root clinic and the new clinic, branch and hours tables.

    Roots are clinics with the given status.  Branches and working hours
    cascade; any doctor or appointment naming the clinic restricts, and a
    refused root deletes nothing.
    """
    roots = db["clinic"].where(F.col("status") == root_status).select(F.col("id").alias("clinic_id"))

    def count_by_clinic(table: str, alias: str) -> DataFrame:
        return db[table].groupBy("clinic_id").agg(F.count(F.lit(1)).alias(alias))

    blocking = (count_by_clinic("doctor", "n").unionByName(count_by_clinic("appointment", "n"))
                .groupBy("clinic_id").agg(F.sum("n").alias("blocking")))
    outcome = (roots.join(blocking, "clinic_id", "left")
               .join(count_by_clinic("clinic_branch", "branches"), "clinic_id", "left")
               .join(count_by_clinic("clinic_working_hours", "hours"), "clinic_id", "left")
               .select("clinic_id",
                       F.coalesce("blocking", F.lit(0)).cast("bigint").alias("blocking"),
                       F.coalesce("branches", F.lit(0)).cast("bigint").alias("branches"),
                       F.coalesce("hours", F.lit(0)).cast("bigint").alias("hours")))
    deleted = F.col("blocking") == 0
    result = outcome.select(
        "clinic_id",
        F.when(deleted, "deleted").otherwise("refused").alias("outcome"),
        F.when(deleted, F.col("branches")).otherwise(F.lit(0)).cast("bigint").alias("branches_deleted"),
        F.when(deleted, F.col("hours")).otherwise(F.lit(0)).cast("bigint").alias("hours_deleted"),
        "blocking")
    gone = result.where(F.col("outcome") == "deleted").select(F.col("clinic_id").alias("_gone"))
    tables = {
        "clinic": db["clinic"].join(gone, F.col("id") == F.col("_gone"), "left_anti"),
        "clinic_branch": db["clinic_branch"].join(gone, F.col("clinic_id") == F.col("_gone"), "left_anti"),
        "clinic_working_hours": db["clinic_working_hours"].join(
            gone, F.col("clinic_id") == F.col("_gone"), "left_anti"),
    }
    return result, tables


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete inactive clinics with their branches and hours unless still
    referenced by doctors or appointments; one outcome row per root."""
    result, _ = cascade_delete_of(read_tables(spark, data_dir))
    return result


def apply_cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """cascade_delete, with the remaining tables written to a new folder."""
    return write_cascade_delete(spark, data_dir, work_dir(spark, "cascade-delete"))


def write_cascade_delete(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the clinic, branch and hours tables without the deleted rows."""
    result, tables = cascade_delete_of(read_tables(spark, data_dir))
    for name, df in tables.items():
        write_table(df, os.path.join(out_dir, name))
    return result


# Reference SQL (DuckDB dialect): every failing foreign key, one row each.
FIND_ORPHANS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, c.id, '{col}' AS column_name, CAST(c.{col} AS BIGINT) AS missing "
    f"FROM {t} c WHERE c.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} r WHERE r.id = c.{col})"
    for t, col, p in FOREIGN_KEYS)

CASCADE_DELETE_SQL = """
WITH roots AS (SELECT id AS clinic_id FROM clinic WHERE status = 'inactive'),
blocking AS (
  SELECT clinic_id, count(*) AS n FROM (
    SELECT clinic_id FROM doctor UNION ALL SELECT clinic_id FROM appointment) GROUP BY clinic_id),
b AS (SELECT clinic_id, count(*) AS n FROM clinic_branch GROUP BY clinic_id),
h AS (SELECT clinic_id, count(*) AS n FROM clinic_working_hours GROUP BY clinic_id)
SELECT r.clinic_id,
       CASE WHEN coalesce(blocking.n, 0) = 0 THEN 'deleted' ELSE 'refused' END AS outcome,
       CASE WHEN coalesce(blocking.n, 0) = 0 THEN coalesce(b.n, 0) ELSE 0 END AS branches_deleted,
       CASE WHEN coalesce(blocking.n, 0) = 0 THEN coalesce(h.n, 0) ELSE 0 END AS hours_deleted,
       coalesce(blocking.n, 0) AS blocking
FROM roots r LEFT JOIN blocking ON blocking.clinic_id = r.clinic_id
LEFT JOIN b ON b.clinic_id = r.clinic_id LEFT JOIN h ON h.clinic_id = r.clinic_id
"""


def _seconds_sql(col: str) -> str:
    """DuckDB expression: seconds since midnight of an H:mm[:ss] text, NULL otherwise."""
    pattern = "'^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$'"
    h = f"CAST(regexp_extract({col}, {pattern}, 1) AS INTEGER)"
    m = f"CAST(regexp_extract({col}, {pattern}, 2) AS INTEGER)"
    s = f"coalesce(TRY_CAST(nullif(regexp_extract({col}, {pattern}, 4), '') AS INTEGER), 0)"
    total = f"({h} * 3600 + {m} * 60 + {s})"
    ok = f"(regexp_matches({col}, {pattern}) AND {m} < 60 AND {s} < 60 AND {total} <= 86400)"
    return f"(CASE WHEN {ok} THEN {total} END)"


def _check_rows_sql() -> str:
    columns = {
        "clinic": ["id", "clinic_name", "phone_number", "status", "created_at", "updated_at"],
        "location": ["id", "country", "city", "address", "created_at", "updated_at"],
        "clinic_branch": ["id", "branch_name", "branch_phone_number", "location_id", "clinic_id",
                          "created_at", "updated_at"],
        "clinic_working_hours": ["id", "clinic_id", "day_of_week", "opening_time", "closing_time",
                                 "created_at", "updated_at"],
        "doctor": ["id", "first_name", "last_name", "clinic_id", "created_at", "updated_at"],
        "patient": ["id", "first_name", "last_name", "phone_number_str", "related_party_phone_number",
                    "birth_date", "data_source", "created_at", "updated_at"],
        "appointment": ["id", "chat_history_id", "patient_id", "doctor_id", "clinic_id",
                        "appointment_timestamp", "status", "data_source", "appointment_reason",
                        "evaluation_completed", "created_at", "updated_at"],
        "chat_history": ["id", "session_id", "message", "created_at", "updated_at"],
    }
    parts = []
    for table, cols in columns.items():
        for col in cols:
            if (table, col) not in NULLABLE:
                parts.append(f"SELECT '{table}' AS table_name, id, 'not_null:{col}' AS rule "
                             f"FROM {table} WHERE {col} IS NULL")
            limit = MAX_LENGTH.get(col)
            if col in ("first_name", "last_name") and table in PERSON_TABLES:
                limit = PERSON_NAME_LENGTH
            if limit is not None:
                parts.append(f"SELECT '{table}', id, 'length:{col}' FROM {table} WHERE length({col}) > {limit}")
    clinic = ", ".join(f"'{s}'" for s in CLINIC_STATUSES)
    appt = ", ".join(f"'{s}'" for s in APPOINTMENT_STATUSES)
    parts.append(f"SELECT 'clinic', id, 'check:clinic_status' FROM clinic WHERE status NOT IN ({clinic})")
    parts.append(f"SELECT 'appointment', id, 'check:appointment_status' FROM appointment "
                 f"WHERE status NOT IN ({appt})")
    parts.append("SELECT 'clinic_working_hours', id, 'check:day_of_week' FROM clinic_working_hours "
                 "WHERE day_of_week NOT BETWEEN 1 AND 7")
    parts.append("SELECT 'clinic_working_hours', id, 'check:opening_before_closing' FROM clinic_working_hours "
                 f"WHERE {_seconds_sql('opening_time')} >= {_seconds_sql('closing_time')}")
    return "\nUNION ALL\n".join(parts)


# Reference SQL (DuckDB dialect): every broken NOT NULL, length or CHECK rule.
CHECK_ROWS_SQL = _check_rows_sql()


# Declared column defaults, applied only to columns a loaded frame omits.
COLUMN_DEFAULTS = {
    "patient": {"data_source": "ai_agent"},
    "appointment": {"data_source": "ai_agent", "evaluation_completed": False},
    "doctor_specialty": {"is_primary": False},
    "clinic_evaluation_template": {"is_active": True},
    "evaluation_question": {"is_active": True},
    "clinic_onboarding": {"country": "Colombia", "branch_name": "Principal Branch",
                          "subscription_plan": "Basic", "evaluation_template_name": "General",
                          "opening_time": "08:00:00", "closing_time": "18:00:00",
                          "operating_days": "1,2,3,4,5", "onboarding_status": "Pending"},
}
# Tables whose timestamps are nullable and have no default.
NO_TIMESTAMP_DEFAULT = {"specialty", "doctor_specialty"}


def fill_defaults(df: DataFrame, table: str, as_of) -> DataFrame:
    """Complete a frame to its table's schema: omitted columns take their
    declared default (audit timestamps take ``as_of``), others NULL.  Columns
    that are present keep their values, NULLs included."""
    from citaflow.plans.common import ts_lit
    from citaflow.sources import schemas
    defaults = dict(COLUMN_DEFAULTS.get(table, {}))
    if table not in NO_TIMESTAMP_DEFAULT:
        defaults.update({"created_at": ts_lit(as_of), "updated_at": ts_lit(as_of)})
    if table == "clinic_onboarding":
        defaults["doctors_list"] = F.array().cast(schemas.DOCTORS_LIST)
    out = []
    for field in schemas.TABLES[table].fields:
        if field.name in df.columns:
            out.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in defaults:
            value = defaults[field.name]
            col = value if isinstance(value, F.Column) else F.lit(value)
            out.append(col.cast(field.dataType).alias(field.name))
        else:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*out)
