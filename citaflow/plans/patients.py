"""Patient table jobs: ages, feed validation and likely duplicates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citaflow.functions.text import match_form, normalize_phone
from citaflow.plans.common import AGE_AS_OF
from citaflow.sources.tables import read_table


def age_at(birth: F.Column, as_of: F.Column) -> F.Column:
    """Completed years from ``birth`` to ``as_of``.  The birthday of a given
    year is clamped to the month's last day, so 29 February completes on
    28 February in common years."""
    years = F.year(as_of) - F.year(birth)
    birthday = F.add_months(birth, years * 12)
    return (years - F.when(birthday > as_of, 1).otherwise(0)).cast("int")


def patient_ages(spark: SparkSession, data_dir: str, as_of: date = AGE_AS_OF) -> DataFrame:
    """Every patient's age in completed years at ``as_of``."""
    patient = read_table(spark, data_dir, "patient")
    return patient.select("id", "birth_date",
                          age_at(F.col("birth_date"), F.lit(str(as_of)).cast("date")).alias("age"))


# Keys a patient feed item must carry, in the order they are reported.
FEED_REQUIRED = ["first_name", "last_name", "phone_number_str", "birth_date"]


def validate_feed(feed: DataFrame, id_col: str = "id") -> DataFrame:
    """List every absent required key of each feed item; ``source`` defaults
    to 'ai_agent'.  No cleaning happens here."""
    absent = F.array_compact(F.array(*[F.when(F.col(k).isNull(), F.lit(k)) for k in FEED_REQUIRED]))
    return feed.select(
        id_col,
        (F.size(absent) == 0).alias("valid"),
        F.when(F.size(absent) > 0, F.concat(F.lit("Missing fields: "), F.array_join(absent, ", ")))
        .alias("error"),
        F.coalesce(F.col("source"), F.lit("ai_agent")).alias("source"))


def validate_patient_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed validation over the patient table taken as a patient feed."""
    patient = read_table(spark, data_dir, "patient")
    feed = patient.select("id", *[F.col(k).cast("string").alias(k) for k in FEED_REQUIRED],
                          F.col("data_source").alias("source"))
    return validate_feed(feed)


def duplicate_patient_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients sharing names and phone once case, accents, spacing and phone
    spelling are ignored; each with its group's smallest id and size.

    Names repeat across many patients, so match forms are computed once per
    distinct name (the only Python step) and joined back by name.
    """
    patient = read_table(spark, data_dir, "patient")
    names = (patient.select(F.col("first_name").alias("name"))
             .unionByName(patient.select(F.col("last_name").alias("name"))).distinct())
    forms = names.select("name", match_form(F.col("name")).alias("form"))
    first_forms = forms.select(F.col("name").alias("first_name"), F.col("form").alias("k_first"))
    last_forms = forms.select(F.col("name").alias("last_name"), F.col("form").alias("k_last"))
    keyed = (patient.select("id", "first_name", "last_name", "phone_number_str",
                            normalize_phone(F.col("phone_number_str")).alias("k_phone"))
             .where(F.col("k_phone").isNotNull())
             .join(first_forms, "first_name").join(last_forms, "last_name"))
    key = ["k_first", "k_last", "k_phone"]
    groups = (keyed.groupBy(*key)
              .agg(F.min("id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
              .where(F.col("group_size") > 1))
    exact = (keyed.groupBy("first_name", "last_name", "phone_number_str")
             .agg(F.count(F.lit(1)).alias("same")))
    return (keyed.join(groups, key)
            .join(exact, ["first_name", "last_name", "phone_number_str"])
            .select("id", "group_id", F.col("group_size").cast("int"),
                    (F.col("same") > 1).alias("is_exact")))


# Reference SQL (DuckDB dialect) for the flat patient reports.
PATIENT_AGES_SQL = """
SELECT id, birth_date,
       CAST(year(DATE '2026-07-01') - year(birth_date)
            - CASE WHEN CAST(birth_date + to_years(CAST(year(DATE '2026-07-01') - year(birth_date) AS INTEGER))
                             AS DATE) > DATE '2026-07-01' THEN 1 ELSE 0 END AS INTEGER) AS age
FROM patient
"""

VALIDATE_PATIENT_FEED_SQL = """
SELECT id,
       (first_name IS NOT NULL AND last_name IS NOT NULL AND phone_number_str IS NOT NULL
        AND birth_date IS NOT NULL) AS valid,
       CASE WHEN first_name IS NOT NULL AND last_name IS NOT NULL AND phone_number_str IS NOT NULL
                 AND birth_date IS NOT NULL THEN NULL
            ELSE 'Missing fields: ' || concat_ws(', ',
                   CASE WHEN first_name IS NULL THEN 'first_name' END,
                   CASE WHEN last_name IS NULL THEN 'last_name' END,
                   CASE WHEN phone_number_str IS NULL THEN 'phone_number_str' END,
                   CASE WHEN birth_date IS NULL THEN 'birth_date' END) END AS error,
       coalesce(data_source, 'ai_agent') AS source
FROM patient
"""


def _match_form_sql(col: str) -> str:
    trimmed = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return f"lower(strip_accents(regexp_replace({trimmed}, '\\s+', ' ', 'g')))"


def _phone_sql(col: str) -> str:
    digits = f"regexp_replace({col}, '[^0-9]', '', 'g')"
    return (f"(CASE WHEN {col} = '' THEN NULL WHEN contains({col}, '+') THEN '+' || {digits} "
            f"ELSE '+57' || {digits} END)")


DUPLICATE_PATIENT_CANDIDATES_SQL = f"""
WITH k AS (
  SELECT id, first_name, last_name, phone_number_str,
         {_match_form_sql('first_name')} AS kf, {_match_form_sql('last_name')} AS kl,
         {_phone_sql('phone_number_str')} AS kp
  FROM patient),
g AS (SELECT kf, kl, kp, min(id) AS group_id, count(*) AS group_size
      FROM k WHERE kp IS NOT NULL GROUP BY kf, kl, kp HAVING count(*) > 1),
e AS (SELECT first_name, last_name, phone_number_str, count(*) AS same
      FROM k WHERE kp IS NOT NULL GROUP BY first_name, last_name, phone_number_str)
SELECT k.id, g.group_id, CAST(g.group_size AS INTEGER) AS group_size, e.same > 1 AS is_exact
FROM k JOIN g ON g.kf = k.kf AND g.kl = k.kl AND g.kp = k.kp
JOIN e ON e.first_name = k.first_name AND e.last_name = k.last_name AND e.phone_number_str = k.phone_number_str
"""
