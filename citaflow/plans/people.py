"""One record per person out of patient rows and booking requests."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citaflow.functions.text import match_form, normalize_phone
from citaflow.operators import intake
from citaflow.plans.intake import chat_items, validated_api
from citaflow.session import work_dir
from citaflow.sources.tables import read_back, read_table

PERSON = ["full_name", "phone"]
# A phone is known by its last digits, whatever stands before them.
PHONE_DIGITS = 10


def person_key(records: DataFrame) -> DataFrame:
    """``records`` with ``full_name`` and ``phone`` as one person has them in all
    spellings: case, accents and spacing, phone punctuation, the country code,
    and where the name is split make no difference.  Records without a name
    or without digits in the phone are left out."""
    name = match_form(F.concat_ws(" ", F.coalesce("first_name", F.lit("")), F.coalesce("last_name", F.lit(""))))
    digits = F.regexp_replace(normalize_phone(F.col("phone")), r"^\+", "")
    keyed = records.select(name.alias("full_name"), F.right(digits, F.lit(PHONE_DIGITS)).alias("phone"),
                           *[c for c in records.columns if c not in ("first_name", "last_name", "phone")])
    return keyed.where("phone <> ''")


def people_of(members: DataFrame) -> DataFrame:
    """One row per person: the ids of their patient rows, the number of their
    requests, and the birth date they gave last, in requests before rows."""
    of_request = F.max_by("birth_date", "seq")
    of_patient = F.max_by(F.when(F.col("patient_id").isNotNull(), F.col("birth_date")),
                          F.when(F.col("birth_date").isNotNull() & F.col("patient_id").isNotNull(),
                                 F.struct("updated_at", "patient_id")))
    return members.groupBy(*PERSON).agg(
        F.sort_array(F.collect_list("patient_id")).alias("patient_ids"), F.count("seq").alias("requests"),
        F.coalesce(of_request, of_patient).alias("birth_date"))


def patient_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every person among the patients and the valid booking requests, made by
    API or in a chat.  The person of each patient id and request is written
    beside the result."""
    root = work_dir(spark, "people")
    # Each step is written before it is filtered; pushed below the filter,
    # the long cleaning expressions would be repeated in every condition.
    asked = ["valid", "seq", "first_name", "last_name", "phone", "birth_date"]
    by_api = read_back(validated_api(spark, data_dir).select(*asked), os.path.join(root, "api"))
    reshaped = read_back(intake.prepare_intake(chat_items(spark, data_dir)), os.path.join(root, "reshaped"))
    by_chat = read_back(intake.validate(intake.intake_payloads(reshaped)).select(*asked), os.path.join(root, "chat"))
    requests = by_api.unionByName(by_chat).where("valid").drop("valid")
    patients = read_table(spark, data_dir, "patient").select(
        F.col("id").alias("patient_id"), "first_name", "last_name", F.col("phone_number_str").alias("phone"),
        "birth_date", "updated_at")
    members = person_key(patients.unionByName(requests, allowMissingColumns=True))
    return read_back(people_of(read_back(members, os.path.join(root, "members"))), os.path.join(root, "people"))
