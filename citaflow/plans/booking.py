"""Booking ingestion jobs over the raw request log.

``run_booking`` decodes and validates every API request, writes the
validated requests once (they feed every output) and books the accepted
ones against the store.  Outputs are written as new tables under the job's
work folder; inputs are never modified.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citaflow.operators import booking as bk
from citaflow.operators import intake
from citaflow.plans import intake as intake_jobs
from citaflow.session import work_dir
from citaflow.sources import requests as rq
from citaflow.sources.tables import Store, read_tables, write_table

# Reference time written to created_at/updated_at of rows a booking touches.
BOOKING_AS_OF = datetime(2026, 7, 1, 0, 0, 0)
# Evaluation questions that exist in the store.
QUESTION_IDS = list(range(1, 9))

OUTPUT_TABLES = ("results", "rejected", "patient", "appointment", "chat_history", "confirmations",
                 "evaluation_response")


class Materializer:
    """Writes intermediate frames once under a run folder and reads them back,
    cutting lineage so later stages plan against a plain Parquet scan."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __call__(self, df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(self.root, name)
        write_table(df, path)
        return self.spark.read.parquet(path)

    def many(self, frames: dict[str, DataFrame], threads: int = 4) -> dict[str, DataFrame]:
        """Write independent frames as concurrent Spark jobs and read them back."""
        with ThreadPoolExecutor(max_workers=threads) as pool:
            futures = {name: pool.submit(self, df, name) for name, df in frames.items()}
            return {name: f.result() for name, f in futures.items()}


def book_validated(spark: SparkSession, db: Store, validated: DataFrame, as_of: datetime,
                   question_ids: list[int], root: str,
                   outputs: tuple[str, ...] = OUTPUT_TABLES,
                   last_ids: dict[str, int] | None = None) -> dict[str, DataFrame]:
    """Book against ``db`` and write the named outputs under ``root``.
    ``last_ids`` are the largest ids given so far, where ``db`` holds only
    the rows that the requests may touch."""
    keep = Materializer(spark, root)
    validated = keep(validated, "validated")
    out = bk.book(validated, db["patient"], db["appointment"], db["chat_history"], db["doctor"],
                  db["clinic"], question_ids, as_of, keep, last_ids)
    written = keep.many({f"out_{name}": out[name] for name in outputs})
    return {name: written[f"out_{name}"] for name in outputs}


def run_booking(spark: SparkSession, data_dir: str, as_of: datetime = BOOKING_AS_OF,
                question_ids: list[int] | None = None, out_dir: str | None = None,
                outputs: tuple[str, ...] = OUTPUT_TABLES,
                require_birth_date: bool = True) -> dict[str, DataFrame]:
    """Book every logged API request in seq order; returns the written
    results, quarantine and new store tables, or those named by ``outputs``.
    Without ``require_birth_date``, a request that leaves it out is booked
    and a known patient keeps the stored date."""
    db = read_tables(spark, data_dir)
    validated = intake_jobs.validated_api(spark, data_dir, require_birth_date)
    root = out_dir or work_dir(spark, "booking")
    return book_validated(spark, db, validated, as_of, question_ids or QUESTION_IDS, root, outputs)


def book_appointments(spark: SparkSession, data_dir: str, as_of: datetime = BOOKING_AS_OF) -> DataFrame:
    """One result per API request: ids and answer count, or error and code."""
    return run_booking(spark, data_dir, as_of)["results"]


def upsert_appointments(spark: SparkSession, data_dir: str, as_of: datetime = BOOKING_AS_OF) -> DataFrame:
    """The whole appointment table after booking."""
    return run_booking(spark, data_dir, as_of, outputs=("appointment",))["appointment"]


def upsert_responses(spark: SparkSession, data_dir: str, as_of: datetime = BOOKING_AS_OF) -> DataFrame:
    """Stored evaluation answers after booking, last text per question."""
    return run_booking(spark, data_dir, as_of, outputs=("evaluation_response",))["evaluation_response"]


def log_confirmations(spark: SparkSession, data_dir: str, as_of: datetime = BOOKING_AS_OF) -> DataFrame:
    """Chat confirmation rows appended for successful requests with a session."""
    return run_booking(spark, data_dir, as_of, outputs=("confirmations",))["confirmations"].select(
        "seq", "chat_history_id", "session_id", "message", "created_at")


def outcomes_of(results: DataFrame) -> DataFrame:
    """Success and failure branches of per-request results."""
    ok = F.col("success") == F.lit(True)
    return results.select(
        "seq",
        F.when(ok, "success").otherwise("failure").alias("branch"),
        *[F.when(ok, F.col(c)).alias(c) for c in ("patient_id", "appointment_id", "chat_history_id")],
        F.when(ok, F.coalesce("evaluations_processed", F.lit(0))).cast("int").alias("evaluations_processed"),
        F.when(~ok, F.coalesce("error", F.lit("Unknown error"))).alias("error"),
        F.when(~ok, F.coalesce("error_code", F.lit("UNKNOWN"))).alias("error_code"))


def booking_outcomes(spark: SparkSession, data_dir: str, as_of: datetime = BOOKING_AS_OF) -> DataFrame:
    """Booking results routed into a success and a failure branch."""
    return outcomes_of(run_booking(spark, data_dir, as_of, outputs=("results",))["results"])


def rejection_summary(spark: SparkSession, data_dir: str, as_of: datetime = BOOKING_AS_OF) -> DataFrame:
    """API requests per arrival day and outcome (success or error text)."""
    results = run_booking(spark, data_dir, as_of, outputs=("results",))["results"]
    arrivals = rq.distinct_requests(rq.read_requests(spark, data_dir), rq.API).select("seq", "received_at")
    rows = results.join(arrivals, "seq").select(
        "seq", F.to_date("received_at").alias("day"),
        F.when(F.col("success"), "success").otherwise(F.col("error")).alias("outcome"),
        F.when(~F.col("success"), F.col("error_code")).alias("error_code"))
    return rows.groupBy("day", "outcome").agg(
        F.max("error_code").alias("error_code"), F.count_distinct("seq").alias("requests"))


def resolve_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Existing patient id (latest updated) and match count per valid request."""
    valid = intake_jobs.validated_api(spark, data_dir).select(
        "seq", "valid", "first_name", "last_name", "phone")
    keep = Materializer(spark, work_dir(spark, "resolve"))
    valid = keep(valid, "validated").where("valid")
    patients = (read_tables(spark, data_dir)["patient"]
                .groupBy("first_name", "last_name", F.col("phone_number_str").alias("phone"))
                .agg(F.max_by("id", F.struct("updated_at", "id")).alias("patient_id"),
                     F.count(F.lit(1)).alias("matches")))
    return valid.join(patients, bk.PATIENT_KEY, "left").select(
        "seq", "patient_id", F.coalesce("matches", F.lit(0)).cast("int").alias("matches"))


def upsert_patients(spark: SparkSession, data_dir: str, as_of: datetime = BOOKING_AS_OF) -> DataFrame:
    """The patient table after upserting the patients of all valid requests."""
    keep = Materializer(spark, work_dir(spark, "patients"))
    valid = keep(intake_jobs.validated_api(spark, data_dir), "validated").where("valid")
    table, _ = bk.upsert_patients(read_tables(spark, data_dir)["patient"], valid, as_of)
    return keep(table, "patient")


def book_chat_intake(spark: SparkSession, data_dir: str, as_of: datetime = BOOKING_AS_OF,
                     question_ids: list[int] | None = None) -> DataFrame:
    """Reshape chat-intake items, book the accepted ones and route every
    outcome; success and failure branches are written separately."""
    root = work_dir(spark, "chat-intake")
    keep = Materializer(spark, root)
    prepared = keep(intake.prepare_intake(intake_jobs.chat_items(spark, data_dir)), "prepared")
    validated = intake.validate(intake.intake_payloads(prepared))
    out = book_validated(spark, read_tables(spark, data_dir), validated, as_of,
                         question_ids or QUESTION_IDS, os.path.join(root, "booking"))
    refused = prepared.where(F.col("error").isNotNull()).select(
        "seq", F.lit(False).alias("success"),
        *[F.lit(None).cast("bigint").alias(c) for c in ("patient_id", "appointment_id", "chat_history_id")],
        F.lit(None).cast("int").alias("evaluations_processed"), "error",
        F.lit("UNKNOWN").alias("error_code"))
    outcomes = outcomes_of(out["results"].unionByName(refused))
    success = keep(outcomes.where(F.col("branch") == "success"), "success")
    failure = keep(outcomes.where(F.col("branch") == "failure"), "failure")
    return success.unionByName(failure)
