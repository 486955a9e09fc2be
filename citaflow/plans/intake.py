"""Request-log jobs: decoding, cleaning and validating booking requests."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citaflow.functions import payload as pl
from citaflow.functions.text import normalize_phone, phone_is_valid, split_first_space
from citaflow.operators import intake
from citaflow.session import work_dir
from citaflow.sources import requests as rq
from citaflow.sources.tables import read_back, write_table


def decoded_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded API requests, one per seq, payload as VARIANT."""
    return rq.decode_requests(rq.distinct_requests(rq.read_requests(spark, data_dir), rq.API))


def _ok_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoded_api(spark, data_dir).where(F.col("status") == "ok")


def decode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each API envelope unwrapped to its payload as JSON text, or flagged."""
    return decoded_api(spark, data_dir).select(
        "seq", "status", "error", F.to_json("payload").alias("payload"))


def validated_api(spark: SparkSession, data_dir: str, require_birth_date: bool = True) -> DataFrame:
    return intake.validate(decoded_api(spark, data_dir), require_birth_date)


def validate_and_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """validate_bookings, written with a quarantine of the refused requests
    and their errors, and read back."""
    root = work_dir(spark, "validated")
    judged = read_back(validate_bookings(spark, data_dir), os.path.join(root, "requests"))
    write_table(judged.where(~F.col("valid")), os.path.join(root, "quarantine"))
    return judged


def validate_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean request or first failure, with message and code, per API seq."""
    return validated_api(spark, data_dir).drop("answer_count")


def normalize_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised phone and validity of every API payload with a string phone."""
    rows = _ok_payloads(spark, data_dir)
    v = pl.field(F.col("payload"), "phone")
    raw = F.try_variant_get(v, "$", "string")
    phone = normalize_phone(raw)
    return rows.where(pl.is_string(v)).select(
        "seq", raw.alias("raw"), phone.alias("phone"), phone_is_valid(phone).alias("valid"))


def parse_birth_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-month-day birth dates of API payloads: ok, missing or invalid."""
    rows = _ok_payloads(spark, data_dir)
    raw = pl.field_text(F.col("payload"), "birth_date")
    parsed, state = pl.birth_date_state(raw)
    return rows.select("seq", raw.alias("raw"), parsed.alias("birth_date"), state.alias("state"))


def build_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appointment timestamps from the separate date and time texts."""
    rows = _ok_payloads(spark, data_dir)
    d = pl.field_text(F.col("payload"), "appointment_date")
    t = pl.field_text(F.col("payload"), "appointment_time")
    ts, state = pl.appointment_ts_state(d, t)
    return rows.select("seq", d.alias("date_text"), t.alias("time_text"),
                       ts.alias("appointment_ts"), state.alias("state"))


def normalize_evaluations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Self-evaluation of every API payload as a list of answers, or a rejection."""
    rows = _ok_payloads(spark, data_dir).select(
        "seq", pl.field(F.col("payload"), "self_evaluation").alias("value"))
    return pl.with_evaluations(rows, "value").select(
        "seq", "answers", "answer_count", F.col("eval_code").alias("error_code"))


def expand_rows(valid: DataFrame) -> DataFrame:
    """One row per answer of valid requests, numbered from 1 within the request.

    Invalid requests carry NULL answers and expand to nothing.  ``inline``
    over a numbered ``transform`` is used instead of ``posexplode`` so the
    optimizer infers no extra filter on the (large) answers expression.
    """
    numbered = F.transform("answers", lambda a, i: F.struct(
        (i + 1).cast("int").alias("pos"), a["question_id"].alias("question_id"),
        a["response_text"].alias("response_text")))
    return valid.select("seq", F.inline(numbered))


def expand_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers of valid API requests, one row each, in element order."""
    return expand_rows(validated_api(spark, data_dir))


def chat_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat-intake items, one per seq, parsed as VARIANT."""
    rows = rq.distinct_requests(rq.read_requests(spark, data_dir), rq.CHAT)
    return rows.select("seq", pl.whole_json(F.col("body")).alias("item"))


def prepare_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat-intake items reshaped into booking payloads, or rejected."""
    return intake.prepare_intake(chat_items(spark, data_dir)).select(
        "seq", "error", "first_name", "last_name", "phone", "birth_date", "appointment_date",
        "appointment_time", "appointment_reason", "self_evaluation", "session_id", "doctor_id",
        "clinic_id")


def split_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat-intake full names split at the first space."""
    items = chat_items(spark, data_dir)
    v = pl.field(F.col("item"), "full_name")
    full = F.coalesce(pl.as_text(v), F.lit(""))
    first, last = split_first_space(intake.js_trim(full))
    return items.select("seq", full.alias("full_name"), first.alias("first_name"),
                        last.alias("last_name"))
