"""Booking request intake: validation of API payloads and chat-intake reshaping.

All rules are column expressions over the decoded payload, evaluated in one
projection; the first failure wins through an ordered ``coalesce``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citaflow.functions import payload as pl
from citaflow.functions.text import (intake_phone, js_trim, normalize_phone, phone_is_valid,
                                     py_strip, split_first_space)

DEFAULT_REASON = "Consulta general"
DEFAULT_DOCTOR_ID = 1
DEFAULT_CLINIC_ID = 1

# SQLSTATE codes and their condition names, as a database reports them.
CONDITION_NAMES = {
    "22007": "invalid_datetime_format",
    "22023": "invalid_parameter_value",
    "23502": "not_null_violation",
    "23503": "foreign_key_violation",
    "22P02": "invalid_text_representation",
}

REQUIRED = ["first_name", "last_name", "phone"]


def _id_value(v, default: int):
    value = F.when(v.isNull(), F.lit(default).cast("bigint")).otherwise(
        F.try_variant_get(v, "$", "bigint"))
    bad_null = pl.is_json_null(v)
    bad_text = v.isNotNull() & ~pl.is_json_null(v) & F.try_variant_get(v, "$", "bigint").isNull()
    return value, bad_null, bad_text


def validate(decoded: DataFrame, require_birth_date: bool = True) -> DataFrame:
    """Validate decoded API payloads (seq, status, error, payload).

    Handler checks come first and carry no code: required names and phone,
    phone length after normalisation, birth-date shape.  Then, with a
    database code: timestamp format (22007), missing birth date, date or
    time, or an explicit null id (23502), and self-evaluation shape (22023
    or 23502).  Valid rows carry the cleaned request.  Fields are extracted
    once in a first projection and the rules read those columns.  Without
    ``require_birth_date`` a request may leave the birth date out.
    """
    p = F.col("payload")
    keys = REQUIRED + ["birth_date", "appointment_date", "appointment_time", "sessionId",
                       "doctor_id", "clinic_id", "appointment_reason"]
    fields = decoded.select("seq", "status", "error", pl.field(p, "self_evaluation").alias("_eval"),
                            *[pl.field(p, k).alias(f"_v_{k}") for k in keys])
    typed = fields.select("*", *[pl.vtype(F.col(f"_v_{k}")).alias(f"_t_{k}") for k in keys])

    def text(k):
        v, t = F.col(f"_v_{k}"), F.col(f"_t_{k}")
        return F.when(t == "STRING", F.try_variant_get(v, "$", "string")).when(
            t != "VOID", F.to_json(v))

    extracted = typed.select(
        "seq", "status", "error", "_eval",
        *[(F.col(f"_v_{k}").isNull() | (F.col(f"_t_{k}") == "VOID") | (text(k) == "")).alias(f"_miss_{k}")
          for k in REQUIRED + ["birth_date"]],
        text("first_name").alias("_first"), text("last_name").alias("_last"),
        text("phone").alias("_phone_raw"), text("birth_date").alias("_birth_raw"),
        text("appointment_date").alias("_date"), text("appointment_time").alias("_time"),
        F.col("_v_doctor_id").alias("_doctor"), F.col("_v_clinic_id").alias("_clinic"),
        F.col("_v_appointment_reason").alias("_reason"), text("sessionId").alias("session_id"))
    with_eval = pl.with_evaluations(extracted, "_eval")
    birth, birth_state = pl.birth_date_state(F.col("_birth_raw"))
    ts, ts_state = pl.appointment_ts_state(F.col("_date"), F.col("_time"))
    doctor_id, doctor_null, doctor_bad = _id_value(F.col("_doctor"), DEFAULT_DOCTOR_ID)
    clinic_id, clinic_null, clinic_bad = _id_value(F.col("_clinic"), DEFAULT_CLINIC_ID)
    parsed = with_eval.select(
        "seq", "status", "error", *[f"_miss_{k}" for k in REQUIRED],
        normalize_phone(F.col("_phone_raw")).alias("phone"),
        birth.alias("birth_date"), birth_state.alias("_birth_state"),
        ts.alias("appointment_ts"), ts_state.alias("_ts_state"),
        doctor_id.alias("doctor_id"), clinic_id.alias("clinic_id"),
        (doctor_null | clinic_null).alias("_id_null"), (doctor_bad | clinic_bad).alias("_id_bad"),
        py_strip(F.col("_first")).alias("first_name"), py_strip(F.col("_last")).alias("last_name"),
        F.when(F.col("_reason").isNull(), F.lit(DEFAULT_REASON)).otherwise(pl.as_text(F.col("_reason")))
        .alias("appointment_reason"),
        "session_id", "answers", "answer_count", "eval_code")
    handler = F.coalesce(
        F.when(F.col("status") != "ok", F.col("error")),
        *[F.when(F.col(f"_miss_{k}"), F.lit(f"Missing required field: {k}")) for k in REQUIRED],
        F.when(~phone_is_valid(F.col("phone")), F.lit("Invalid phone format after sanitization")),
        F.when(F.col("_birth_state") == "invalid", F.lit("Birth date must be in format YYYY-MM-DD")))
    code = F.coalesce(
        F.when(F.col("_ts_state") == "invalid", F.lit("22007")),
        F.when((F.col("_birth_state") == "missing") & F.lit(require_birth_date), F.lit("23502")),
        F.when(F.col("_ts_state") == "missing", F.lit("23502")),
        F.when(F.col("_id_null"), F.lit("23502")),
        F.when(F.col("_id_bad"), F.lit("22P02")),
        F.col("eval_code"))
    judged = parsed.withColumns({"_handler": handler, "_code": code})
    names = F.create_map(*[x for k, v in CONDITION_NAMES.items() for x in (F.lit(k), F.lit(v))])
    error = F.coalesce(F.col("_handler"), F.element_at(names, F.col("_code")))
    decided = judged.withColumns({
        "error_code": F.when(F.col("_handler").isNull(), F.col("_code")),
        "error": error,
    }).withColumn("valid", F.col("error").isNull())
    cleaned = ["first_name", "last_name", "phone", "birth_date", "appointment_ts",
               "appointment_reason", "doctor_id", "clinic_id", "session_id", "answers",
               "answer_count"]
    return decided.select("seq", "valid", "error", "error_code",
                          *[F.when(F.col("valid"), F.col(c)).alias(c) for c in cleaned])


def prepare_intake(items: DataFrame) -> DataFrame:
    """Reshape chat-intake items (seq, item VARIANT) into booking payloads.

    Falsy values (absent, null, '', false, 0) take the intake defaults; the
    full name is split at its first space and the phone gets the country
    code unless it starts with '+'.  Items without a name, date or time
    carry an error but keep their reshaped fields.  ``self_evaluation_v``
    keeps the original value for booking.
    """
    it = F.col("item")

    def text_or(key: str, default):
        v = pl.field(it, key)
        return F.when(pl.falsy(v), default).otherwise(pl.as_text(v))

    full = js_trim(text_or("full_name", F.lit("")))
    first, last = split_first_space(full)
    phone = intake_phone(js_trim(text_or("phone", F.lit(""))))
    null = F.lit(None).cast("string")
    ev = pl.field(it, "self_evaluation")
    ev_text = F.when(pl.falsy(ev), F.lit("No")).when(pl.is_string(ev), pl.as_text(ev)).otherwise(F.to_json(ev))
    ev_value = F.when(pl.falsy(ev), F.parse_json(F.lit('"No"'))).otherwise(ev)

    def id_or_default(key: str):
        v = pl.field(it, key)
        return F.when(pl.falsy(v), F.lit(1).cast("bigint")).otherwise(F.try_variant_get(v, "$", "bigint"))

    shaped = items.select(
        "seq", first.alias("first_name"), last.alias("last_name"), phone.alias("phone"),
        text_or("birth_date", null).alias("birth_date"),
        text_or("appointment_date", null).alias("appointment_date"),
        text_or("appointment_time", null).alias("appointment_time"),
        text_or("appointment_reason", F.lit(DEFAULT_REASON)).alias("appointment_reason"),
        ev_text.alias("self_evaluation"),
        text_or("sessionId", null).alias("session_id"),
        id_or_default("doctor_id").alias("doctor_id"),
        id_or_default("clinic_id").alias("clinic_id"),
        ev_value.alias("self_evaluation_v"))
    error = (F.when(F.col("first_name") == "", F.lit("El campo full_name es requerido"))
             .when(F.col("appointment_date").isNull() | F.col("appointment_time").isNull(),
                   F.lit("Los campos appointment_date y appointment_time son requeridos")))
    return shaped.withColumn("error", error)


def intake_payloads(prepared: DataFrame) -> DataFrame:
    """Decoded-request rows (seq, status, error, payload) for accepted intake
    items, the payload holding every booking key, nulls included."""
    body = F.struct(
        "first_name", "last_name", "phone", "birth_date", "appointment_date", "appointment_time",
        "appointment_reason", "doctor_id", "clinic_id",
        F.col("self_evaluation_v").alias("self_evaluation"),
        F.col("session_id").alias("sessionId"))
    return prepared.where(F.col("error").isNull()).select(
        "seq", F.lit("ok").alias("status"), F.lit(None).cast("string").alias("error"),
        F.parse_json(F.to_json(body, {"ignoreNullFields": "false"})).alias("payload"))
