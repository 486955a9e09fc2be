"""Booking of validated requests against the store, all or nothing per request.

The store applies requests one at a time.  A request's validity never
depends on other requests (bookings create no doctors, clinics or
questions), so the batch is exact when every failure is decided first and
all outputs derive from the accepted rows: patients and appointments take
the last request per key, new ids follow the seq of each key's first
request, and confirmations are appended in seq order.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citaflow.operators.keys import assign_ids, latest_per_key, max_id, max_ids
from citaflow.plans.common import ts_lit

SOURCE = "ai_agent"
BOOKED_STATUS = "scheduled"
CONFIRMATION_TEXT = "Confirmación: Cita agendada para el "
FK_ERROR = "foreign_key_violation"
FK_CODE = "23503"

PATIENT_KEY = ["first_name", "last_name", "phone"]


def check_references(valid: DataFrame, doctor: DataFrame, clinic: DataFrame,
                     question_ids: list[int]) -> DataFrame:
    """Flag valid requests naming a missing doctor, clinic or question."""
    doctors = doctor.select(F.col("id").alias("doctor_id")).distinct().withColumn("_doctor_ok", F.lit(True))
    clinics = clinic.select(F.col("id").alias("clinic_id")).distinct().withColumn("_clinic_ok", F.lit(True))
    ids = [F.lit(int(q)).cast("bigint") for q in question_ids]
    questions_ok = F.forall(F.coalesce("answers", F.array()), lambda a: a["question_id"].isin(*ids))
    checked = (valid.join(doctors, "doctor_id", "left").join(clinics, "clinic_id", "left")
               .withColumn("fk_ok", F.col("_doctor_ok").isNotNull() & F.col("_clinic_ok").isNotNull()
                           & questions_ok))
    return checked.drop("_doctor_ok", "_clinic_ok")


def upsert_patients(patient: DataFrame, requests: DataFrame, as_of: datetime,
                    base: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(new patient table, request seq -> patient_id).

    Key: exact first name, last name and phone.  A matched key updates the
    row resolve_patients picks (latest updated_at, then larger id): birth
    date from the key's last request that has one, source and updated_at.  Unmatched
    keys are inserted with ids after the current maximum, in order of the
    key's first request.
    """
    now = ts_lit(as_of)
    existing = (patient.groupBy(F.col("first_name"), F.col("last_name"),
                                F.col("phone_number_str").alias("phone"))
                .agg(F.max_by("id", F.struct("updated_at", "id")).alias("patient_id")))
    keys = (requests.groupBy(*PATIENT_KEY)
            .agg(F.min("seq").alias("first_seq"), F.max_by("birth_date", F.when(F.col("birth_date").isNotNull(), F.col("seq"))).alias("birth_date")))
    matched = keys.join(existing, PATIENT_KEY, "left")
    fresh = assign_ids(matched.where(F.col("patient_id").isNull()).drop("patient_id"),
                       ["first_seq"], max_id(patient) if base is None else base, id_col="patient_id")
    resolved = matched.where(F.col("patient_id").isNotNull()).unionByName(fresh)
    updates = matched.where(F.col("patient_id").isNotNull()).select(
        F.col("patient_id").alias("_pid"), F.col("birth_date").alias("_birth"), "first_seq")
    old = patient.join(updates, patient.id == updates._pid, "left")
    kept = old.select(
        "id", "first_name", "last_name", "phone_number_str", "related_party_phone_number",
        F.coalesce("_birth", "birth_date").alias("birth_date"),
        F.when(F.col("_pid").isNotNull(), F.lit(SOURCE)).otherwise(F.col("data_source")).alias("data_source"),
        "created_at",
        F.when(F.col("_pid").isNotNull(), now).otherwise(F.col("updated_at")).alias("updated_at"))
    inserted = fresh.select(
        F.col("patient_id").alias("id"), "first_name", "last_name",
        F.col("phone").alias("phone_number_str"),
        F.lit(None).cast("string").alias("related_party_phone_number"), "birth_date",
        F.lit(SOURCE).alias("data_source"), now.alias("created_at"), now.alias("updated_at"))
    table = kept.unionByName(inserted)
    ids = requests.select("seq", *PATIENT_KEY).join(resolved.select(*PATIENT_KEY, "patient_id"), PATIENT_KEY)
    return table, ids.select("seq", "patient_id")


def log_confirmations(chat: DataFrame, requests: DataFrame, as_of: datetime,
                      base: int | None = None) -> DataFrame:
    """New chat rows, one per request with a session, ids after the current
    maximum in seq order; the message is the confirmation JSON."""
    now = ts_lit(as_of)
    with_session = requests.where(F.col("session_id").isNotNull()).select(
        "seq", "session_id", "appointment_ts")
    numbered = assign_ids(with_session, ["seq"], max_id(chat) if base is None else base,
                          id_col="chat_history_id")
    text = F.concat(F.lit(CONFIRMATION_TEXT), F.date_format("appointment_ts", "yyyy-MM-dd HH:mm:ss"))
    message = F.to_json(F.struct(F.lit("ai").alias("type"), text.alias("text")))
    return numbered.select("seq", "chat_history_id", "session_id", message.alias("message"),
                           now.alias("created_at"), now.alias("updated_at"))


def upsert_appointments(appointment: DataFrame, requests: DataFrame, as_of: datetime,
                        base: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(new appointment table without the answered flag, seq -> appointment_id).

    ``requests`` carries seq, patient_id, appointment_ts, chat_history_id,
    doctor_id, clinic_id and appointment_reason.  Key: (patient_id,
    appointment_ts).  The key's last request overwrites a matched row
    (chat id even when NULL), status 'scheduled'; unmatched keys insert.
    """
    now = ts_lit(as_of)
    key = ["patient_id", "appointment_ts"]
    existing = (appointment.groupBy("patient_id", F.col("appointment_timestamp").alias("appointment_ts"))
                .agg(F.max_by("id", F.struct("updated_at", "id")).alias("appointment_id")))
    per_key = (requests.groupBy(*key).agg(
        F.min("seq").alias("first_seq"),
        F.max_by(F.struct("chat_history_id", "doctor_id", "clinic_id", "appointment_reason"), "seq")
        .alias("v")).select(*key, "first_seq", "v.*"))
    matched = per_key.join(existing, key, "left")
    fresh = assign_ids(matched.where(F.col("appointment_id").isNull()).drop("appointment_id"),
                       ["first_seq"], max_id(appointment) if base is None else base,
                       id_col="appointment_id")
    resolved = matched.where(F.col("appointment_id").isNotNull()).unionByName(fresh)
    upd = matched.where(F.col("appointment_id").isNotNull()).select(
        F.col("appointment_id").alias("_aid"), F.col("chat_history_id").alias("_chat"),
        F.col("doctor_id").alias("_doctor"), F.col("clinic_id").alias("_clinic"),
        F.col("appointment_reason").alias("_reason"))
    old = appointment.join(upd, appointment.id == upd._aid, "left")
    hit = F.col("_aid").isNotNull()
    kept = old.select(
        "id",
        F.when(hit, F.col("_chat")).otherwise(F.col("chat_history_id")).alias("chat_history_id"),
        "patient_id",
        F.when(hit, F.col("_doctor")).otherwise(F.col("doctor_id")).alias("doctor_id"),
        F.when(hit, F.col("_clinic")).otherwise(F.col("clinic_id")).alias("clinic_id"),
        "appointment_timestamp",
        F.when(hit, F.lit(BOOKED_STATUS)).otherwise(F.col("status")).alias("status"),
        F.when(hit, F.lit(SOURCE)).otherwise(F.col("data_source")).alias("data_source"),
        F.when(hit, F.col("_reason")).otherwise(F.col("appointment_reason")).alias("appointment_reason"),
        "evaluation_completed", "created_at",
        F.when(hit, now).otherwise(F.col("updated_at")).alias("updated_at"))
    inserted = fresh.select(
        F.col("appointment_id").alias("id"), "chat_history_id", "patient_id", "doctor_id", "clinic_id",
        F.col("appointment_ts").alias("appointment_timestamp"), F.lit(BOOKED_STATUS).alias("status"),
        F.lit(SOURCE).alias("data_source"), "appointment_reason",
        F.lit(False).alias("evaluation_completed"), now.alias("created_at"), now.alias("updated_at"))
    ids = requests.select("seq", *key).join(resolved.select(*key, "appointment_id"), key)
    return kept.unionByName(inserted), ids.select("seq", "appointment_id")


def upsert_responses(answers: DataFrame) -> DataFrame:
    """Stored answers: per (appointment_id, question_id) the text of the last
    answer in (seq, pos) order.  ``answers`` carries appointment_id, seq,
    pos, question_id and response_text."""
    return latest_per_key(answers, ["appointment_id", "question_id"], ["response_text"],
                          F.struct("seq", "pos"))


def mark_answered(appointment: DataFrame, answered_ids: DataFrame) -> DataFrame:
    """Set evaluation_completed on appointments with stored answers; updated_at stays."""
    flags = answered_ids.select(F.col("appointment_id").alias("_answered")).distinct()
    joined = appointment.join(flags, appointment.id == flags._answered, "left")
    return joined.withColumn(
        "evaluation_completed",
        F.when(F.col("_answered").isNotNull(), F.lit(True)).otherwise(F.col("evaluation_completed"))
    ).drop("_answered")


def book(validated: DataFrame, patient: DataFrame, appointment: DataFrame, chat: DataFrame,
         doctor: DataFrame, clinic: DataFrame, question_ids: list[int], as_of: datetime,
         materialize, last_ids: dict[str, int] | None = None) -> dict[str, DataFrame]:
    """Book validated requests.  ``materialize(df, name)`` persists a frame
    that several outputs read (and cuts its lineage).  New ids follow
    ``last_ids``, by default the largest of each table.

    Returns results, rejected, patient, appointment, chat_history (whole
    new tables), confirmations and evaluation_response, plus the rows each
    table gained or changed (``*_changes``) for incremental state.
    """
    checked = materialize(check_references(validated.where("valid"), doctor, clinic, question_ids),
                          "checked")
    accepted = checked.where("fk_ok")
    bases = last_ids or max_ids({"patient": patient, "appointment": appointment, "chat_history": chat})
    patient_table, patient_ids = upsert_patients(patient, accepted, as_of, bases["patient"])
    with_patient = materialize(accepted.join(patient_ids, "seq"), "with_patient")
    confirmations = materialize(log_confirmations(chat, with_patient, as_of, bases["chat_history"]),
                                "confirmations")
    with_chat = with_patient.join(confirmations.select("seq", "chat_history_id"), "seq", "left")
    appt_table, appt_ids = upsert_appointments(appointment, with_chat, as_of, bases["appointment"])
    booked = materialize(with_chat.join(appt_ids, "seq"), "booked")
    numbered = F.transform("answers", lambda a, i: F.struct(
        (i + 1).cast("int").alias("pos"), a["question_id"].alias("question_id"),
        a["response_text"].alias("response_text")))
    answers = booked.select("appointment_id", "seq", F.inline(numbered))
    responses = upsert_responses(answers)
    appt_final = mark_answered(appt_table, responses)
    chat_table = chat.unionByName(
        confirmations.withColumnRenamed("chat_history_id", "id").select(*chat.columns))
    success = booked.select("seq", F.lit(True).alias("success"), "patient_id", "appointment_id",
                            "chat_history_id", F.col("answer_count").alias("evaluations_processed"),
                            F.lit(None).cast("string").alias("error"),
                            F.lit(None).cast("string").alias("error_code"))
    fk_failed = checked.where(~F.col("fk_ok")).select(
        "seq", F.lit(FK_ERROR).alias("error"), F.lit(FK_CODE).alias("error_code"))
    invalid = validated.where(~F.col("valid")).select("seq", "error", "error_code")
    rejected = invalid.unionByName(fk_failed)
    failure = rejected.select(
        "seq", F.lit(False).alias("success"), *[F.lit(None).cast("bigint").alias(c) for c in
                                                ("patient_id", "appointment_id", "chat_history_id")],
        F.lit(None).cast("int").alias("evaluations_processed"), "error", "error_code")
    touched_patients = booked.select(F.col("patient_id").alias("_tp")).distinct()
    touched_appts = booked.select(F.col("appointment_id").alias("_ta")).distinct()
    return {
        "results": success.unionByName(failure),
        "rejected": rejected,
        "patient": patient_table,
        "appointment": appt_final,
        "chat_history": chat_table,
        "confirmations": confirmations,
        "evaluation_response": responses,
        # Only the rows this batch inserted or updated, for incremental state.
        "patient_changes": patient_table.join(touched_patients, F.col("id") == F.col("_tp"), "left_semi"),
        "appointment_changes": appt_final.join(touched_appts, F.col("id") == F.col("_ta"), "left_semi"),
        "chat_history_changes": confirmations.withColumnRenamed("chat_history_id", "id").select(*chat.columns),
    }
