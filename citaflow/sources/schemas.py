"""Explicit schemas of the store tables, the request log and the exports.

Every reader passes one of these, so no job depends on schema inference and
a column that changes type fails at the scan instead of deep in a plan.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
TS = T.TimestampNTZType()
D = T.DateType()
B = T.BooleanType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


AUDIT = (("created_at", TS), ("updated_at", TS))

CLINIC = _struct(("id", L), ("clinic_name", S), ("phone_number", S), ("status", S), *AUDIT)
LOCATION = _struct(("id", L), ("country", S), ("city", S), ("address", S), *AUDIT)
CLINIC_BRANCH = _struct(("id", L), ("branch_name", S), ("branch_phone_number", S),
                        ("location_id", L), ("clinic_id", L), *AUDIT)
CLINIC_WORKING_HOURS = _struct(("id", L), ("clinic_id", L), ("day_of_week", I),
                               ("opening_time", S), ("closing_time", S), *AUDIT)
DOCTOR = _struct(("id", L), ("first_name", S), ("last_name", S), ("clinic_id", L), *AUDIT)
PATIENT = _struct(("id", L), ("first_name", S), ("last_name", S), ("phone_number_str", S),
                  ("related_party_phone_number", S), ("birth_date", D), ("data_source", S), *AUDIT)
APPOINTMENT = _struct(("id", L), ("chat_history_id", L), ("patient_id", L), ("doctor_id", L),
                      ("clinic_id", L), ("appointment_timestamp", TS), ("status", S),
                      ("data_source", S), ("appointment_reason", S), ("evaluation_completed", B),
                      *AUDIT)
CHAT_HISTORY = _struct(("id", L), ("session_id", S), ("message", S), *AUDIT)
BOOKING_REQUESTS = _struct(("seq", L), ("received_at", TS), ("channel", S), ("body", S))

EVENT_TIME = _struct(("dateTime", S), ("date", S), ("timeZone", S))
CALENDAR_EVENTS = _struct(("id", S), ("calendar_id", S), ("summary", S), ("description", S),
                          ("start", EVENT_TIME), ("end", EVENT_TIME), ("status", S),
                          ("updated", TS))

CRM_CLINIC_SHEET = _struct(("sheet_row", L), ("clinic_name", S), ("whatsapp_phone", S),
                           ("clinic_phone", S), ("country", S), ("city", S), ("address", S),
                           ("subscription_plan", S), ("branch_name", S), ("working_hour_min", S),
                           ("working_hour_max", S), ("evaluation_name", S),
                           ("evaluation_template", S))
CRM_DOCTOR_SHEET = _struct(("sheet_row", L), ("clinic_name", S), ("doc_first_name", S),
                           ("doc_last_name", S), ("doc_specialty", S))

# Tables written by onboarding; they have no export of their own.
SPECIALTY = _struct(("id", L), ("name", S), ("description", S), *AUDIT)
DOCTOR_SPECIALTY = _struct(("id", L), ("doctor_id", L), ("specialty_id", L), ("is_primary", B),
                           *AUDIT)
CLINIC_SUBSCRIPTION = _struct(("id", L), ("clinic_id", L), ("subscription_plan", S),
                              ("start_date", D), ("end_date", D), ("status", S), *AUDIT)
CLINIC_EVALUATION_TEMPLATE = _struct(("id", L), ("clinic_id", L), ("template_name", S),
                                     ("is_active", B), *AUDIT)
EVALUATION_QUESTION = _struct(("id", L), ("template_id", L), ("question_text", S),
                              ("question_order", I), ("is_active", B), *AUDIT)
EVALUATION_RESPONSE = _struct(("id", L), ("appointment_id", L), ("question_id", L),
                              ("response_text", S), *AUDIT)
DOCTORS_LIST = T.ArrayType(_struct(("first_name", S), ("last_name", S), ("specialty", S)))
CLINIC_ONBOARDING = _struct(("id", L), ("clinic_name", S), ("clinic_phone", S), ("country", S),
                            ("city", S), ("address", S), ("branch_name", S),
                            ("subscription_plan", S), ("doctors_list", DOCTORS_LIST),
                            ("evaluation_template_name", S), ("evaluation_questions", S),
                            ("opening_time", S), ("closing_time", S), ("operating_days", S),
                            ("onboarding_status", S), ("error_message", S), ("created_at", TS))

# Media manifest and stored transcription job results.
PAGES = _struct(("page_id", L), ("url", S), ("html", S))
DOCUMENTS = _struct(("doc_id", L), ("text", S), ("lang", S), ("source", S), ("n_chars", L))

AGENDA_REQUESTS = _struct(("seq", L), ("received_at", TS), ("action", S), ("calendar_id", S), ("clinic_id", L),
                          ("event_id", S), ("start", S), ("end", S))

QUESTIONNAIRE = _struct(("id", L), ("clinic_id", L), ("appointment_id", L), ("question_order", I),
                        ("question_text", S), ("active", B), ("response_text", S))
SPECIALTY_LINKS = _struct(("id", L), ("doctor_id", L), ("specialty_name", S), ("is_primary", B))
MEDIA_LOG = _struct(("id", L), ("logged_at", TS), ("kind", S), ("audio_url", S), ("language_code", S), ("bucket", S),
                    ("object_key", S), ("size_bytes", L))

TABLES: dict[str, T.StructType] = {
    "clinic": CLINIC,
    "location": LOCATION,
    "clinic_branch": CLINIC_BRANCH,
    "clinic_working_hours": CLINIC_WORKING_HOURS,
    "doctor": DOCTOR,
    "patient": PATIENT,
    "appointment": APPOINTMENT,
    "chat_history": CHAT_HISTORY,
    "booking_requests": BOOKING_REQUESTS,
    "calendar_events": CALENDAR_EVENTS,
    "agenda_requests": AGENDA_REQUESTS,
    "crm_clinic_sheet": CRM_CLINIC_SHEET,
    "crm_doctor_sheet": CRM_DOCTOR_SHEET,
    "specialty": SPECIALTY,
    "doctor_specialty": DOCTOR_SPECIALTY,
    "clinic_subscription": CLINIC_SUBSCRIPTION,
    "clinic_evaluation_template": CLINIC_EVALUATION_TEMPLATE,
    "evaluation_question": EVALUATION_QUESTION,
    "evaluation_response": EVALUATION_RESPONSE,
    "clinic_onboarding": CLINIC_ONBOARDING,
    "questionnaire": QUESTIONNAIRE,
    "specialty_links": SPECIALTY_LINKS,
    "media_log": MEDIA_LOG,
    "pages": PAGES,
    "documents": DOCUMENTS,
}
