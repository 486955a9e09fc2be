"""Build a tiny store folder from Python rows for end-to-end job tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from citaflow.sources import schemas

T0 = dt.datetime(2025, 1, 1)


def write_store(spark, tables: dict[str, list[tuple]], root: str | None = None) -> str:
    root = root or tempfile.mkdtemp(prefix="citaflow-test-")
    base = {name: [] for name in ("clinic", "location", "clinic_branch", "clinic_working_hours", "doctor",
                                  "patient", "appointment", "chat_history", "booking_requests",
                                  "calendar_events", "crm_clinic_sheet", "crm_doctor_sheet")}
    base.update(tables)
    for name, rows in base.items():
        # Extra tables (specialties, templates, ...) are written when given.
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def api(seq: int, payload: dict, wrap: str = "text") -> tuple:
    body = json.dumps({"body": json.dumps(payload)}) if wrap == "text" else json.dumps({"body": payload})
    return (seq, T0 + dt.timedelta(minutes=seq), "api", body)


def base_tables():
    # Store rows made up for the test: one clinic, one doctor, one known patient.
    return {
        "clinic": [(1, "Clínica Uno", "+573001110000", "active", T0, T0)],
        "doctor": [(1, "Luz", "Gómez", 1, T0, T0)],
        "patient": [(7, "Ana", "Ruiz", "+573001234567", None, dt.date(1990, 1, 1), "web", T0, T0)],
        "chat_history": [(10, "s-1", '{"type": "human", "content": "hola"}', T0, T0)],
        "appointment": [(20, None, 7, 1, 1, dt.datetime(2026, 2, 1, 9), "confirmed", "web", "x", False, T0, T0)],
    }


FULL = {"first_name": "Ana", "last_name": "Ruiz", "phone": "+57 300 123 4567", "birth_date": "1990-01-01",
        "appointment_date": "2026-02-03", "appointment_time": "14:00", "appointment_reason": "Control",
        "doctor_id": 1, "clinic_id": 1, "self_evaluation": [{"question_id": 1, "response_text": "bien"}],
        "sessionId": "s-1"}
