"""Booking: per-request all-or-nothing, last-wins upserts, and batch = sequential."""


from citaflow.plans import booking
from tests.store import FULL, api, base_tables, write_store


def _run(spark, requests, extra=None):
    tables = base_tables()
    tables["booking_requests"] = requests
    tables.update(extra or {})
    return booking.run_booking(spark, write_store(spark, tables))


def test_full_request_and_repeat(spark):
    # Booking requests made up for the test.
    second = dict(FULL, sessionId="s-2")
    out = _run(spark, [api(1, FULL), api(2, second, wrap="object"), api(2, second, wrap="object")])
    results = {r.seq: r for r in out["results"].collect()}
    assert results[1].success and results[2].success
    assert results[1].patient_id == results[2].patient_id == 7
    assert results[1].appointment_id == results[2].appointment_id
    assert (results[1].chat_history_id, results[2].chat_history_id) == (11, 12)
    assert results[1].evaluations_processed == 1
    appts = {r.id: r for r in out["appointment"].collect()}
    booked = appts[results[2].appointment_id]
    assert booked.chat_history_id == 12 and booked.status == "scheduled" and booked.evaluation_completed
    assert out["patient"].count() == 1 and out["chat_history"].count() == 3
    assert [(r.question_id, r.response_text) for r in out["evaluation_response"].collect()] == [(1, "bien")]


def test_rejections_change_nothing(spark):
    no_birth = {k: v for k, v in FULL.items() if k != "birth_date"}
    no_name = {k: v for k, v in FULL.items() if k != "first_name"}
    bad_doctor = dict(FULL, first_name="Eva", doctor_id=99)
    bad_question = dict(FULL, first_name="Eva", self_evaluation=[{"question_id": 42, "response_text": "x"}])
    out = _run(spark, [api(1, no_birth), api(2, no_name), api(3, bad_doctor), api(4, bad_question)])
    results = {r.seq: r for r in out["results"].collect()}
    assert (results[1].error, results[1].error_code) == ("not_null_violation", "23502")
    assert results[2].error == "Missing required field: first_name" and results[2].error_code is None
    assert (results[3].error, results[3].error_code) == ("foreign_key_violation", "23503")
    assert results[4].error_code == "23503"
    assert out["patient"].count() == 1 and out["appointment"].count() == 1 and out["chat_history"].count() == 1
    assert out["rejected"].count() == 4


def test_new_patients_get_ids_in_seq_order(spark):
    a = dict(FULL, first_name="Zoe", sessionId=None)
    b = dict(FULL, first_name="Ivan", appointment_time="15:00")
    out = _run(spark, [api(5, b), api(3, a)])
    results = {r.seq: r for r in out["results"].collect()}
    assert results[3].patient_id == 8 and results[5].patient_id == 9
    assert results[3].chat_history_id is None and results[5].chat_history_id == 11
    assert results[3].appointment_id == 21 and results[5].appointment_id == 22


def _rows(df, drop=()):
    return sorted(tuple(v for k, v in r.asDict().items() if k not in drop) for r in df.collect())


def test_batch_equals_sequential(spark):
    reqs = [api(1, FULL), api(2, dict(FULL, first_name="Zoe", doctor_id=99)),
            api(3, dict(FULL, first_name="Zoe")), api(4, dict(FULL, self_evaluation="otra"))]
    batch = _run(spark, reqs)
    tables = base_tables()
    for req in reqs:
        tables["booking_requests"] = [req]
        out = booking.run_booking(spark, write_store(spark, tables))
        tables = {name: [tuple(r) for r in out[name].collect()] for name in ("patient", "appointment", "chat_history")}
        tables["clinic"] = base_tables()["clinic"]
        tables["doctor"] = base_tables()["doctor"]
    for name in ("patient", "appointment", "chat_history"):
        assert _rows(batch[name]) == sorted(tables[name]), name


def test_birth_date_may_be_optional(spark):
    """A known patient keeps the stored date; a new one has none."""
    known = {k: v for k, v in FULL.items() if k != "birth_date"}
    new = dict(known, first_name="Eva", appointment_time="15:00")
    root = write_store(spark, base_tables() | {"booking_requests": [api(1, FULL), api(2, known), api(3, new)]})
    out = booking.run_booking(spark, root, outputs=("results", "patient"), require_birth_date=False)
    assert all(r.success for r in out["results"].collect())
    assert {r.first_name: str(r.birth_date) for r in out["patient"].collect()} == {"Ana": "1990-01-01", "Eva": "None"}
