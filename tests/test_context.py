"""Clinic context over a small seed-shaped store with specialties, templates
and subscriptions: the parts the exported tables do not carry."""

import datetime as dt

from citaflow.plans import context
from citaflow.sources.tables import read_tables
from tests.store import T0, write_store


def _seed(spark, extra=None):
    # Store rows made up for the test.
    tables = {
        "location": [(1, "Colombia", "Cali", "Calle 1", T0, T0)],
        "clinic": [(i, f"Clínica {i}", f"+57300000000{i}", "active", T0, T0) for i in range(1, 5)],
        "clinic_branch": [(i, "Sede", f"+57300000000{i}", 1, i, T0, T0) for i in range(1, 4)],
        "doctor": [(1, "Ana", "Ruiz", 2, T0, T0), (2, "Luis", "Paz", 3, T0, T0), (3, "Eva", "Sol", 3, T0, T0),
                   (4, "Leo", "Mar", 1, T0, T0), (5, "Zoe", "Gil", 4, T0, T0)],
        "specialty": [(i, n, None, None, None) for i, n in enumerate(["Pediatría", "Nutrición", "Dermatología",
                                                                       "Cardiología"], start=1)],
        "doctor_specialty": [(1, 1, 1, True, None, None), (2, 1, 2, False, None, None), (3, 2, 1, True, None, None),
                             (4, 2, 3, False, None, None), (5, 3, 4, True, None, None), (6, 4, 4, False, None, None)],
        "clinic_working_hours": [(i, 4, i, "08:00:00", "17:00:00", T0, T0) for i in range(1, 6)]
                                + [(6, 4, 6, "08:00:00", "12:00:00", T0, T0)],
        "clinic_evaluation_template": [], "evaluation_question": [], "clinic_subscription": [],
    }
    tables.update(extra or {})
    return read_tables(spark, write_store(spark, tables))


def test_seed_context(spark):
    db = _seed(spark)
    ctx = {r.clinic_id: r for r in context.build_context(db).collect()}
    assert sorted(ctx) == [1, 2, 3]
    assert all(r.working_hours is None and r.questions is None and r.subscription_id is None for r in ctx.values())
    summary = context.build_context(db).agg({"clinic_id": "count"}).first()[0]
    assert summary == 3
    roster = {r.clinic_id: r.roster for r in context._roster(context.build_context(db)).collect()}
    assert roster[1] == "Dr. Leo Mar - General"
    assert roster[2] == "Dr. Ana Ruiz - Pediatría"
    specialties = context.build_context(db).selectExpr("explode(doctors) d").selectExpr(
        "explode_outer(d.specialties) s").count()
    assert specialties == 6


def test_several_active_templates_and_subscriptions_multiply_rows(spark):
    extra = {
        "clinic_evaluation_template": [(1, 1, "A", True, T0, T0), (2, 1, "B", True, T0, T0), (3, 1, "C", False, T0, T0)],
        "evaluation_question": [(1, 1, "¿Fuma?", 2, True, T0, T0), (2, 1, "¿Fiebre?", 1, True, T0, T0),
                                (3, 1, "old", 3, False, T0, T0)],
        "clinic_subscription": [(1, 1, "Basic", dt.date(2026, 1, 1), None, "active", T0, T0),
                                (2, 1, "Premium", dt.date(2026, 1, 1), None, "active", T0, T0),
                                (3, 1, "Gold", dt.date(2026, 1, 1), None, "cancelled", T0, T0)],
    }
    ctx = context.build_context(_seed(spark, extra)).where("clinic_id = 1").collect()
    assert len(ctx) == 4
    with_questions = [r for r in ctx if r.template_id == 1][0]
    assert [q.question_text for q in with_questions.questions] == ["¿Fiebre?", "¿Fuma?"]
    listed = context.list_questions_of(context.build_context(_seed(spark, extra)).where("template_id = 1"))
    # Two active subscriptions give the template's row twice, so each question lists twice.
    assert sorted(r.question_order for r in listed.collect()) == [1, 1, 2, 2]
