"""CRM onboarding: grouping rules, question splitting, all-or-nothing fan-out, idempotence."""

from citaflow.operators import onboarding as ob
from citaflow.plans import crm
from citaflow.sources.tables import read_tables
from tests.store import T0, write_store


def _sheets():
    # CRM sheet rows made up for the test.
    clinics = [
        (1, "Clínica Uno", "+573001110000", "", "Colombia", "Cali", "Calle 1", "", "", "", "", "", ""),
        (2, "Nueva Sede", "", "+573002220000", "Colombia", "", "", "", "", "", "", "", "x"),
        (3, "Nueva Sede", "+573003330000", "", "Colombia", "Pasto", "Cra 2", "", "", "7:30", "", "", "a\n\n  b \n"),
        (4, "Nueva Sede", "+573004440000", "", "Colombia", "Neiva", "Cra 3", "Premium", "", "", "", "", ""),
        (5, "Cierre", "", "", "Colombia", "Tunja", "Cra 4", "", "", "18:00", "08:00", "", ""),
        (6, "", "", "", "Colombia", "Tunja", "Cra 5", "", "", "", "", "", ""),
        (7, "Sin Especialidad", "", "", "Colombia", "Tunja", "Cra 6", "", "", "", "", "", ""),
    ]
    doctors = [
        (1, "Nueva Sede", "Ana", "Ruiz", "Pediatría"), (2, "Nueva Sede", "Luis", "Paz", "Pediatría"),
        (3, "Nueva Sede", "", "Sin", "X"), (4, "Nadie", "Eva", "Sol", "Y"),
        (5, "Sin Especialidad", "Leo", "Mar", None), (6, "Clínica Uno", "Old", "Doc", "Z"),
    ]
    return clinics, doctors


def _store(spark):
    clinics, doctors = _sheets()
    return write_store(spark, {
        "clinic": [(1, "Clínica Uno", "+573001110000", "active", T0, T0)],
        "crm_clinic_sheet": clinics, "crm_doctor_sheet": doctors})


def test_grouping(spark):
    root = _store(spark)
    groups = {r.clinic_name: r for r in crm.group_crm_clinics(spark, root).collect()}
    assert set(groups) == {"Nueva Sede", "Cierre", "Sin Especialidad"}
    g = groups["Nueva Sede"]
    assert g.source_row == 3 and g.clinic_phone == "+573003330000" and g.city == "Pasto"
    assert (g.subscription_plan, g.branch_name, g.opening_time, g.closing_time, g.template_name) == (
        "Basic", "Sede Principal", "7:30", "18:00", "General")
    assert [(d.first_name, d.specialty) for d in g.doctors] == [("Ana", "Pediatría"), ("Luis", "Pediatría")]
    assert groups["Cierre"].doctors == []
    questions = sorted((r.question_order, r.question_text) for r in crm.split_crm_questions(spark, root).collect())
    assert questions == [(1, "a"), (2, "b")]
    hours = {(r.clinic_name, r.day_of_week): r for r in crm.default_hours(spark, root).collect()}
    assert len(hours) == 15 and hours[("Nueva Sede", 1)].opening_time == "07:30:00"
    assert not hours[("Cierre", 3)].valid and hours[("Nueva Sede", 5)].valid


def test_questions_keep_carriage_returns(spark):
    df = spark.createDataFrame([("c", "a\r\n  b \r\n\r\n")], "clinic_name string, questions_text string")
    got = [r.question_text for r in ob.split_questions(df).orderBy("question_order").collect()]
    assert got == ["a\r", "b \r", "\r"]


def test_sync_all_or_nothing_and_idempotent(spark):
    root = _store(spark)
    outcome, tables = crm.run_sync(spark, root)
    got = {r.clinic_name: r for r in outcome.collect()}
    assert got["Nueva Sede"].onboarding_status == "Completed"
    assert (got["Nueva Sede"].doctors_written, got["Nueva Sede"].questions_written) == (2, 2)
    assert got["Cierre"].onboarding_status == "Error" and got["Cierre"].clinic_id is None
    assert got["Sin Especialidad"].onboarding_status == "Error"
    assert tables["clinic"].count() == 2 and tables["specialty"].count() == 1
    assert tables["doctor_specialty"].count() == 2 and tables["clinic_working_hours"].count() == 5
    staging = {r.clinic_name: r for r in tables["clinic_onboarding"].collect()}
    assert staging["Nueva Sede"].error_message == f"Clinic ID: {got['Nueva Sede'].clinic_id}"
    again, _ = crm.run_sync(spark, root, db=read_tables(spark, root).with_tables(**tables))
    assert {r.clinic_name: r.onboarding_status for r in again.collect()} == {
        name: "Error" for name, r in got.items() if r.onboarding_status == "Error"}


def test_grouping_matches_brute_force_on_sheets(spark, sf001):
    from citaflow.sources.tables import read_table
    known = {r.clinic_name for r in read_table(spark, sf001, "clinic").collect()}
    clinics = sorted(read_table(spark, sf001, "crm_clinic_sheet").collect(), key=lambda r: r.sheet_row)
    doctors = sorted(read_table(spark, sf001, "crm_doctor_sheet").collect(), key=lambda r: r.sheet_row)

    def empty(v):
        return v is None or v == ""

    groups = {}
    for r in clinics:
        if r.clinic_name in known or empty(r.clinic_name) or (empty(r.city) and empty(r.address)):
            continue
        if r.clinic_name not in groups:
            groups[r.clinic_name] = {
                "source_row": r.sheet_row,
                "clinic_phone": r.whatsapp_phone if not empty(r.whatsapp_phone) else r.clinic_phone,
                "plan": r.subscription_plan if not empty(r.subscription_plan) else "Basic",
                "branch": r.branch_name if not empty(r.branch_name) else "Sede Principal",
                "open": r.working_hour_min if not empty(r.working_hour_min) else "08:00",
                "close": r.working_hour_max if not empty(r.working_hour_max) else "18:00",
                "template": r.evaluation_name if not empty(r.evaluation_name) else "General",
                "doctors": []}
    for d in doctors:
        if d.clinic_name in groups and not empty(d.doc_first_name):
            groups[d.clinic_name]["doctors"].append((d.doc_first_name, d.doc_last_name, d.doc_specialty))
    got = {}
    for r in crm.group_crm_clinics(spark, sf001).collect():
        got[r.clinic_name] = {"source_row": r.source_row, "clinic_phone": r.clinic_phone,
                              "plan": r.subscription_plan, "branch": r.branch_name, "open": r.opening_time,
                              "close": r.closing_time, "template": r.template_name,
                              "doctors": [(x.first_name, x.last_name, x.specialty) for x in r.doctors]}
    assert got == groups
