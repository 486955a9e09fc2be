"""Jobs that write tables, SQL registration and small list helpers."""

import os
import tempfile

from citaflow.operators.keys import insert_if_absent
from citaflow.operators.onboarding import append_crm_rows
from citaflow.plans import availability, context, quality
from citaflow.sources.tables import read_table


def _out():
    return tempfile.mkdtemp(prefix="writers-")


def test_write_jobs(spark, sf0001):
    out = _out()
    report = quality.write_integrity(spark, sf0001, out)
    assert sorted(map(tuple, report.collect())) == sorted(map(tuple, quality.integrity_report(spark, sf0001).collect()))
    assert {"check_rows", "find_duplicates", "find_orphans"} <= set(os.listdir(out))
    deleted = quality.write_cascade_delete(spark, sf0001, os.path.join(out, "delete"))
    kept = spark.read.parquet(os.path.join(out, "delete", "clinic"))
    gone = {r.clinic_id for r in deleted.where("outcome = 'deleted'").collect()}
    assert not gone & {r.id for r in kept.collect()}
    counts = availability.apply_calendar_versions(spark, sf0001, os.path.join(out, "events"))
    latest, versions = {}, set()
    for r in read_table(spark, sf0001, "calendar_events").collect():
        versions.add((r.calendar_id, r.id, r.updated))
        latest[r.calendar_id, r.id] = max(latest.get((r.calendar_id, r.id), (r.updated, "")), (r.updated, r.status))
    deleted = sum(status == "cancelled" for _, status in latest.values())
    assert counts == {"versions_applied": len(versions), "events": len(latest), "events_deleted": deleted}
    written = spark.read.parquet(os.path.join(out, "events"))
    assert written.count() == len(latest) - deleted
    again = availability.write_current_events(spark, sf0001)
    assert written.columns == again.columns and written.exceptAll(again).isEmpty()
    assert written.exceptAll(availability.current_calendar_events(spark, sf0001)).isEmpty()
    availability.write_free_slots(availability.free_slots(spark, sf0001), os.path.join(out, "slots"))
    assert any(name.startswith("slot_date=") for name in os.listdir(os.path.join(out, "slots")))


def test_register_sql(spark, sf0001):
    names = context.register_sql(spark, sf0001)
    assert "clinic_context" in names
    row = spark.sql("SELECT id, patient_id_by_phone_and_name(phone_number_str, first_name, last_name) AS found "
                    "FROM patient ORDER BY id LIMIT 1").first()
    assert row.found is not None
    assert spark.sql("SELECT count(*) FROM clinic_context").first()[0] == context.build_context(
        context.read_tables(spark, sf0001)).count()


def test_append_and_insert_if_absent(spark):
    # Sheet rows made up for the test.
    clinics = spark.createDataFrame([(2, "A", "Cali")], "sheet_row long, clinic_name string, city string")
    doctors = spark.createDataFrame([(1, "A", "Ana")], "sheet_row long, clinic_name string, doc_first_name string")
    items = [(r.source, r.sheet_row, r.city, r.doc_first_name)
             for r in append_crm_rows(clinics, doctors).orderBy("source", "sheet_row").collect()]
    assert items == [(0, 2, "Cali", None), (1, 1, None, "Ana")]
    target = spark.createDataFrame([(1, "Pediatría")], "id long, name string")
    rows = spark.createDataFrame([("Nutrición", 5, 2), ("Pediatría", 1, 1), ("Nutrición", 5, 1), ("Cardio", 3, 9)],
                                 "name string, stage_id long, pos int")
    got = sorted((r.name, r.id) for r in insert_if_absent(target, rows, ["name"], ["stage_id", "pos"], 1).collect())
    assert got == [("Cardio", 2), ("Nutrición", 3)]
