"""Readers: CSV sheet exports, JSON calendar exports, staged-onboarding stream."""

import datetime as dt
import json
import os
import tempfile

from citaflow.sources import calendar as cal
from citaflow.sources.crm import read_crm
from citaflow.sources.tables import write_tables


def test_read_crm_csv_keeps_multiline_cells(spark):
    folder = tempfile.mkdtemp(prefix="crm-csv-")
    clinics = os.path.join(folder, "clinics.csv")
    doctors = os.path.join(folder, "doctors.csv")
    # Sheet exports made up for the test.
    with open(clinics, "w", encoding="utf-8") as f:
        f.write("sheet_row,clinic_name,whatsapp_phone,clinic_phone,country,city,address,subscription_plan,"
                "branch_name,working_hour_min,working_hour_max,evaluation_name,evaluation_template\n")
        f.write('1,"Clínica, Sur",+573001,,Colombia,Cali,"Calle 1 # 2-3",,,07:30,,,"¿Fuma?\n""Sí"" o no"\n')
    with open(doctors, "w", encoding="utf-8") as f:
        f.write("sheet_row,clinic_name,doc_first_name,doc_last_name,doc_specialty\n2,\"Clínica, Sur\",Ana,Ruiz,\n")
    c, d = read_crm(spark, folder, fmt="csv", clinics=clinics, doctors=doctors)
    row = c.first()
    assert row.sheet_row == 1 and row.clinic_name == "Clínica, Sur"
    assert row.evaluation_template == '¿Fuma?\n"Sí" o no' and row.clinic_phone is None
    assert d.first().doc_specialty is None and dict(c.dtypes)["working_hour_min"] == "string"


def test_read_calendar_json(spark):
    folder = tempfile.mkdtemp(prefix="cal-json-")
    # Calendar export lines made up for the test.
    events = [{"id": "e1", "calendar_id": "c", "summary": "x", "start": {"dateTime": "2026-02-03T15:00:00Z"},
               "end": {"dateTime": "2026-02-03T16:00:00Z"}, "status": "confirmed", "updated": "2026-01-01T00:00:00"},
              {"id": "e2", "calendar_id": "c", "start": {"date": "2026-02-04"}, "end": {"date": "2026-02-05"},
               "status": "confirmed", "updated": "2026-01-01T00:00:00"}]
    path = os.path.join(folder, "events.json")
    with open(path, "w") as f:
        f.write("\n".join(json.dumps(e) for e in events))
    got = {r.event_id: r for r in cal.calendar_intervals(cal.read_calendar(spark, path, fmt="json")).collect()}
    assert got["e1"].start_ts == dt.datetime(2026, 2, 3, 9) and not got["e1"].all_day and got["e1"].valid
    assert got["e2"].all_day and got["e2"].end_ts == dt.datetime(2026, 2, 5)


def test_onboarding_stream_reacts_to_ready(spark):
    from citaflow.sources import schemas
    from citaflow.streaming import onboarding
    from tests.store import T0, write_store
    data = write_store(spark, {"clinic": [(1, "Uno", "+573001110000", "active", T0, T0)]})
    root = tempfile.mkdtemp(prefix="onb-stream-")
    changes = os.path.join(root, "changes")
    docs = [{"first_name": "Ana", "last_name": "Ruiz", "specialty": "Pediatría"}]
    # Staged rows made up for the test: one inserted Pending, later updated to Ready.
    row = (7, "Nueva", "+573009990000", "Colombia", "Pasto", "Cra 2", "Sede", "Basic", docs, "General",
           "a\nb", "08:00", "17:00", "1,2,3,4,5", "Pending", None, T0)
    first = spark.createDataFrame([row], schemas.CLINIC_ONBOARDING)
    write_tables({"clinic_onboarding": first}, changes)
    onboarding.run(spark, data, changes, root)
    assert not os.path.exists(os.path.join(root, "outcomes")) or spark.read.parquet(
        os.path.join(root, "outcomes")).count() == 0
    ready = spark.createDataFrame([row[:14] + ("Ready", None, T0 + dt.timedelta(hours=1))], schemas.CLINIC_ONBOARDING)
    ready.write.mode("append").parquet(os.path.join(changes, "clinic_onboarding"))
    onboarding.run(spark, data, changes, root)
    out = spark.read.parquet(os.path.join(root, "outcomes")).collect()
    assert [(r.clinic_name, r.onboarding_status, r.doctors_written, r.questions_written) for r in out] == [
        ("Nueva", "Completed", 1, 2)]


def test_onboarding_stream_state_accumulates(spark):
    from citaflow.sources import schemas
    from citaflow.streaming import onboarding
    from tests.store import T0, write_store
    data = write_store(spark, {"clinic": [(1, "Uno", "+573001110000", "active", T0, T0)]})
    root = tempfile.mkdtemp(prefix="onb-state-")
    changes = os.path.join(root, "changes", "clinic_onboarding")
    # Staged rows made up for the test, arriving in two files.
    docs = [{"first_name": "Ana", "last_name": "Ruiz", "specialty": "Pediatría"}]
    row = (7, "Nueva", "+573009990000", "Colombia", "Pasto", "Cra 2", "Sede", "Basic", docs, "General",
           "a", "08:00", "17:00", "1,2,3,4,5", "Ready", None, T0)
    spark.createDataFrame([row], schemas.CLINIC_ONBOARDING).write.parquet(changes)
    onboarding.run(spark, data, os.path.join(root, "changes"), root)
    second = (8, "Otra") + row[2:]
    spark.createDataFrame([second], schemas.CLINIC_ONBOARDING).write.mode("append").parquet(changes)
    onboarding.run(spark, data, os.path.join(root, "changes"), root)
    tables = onboarding.current_tables(spark, data, root)
    assert sorted(r.id for r in tables["clinic"].collect()) == [1, 2, 3]
    assert tables["specialty"].count() == 1 and tables["doctor_specialty"].count() == 2


def test_text_after_a_json_value_breaks_it(spark):
    from pyspark.sql import functions as F

    from citaflow.functions.payload import whole_json
    texts = ['{"a":1}', '{"a":1} x', '{"a":1}}', '[1] nota', "1,2", "", None, ' "x" ', "null"]
    found = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select(
        "i", F.to_json(whole_json(F.col("t"))).alias("j"), whole_json(F.col("t")).isNotNull().alias("ok"))
    assert [(r.j if r.ok else None) for r in found.orderBy("i").collect()] == [
        '{"a":1}', None, None, None, None, None, None, '"x"', "null"]
