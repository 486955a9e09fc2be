"""Reports compared with plain passes over their inputs."""

import json
import os
import re
import unicodedata
from collections import defaultdict

import pytest

from citaflow.operators import intake as operators
from citaflow.plans import booking, context, intake, people, quality
from citaflow.session import work_dir
from citaflow.sources.tables import read_back, read_table


def test_outcomes_of_bookings(spark):
    # Results made up for the test.
    schema = ("seq long, success boolean, patient_id long, appointment_id long, chat_history_id long, "
              "evaluations_processed int, error string, error_code string")
    results = [(1, True, 5, 6, None, None, None, None), (2, False, 5, None, None, 3, "bad", "22007"),
               (3, False, None, None, None, None, None, None), (4, True, 7, 8, 9, 2, "left over", "x")]
    assert sorted(map(tuple, booking.outcomes_of(spark.createDataFrame(results, schema)).collect())) == [
        (1, "success", 5, 6, None, 0, None, None), (2, "failure", None, None, None, None, "bad", "22007"),
        (3, "failure", None, None, None, None, "Unknown error", "UNKNOWN"), (4, "success", 7, 8, 9, 2, None, None)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_context_previews_and_json(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    rows = sorted(context.clinic_context(spark, data_dir).collect(), key=lambda r: r.clinic_id)
    few = context.preview_context(spark, data_dir, 3).collect()
    assert [r.asDict(True) for r in few] == [{c: r.asDict(True)[c] for c in few[0].asDict()} for r in rows[:3]]
    for pretty in (False, True):
        told = {r.clinic_id: r for r in context.export_context_json(spark, data_dir, pretty).collect()}
        assert len(told) == len(rows)
        for r in rows:
            for column in ("working_hours", "doctors"):
                text = told[r.clinic_id][f"{column}_json"]
                assert (text and json.loads(text)) == r.asDict(True)[column]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_duplicates(spark, data_root, folder):
    data_dir, want = os.path.join(data_root, folder), set()
    keys = {"clinic_branch": ["location_id", "clinic_id"], "patient": ["first_name", "last_name", "phone_number_str"],
            "appointment": ["patient_id", "appointment_timestamp"], "clinic_working_hours": ["clinic_id", "day_of_week"]}
    for table in ("clinic", "location", "doctor", "chat_history", *keys):
        rows = read_table(spark, data_dir, table).collect()
        for key in [["id"], *([keys[table]] if table in keys else [])]:
            groups = defaultdict(list)
            for r in rows:
                if all(r[c] is not None for c in key):
                    groups[tuple(r[c] for c in key)].append(r.id)
            want |= {(table, ",".join(key), min(ids), tuple(sorted(ids)), len(ids)) for ids in groups.values() if len(ids) > 1}
    got = [(*r[:3], tuple(r[3]), r[4]) for r in quality.find_duplicates(spark, data_dir).collect()]
    assert set(got) == want and len(got) == len(want) > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_patient_index(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)

    def key(first, last, phone):
        plain = "".join(c for c in unicodedata.normalize("NFD", f"{first or ''} {last or ''}") if not unicodedata.combining(c))
        digits = re.sub(r"\D", "", phone or "")
        return " ".join(plain.split()).lower(), (digits if "+" in (phone or "") else "57" + digits if phone else "")[-10:]

    patients, asked = defaultdict(list), defaultdict(list)
    for r in read_table(spark, data_dir, "patient").collect():
        patients[key(r.first_name, r.last_name, r.phone_number_str)].append((r.updated_at, r.id, r.birth_date))
    reshaped = read_back(operators.prepare_intake(intake.chat_items(spark, data_dir)),
                         os.path.join(work_dir(spark, "test"), "reshaped"))
    chat = operators.validate(operators.intake_payloads(reshaped))
    for r in intake.validated_api(spark, data_dir).collect() + chat.collect():
        if r.valid:
            asked[key(r.first_name, r.last_name, r.phone)].append((r.seq, r.birth_date))
    want = {}
    for person in {*patients, *asked}:
        if person[1]:
            dated = [r for r in sorted(patients[person]) if r[2]]
            birth = max(asked[person])[1] if asked[person] else dated[-1][2] if dated else None
            want[person] = sorted(r[1] for r in patients[person]), len(asked[person]), birth
    got = people.patient_index(spark, data_dir).collect()
    assert {(r.full_name, r.phone): (r.patient_ids, r.requests, r.birth_date) for r in got} == want
    assert len(got) == len(want) and any(len(r.patient_ids) and r.requests for r in got)
