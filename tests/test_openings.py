"""Slots by specialty, alternatives to taken times and rebooked appointments."""

import datetime as dt
from collections import defaultdict

import pytest

from citaflow.plans import agenda, availability, media, openings, questionnaire
from citaflow.plans.common import AS_OF
from citaflow.sources import calendar as cal
from citaflow.sources.tables import read_table, table_path
from tests.compare import assert_same, duck
from tests.test_agenda import one_by_one
from tests.test_interval_tree import plain_slots

HALF_HOUR = dt.timedelta(minutes=30)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_questionnaire_matches_reference_sql(spark, data_root, folder):
    import os
    data_dir = os.path.join(data_root, folder)
    assert_same(questionnaire.list_questions(spark, data_dir), duck(data_dir), questionnaire.LIST_QUESTIONS_SQL)
    assert_same(questionnaire.evaluation_sheets(spark, data_dir), duck(data_dir), questionnaire.EVALUATION_SHEETS_SQL)


def test_specialty_openings(spark, sf001):
    doctors = {r.id: r.clinic_id for r in read_table(spark, sf001, "doctor").collect()}
    slots = defaultdict(list)
    for s in availability.free_slots_in_hours(spark, sf001).collect():
        if s.slot_start >= AS_OF:
            slots[int(s.calendar_id.split(".")[0][2:])].append(s.slot_start)
    wanted = defaultdict(set)
    for r in read_table(spark, sf001, "specialty_links").collect():
        if r.doctor_id in doctors:
            wanted[doctors[r.doctor_id], r.specialty_name] |= {(s, r.doctor_id) for s in slots[r.doctor_id]}
    want = {(*key, rank, doctor, start) for key, found in wanted.items()
            for rank, (start, doctor) in enumerate(sorted(found)[:3], 1)}
    got = openings.specialty_openings(spark, sf001).collect()
    assert {(r.clinic_id, r.specialty_name, r.rank, r.doctor_id, r.slot_start) for r in got} == want and len(got) == len(want)

    asked = spark.createDataFrame([(c, s) for c, s in list(wanted)[:20]], "clinic long, specialty string")
    asked.createOrReplaceTempView("asked")
    rows = spark.sql(f"""SELECT a.clinic, a.specialty, o.doctor_id, o.slot_start FROM asked a,
        LATERAL specialty_openings(a.clinic, a.specialty, TIMESTAMP_NTZ '{AS_OF}') o""").collect()
    asked_for = {tuple(r) for r in asked.collect()}
    assert {tuple(r) for r in rows} == {(c, s, d, t) for c, s, _, d, t in want if (c, s) in asked_for}
    one = got[0]
    day = spark.sql(f"""SELECT * FROM free_slots_of('dr{one.doctor_id}.agenda@calendario-clinica.example',
        DATE '{one.slot_start.date()}')""").collect()
    assert one.slot_start in {r.slot_start for r in day}


def test_alternatives_follow_the_calendar_of_their_time(spark, sf001):
    requests = agenda._requests(spark, sf001).collect()
    events = cal.current_events(cal.read_calendar(spark, table_path(sf001, "calendar_events"))).collect()
    decided, _ = one_by_one(requests, events)
    calendars = defaultdict(dict)
    for e in events:
        calendars[e.calendar_id][e.event_id] = e.start_ts, e.end_ts
    want = set()
    for r in sorted(requests, key=lambda r: r.seq):
        present = calendars[r.calendar_id]
        if decided[r.seq] is None and r.action == "cancel":
            del present[r.event_id]
        elif decided[r.seq] is None:
            present[r.event_id] = r.start_ts, r.end_ts
        elif decided[r.seq] == "overlap":
            busy = [(a, b) for e, (a, b) in present.items() if e != r.event_id and a and b]
            free = [s for s in plain_slots(busy, r.open_ts, r.close_ts, HALF_HOUR) if s >= r.earliest]
            nearest = sorted(free, key=lambda s: (abs(s - r.start_ts), s))[:3]
            want |= {(r.seq, n, s) for n, s in enumerate(nearest, 1)}
    got = agenda.agenda_alternatives(spark, sf001).collect()
    assert {(r.seq, r.rank, r.slot_start) for r in got} == want and len(got) == len(want) > 0
    assert all(r.slot_end - r.slot_start == HALF_HOUR for r in got)


def test_media_store_check(spark, sf001):
    log = read_table(spark, sf001, "media_log").collect()
    there = {f"s3://{r.bucket}/{r.object_key}" for r in log if r.kind == "object"}
    got = media.media_store_check(spark, sf001).collect()
    assert len(got) == sum(r.kind == "message" and bool(r.audio_url) for r in log)
    assert all(r.missing == (r.uri not in there) for r in got)
    assert all(r.similar_uri is None or r.missing for r in got) and all(r.similar_uri in there for r in got if r.similar_uri)
    assert {True, False} == {r.missing for r in got} and any(r.similar_uri for r in got)
