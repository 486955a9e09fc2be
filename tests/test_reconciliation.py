"""Bookings and calendar events, paired by a plain pass over all of them."""

import datetime as dt

from citaflow.plans import reconciliation
from citaflow.plans.common import LIVE_STATUSES
from citaflow.sources import calendar as cal
from citaflow.sources.tables import read_table, table_path


def test_reconcile_matches_a_plain_pass(spark, sf0001):
    events = cal.current_events(cal.read_calendar(spark, table_path(sf0001, "calendar_events"))).collect()
    people = [(p.id, f"{p.first_name} {p.last_name}", p.phone_number_str)
              for p in read_table(spark, sf0001, "patient").collect()]
    by_patient, named = {}, []
    for e in events:
        text = e.description or ""
        who = [i for i, name, phone in people if phone in text and name in text]
        named += [e] * bool(who)
        for i in who:
            by_patient.setdefault(i, []).append(e)
    expected, met = [], set()
    for a in read_table(spark, sf0001, "appointment").where("status is not null").collect():
        if a.status not in LIVE_STATUSES:
            continue
        at = a.appointment_timestamp
        partners = [e for e in by_patient.get(a.patient_id, []) if e.start_ts and e.start_ts.date() == at.date()]
        for e in partners:
            met.add((e.calendar_id, e.event_id))
            state = "same_time" if e.start_ts == at else "other_time"
            expected.append((state, a.id, at, e.calendar_id, e.event_id, e.start_ts))
        if not partners:
            expected.append(("no_event", a.id, at, None, None, None))
    expected += [("no_appointment", None, None, e.calendar_id, e.event_id, e.start_ts) for e in named
                 if (e.calendar_id, e.event_id) not in met]
    found = [tuple(r) for r in reconciliation.reconcile_calendar(spark, sf0001).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert len({r[0] for r in found}) >= 3


def test_each_state(spark):
    # Bookings and events made up for the test.
    at = dt.datetime(2026, 2, 2, 9)
    bookings = spark.createDataFrame([(1, 1, at), (2, 2, at), (3, 3, at), (4, None, at)],
                                     "appointment_id long, patient_id long, appointment_timestamp timestamp_ntz")
    named = spark.createDataFrame(
        [(1, "c", "a", at), (2, "c", "b", at.replace(hour=10)), (3, "c", "d", at.replace(day=3)), (9, "c", "a", at),
         (9, "c", "e", None)], "patient_id long, calendar_id string, event_id string, start_ts timestamp_ntz")
    found = {(r.state, r.appointment_id, r.event_id) for r in reconciliation.reconcile(bookings, named).collect()}
    assert found == {("same_time", 1, "a"), ("other_time", 2, "b"), ("no_event", 3, None), ("no_event", 4, None),
                     ("no_appointment", None, "d"), ("no_appointment", None, "e")}
