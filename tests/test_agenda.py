"""Agenda requests against going through them one by one."""

import datetime as dt

from citaflow.operators.agenda import decide_agenda
from citaflow.plans import agenda
from citaflow.plans.booking import Materializer
from citaflow.session import work_dir
from citaflow.sources import calendar as cal
from citaflow.sources.tables import table_path
from tests.store import write_store


def one_by_one(requests, events):
    """Decisions in order of arrival, and the calendars they leave."""
    present = {(e.calendar_id, e.event_id): (e.start_ts, e.end_ts) for e in events}
    decided = {}
    for r in sorted(requests, key=lambda r: r.seq):
        key = (r.calendar_id, r.event_id)
        if r.refusal:
            decided[r.seq] = r.refusal
        elif r.action == "schedule" and key in present:
            decided[r.seq] = "event_exists"
        elif r.action != "schedule" and key not in present:
            decided[r.seq] = "unknown_event"
        elif r.action == "cancel":
            decided[r.seq] = None
            del present[key]
        elif any(calendar == r.calendar_id and (calendar, event) != key and start and end and start < end
                 and start < r.end_ts and r.start_ts < end for (calendar, event), (start, end) in present.items()):
            decided[r.seq] = "overlap"
        else:
            decided[r.seq] = None
            present[key] = (r.start_ts, r.end_ts)
    return decided, present


def test_agenda_requests_equal_those_decided_one_by_one(spark, sf001):
    requests = agenda.read_agenda_requests(spark, sf001).collect()
    events = cal.current_events(cal.read_calendar(spark, table_path(sf001, "calendar_events"))).collect()
    decided, present = one_by_one(requests, events)
    got = agenda.decide_agenda_requests(spark, sf001).collect()
    assert len(got) == len(requests)
    assert {r.seq: r.reason for r in got} == decided
    assert {"overlap", "unknown_event", None} <= set(decided.values())
    assert all((r.decision == "accepted") == (r.reason is None) == (r.change is not None) for r in got)
    after = agenda.calendar_after_requests(spark, sf001).collect()
    assert {(e.calendar_id, e.event_id): (e.start_ts, e.end_ts) for e in after} == present


def test_long_chains_of_moves_settle(spark):
    """Each event moves to the day that the one before it has just left."""
    def at(day, hour=9):
        return dt.datetime(2026, 2, day, hour)
    # Events and requests made up for the test; one event spans three days, one has no times.
    events = [("c", f"e{n}", at(n + 1), at(n + 1, 10)) for n in range(12)] + [("c", "long", at(20), at(22)),
                                                                             ("c", "odd", None, None)]
    moves = [(1, "reschedule", "c", "e0", at(28), at(28, 10), None)]
    moves += [(n + 1, "reschedule", "c", f"e{n}", at(n), at(n, 10), None) for n in range(1, 12)]
    moves += [(20, "schedule", "c", "new", at(21), at(21, 10), None), (21, "cancel", "c", "long", None, None, None),
              (22, "schedule", "c", "new", at(21), at(21, 10), None), (23, "cancel", "c", "odd", None, None, None),
              (24, "cancel", "c", "odd", None, None, None), (25, "schedule", "c", "x", None, None, "past")]
    schema = "calendar_id string, event_id string, start_ts timestamp_ntz, end_ts timestamp_ntz"
    requests = spark.createDataFrame(moves, f"seq long, action string, {schema}, refusal string")
    keep = Materializer(spark, work_dir(spark, "test"))
    got = decide_agenda(requests, spark.createDataFrame(events, schema), keep)
    expected, _ = one_by_one(requests.collect(), spark.createDataFrame(events, schema).collect())
    assert {r.seq: r.reason for r in got.collect()} == expected
    assert [expected[n] for n in (12, 20, 22, 24, 25)] == [None, "overlap", None, "unknown_event", "past"]
    assert decide_agenda(requests.limit(0), spark.createDataFrame(events, schema),
                         Materializer(spark, work_dir(spark, "test"))).count() == 0


def test_refusals_that_need_no_calendar(spark):
    now = dt.datetime(2026, 2, 2, 7)
    # Requests made up for the test; 2026-02-02 is a Monday.
    rows = [("schedule", 1, "2026-02-02T09:00:00-06:00", None), (" Schedule", 1, "2026-02-02T16:00:00Z", None),
            ("query", 1, None, None), ("schedule", 1, "mañana", None), ("schedule", 1, "2026-02-02T06:00:00-06:00", None),
            ("schedule", 9, "2026-02-02T09:00:00-06:00", None), ("schedule", 1, "2026-02-02T17:45:00-06:00", None),
            ("schedule", 1, "2026-02-02T09:00:00-06:00", "2026-02-02T09:00:00-06:00"), ("cancel", 9, None, None)]
    requests = [(n, now, action, "c", clinic, f"e{n}", start, end) for n, (action, clinic, start, end) in enumerate(rows)]
    root = write_store(spark, {
        "agenda_requests": [*requests, requests[0], (9, now, "cancel", "c", 1, None, None, None)],
        "clinic": [(1, "Uno", "+573001110000", "active", now, now)],
        "clinic_working_hours": [(1, 1, 1, "08:00:00", "18:00:00", now, now)]})
    got = agenda.read_agenda_requests(spark, root).orderBy("seq").collect()
    assert [r.refusal for r in got] == [None, None, "unsupported_action", "invalid_interval", "past", "unknown_clinic",
                                        "out_of_hours", "invalid_interval", None, "no_event_named"]
    assert got[0].end_ts == dt.datetime(2026, 2, 2, 9, 30) and got[1].start_ts == dt.datetime(2026, 2, 2, 10)


def test_only_events_of_asked_days_are_folded(spark):
    """An event of a month and one of a day without requests, made up for the test."""
    schema = "calendar_id string, event_id string, start_ts timestamp_ntz, end_ts timestamp_ntz"
    events = spark.createDataFrame([("c", "long", dt.datetime(2026, 2, 1), dt.datetime(2026, 2, 28)),
                                    ("c", "other", dt.datetime(2026, 2, 9, 9), dt.datetime(2026, 2, 9, 10))], schema)
    asked = [(n, "schedule", "c", f"e{n}", dt.datetime(2026, 2, day, 9), dt.datetime(2026, 2, day, 10), None)
             for n, day in enumerate((3, 20))]
    write, kept = Materializer(spark, work_dir(spark, "test")), {}

    def keep(df, name):
        kept[name] = write(df, name)
        return kept[name]

    got = decide_agenda(spark.createDataFrame(asked, f"seq long, action string, {schema}, refusal string"), events, keep)
    assert [r.reason for r in got.collect()] == ["overlap", "overlap"]
    assert sorted((r.event_id, r.day.day) for r in kept["held"].collect()) == [("long", 3), ("long", 20)]
