"""Order-dependent admission: a refused request no longer blocks later ones."""

import datetime as dt

from citaflow.plans.admission import decide

D = dt.date(2026, 2, 2)


def _t(h, m=0):
    return dt.datetime(2026, 2, 2, h, m)


def test_refused_requests_do_not_block(spark):
    # Requests made up for the test, arriving at 07:00, 07:01, ...
    rows = [("c", "a", "schedule", _t(9), _t(9, 30), _t(7), D, _t(13), 1),
            ("c", "b", "schedule", _t(9, 15), _t(9, 45), _t(7, 1), D, _t(13, 1), 2),
            ("c", "c", "schedule", _t(9, 30), _t(10), _t(7, 2), D, _t(13, 2), 3),
            ("c", "d", "schedule", _t(19), _t(19, 30), _t(7, 3), D, _t(13, 3), 4),
            ("c", "e", "schedule", _t(6), _t(6, 30), _t(7, 4), D, _t(13, 4), 5),
            ("c", "a", "reschedule", _t(9, 5), _t(9, 30), _t(7, 5), D, _t(13, 5), 6),
            ("c", "c", "cancel", None, None, _t(7, 6), D, _t(13, 6), 7),
            ("c", "b", "schedule", _t(9, 30), _t(10), _t(7, 7), D, _t(13, 7), 8)]
    schema = ("calendar_id string, event_id string, action string, start_ts timestamp_ntz, "
              "end_ts timestamp_ntz, arrival timestamp_ntz, day date, updated timestamp_ntz, seq long")
    reqs = spark.createDataFrame(rows, schema)
    windows = spark.createDataFrame([("c", D, _t(8), _t(18))],
                                    "calendar_id string, day date, open_ts timestamp_ntz, close_ts timestamp_ntz")
    got = {r.seq: (r.decision, r.reason, r.change) for r in decide(reqs, windows).collect()}
    assert got[1] == ("accepted", None, "create")
    assert got[2] == ("refused", "overlap", None)
    assert got[3] == ("accepted", None, "create")
    assert got[4] == ("refused", "out_of_hours", None)
    assert got[5] == ("refused", "past", None)
    assert got[6] == ("accepted", None, "update")
    assert got[7] == ("accepted", None, "delete")
    assert got[8] == ("accepted", None, "create")


def _naive(rows):
    accepted, out = {}, []
    for r in rows:
        if r["action"] == "cancel":
            ok = r["event_id"] in accepted
            if ok:
                del accepted[r["event_id"]]
        else:
            clash = any(s < r["end_ts"] and r["start_ts"] < e for k, (s, e) in accepted.items()
                        if k != r["event_id"])
            ok = not clash
            if ok:
                accepted[r["event_id"]] = (r["start_ts"], r["end_ts"])
        out.append("accepted" if ok else "refused")
    return out


def test_fold_matches_naive_scan():
    import random

    import pandas as pd

    from citaflow.plans.admission import _fold_sorted

    rng = random.Random(11)
    rows = []
    for i in range(400):
        start = _t(8) + dt.timedelta(minutes=5 * rng.randrange(0, 100))
        action = rng.choice(["schedule", "schedule", "reschedule", "cancel"])
        rows.append({"calendar_id": "c", "day": D, "seq": i, "event_id": f"e{rng.randrange(60)}",
                     "action": action, "start_ts": start,
                     "end_ts": start + dt.timedelta(minutes=5 * rng.randrange(1, 12)),
                     "arrival": _t(0), "updated": _t(0) + dt.timedelta(seconds=i),
                     "open_ts": _t(0), "close_ts": _t(23, 59)})
    pdf = pd.DataFrame(rows)
    got = pd.concat(list(_fold_sorted([pdf.iloc[:150], pdf.iloc[150:]])))["decision"].tolist()
    assert got == _naive(rows)


def test_apply_calendar_changes(spark):
    from citaflow.operators.calendar_changes import apply_calendar_changes
    # Calendar state and changes made up for the test.
    events = spark.createDataFrame([("c", "a", _t(9), _t(10), "A", None), ("c", "b", _t(11), _t(12), "B", "x")],
                                   "calendar_id string, event_id string, start_ts timestamp_ntz, "
                                   "end_ts timestamp_ntz, summary string, description string")
    changes = spark.createDataFrame(
        [(1, "update", "c", "a", _t(9, 30), _t(10, 30), None), (2, "delete", "c", "b", None, None, None),
         (3, "create", "c", "n", _t(14), _t(15), "N"), (4, "update", "c", "zz", _t(1), _t(2), None),
         (5, "update", "c", "n", None, None, "N2")],
        "seq long, change string, calendar_id string, event_id string, start_ts timestamp_ntz, "
        "end_ts timestamp_ntz, summary string")
    current, unknown = apply_calendar_changes(events, changes)
    got = {r.event_id: (r.start_ts, r.end_ts, r.summary) for r in current.collect()}
    assert got == {"a": (_t(9, 30), _t(10, 30), "A"), "n": (_t(14), _t(15), "N2")}
    assert [r.event_id for r in unknown.collect()] == ["zz"]


def test_admitted_calendar_has_no_overlaps(spark, sf0001):
    from citaflow.plans.admission import admitted_calendar
    rows = admitted_calendar(spark, sf0001).collect()
    by_cal = {}
    for r in rows:
        by_cal.setdefault(r.calendar_id, []).append((r.start_ts, r.end_ts))
    for intervals in by_cal.values():
        intervals.sort()
        for (s1, e1), (s2, e2) in zip(intervals, intervals[1:]):
            assert e1 <= s2


def test_reschedule_to_another_day_frees_the_old_slot(spark):
    from citaflow.plans.admission import decide_requests
    from tests.store import write_store

    def version(event_id, day, hour, updated):
        start = {"dateTime": f"2026-02-0{day}T{hour:02d}:00:00-06:00", "date": None, "timeZone": None}
        end = {"dateTime": f"2026-02-0{day}T{hour:02d}:30:00-06:00", "date": None, "timeZone": None}
        return (event_id, "agenda", None, None, start, end, "confirmed", updated)

    # Calendar export versions made up for the test.
    rows = [version("x", 2, 9, dt.datetime(2026, 1, 1)), version("x", 3, 10, dt.datetime(2026, 1, 2)),
            version("y", 2, 9, dt.datetime(2026, 1, 3)),
            version("z", 3, 10, dt.datetime(2026, 1, 4))]
    root = write_store(spark, {"calendar_events": rows})
    got = {(r.event_id, r.action): (r.decision, r.reason, r.change) for r in decide_requests(spark, root).collect()}
    assert got[("x", "schedule")] == ("accepted", None, "create")
    assert got[("x", "reschedule")] == ("accepted", None, "update")
    assert got[("y", "schedule")] == ("accepted", None, "create")
    assert got[("z", "schedule")] == ("refused", "overlap", None)


def test_only_days_with_new_moves_are_decided_again(spark, monkeypatch):
    from citaflow.plans import admission
    from tests.store import write_store

    def version(event_id, day, hour, updated, status="confirmed"):
        at = [{"dateTime": f"2026-02-{day:02d}T{hour:02d}:{m}:00-06:00", "date": None, "timeZone": None}
              for m in ("00", "30")]
        return (event_id, "agenda", None, None, *at, status, dt.datetime(2026, 1, updated))

    # Calendar export versions made up for the test: x moves from the 2nd to the 3rd, where its cancel then belongs.
    rows = [version("x", 2, 9, 1), version("x", 3, 10, 2), version("y", 2, 9, 3), version("x", 4, 9, 4, "cancelled"),
            version("z", 3, 10, 5), *[version(f"o{day}", day, 9, 6) for day in range(10, 20)]]
    folded = []

    def decided(requests, windows):
        folded.append({r.day.day for r in requests.select("day").distinct().collect()})
        return decide(requests, windows)

    monkeypatch.setattr(admission, "decide", decided)
    root = write_store(spark, {"calendar_events": rows})
    found = admission.decide_requests(spark, root).collect()
    assert len(found) == len(rows) and {r.decision for r in found} == {"accepted"}
    assert folded[0] == {2, 3, *range(10, 20)} and folded[1:] and all(days <= {2, 3} for days in folded[1:])


def test_update_after_a_delete_is_unknown(spark):
    from citaflow.operators.calendar_changes import apply_calendar_changes
    events = spark.createDataFrame([("c", "e", _t(9), _t(10), "old", "old")],
                                   "calendar_id string, event_id string, start_ts timestamp_ntz, "
                                   "end_ts timestamp_ntz, summary string, description string")
    changes = spark.createDataFrame(
        [(1, "delete", "c", "e", None), (2, "update", "c", "e", "late"), (3, "create", "c", "e", "new")],
        "seq long, change string, calendar_id string, event_id string, summary string")
    current, unknown = apply_calendar_changes(events, changes.where("seq < 3"))
    assert current.count() == 0 and [r.seq for r in unknown.collect()] == [2]
    current, _ = apply_calendar_changes(events, changes.where("seq <> 2"))
    row = current.first()
    assert (row.summary, row.description, row.start_ts) == ("new", None, None)


def test_changes_agree_with_the_admitted_calendar(spark):
    """An event refused first and accepted later is created, not updated."""
    from citaflow.plans.admission import with_changes
    rows = [("c", "e", 1, "schedule", "refused"), ("c", "e", 2, "reschedule", "accepted"),
            ("c", "e", 3, "reschedule", "accepted"), ("c", "e", 4, "cancel", "accepted"),
            ("c", "e", 5, "schedule", "accepted")]
    decisions = spark.createDataFrame(
        [(*r[:2], _t(7, r[2]), *r[2:]) for r in rows],
        "calendar_id string, event_id string, updated timestamp_ntz, seq long, action string, decision string")
    assert [r.change for r in with_changes(decisions).orderBy("seq").collect()] == [
        None, "create", "update", "delete", "create"]
