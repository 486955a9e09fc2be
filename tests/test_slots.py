"""Free-slot sweep: hand-derived cases and a brute-force cursor loop."""

import datetime as dt
import os

from pyspark.sql import functions as F

from citaflow.operators import intervals
from citaflow.plans import availability
from citaflow.plans.slots import parse_slot_requests, slots_for_requests

DAY = dt.date(2026, 1, 5)


def _sweep(spark, busy, clamp=True):
    windows = spark.createDataFrame([("c", DAY)], "calendar_id string, day date").select(
        "calendar_id", "day",
        F.lit(dt.datetime(2026, 1, 5, 8)).cast("timestamp_ntz").alias("open_ts"),
        F.lit(dt.datetime(2026, 1, 5, 18)).cast("timestamp_ntz").alias("close_ts"))
    rows = [("c", DAY, dt.datetime(2026, 1, 5, *s), dt.datetime(2026, 1, 5, *e)) for s, e in busy]
    b = spark.createDataFrame(rows, "calendar_id string, day date, start_ts timestamp_ntz, end_ts timestamp_ntz")
    out = intervals.free_slots_sweep(windows, b, ["calendar_id"], 30, clamp).orderBy("slot_start").collect()
    return [r.slot_start.strftime("%H:%M") for r in out]


def test_hand_derived_cases(spark):
    s = _sweep(spark, [((8, 15), (12, 0))])
    assert (len(s), s[0], s[-1]) == (12, "12:00", "17:30")
    s = _sweep(spark, [((9, 0), (11, 0)), ((9, 30), (10, 0))])
    assert (len(s), s[0], s[-1]) == (16, "08:00", "17:30")
    s = _sweep(spark, [((7, 0), (8, 10))])
    assert (len(s), s[0], s[-1]) == (19, "08:10", "17:10")
    s = _sweep(spark, [((19, 0), (19, 30))], clamp=False)
    assert (len(s), s[0], s[-1]) == (22, "08:00", "18:30")
    s = _sweep(spark, [((19, 0), (19, 30))])
    assert (len(s), s[0], s[-1]) == (20, "08:00", "17:30")
    assert _sweep(spark, []) == _sweep(spark, [((19, 0), (19, 30))])
    assert _sweep(spark, [((8, 0), (18, 0))]) == []


def test_labels(spark):
    rows = availability.free_slots(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).where(
        F.hour("slot_start") == 14).select("slot_start", "label").limit(5).collect()
    for r in rows:
        assert r.label.startswith("2:") and r.label.endswith("PM")


def _cursor(busy, day):
    opening = dt.datetime.combine(day, dt.time(8))
    closing = dt.datetime.combine(day, dt.time(18))
    step = dt.timedelta(minutes=30)
    events = sorted((s, e) for s, e in busy if s < closing and e > opening)
    cursor, out = opening, []
    for s, e in events:
        while cursor + step <= min(s, closing):
            out.append(cursor)
            cursor += step
        if e > cursor:
            cursor = e
    while cursor + step <= closing:
        out.append(cursor)
        cursor += step
    return out


def test_matches_cursor_loop(spark, sf0001):
    busy = availability.busy_intervals(spark, sf0001).collect()
    calendars = [r.calendar_id for r in availability._events(spark, sf0001).select("calendar_id").distinct().collect()]
    by_cal = {}
    for r in busy:
        by_cal.setdefault(r.calendar_id, []).append((r.start_ts, r.end_ts))
    want = set()
    day = availability.PERIOD_FIRST
    while day <= availability.PERIOD_LAST:
        for cal in calendars:
            for s in _cursor(by_cal.get(cal, []), day):
                want.add((cal, s))
        day += dt.timedelta(days=1)
    got = {(r.calendar_id, r.slot_start) for r in availability.free_slots(spark, sf0001).collect()}
    assert got == want


def test_slot_requests(spark):
    # Request documents made up for the test.
    docs = spark.createDataFrame([
        (1, '{"date":"2026-01-05","busyEvents":[{"start":"2026-01-05T08:15:00-06:00","end":"2026-01-05T12:00:00-06:00"}]}'),
        (2, '[{"start":"2026-01-06T09:00:00-06:00","end":"2026-01-06T09:30:00-06:00"}]'),
        (3, "{broken"), (4, '{"date":"2026-01-05"}'), (5, "[]")], "seq long, query string")
    parsed = {r.seq: r for r in parse_slot_requests(docs, dt.date(2026, 3, 15)).collect()}
    assert parsed[2].request_date == "2026-01-06"
    assert parsed[3].error == "Invalid JSON in 'query'"
    assert parsed[4].error == "Missing or invalid 'busyEvents'"
    assert parsed[5].request_date == "2026-03-15"
    counts = {r.seq: r["count"] for r in slots_for_requests(
        parse_slot_requests(docs, dt.date(2026, 3, 15))).groupBy("seq").count().collect()}
    assert counts[1] == 12 and counts[2] == 19 and counts[5] == 20


def test_request_texts_are_parsed_once(spark):
    # Request documents made up for the test.
    docs = spark.range(3).selectExpr("id AS seq", """'{"date":"2026-01-05","busyEvents":[]}' || repeat(' ', id) AS query""")
    found = slots_for_requests(parse_slot_requests(docs, dt.date(2026, 3, 15)))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and not [line for line in plan.splitlines() if "Filter" in line and "parse_json" in line]
    assert found.count() == 60


def test_busy_events_outside_the_day_leave_requests_whole(spark):
    # Request documents made up for the test: before opening, after closing, inverted, repeated, and no date.
    event = '{{"start":"2026-01-05T{}:00-06:00","end":"2026-01-05T{}:00-06:00"}}'.format
    days = [[event("06:00", "08:00")], [event("18:00", "19:00")], [event("12:00", "11:00")], [event("09:00", "10:00")] * 2]
    docs = spark.createDataFrame([(n, "[" + ",".join(e) + "]") for n, e in enumerate(days)]
                                 + [(9, '{"date":"soon","busyEvents":[' + days[3][0] + "]}")], "seq long, query string")
    parsed = parse_slot_requests(docs, dt.date(2026, 3, 15))
    assert {r.seq: r["count"] for r in slots_for_requests(parsed).groupBy("seq").count().collect()} == {
        0: 20, 1: 20, 2: 20, 3: 18}


def test_slots_do_not_depend_on_partitioning(spark, sf0001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = availability.free_slots_in_hours(spark, sf0001).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = availability.free_slots_in_hours(spark, sf0001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(one) == sorted(many)


def test_sweep_property_random_busy_sets(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    minute = st.integers(min_value=6 * 60, max_value=20 * 60)
    interval = st.tuples(minute, st.integers(min_value=1, max_value=240)).map(lambda t: (t[0], t[0] + t[1]))

    @settings(max_examples=12, deadline=None)
    @given(st.lists(interval, max_size=8), st.booleans())
    def check(busy, clamp):
        base = dt.datetime(2026, 1, 5)
        pairs = [(base + dt.timedelta(minutes=s), base + dt.timedelta(minutes=e)) for s, e in busy]
        got = _sweep(spark, [((s.hour, s.minute), (e.hour, e.minute)) for s, e in pairs if e.day == 5], clamp)
        slots = [dt.datetime.combine(DAY, dt.time(int(x[:2]), int(x[3:]))) for x in got]
        step = dt.timedelta(minutes=30)
        kept = [(s, e) for s, e in pairs if e.day == 5]
        for a, b in zip(slots, slots[1:]):
            assert a + step <= b
        for s0 in slots:
            assert s0 >= dt.datetime(2026, 1, 5, 8)
            if clamp:
                assert s0 + step <= dt.datetime(2026, 1, 5, 18)
                assert not any(s < s0 + step and s0 < e for s, e in kept)
        if clamp:
            assert slots == _cursor(kept, DAY)

    check()


def test_utilization_matches_brute_force(spark, sf0001):
    busy = availability.busy_intervals(spark, sf0001).collect()
    want = {}
    for r in busy:
        day = r.start_ts.date() - dt.timedelta(days=1)
        while day <= r.end_ts.date():
            if availability.PERIOD_FIRST <= day <= availability.PERIOD_LAST:
                lo = max(r.start_ts, dt.datetime.combine(day, dt.time(8)))
                hi = min(r.end_ts, dt.datetime.combine(day, dt.time(18)))
                if lo < hi:
                    want.setdefault((r.calendar_id, day), []).append((lo, hi))
            day += dt.timedelta(days=1)

    def union_minutes(parts):
        total, end = 0.0, None
        for s, e in sorted(parts):
            if end is None or s > end:
                total += (e - s).total_seconds()
                end = e
            elif e > end:
                total += (e - end).total_seconds()
                end = e
        return round(total / 60, 6)

    want = {k: union_minutes(v) for k, v in want.items()}
    got = {(r.calendar_id, r.day): round(r.busy_minutes, 6)
           for r in availability.calendar_utilization(spark, sf0001).collect()}
    assert got == want


def test_slot_supply_matches_brute_force(spark, sf0001):
    from citaflow.sources.tables import read_table
    doctors = read_table(spark, sf0001, "doctor").select("id", "clinic_id").collect()
    clinic_of = {f"dr{d.id}.agenda@calendario-clinica.example": d.clinic_id for d in doctors}
    staff = {}
    for d in doctors:
        staff[d.clinic_id] = staff.get(d.clinic_id, 0) + 1
    slots = {}
    for r in availability.free_slots_in_hours(spark, sf0001).collect():
        key = (clinic_of[r.calendar_id], r.slot_date)
        n, cals = slots.get(key, (0, set()))
        slots[key] = (n + 1, cals | {r.calendar_id})
    want = {}
    day = availability.PERIOD_FIRST
    while day <= availability.PERIOD_LAST:
        for clinic, n in staff.items():
            count, cals = slots.get((clinic, day), (0, set()))
            want[(clinic, day)] = (n, count, len(cals))
        day += dt.timedelta(days=1)
    got = {(r.clinic_id, r.day): (r.doctors, r.free_slots, r.doctors_with_slots)
           for r in availability.slot_supply_by_clinic_day(spark, sf0001).collect()}
    assert got == want


def _seconds(text):
    import re
    m = re.fullmatch(r"([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?", text or "")
    if not m:
        return None
    h, mi, s = int(m.group(1)), int(m.group(2)), int(m.group(3) or 0)
    total = h * 3600 + mi * 60 + s
    return total if mi < 60 and s < 60 and total <= 86400 else None


def test_free_slots_in_hours_brute_force(spark, sf0001):
    from citaflow.sources.tables import read_table
    hours = read_table(spark, sf0001, "clinic_working_hours").collect()
    spans = {}
    for h in hours:
        o, c = _seconds(h.opening_time), _seconds(h.closing_time)
        if h.day_of_week is None or not 1 <= h.day_of_week <= 7 or o is None or c is None or not o < c:
            continue
        lo, hi = spans.get((h.clinic_id, h.day_of_week), (o, c))
        spans[(h.clinic_id, h.day_of_week)] = (min(lo, o), max(hi, c))
    busy = {}
    for r in availability.busy_intervals(spark, sf0001).collect():
        busy.setdefault(r.calendar_id, []).append((r.start_ts, r.end_ts))
    step = dt.timedelta(minutes=30)
    want = set()
    for d in read_table(spark, sf0001, "doctor").collect():
        cal = f"dr{d.id}.agenda@calendario-clinica.example"
        day = availability.PERIOD_FIRST
        while day <= availability.PERIOD_LAST:
            span = spans.get((d.clinic_id, day.isoweekday()))
            if span:
                opening = dt.datetime.combine(day, dt.time()) + dt.timedelta(seconds=span[0])
                closing = dt.datetime.combine(day, dt.time()) + dt.timedelta(seconds=span[1])
                cursor = opening
                for s, e in sorted(x for x in busy.get(cal, []) if x[0] < closing and x[1] > opening):
                    while cursor + step <= min(s, closing):
                        want.add((cal, cursor))
                        cursor += step
                    cursor = max(cursor, e)
                while cursor + step <= closing:
                    want.add((cal, cursor))
                    cursor += step
            day += dt.timedelta(days=1)
    got = {(r.calendar_id, r.slot_start) for r in availability.free_slots_in_hours(spark, sf0001).collect()}
    assert got == want
