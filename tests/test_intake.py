"""Request decoding, phone, date, timestamp and self-evaluation rules."""

from pyspark.sql import functions as F

from citaflow.functions import payload as pl
from citaflow.functions.text import normalize_phone, phone_is_valid
from citaflow.operators import intake
from citaflow.sources.requests import decode_requests


def test_phones(spark):
    cases = {
        "+57 300 123 4567": ("+573001234567", True), "300-123-4567": ("+573001234567", True),
        "(300) 123-4567": ("+573001234567", True), "3001234567": ("+573001234567", True),
        "573001234567": ("+57573001234567", True), "57+3001234567": ("+573001234567", True),
        "12345": ("+5712345", True), "1234": ("+571234", False),
        "5213001234567": ("+575213001234567", False), "": (None, False),
    }
    df = spark.createDataFrame([(k,) for k in cases], "raw string")
    got = {r.raw: (r.phone, r.valid) for r in df.select(
        "raw", normalize_phone(F.col("raw")).alias("phone"),
        phone_is_valid(normalize_phone(F.col("raw"))).alias("valid")).collect()}
    assert got == cases
    again = df.select(normalize_phone(normalize_phone(F.col("raw"))).alias("a"),
                      normalize_phone(F.col("raw")).alias("b")).collect()
    assert all(r.a == r.b for r in again)


def test_decode(spark):
    # Envelopes made up for the test, including broken ones.
    rows = [(1, '{"body": "{\\"first_name\\": \\"Ana\\"}"}'), (2, '{"body": {"first_name": "Ana"}}'),
            (3, '{"first_name": "Ana"}'), (4, '{"body": "{broken"}'), (5, '{"body": null}'),
            (6, "{}"), (7, '{"body": ""}'), (8, '{"body": "[1]"}'), (9, "not json"), (10, '{"body": 0}')]
    df = spark.createDataFrame(rows, "seq long, body string")
    got = {r.seq: (r.status, r.error) for r in decode_requests(df).collect()}
    assert got[1] == got[2] == got[3] == ("ok", None)
    assert got[4] == got[7] == got[8] == got[9] == ("malformed", "Malformed JSON")
    assert got[5] == got[6] == got[10] == ("empty", "No data provided")


def _evaluate(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, j string")
    v = df.select("i", F.try_variant_get(F.try_parse_json("j"), "$.v", "variant").alias("v"))
    out = pl.with_evaluations(v, "v").orderBy("i").collect()
    return [(r.answer_count, r.eval_code, [(a.question_id, a.response_text) for a in (r.answers or [])])
            for r in out]


def test_evaluations(spark):
    none = [(0, None, [])]
    for j in ['{}', '{"v": null}', '{"v": ""}', '{"v": "No"}', '{"v": "null"}', '{"v": "None"}',
              '{"v": []}', '{"v": "[]"}', '{"v": false}']:
        assert _evaluate(spark, [j]) == none, j
    assert _evaluate(spark, ['{"v": "no"}']) == [(1, None, [(1, "no")])]
    assert _evaluate(spark, ['{"v": "[broken"}']) == [(1, None, [(1, "[broken")])]
    assert _evaluate(spark, ['{"v": {"question_id": 2, "response_text": "x"}}']) == [(1, None, [(2, "x")])]
    assert _evaluate(spark, ['{"v": "{\\"question_id\\": 2, \\"response_text\\": \\"x\\"}"}'])[0][1] == "22023"
    assert _evaluate(spark, ['{"v": [{"question_id": 3, "response_text": "a"}, {"question_id": 3, "response_text": "b"}]}']) == [
        (2, None, [(3, "a"), (3, "b")])]
    assert _evaluate(spark, ['{"v": [{"question_id": 3}]}'])[0][1] == "23502"
    assert _evaluate(spark, ['{"v": [{"response_text": "a"}]}']) == [(1, None, [(1, "a")])]


def test_validation_order(spark):
    # Payloads made up for the test.
    full = ('{"first_name": " Ana ", "last_name": "Ruiz", "phone": "300 123 4567", "birth_date": "1990-5-1",'
            ' "appointment_date": "2026-02-03", "appointment_time": "14:00"}')
    rows = [(1, full), (2, '{"last_name": "Ruiz", "phone": "3001234567"}'),
            (3, full.replace('"300 123 4567"', '"1234"')),
            (4, full.replace('"1990-5-1"', '"01/05/1990"')),
            (5, full.replace('"14:00"', '"24:00"')),
            (6, full.replace('"birth_date": "1990-5-1",', '')),
            (7, full.replace('}', ', "doctor_id": null}'))]
    df = spark.createDataFrame(rows, "seq long, body string")
    got = {r.seq: r for r in intake.validate(decode_requests(df)).collect()}
    assert got[1].valid and got[1].first_name == "Ana" and got[1].phone == "+573001234567"
    assert str(got[1].appointment_ts) == "2026-02-03 14:00:00" and got[1].doctor_id == 1
    assert got[1].appointment_reason == "Consulta general"
    assert got[2].error == "Missing required field: first_name"
    assert got[3].error == "Invalid phone format after sanitization"
    assert got[4].error == "Birth date must be in format YYYY-MM-DD"
    assert (got[5].error, got[5].error_code) == ("invalid_datetime_format", "22007")
    assert (got[6].error, got[6].error_code) == ("not_null_violation", "23502")
    assert (got[7].error, got[7].error_code) == ("not_null_violation", "23502")


def test_timestamps_and_dates(spark):
    df = spark.createDataFrame([("2026-02-03", "14:00"), ("2026-02-03", "14:00:00"), ("2026-02-03", "24:00"),
                                ("2026-02-03", "2 PM"), ("2026-02-03", "9"), ("2026-02-03", "9:5"),
                                ("2026-02-30", "10:00"), ("", "10:00")], "d string, t string")
    ts, state = pl.appointment_ts_state(F.col("d"), F.col("t"))
    got = [(r.s, None if r.ts is None else str(r.ts)) for r in df.select(state.alias("s"), ts.alias("ts")).collect()]
    assert got[0] == got[1] == ("ok", "2026-02-03 14:00:00")
    assert [g[0] for g in got[2:]] == ["invalid"] * 5 + ["missing"]
    b = spark.createDataFrame([("1990-5-1",), ("01/05/1990",), ("1990-02-30",), ("",), (None,)], "raw string")
    d, s = pl.birth_date_state(F.col("raw"))
    assert [r.s for r in b.select(s.alias("s")).collect()] == ["ok", "invalid", "invalid", "missing", "missing"]


def test_prepare_intake(spark):
    # Chat-intake items made up for the test.
    items = [(1, '{"full_name": "  Ana  Ruiz ", "phone": " 300-123-4567", "appointment_date": "2026-02-03",'
                 ' "appointment_time": "10:00", "doctor_id": 0, "self_evaluation": []}'),
             (2, '{"full_name": "", "appointment_date": "2026-02-03", "appointment_time": "10:00"}'),
             (3, '{"full_name": "Ana", "phone": "+57 300", "appointment_date": null}')]
    df = spark.createDataFrame(items, "seq long, body string").select("seq", F.try_parse_json("body").alias("item"))
    got = {r.seq: r for r in intake.prepare_intake(df).collect()}
    assert (got[1].first_name, got[1].last_name) == ("Ana", " Ruiz")
    assert got[1].phone == "+573001234567" and got[1].doctor_id == 1 and got[1].self_evaluation == "[]"
    assert got[1].appointment_reason == "Consulta general" and got[1].error is None
    assert got[2].error == "El campo full_name es requerido"
    assert got[3].phone == "+57 300" and got[3].last_name == ""
    assert got[3].error == "Los campos appointment_date y appointment_time son requeridos"


def test_phone_rule_brute_force_on_request_log(spark, sf001):
    from citaflow.plans import intake as jobs

    def rule(raw):
        if raw == "":
            return None
        digits = "".join(c for c in raw if c.isdecimal())
        return "+" + digits if "+" in raw else "+57" + digits

    rows = jobs.normalize_phones(spark, sf001).collect()
    assert rows
    for r in rows:
        assert r.phone == rule(r.raw), r.raw
        assert r.valid == (r.phone is not None and 8 <= len(r.phone) <= 15)


def test_date_and_time_rules_brute_force_on_request_log(spark, sf001):
    import datetime as dt
    import re

    from citaflow.plans import intake as jobs

    def birth(raw):
        if raw is None or raw == "":
            return None, "missing"
        m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", raw)
        try:
            return (dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3))), "ok") if m else (None, "invalid")
        except ValueError:
            return None, "invalid"

    def stamp(d, t):
        if not d or not t:
            return None, "missing"
        if t.count(":") == 1:
            t += ":00"
        m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})T([01]?[0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])", f"{d}T{t}")
        if not m:
            return None, "invalid"
        try:
            return dt.datetime(*map(int, m.groups())), "ok"
        except ValueError:
            return None, "invalid"

    for r in jobs.parse_birth_dates(spark, sf001).collect():
        assert (r.birth_date, r.state) == birth(r.raw), r.raw
    for r in jobs.build_timestamps(spark, sf001).collect():
        assert (r.appointment_ts, r.state) == stamp(r.date_text, r.time_text), (r.date_text, r.time_text)
